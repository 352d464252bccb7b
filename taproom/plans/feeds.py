"""Feed health jobs over the logged API responses (and the scheduler log).

Bodies are parsed once per job by the per-body JSON helper; everything else
is grouping and joining in Spark. Per-attempt results are small (one row per
fetch attempt) and are joined back with adaptive execution choosing the
strategy from their runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taproom.operators import attempts as att
from taproom.operators.http import http_decision
from taproom.sinks.files import write_parquet
from taproom.sources import tables
from taproom.workdirs import materialize, new_path


def filter_http_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision per distinct request: accept (200), fail (4xx, 5xx or no
    response) or skip (any other status, such as 204)."""
    pages = tables.api_pages(spark, tables_dir)
    return pages.select("request_id", "status", http_decision("status").alias("decision"))


def _parsed(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return att.parse_pages(tables.api_pages(spark, tables_dir).select(*cols, "body"))


def _checked(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Like _parsed, but without the records: only each body's problem and array length."""
    return att.parse_pages(tables.api_pages(spark, tables_dir).select(*cols, "body"), "problem", "n_elements")


def body_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 responses whose body is not a JSON array of objects, stored
    with their bodies apart from bronze, and listed with the kind of problem."""
    pages = tables.api_pages(spark, tables_dir, status=200)
    bad = att.parse_pages(pages, "problem", keep_body=True).where(F.col("problem").isNotNull()).select(
        "request_id", "attempt_id", "url", "problem",
        F.coalesce(F.length("body"), F.lit(0)).cast("int").alias("body_chars"), "body",
    )
    path = new_path(spark, "body-quarantine")
    write_parquet(bad, path)
    return spark.read.parquet(path).drop("body")


# Fields the directory feeds declare: the 16 record fields and the optional
# extras some feeds add.
FEED_FIELDS = (*tables.DIRECTORY_FIELDS, "meta", "tags", "verified")


def json_records_to_rows(spark: SparkSession, tables_dir: str, declared=FEED_FIELDS) -> DataFrame:
    """One row per element of every status-200 array-of-objects body, with a
    text column for every declared field and every other top-level key found,
    sorted by name (a declared field no body sends is an all-null column).

    The key set is discovered from the stored parse (a distinct over key
    names, bounded by the schema width), then projected out of the field maps.
    """
    pages = tables.api_pages(spark, tables_dir, status=200)
    ok = att.parse_pages(pages.select("request_id", "body")).where(F.col("problem").isNull())
    records = materialize(att.page_records(ok, "request_id"))
    found = {r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().collect()}
    keys = sorted(found | set(declared or ()))
    return records.select("request_id", "position", *[F.col("fields")[k].alias(k) for k in keys])


def json_field_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level key: elements holding it, elements where it is null, and
    the JSON types it takes."""
    pages = tables.api_pages(spark, tables_dir, status=200)
    ok = att.parse_pages(pages.select("request_id", "body"), "problem", "kinds").where(F.col("problem").isNull())
    kinds = ok.select(F.explode("kinds").alias("k")).select(F.explode("k").alias("field", "kind"))
    per_kind = kinds.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"))
    return per_kind.groupBy("field").agg(
        F.sum("n").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.sort_array(F.collect_list("kind")).alias("json_types"),
    )


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and field: first and last run day seen, days seen, and the
    feed's days with any qualifying body."""
    pages = tables.api_pages(spark, tables_dir, status=200)
    ok = att.parse_pages(pages.select("attempt_id", "body"), "problem", "kinds").where(F.col("problem").isNull())
    runs = tables.task_runs(spark, tables_dir).select("attempt_id", "dag_id", "logical_date")
    bodies = ok.select(
        "attempt_id",
        F.array_distinct(F.flatten(F.transform("kinds", lambda e: F.map_keys(e)))).alias("fields"),
    ).join(runs.hint("merge"), "attempt_id")
    bodies = materialize(bodies)
    days_total = bodies.groupBy("dag_id").agg(F.count_distinct("logical_date").alias("n_days_total"))
    seen = bodies.select("dag_id", "logical_date", F.explode("fields").alias("field")).groupBy(
        "dag_id", "field").agg(
        F.min("logical_date").alias("first_seen"), F.max("logical_date").alias("last_seen"),
        F.count_distinct("logical_date").alias("n_days"),
    )
    return seen.join(days_total, "dag_id").select(
        "dag_id", "field", "first_seen", "last_seen", "n_days", "n_days_total")


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ("request_id", "attempt_id", "page", "per_page", "status", "error", "elapsed_ms")
    return att.attempt_outcomes(_checked(spark, tables_dir, *cols))


def cross_page_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids that one accepted fetch received more than once."""
    cols = ("request_id", "attempt_id", "page", "per_page", "status", "error")
    parsed = materialize(_parsed(spark, tables_dir, *cols))
    records = att.page_records(att.accepted_pages(parsed, att.attempt_outcomes(parsed)), "attempt_id", "page")
    ids = records.select("attempt_id", "page", F.col("fields")["id"].alias("id")).where(F.col("id").isNotNull())
    per_page = ids.groupBy("attempt_id", "id", "page").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("attempt_id", "id").agg(
        F.sum("n").alias("n_occurrences"), F.sort_array(F.collect_list("page")).alias("pages")
    ).where(F.col("n_occurrences") > 1)


def paging_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each fetch walked pages 1..max without gaps, with full pages
    before a final short page."""
    parsed = _checked(spark, tables_dir, "request_id", "attempt_id", "page", "per_page", "status")
    is_array = F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("n_elements").isNotNull()
    per_page = parsed.groupBy("attempt_id", "page").agg(
        F.bool_and(is_array & (F.col("n_elements") == F.col("per_page"))).alias("full"),
        F.bool_and(is_array & (F.col("n_elements") < F.col("per_page"))).alias("short"),
    )
    # Missing pages come from the gaps between consecutive requested pages, so
    # only the missing numbers (the output) are ever gathered per attempt.
    walk = Window.partitionBy("attempt_id").orderBy("page")
    gaps = per_page.select(
        "attempt_id", F.coalesce(F.lag("page").over(walk), F.lit(0)).alias("_prev"), "page"
    ).where(F.col("page") > F.col("_prev") + 1).select(
        "attempt_id", F.explode(F.sequence(F.col("_prev") + 1, F.col("page") - 1)).alias("_missing"))
    missing = gaps.groupBy("attempt_id").agg(F.sort_array(F.collect_list("_missing")).alias("missing_pages"))
    per_attempt = per_page.groupBy("attempt_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.max("page").alias("max_page"),
        F.min(F.when(~F.col("full"), F.col("page"))).alias("_first_not_full"),
        F.max_by("short", "page").alias("_last_short"),
    )
    j = per_attempt.join(missing, "attempt_id", "left").withColumn(
        "missing_pages", F.coalesce(F.col("missing_pages"), F.array().cast("array<int>")))
    return j.select(
        "attempt_id", "n_pages", "max_page", "missing_pages",
        ((F.size("missing_pages") == 0)
         & (F.col("_first_not_full").isNull() | (F.col("_first_not_full") == F.col("max_page")))
         & F.col("_last_short")).alias("complete"),
    )


def fetch_attempt_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch attempt: run, requests, records, time spent, outcome."""
    cols = ("request_id", "attempt_id", "page", "per_page", "status", "error", "elapsed_ms")
    parsed = _checked(spark, tables_dir, *cols)
    is_array_200 = (F.col("status") == 200) & F.col("n_elements").isNotNull()
    fault = att._page_fault()
    per_attempt = parsed.groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum(F.when(is_array_200, F.col("n_elements"))), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.sum("elapsed_ms"), F.lit(0)).cast("long").alias("total_elapsed_ms"),
        F.max(F.col("status") == 204).alias("_skip"),
        F.max(fault.isNotNull()).alias("_fault"),
    )
    outcome = (F.when(F.col("_skip"), F.lit(att.SKIPPED)).when(F.col("_fault"), F.lit(att.REJECTED))
               .otherwise(F.lit(att.ACCEPTED)))
    runs = tables.task_runs(spark, tables_dir).select("attempt_id", "dag_id", "logical_date", "try_number")
    return per_attempt.join(runs, "attempt_id", "left").select(
        "attempt_id", "dag_id", "logical_date", "try_number", "n_requests", "n_records",
        "total_elapsed_ms", outcome.alias("outcome"))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: newest day whose fetch was accepted, and days behind the
    newest scheduled day of any feed."""
    runs = tables.task_runs(spark, tables_dir)
    accepted = _outcomes(spark, tables_dir).where(F.col("outcome") == att.ACCEPTED).select("attempt_id")
    landed = runs.join(accepted, "attempt_id", "left_semi").groupBy("dag_id").agg(
        F.max("logical_date").alias("last_landed"))
    as_of = runs.select(F.max("logical_date")).scalar()
    dags = runs.select("dag_id").distinct()
    return dags.join(landed, "dag_id", "left").select(
        "dag_id", "last_landed", F.datediff(as_of, F.col("last_landed")).alias("lag_days"))


def feed_volume_check(spark: SparkSession, tables_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Feed days whose landed record count moved by more than ``tolerance``
    against the feed's previous landed day."""
    cols = ("request_id", "attempt_id", "page", "per_page", "status", "error")
    parsed = _checked(spark, tables_dir, *cols)
    fault = att._page_fault()
    per_attempt = parsed.groupBy("attempt_id").agg(
        F.max(F.col("status") == 204).alias("_skip"), F.max(fault.isNotNull()).alias("_fault"),
        F.sum("n_elements").cast("long").alias("n_records"))
    accepted = per_attempt.where(~F.col("_skip") & ~F.col("_fault"))
    runs = tables.task_runs(spark, tables_dir).select("attempt_id", "dag_id", "logical_date", "try_number")
    daily = accepted.join(runs, "attempt_id").groupBy("dag_id", "logical_date").agg(
        F.max_by("n_records", "try_number").alias("n_records"))
    w = Window.partitionBy("dag_id").orderBy("logical_date")
    prev = F.lag("n_records").over(w)
    ratio = F.when(prev.isNotNull() & (prev != 0), F.col("n_records") / prev - 1)
    out = daily.select("dag_id", "logical_date", "n_records", prev.alias("prev_records"),
                       ratio.cast("double").alias("change_ratio"))
    return out.withColumn("flagged", F.coalesce(F.abs(F.col("change_ratio")) > tolerance, F.lit(False)))


def attempt_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch attempt that was skipped or rejected, with its run and the
    reason: the first page that got no content, or the first failing page."""
    outcomes = _outcomes(spark, tables_dir).where(F.col("outcome") != att.ACCEPTED)
    runs = tables.task_runs(spark, tables_dir).select("attempt_id", "dag_id", "logical_date", "try_number")
    return outcomes.join(runs, "attempt_id", "left").select(
        "attempt_id", "dag_id", "logical_date", "try_number", "outcome", "reason")


def feed_record_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landed day: records added, removed and changed (by id)
    against the feed's previous landed day.

    A day's records come from its accepted fetch with the greatest try; an id
    sent twice in one fetch keeps its greatest record. Days are paired with
    the previous landed day of the same feed, and each day's records take
    part in both pairs in one pass, grouped once by (feed, day, id).
    """
    cols = ("request_id", "attempt_id", "page", "per_page", "status", "error")
    parsed = materialize(_parsed(spark, tables_dir, *cols))
    outcomes = att.attempt_outcomes(parsed).where(F.col("outcome") == att.ACCEPTED)
    runs = tables.task_runs(spark, tables_dir).select("attempt_id", "dag_id", "logical_date", "try_number")
    chosen = outcomes.join(runs, "attempt_id").groupBy("dag_id", "logical_date").agg(
        F.max_by("attempt_id", "try_number").alias("attempt_id"))
    days = Window.partitionBy("dag_id").orderBy("logical_date")
    landed = chosen.select(
        "dag_id", "logical_date", "attempt_id",
        F.lag("logical_date").over(days).alias("prev_date"), F.lead("logical_date").over(days).alias("next_date"))
    # Bodies are compressed far below their size in memory, so by its estimate Spark would broadcast them.
    pages = parsed.join(landed.hint("merge"), "attempt_id")
    fields = [f for f in tables.DIRECTORY_FIELDS if f != "id"]
    recs = att.page_records(pages, "dag_id", "logical_date", "prev_date", "next_date").select(
        "dag_id", "logical_date", "prev_date", "next_date", F.col("fields")["id"].alias("id"),
        F.struct(*[F.col("fields")[f].alias(f) for f in fields]).alias("rec")).where(F.col("id").isNotNull())
    per_id = recs.groupBy("dag_id", "logical_date", "prev_date", "next_date", "id").agg(F.max("rec").alias("rec"))
    roles = per_id.select("dag_id", "id", "rec", F.explode(F.array(
        F.struct(F.col("logical_date").alias("day"), F.col("prev_date").alias("prev"), F.lit(True).alias("is_now")),
        F.struct(F.col("next_date").alias("day"), F.col("logical_date").alias("prev"), F.lit(False).alias("is_now")),
    )).alias("r")).where(F.col("r.day").isNotNull() & F.col("r.prev").isNotNull())
    pairs = roles.groupBy("dag_id", F.col("r.day").alias("logical_date"), F.col("r.prev").alias("prev_date"), "id").agg(
        F.max(F.when(F.col("r.is_now"), F.col("rec"))).alias("now"),
        F.max(F.when(~F.col("r.is_now"), F.col("rec"))).alias("before"))
    return pairs.groupBy("dag_id", "logical_date", "prev_date").agg(
        F.count("now").alias("n_records"),
        F.count_if(F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_removed"),
        F.count_if(F.col("now").isNotNull() & F.col("before").isNotNull()
                   & ~F.col("now").eqNullSafe(F.col("before"))).alias("n_changed"),
    )


def skipped_fetch_rebuilds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose fetch got no content while silver was rebuilt anyway, with the
    day of the older bronze it was rebuilt from."""
    runs = tables.task_runs(spark, tables_dir)
    outcomes = _outcomes(spark, tables_dir)
    fetches = runs.where(F.col("task_id") == "fetch_pages").join(outcomes, "attempt_id").select(
        "dag_id", "logical_date", "state", "outcome")
    skipped = fetches.where((F.col("state") == "success") & (F.col("outcome") == att.SKIPPED)).select(
        "dag_id", "logical_date").distinct()
    converted = runs.where((F.col("task_id") == "convert_to_silver") & (F.col("state") == "success")).select(
        "dag_id", "logical_date").distinct()
    days = skipped.join(converted, ["dag_id", "logical_date"], "left_semi")
    landed = fetches.where(F.col("outcome") == att.ACCEPTED).select("dag_id", "logical_date").distinct()
    timeline = days.withColumn("_day", F.lit(True)).unionByName(landed.withColumn("_day", F.lit(False)))
    earlier = Window.partitionBy("dag_id").orderBy(F.unix_date("logical_date")).rangeBetween(
        Window.unboundedPreceding, -1)
    source = F.max(F.when(~F.col("_day"), F.col("logical_date"))).over(earlier)
    return timeline.select("dag_id", "logical_date", "_day", source.alias("source_date")).where(
        F.col("_day")).drop("_day")


# ------------------------------------------------------- reference SQL (DuckDB)
# DuckDB's JSON functions classify bodies and count elements the same way the
# parser does; they are not used for values, whose number literals they re-render.

_CLASSIFIED = r"""
WITH p AS (SELECT DISTINCT ON (request_id) * FROM api_pages),
c AS (
  SELECT p.*,
    CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
         WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                       lambda x: json_type(x) = 'OBJECT')), true)
           THEN 'non_object_element'
    END AS problem,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body)::INTEGER END AS n_elements
  FROM p),
o AS (
  SELECT attempt_id,
         CASE WHEN bool_or(coalesce(status = 204, false)) THEN 'skipped'
              WHEN bool_or(status IS NULL OR status <> 200 OR problem IS NOT NULL) THEN 'rejected'
              ELSE 'accepted' END AS outcome
  FROM c GROUP BY attempt_id),
r AS (SELECT DISTINCT ON (attempt_id) * FROM task_runs)
"""

HTTP_DECISIONS_SQL = """
SELECT request_id, status,
       CASE WHEN status = 200 THEN 'accept' WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'fail'
            ELSE 'skip' END AS decision
FROM (SELECT DISTINCT ON (request_id) * FROM api_pages) p
"""

BODY_PROBLEMS_SQL = _CLASSIFIED + """
SELECT request_id, attempt_id, url, problem, coalesce(length(body), 0)::INTEGER AS body_chars
FROM c WHERE status = 200 AND problem IS NOT NULL
"""

ATTEMPT_AUDIT_SQL = _CLASSIFIED + """
SELECT c.attempt_id, any_value(r.dag_id) AS dag_id, any_value(r.logical_date) AS logical_date,
       any_value(r.try_number) AS try_number, count(*) AS n_requests,
       coalesce(sum(n_elements) FILTER (WHERE c.status = 200), 0)::BIGINT AS n_records,
       coalesce(sum(elapsed_ms), 0)::BIGINT AS total_elapsed_ms, any_value(o.outcome) AS outcome
FROM c JOIN o USING (attempt_id) LEFT JOIN r ON r.attempt_id = c.attempt_id
GROUP BY c.attempt_id
"""

PAGE_WALK_SQL = _CLASSIFIED + """,
pg AS (
  SELECT attempt_id, page,
         bool_and(coalesce(status = 200, false) AND n_elements IS NOT NULL AND n_elements = per_page) AS full_page,
         bool_and(coalesce(status = 200, false) AND n_elements IS NOT NULL AND n_elements < per_page) AS short_page
  FROM c GROUP BY ALL),
a AS (
  SELECT attempt_id, count(*)::INTEGER AS n_pages, max(page) AS max_page, list(page) AS pages,
         min(page) FILTER (WHERE NOT full_page) AS first_not_full, arg_max(short_page, page) AS last_short
  FROM pg GROUP BY attempt_id)
SELECT attempt_id, n_pages, max_page,
       list_sort(list_filter(range(1, max_page + 1)::INTEGER[], lambda x: NOT list_contains(pages, x))) AS missing_pages,
       len(list_filter(range(1, max_page + 1)::INTEGER[], lambda x: NOT list_contains(pages, x))) = 0
         AND (first_not_full IS NULL OR first_not_full = max_page) AND last_short AS complete
FROM a
"""

FEED_FRESHNESS_SQL = _CLASSIFIED + """
SELECT d.dag_id, max(r.logical_date) FILTER (WHERE o.outcome = 'accepted') AS last_landed,
       ((SELECT max(logical_date) FROM r) - max(r.logical_date) FILTER (WHERE o.outcome = 'accepted'))::INTEGER
         AS lag_days
FROM (SELECT DISTINCT dag_id FROM r) d
LEFT JOIN r ON r.dag_id = d.dag_id
LEFT JOIN o ON o.attempt_id = r.attempt_id
GROUP BY d.dag_id
"""

FEED_VOLUMES_SQL = _CLASSIFIED + """,
acc AS (
  SELECT c.attempt_id, sum(n_elements)::BIGINT AS n_records FROM c JOIN o USING (attempt_id)
  WHERE o.outcome = 'accepted' GROUP BY c.attempt_id),
daily AS (
  SELECT r.dag_id, r.logical_date, arg_max(acc.n_records, r.try_number) AS n_records
  FROM acc JOIN r USING (attempt_id) GROUP BY ALL),
w AS (SELECT *, lag(n_records) OVER (PARTITION BY dag_id ORDER BY logical_date) AS prev_records FROM daily)
SELECT dag_id, logical_date, n_records, prev_records,
       CASE WHEN prev_records IS NOT NULL AND prev_records <> 0 THEN n_records / prev_records - 1 END AS change_ratio,
       coalesce(abs(CASE WHEN prev_records IS NOT NULL AND prev_records <> 0 THEN n_records / prev_records - 1 END) > 0.2,
                false) AS flagged
FROM w
"""

SKIPPED_REBUILDS_SQL = _CLASSIFIED + """,
f AS (SELECT r.dag_id, r.logical_date, r.state, o.outcome FROM r JOIN o USING (attempt_id) WHERE r.task_id = 'fetch_pages'),
days AS (
  SELECT DISTINCT dag_id, logical_date FROM f WHERE state = 'success' AND outcome = 'skipped'
  INTERSECT
  SELECT DISTINCT dag_id, logical_date FROM r WHERE task_id = 'convert_to_silver' AND state = 'success')
SELECT d.dag_id, d.logical_date,
       (SELECT max(f.logical_date) FROM f WHERE f.dag_id = d.dag_id AND f.outcome = 'accepted'
          AND f.logical_date < d.logical_date) AS source_date
FROM days d
"""

FIELD_DRIFT_SQL = _CLASSIFIED + """,
b AS (
  SELECT c.attempt_id, r.dag_id, r.logical_date,
         list_distinct(flatten(list_transform(json_extract(c.body, '$[*]'), lambda e: json_keys(e)))) AS fields
  FROM c JOIN r ON r.attempt_id = c.attempt_id WHERE c.status = 200 AND c.problem IS NULL),
t AS (SELECT dag_id, count(DISTINCT logical_date) AS n_days_total FROM b GROUP BY dag_id),
k AS (SELECT dag_id, logical_date, unnest(fields) AS field FROM b)
SELECT k.dag_id, field, min(logical_date) AS first_seen, max(logical_date) AS last_seen,
       count(DISTINCT logical_date) AS n_days, any_value(t.n_days_total) AS n_days_total
FROM k JOIN t USING (dag_id) GROUP BY k.dag_id, field
"""

REPEATED_RECORDS_SQL = _CLASSIFIED + """,
e AS (
  SELECT c.attempt_id, c.page, unnest(json_extract(c.body, '$[*]')) AS elem
  FROM c JOIN o USING (attempt_id) WHERE o.outcome = 'accepted'),
i AS (SELECT attempt_id, page, json_extract_string(elem, '$.id') AS id FROM e)
SELECT attempt_id, id, count(*) AS n_occurrences, list_sort(list(DISTINCT page)) AS pages
FROM i WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

FIELD_TYPES_SQL = _CLASSIFIED + """,
e AS (SELECT unnest(json_extract(body, '$[*]')) AS elem FROM c WHERE status = 200 AND problem IS NULL),
kv AS (SELECT unnest(json_keys(elem)) AS field, elem FROM e),
t AS (
  SELECT field, CASE json_type(json_extract(elem, '$."' || field || '"'))
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                  WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
  FROM kv)
SELECT field, count(*) AS n_records, count(*) FILTER (WHERE kind = 'null') AS n_null,
       list_sort(list(DISTINCT kind)) AS json_types
FROM t GROUP BY field
"""

ATTEMPT_REJECTIONS_SQL = _CLASSIFIED + """,
f AS (
  SELECT attempt_id, page, status,
         CASE WHEN status IS NULL THEN 'no response: ' || coalesce(error, 'unknown error')
              WHEN status <> 200 THEN 'HTTP ' || status
              WHEN problem IS NOT NULL THEN 'body ' || problem END AS fault
  FROM c),
s AS (
  SELECT attempt_id, min(page) FILTER (WHERE status = 204) AS skip_page,
         arg_min(fault, (page, fault)) FILTER (WHERE fault IS NOT NULL) AS fault,
         min(page) FILTER (WHERE fault IS NOT NULL) AS fault_page
  FROM f GROUP BY attempt_id)
SELECT s.attempt_id, r.dag_id, r.logical_date, r.try_number, o.outcome,
       CASE WHEN skip_page IS NOT NULL THEN 'page ' || skip_page || ': no content (204)'
            ELSE 'page ' || fault_page || ': ' || s.fault END AS reason
FROM s JOIN o USING (attempt_id) LEFT JOIN r ON r.attempt_id = s.attempt_id
WHERE o.outcome <> 'accepted'
"""
