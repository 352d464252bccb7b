"""Check each feed's landed fetch before readers see it, and publish only what passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taproom.operators import attempts as att
from taproom.operators.aggregate import count_by_keys
from taproom.operators.live import live_feeds, live_rows, replace_feeds
from taproom.plans.lake import Lake
from taproom.sinks.files import write_parquet
from taproom.sources import tables
from taproom.sources.tables import DIRECTORY_FIELDS, LOCATION_KEYS
from taproom.workdirs import materialize, new_path

#: Checks, in the order in which failed ones are listed.
PAGING, REPEATED_ID, VOLUME = "paging", "repeated_id", "volume"

_FIELDS = "attempt_id bigint, page int, position int, " + ", ".join(f"{f} string" for f in DIRECTORY_FIELDS)


def fetch_candidates(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """The accepted attempt of each feed day with the greatest try: dag_id, logical_date, attempt_id, n_records and walked.

    ``checked`` has the pages with problem and n_elements but without their records;
    walked is true if full pages from 1 on lead to a short last one.
    """
    full = F.col("n_elements") == F.col("per_page")
    pages = checked.groupBy("attempt_id", "page").agg(
        F.bool_and(full).alias("full"), F.bool_and(F.col("n_elements") < F.col("per_page")).alias("short"), F.sum("n_elements").alias("n"))
    walks = pages.groupBy("attempt_id").agg(
        F.sum("n").alias("n_records"),
        ((F.count(F.lit(1)) == F.max("page")) & (F.count_if(~F.col("full")) == 1) & F.max_by("short", "page")).alias("walked"))
    accepted = att.attempt_outcomes(checked).where(F.col("outcome") == att.ACCEPTED).select("attempt_id")
    dated = runs.select("attempt_id", "dag_id", "logical_date", "try_number").join(accepted, "attempt_id").join(walks, "attempt_id")
    best = dated.groupBy("dag_id", "logical_date").agg(F.max(F.struct("try_number", "attempt_id", "n_records", "walked")).alias("c"))
    return best.select("dag_id", "logical_date", "c.attempt_id", "c.n_records", "c.walked")


def _changed_much(now: Column, before: Column, tolerance: float) -> Column:
    return (before > 0) & (F.abs(now - before) > before * tolerance)


def judge_candidates(candidates: DataFrame, records: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Adds failed_checks, published, and live_date, the feed's newest published day up to this one.

    A feed's window holds one row for each day, and ids are counted before attempts.
    """
    repeated = records.where(F.col("id").isNotNull()).groupBy("attempt_id", "id").count().where("count > 1").select("attempt_id").distinct()
    days = Window.partitionBy("dag_id").orderBy("logical_date")
    checks = {
        PAGING: ~F.col("walked"),
        REPEATED_ID: F.col("repeated").isNotNull(),
        VOLUME: _changed_much(F.col("n_records"), F.lag("n_records").over(days), tolerance),
    }
    judged = candidates.join(repeated.withColumn("repeated", F.lit(True)), "attempt_id", "left")
    judged = judged.withColumn("failed_checks", F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in checks.items()))))
    judged = judged.withColumn("published", F.size("failed_checks") == 0)
    return judged.withColumn("live_date", F.max(F.when(F.col("published"), F.col("logical_date"))).over(days)).select(
        "dag_id", "logical_date", "attempt_id", "n_records", "failed_checks", "published", "live_date")


def publish_directories(spark: SparkSession, pages: DataFrame, runs: DataFrame, lake_root: str, tolerance: float = 0.2) -> DataFrame:
    """Check the candidate of every feed day and make the newest one that passes the feed's live directory.

    The checks are a complete page walk (``paging``), no id twice (``repeated_id``) and a
    number of records within ``tolerance`` of the day before's (``volume``). All feeds
    switch at once (see `taproom.operators.live`), a feed without a newer directory that
    passes keeps the one it has, and gold is counted from live directories alone.
    Records that were held back lie under ``held_back``, each with its failed checks.

    Returns one row for each feed day with an accepted fetch: dag_id, logical_date,
    attempt_id, n_records, failed_checks, published and live_date.
    """
    lake = Lake(lake_root)
    pages = att.distinct_requests(pages)
    # Bodies are only checked here; records are built for the candidates alone.
    candidates = materialize(fetch_candidates(att.parse_pages(pages, "problem", "n_elements"), runs))
    chosen = att.parse_pages(pages.join(candidates.select("attempt_id"), "attempt_id", "left_semi"), "elements")
    records = materialize(att.directory_columns(att.page_records(chosen, "attempt_id", "page"), "attempt_id", "page", "position"))
    judged = materialize(judge_candidates(candidates, records, tolerance))

    held = judged.where(~F.col("published")).select("attempt_id", "dag_id", "logical_date", "failed_checks")
    # Stored records are compressed far below their size in memory, so by its estimate Spark would broadcast them.
    write_parquet(records.join(held.hint("merge"), "attempt_id"), lake.zone("held_back"), ["dag_id", "logical_date"], overwrite_partitions="dynamic")
    newest = judged.where("published and logical_date = live_date").groupBy(F.col("dag_id").alias("feed")).agg(
        F.max(F.struct(F.col("logical_date").alias("as_of"), "attempt_id")).alias("n")).select("feed", "n.*")
    old = live_feeds(spark, lake.zone("live")).select("feed", F.col("as_of").alias("old"))
    newer = materialize(newest.join(old, "feed", "left").where("old is null or old <= as_of").drop("old"))
    replace_feeds(records.join(newer.select("attempt_id", "feed").hint("merge"), "attempt_id"), newer, lake.zone("live"))
    write_parquet(count_by_keys(live_directory(spark, lake_root), LOCATION_KEYS), lake.gold)
    return judged


def live_directory(spark: SparkSession, lake_root: str) -> DataFrame:
    """What readers see: feed, attempt_id, page, position and the 16 fields of each feed's published directory, empty text as null."""
    rows = live_rows(spark, Lake(lake_root).zone("live"), _FIELDS)
    return rows.select("feed", "attempt_id", "page", "position", *(F.nullif(F.col(f), F.lit("")).alias(f) for f in DIRECTORY_FIELDS))


def guarded_publish(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the logged fetches of all feeds that pass their checks, in a lake at ``lake_root`` (a new one by default)."""
    return publish_directories(spark, tables.api_pages(spark, tables_dir), tables.task_runs(spark, tables_dir), lake_root or new_path(spark, "published"))


# ------------------------------------------------------- reference SQL (DuckDB)

PUBLISHED_DAYS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (request_id) * FROM api_pages),
c AS (
  SELECT p.* EXCLUDE (body), coalesce(json_valid(body), false) AND trim(coalesce(body, '')) <> '' AS valid,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM p),
t AS (
  SELECT c.*, coalesce(json_type(body) = 'ARRAY', false) AND coalesce(list_bool_and(
           list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) AS records
  FROM c),
accepted AS (
  SELECT attempt_id FROM t GROUP BY attempt_id
  HAVING bool_and(coalesce(status = 200, false) AND valid AND records)),
r AS (SELECT DISTINCT ON (attempt_id) * FROM task_runs),
cand AS (
  SELECT dag_id, logical_date, arg_max(attempt_id, (try_number, attempt_id)) AS attempt_id
  FROM r JOIN accepted USING (attempt_id) GROUP BY ALL),
pages AS (SELECT t.*, json_array_length(body) AS n FROM t JOIN cand USING (attempt_id)),
walks AS (
  SELECT attempt_id, sum(n)::BIGINT AS n_records,
         count(DISTINCT page) = max(page)
           AND coalesce(bool_and(n = per_page) FILTER (WHERE page < last), true)
           AND bool_and(n < per_page) FILTER (WHERE page = last) AS walked
  FROM (SELECT *, max(page) OVER (PARTITION BY attempt_id) AS last FROM pages) GROUP BY attempt_id),
ids AS (SELECT attempt_id, json_extract_string(unnest(json_extract(body, '$[*]')), '$.id') AS id FROM pages),
twice AS (SELECT DISTINCT attempt_id FROM (
  SELECT attempt_id, id FROM ids WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)),
j AS (
  SELECT cand.*, n_records, walked, attempt_id IN (FROM twice) AS repeated,
         lag(n_records) OVER (PARTITION BY dag_id ORDER BY logical_date) AS before
  FROM cand JOIN walks USING (attempt_id)),
f AS (
  SELECT *, list_filter([CASE WHEN NOT walked THEN 'paging' END, CASE WHEN repeated THEN 'repeated_id' END,
                         CASE WHEN before > 0 AND 5 * abs(n_records - before) > before THEN 'volume' END],
                        lambda x: x IS NOT NULL) AS failed_checks
  FROM j)
SELECT dag_id, logical_date, attempt_id, n_records, failed_checks, len(failed_checks) = 0 AS published,
       max(logical_date) FILTER (WHERE len(failed_checks) = 0)
         OVER (PARTITION BY dag_id ORDER BY logical_date) AS live_date
FROM f
"""
