"""Scheduler-log jobs: missed runs, slow runs, failures and end-to-end latency.

Every per-feed or per-task window here is partitioned by dag and task and
ordered by day, so it holds at most one row per run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taproom.plans.catchup import build_complete_days, completed_days, gold_by_day, rerun_missed_days
from taproom.plans.lake import Lake
from taproom.sources import tables
from taproom.workdirs import materialize, new_path

# The tasks of the daily run, in the order they execute.
TASK_ORDER = ("fetch_pages", "convert_to_silver", "build_gold")
DAY_US = 86_400_000_000


def _seconds(ts) -> F.Column:
    return F.unix_micros(ts) / 1_000_000.0


def _all_logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Runs of both scheduler logs, fetches made later for past days, and the pages of all of them."""
    runs, later = tables.task_runs(spark, tables_dir), tables.catchup_runs(spark, tables_dir)
    backfill = F.col("run_type") == "backfill"
    pages = tables.api_pages(spark, tables_dir).unionByName(tables.catchup_pages(spark, tables_dir))
    return runs.unionByName(later.where(~backfill).drop("run_type")), later.where(backfill), pages


def missed_run_catchup(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """List the missed days of the daily runs, and rerun them and those of the
    catch-up log's feeds with the pages fetched for them since.

    Days that an earlier run completed in the lake at ``lake_root`` (a new one by
    default) are no longer missed."""
    runs, backfills, pages = _all_logs(spark, tables_dir)
    lake = Lake(lake_root or new_path(spark, "catchup"))
    own = missed_days(tables.task_runs(spark, tables_dir))
    missed = materialize(own.join(completed_days(spark, lake), ["dag_id", "logical_date"], "left_anti"))
    rerun_missed_days(spark, missed_days(runs), runs, backfills, pages, lake)
    return missed


def catchup_rerun(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gold of every feed day after a catch-up: the days that the daily runs completed, and missed
    ones rerun with the pages fetched for them since. A further run on the same lake changes nothing."""
    runs, backfills, pages = _all_logs(spark, tables_dir)
    lake = Lake(lake_root or new_path(spark, "catchup"))
    complete = runs.where((F.col("task_id") == "build_gold") & (F.col("state") == "success")).select("dag_id", "logical_date").distinct()
    build_complete_days(spark, complete, runs, pages, lake)
    rerun_missed_days(spark, missed_days(runs), runs, backfills, pages, lake)
    return gold_by_day(spark, lake)


def missed_days(runs: DataFrame) -> DataFrame:
    """Every feed day (between the feed's first and last scheduled day) whose
    run never completed, why, and the task to resume from."""
    span = runs.groupBy("dag_id").agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi"))
    days = span.select("dag_id", F.explode(F.sequence("lo", "hi")).alias("logical_date"))
    status = runs.groupBy("dag_id", "logical_date").agg(
        F.max(F.col("state") == "running").alias("_running"),
        *[F.max((F.col("task_id") == t) & (F.col("state") == "success")).alias(f"_ok_{t}") for t in TASK_ORDER],
    )
    j = days.join(status, ["dag_id", "logical_date"], "left")
    incomplete = j.where(F.col("_ok_build_gold").isNull() | ~F.col("_ok_build_gold"))
    reason = (F.when(F.col("_running").isNull(), F.lit("missing"))
              .when(F.col("_running"), F.lit("running")).otherwise(F.lit("failed")))
    resume = F.coalesce(*[F.when(~F.coalesce(F.col(f"_ok_{t}"), F.lit(False)), F.lit(t)) for t in TASK_ORDER])
    return incomplete.select("dag_id", "logical_date", reason.alias("reason"), resume.alias("resume_task"))


def catchup_order(missed: DataFrame) -> DataFrame:
    """The order to rerun missed days in: oldest day first, then by feed."""
    return missed.orderBy("logical_date", "dag_id")


def run_duration_monitor(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Successful runs that took more than ``factor`` times the median of the
    same task's runs over the previous seven days (at least three of them).

    The frame holds at most seven rows (one run per day), so the median is
    taken from the sorted frame values."""
    runs = tables.task_runs(spark, tables_dir).where(
        (F.col("state") == "success") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    timed = runs.select("dag_id", "task_id", "logical_date",
                        (_seconds("ended_at") - _seconds("started_at")).alias("duration_s"))
    week = Window.partitionBy("dag_id", "task_id").orderBy(F.unix_date("logical_date")).rangeBetween(-7, -1)
    prior = timed.select("*", F.array_sort(F.collect_list("duration_s").over(week)).alias("_w"))
    n = F.size("_w")
    median = F.when(n % 2 == 1, F.element_at("_w", ((n + 1) / 2).cast("int"))).otherwise(
        (F.element_at("_w", (n / 2).cast("int")) + F.element_at("_w", (n / 2 + 1).cast("int"))) / 2)
    out = prior.select("dag_id", "task_id", "logical_date", "duration_s", median.alias("baseline_s"), n.alias("_n"))
    return out.where((F.col("_n") >= 3) & (F.col("duration_s") > factor * F.col("baseline_s"))).drop("_n")


def task_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday-start) attempts, failures, recoveries on retry and
    upstream failures per task."""
    runs = tables.task_runs(spark, tables_dir)
    week = F.date_trunc("week", F.col("logical_date")).cast("date")
    out = runs.groupBy("task_id", week.alias("week_start")).agg(
        F.count_if(F.col("try_number") >= 1).alias("n_attempts"),
        F.count_if(F.col("state") == "failed").alias("n_failed"),
        F.count_if((F.col("state") == "success") & (F.col("try_number") == 2)).alias("n_recovered"),
        F.count_if(F.col("state") == "upstream_failed").alias("n_upstream_failed"),
    )
    return out.withColumn(
        "failure_rate", F.when(F.col("n_attempts") > 0, F.col("n_failed") / F.col("n_attempts")))


def end_to_end_latency(spark: SparkSession, tables_dir: str, late_after_s: float = 21600.0) -> DataFrame:
    """Seconds from the end of each run day to its gold being ready, per feed."""
    runs = tables.task_runs(spark, tables_dir)
    per_day = runs.groupBy("dag_id", "logical_date").agg(
        F.count_if(F.col("try_number") >= 1).alias("n_attempts"),
        F.max(F.when((F.col("task_id") == "build_gold") & (F.col("state") == "success"),
                     F.col("ended_at"))).alias("ready_at"),
        F.max((F.col("task_id") == "build_gold") & (F.col("state") == "success")).alias("_done"),
    ).where(F.col("_done"))
    day_end_s = (F.unix_date("logical_date").cast("long") + 1) * 86400
    latency = _seconds("ready_at") - day_end_s
    return per_day.select("dag_id", "logical_date", "ready_at", latency.alias("latency_s"), "n_attempts",
                          (latency > late_after_s).alias("late"))


# ------------------------------------------------------- reference SQL (DuckDB)

_RUNS = "(SELECT DISTINCT ON (attempt_id) * FROM task_runs)"

MISSED_RUNS_SQL = f"""
WITH r AS {_RUNS},
span AS (SELECT dag_id, min(logical_date) AS lo, max(logical_date) AS hi FROM r GROUP BY dag_id),
days AS (SELECT dag_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS logical_date FROM span),
s AS (SELECT dag_id, logical_date, bool_or(state = 'running') AS running,
             bool_or(task_id = 'fetch_pages' AND state = 'success') AS ok_fetch,
             bool_or(task_id = 'convert_to_silver' AND state = 'success') AS ok_convert,
             bool_or(task_id = 'build_gold' AND state = 'success') AS ok_gold
      FROM r GROUP BY ALL)
SELECT days.dag_id, days.logical_date,
       CASE WHEN s.dag_id IS NULL THEN 'missing' WHEN s.running THEN 'running' ELSE 'failed' END AS reason,
       CASE WHEN NOT coalesce(s.ok_fetch, false) THEN 'fetch_pages'
            WHEN NOT s.ok_convert THEN 'convert_to_silver' ELSE 'build_gold' END AS resume_task
FROM days LEFT JOIN s USING (dag_id, logical_date)
WHERE NOT coalesce(s.ok_gold, false)
"""

TASK_FAILURES_SQL = f"""
SELECT task_id, date_trunc('week', logical_date)::DATE AS week_start,
       count(*) FILTER (WHERE try_number >= 1) AS n_attempts,
       count(*) FILTER (WHERE state = 'failed') AS n_failed,
       count(*) FILTER (WHERE state = 'success' AND try_number = 2) AS n_recovered,
       count(*) FILTER (WHERE state = 'upstream_failed') AS n_upstream_failed,
       CASE WHEN count(*) FILTER (WHERE try_number >= 1) > 0
            THEN (count(*) FILTER (WHERE state = 'failed'))::DOUBLE / count(*) FILTER (WHERE try_number >= 1) END
         AS failure_rate
FROM {_RUNS} r GROUP BY ALL
"""

GOLD_LATENCY_SQL = f"""
WITH r AS {_RUNS}
SELECT dag_id, logical_date,
       max(ended_at) FILTER (WHERE task_id = 'build_gold' AND state = 'success') AS ready_at,
       epoch_us(max(ended_at) FILTER (WHERE task_id = 'build_gold' AND state = 'success'))::DOUBLE / 1e6
         - (epoch(logical_date::TIMESTAMP) + 86400) AS latency_s,
       count(*) FILTER (WHERE try_number >= 1) AS n_attempts,
       epoch_us(max(ended_at) FILTER (WHERE task_id = 'build_gold' AND state = 'success'))::DOUBLE / 1e6
         - (epoch(logical_date::TIMESTAMP) + 86400) > 21600 AS late
FROM r GROUP BY dag_id, logical_date
HAVING bool_or(task_id = 'build_gold' AND state = 'success')
"""

SLOW_RUNS_SQL = f"""
WITH t AS (
  SELECT dag_id, task_id, logical_date,
         (epoch_us(ended_at) - epoch_us(started_at))::DOUBLE / 1e6 AS duration_s
  FROM {_RUNS} r WHERE state = 'success' AND started_at IS NOT NULL AND ended_at IS NOT NULL),
b AS (
  SELECT t.*, (SELECT median(p.duration_s) FROM t p WHERE p.dag_id = t.dag_id AND p.task_id = t.task_id
                 AND p.logical_date BETWEEN t.logical_date - 7 AND t.logical_date - 1) AS baseline_s,
              (SELECT count(*) FROM t p WHERE p.dag_id = t.dag_id AND p.task_id = t.task_id
                 AND p.logical_date BETWEEN t.logical_date - 7 AND t.logical_date - 1) AS n
  FROM t)
SELECT dag_id, task_id, logical_date, duration_s, baseline_s FROM b
WHERE n >= 3 AND duration_s > 3 * baseline_s
"""

CATCHUP_GOLD_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (attempt_id) * FROM (
    SELECT attempt_id, dag_id, logical_date, task_id, try_number, state, 'scheduled' AS run_type FROM task_runs
    UNION ALL SELECT attempt_id, dag_id, logical_date, task_id, try_number, state, run_type FROM catchup_runs)),
own AS (SELECT * FROM r WHERE run_type <> 'backfill'),
span AS (SELECT dag_id, min(logical_date) AS lo, max(logical_date) AS hi FROM own GROUP BY dag_id),
days AS (SELECT dag_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS logical_date FROM span),
s AS (SELECT dag_id, logical_date, bool_or(task_id = 'fetch_pages' AND state = 'success') AS fetched,
             bool_or(task_id = 'build_gold' AND state = 'success') AS complete FROM own GROUP BY ALL),
d AS (SELECT days.*, coalesce(complete, false) AS complete, NOT coalesce(fetched, false) AS refetch FROM days LEFT JOIN s USING (dag_id, logical_date)),
p AS (SELECT DISTINCT ON (request_id) attempt_id, page, status, body FROM (FROM api_pages UNION ALL FROM catchup_pages)),
c AS (
  SELECT *, coalesce(json_valid(body), false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
            AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'),
                                                      lambda x: json_type(x) = 'OBJECT')), true) AS records
  FROM p),
o AS (
  SELECT attempt_id, bool_or(coalesce(status = 204, false)) AS skipped, bool_and(coalesce(status = 200, false) AND records) AS accepted
  FROM c GROUP BY attempt_id),
f AS (
  SELECT r.*, o.skipped, o.accepted FROM r JOIN o USING (attempt_id) JOIN d USING (dag_id, logical_date)
  WHERE task_id = 'fetch_pages' AND (o.skipped OR o.accepted) AND (run_type <> 'backfill' OR (NOT d.complete AND d.refetch))),
built AS (
  SELECT d.* FROM d WHERE complete OR EXISTS (FROM f WHERE f.dag_id = d.dag_id AND f.logical_date = d.logical_date)),
chosen AS (
  SELECT b.dag_id, b.logical_date, arg_max(f.attempt_id, (f.logical_date, f.try_number, f.attempt_id)) AS attempt_id
  FROM built b JOIN f ON f.dag_id = b.dag_id AND f.logical_date <= b.logical_date AND f.accepted
       AND (f.run_type <> 'backfill' OR NOT b.complete)
  GROUP BY ALL),
e AS (SELECT attempt_id, unnest(json_extract(body, '$[*]')) AS elem FROM c WHERE attempt_id IN (SELECT attempt_id FROM chosen)),
g AS (
  SELECT attempt_id, nullif(json_extract_string(elem, '$.brewery_type'), '') AS brewery_type,
         nullif(json_extract_string(elem, '$.country'), '') AS country,
         nullif(json_extract_string(elem, '$.state_province'), '') AS state_province,
         nullif(json_extract_string(elem, '$.city'), '') AS city, count(*) AS count_breweries
  FROM e GROUP BY ALL)
SELECT dag_id, logical_date, brewery_type, country, state_province, city, attempt_id, count_breweries
FROM chosen JOIN g USING (attempt_id)
"""
