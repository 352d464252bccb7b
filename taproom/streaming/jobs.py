"""The streaming jobs. Each takes a streaming DataFrame (any source) and
folders for its checkpoint and output, runs until the available input is
processed, and returns the current result as a batch DataFrame."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from taproom.functions.text import blank_to_null, trim_ws
from taproom.operators import attempts as att
from taproom.sources.tables import LOCATION_KEYS
from taproom.streaming.upsert_log import current_rows, log_batch, run_to_end
from taproom.workdirs import materialize

DAY_US = 86_400_000_000
SETTLED_SCHEMA = "attempt_id bigint, outcome string, reason string, batch_id int"
OPEN_SCHEMA = "attempt_id bigint, first_day date, batch_id int"

# ------------------------------------------------------------ status windows


def status_windows(pages: DataFrame, slow_ms: int = 10000, delay: str = "2 hours") -> DataFrame:
    """Hourly (UTC-aligned) request counts per status; log copies counted once.
    The watermark bounds the dedup and window state."""
    distinct = pages.withWatermark("requested_at", delay).dropDuplicatesWithinWatermark(["request_id"])
    return distinct.groupBy(F.window("requested_at", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("elapsed_ms") >= slow_ms).alias("n_slow"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "status", "n_requests", "n_slow")


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, status int, n_requests bigint, n_slow bigint"


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state (not yet passed by the
    watermark), with their current counts, read from the checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r[0] for r in meta.where(F.col("operatorName") == "stateStoreSave").select("operatorId").collect()]
    if not ops:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    counts = F.col("value").cast("struct<n_requests:bigint,n_slow:bigint>")
    return state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
        F.col("key.status").alias("status"), counts.alias("v"),
    ).select("window_start", "window_end", "status", "v.n_requests", "v.n_slow")


def run_status_windows(spark: SparkSession, pages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Append each window to ``out`` once the watermark (requested_at minus two
    hours) passes its end; the current result is the emitted windows plus the
    windows still open in the state."""
    q = (status_windows(pages).writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(out)
    return closed.unionByName(open_windows(spark, checkpoint))


# -------------------------------------------------------- per-snapshot gold

_GOLD_KEYS = ["snapshot_date", *LOCATION_KEYS]
_GOLD_PARTS = ", ".join(f"{k} string" for k in LOCATION_KEYS) + ", count_breweries bigint, snapshot_date date, batch_id int"
_GOLD_STATE = "snapshot_date date, since int, landed_us bigint, final boolean, batch_id int"


def add_snapshot_counts(out: str, open_days: int = 8):
    """foreachBatch step that keeps counts per snapshot_date and location group.

    A batch's counts are stored under its own number, so a replayed batch
    replaces them. A small table with one row per snapshot says from which batch
    on its parts count. Once landed_at has passed snapshot_date by ``open_days``,
    the parts of a snapshot are summed into one final part that stands for all
    earlier ones. A row that lands later still is added to it in the same way.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = materialize(batch.groupBy("snapshot_date", *[blank_to_null(k).alias(k) for k in LOCATION_KEYS]).agg(
            F.count(F.lit(1)).alias("count_breweries"), F.max(F.unix_micros("landed_at")).alias("landed_us")))
        state = new.groupBy("snapshot_date").agg(
            F.lit(batch_id).alias("since"), F.max("landed_us").alias("landed_us"), F.lit(False).alias("final"))
        before = _latest_version(spark, f"{out}/snapshots", _GOLD_STATE, batch_id)
        if before is not None:
            state = state.unionByName(before.drop("batch_id")).groupBy("snapshot_date").agg(
                F.min("since").alias("since"), F.max("landed_us").alias("landed_us"), F.bool_and("final").alias("final"))
        state = materialize(state)

        latest = state.select(F.max("landed_us")).first()[0]
        closes = (F.unix_date("snapshot_date").cast("long") + open_days) * DAY_US
        due = [r[0] for r in state.where(~F.col("final") & (closes < F.lit(latest))).select("snapshot_date").collect()]
        is_due = F.coalesce(F.col("snapshot_date").isin(due), F.lit(False))
        parts = new.drop("landed_us")
        if due and before is not None:
            earlier = _counting_parts(spark, out, before).where(is_due)
            parts = parts.unionByName(earlier).groupBy(*_GOLD_KEYS).agg(F.sum("count_breweries").alias("count_breweries"))
        _write_version(parts.hint("rebalance", "snapshot_date"), f"{out}/counts", batch_id, "snapshot_date")
        state = state.withColumn("since", F.when(is_due, F.lit(batch_id)).otherwise(F.col("since")))
        _write_version(state.withColumn("final", F.col("final") | is_due).coalesce(1), f"{out}/snapshots", batch_id)

    return step


def _counting_parts(spark: SparkSession, out: str, state: DataFrame) -> DataFrame:
    """The stored counts that make up the result at one version of the snapshots table."""
    parts = spark.read.schema(_GOLD_PARTS).parquet(f"{out}/counts").alias("p")
    s = state.alias("s")
    counts = F.col("p.snapshot_date").eqNullSafe(F.col("s.snapshot_date")) & F.col("p.batch_id").between(
        F.col("s.since"), F.col("s.batch_id"))
    return parts.join(s, counts, "left_semi").select(*_GOLD_KEYS, "count_breweries")


def run_snapshot_gold_counts(spark: SparkSession, rows: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Add the rows that have landed to the counts stored in ``out``; returns the
    counts of all snapshots. Rows may land in any order and at any time."""
    q = (rows.writeStream.foreachBatch(add_snapshot_counts(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    state = _latest_version(spark, f"{out}/snapshots", _GOLD_STATE)
    if state is None:
        return spark.createDataFrame([], _GOLD_PARTS).select(*_GOLD_KEYS, "count_breweries")
    return _counting_parts(spark, out, state).groupBy(*_GOLD_KEYS).agg(F.sum("count_breweries").alias("count_breweries"))


# ------------------------------------------------------------ failure alerts

_ALERT_OUT = T.StructType([
    T.StructField("attempt_id", T.LongType()), T.StructField("dag_id", T.StringType()),
    T.StructField("task_id", T.StringType()), T.StructField("logical_date", T.DateType()),
    T.StructField("try_number", T.IntegerType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("first_line", T.StringType()), T.StructField("recovered", T.BooleanType()),
])
_ALERT_STATE = T.StructType([
    T.StructField("failures", T.StringType()),
    T.StructField("best_success", T.IntegerType()),
])


def _alert_group(key, batches, state):
    import json

    failures = json.loads(state.get[0]) if state.exists else {}
    best = state.get[1] if state.exists else None
    changed = set()
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if r.state == "success" and (best is None or r.try_number > best):
                best = int(r.try_number)
                changed.update(failures)
            elif r.state == "failed" and str(r.attempt_id) not in failures:
                failures[str(r.attempt_id)] = [
                    int(r.try_number), None if pd.isna(r.ended_at) else pd.Timestamp(r.ended_at).isoformat(),
                    r.first_line]
                changed.add(str(r.attempt_id))
    state.update((json.dumps(failures), best))
    rows = []
    for aid in changed:
        tn, ended, line = failures[aid]
        rows.append((int(aid), key[0], key[1], key[2], tn,
                     None if ended is None else pd.Timestamp(ended), line,
                     best is not None and best > tn))
    yield pd.DataFrame(rows, columns=_ALERT_OUT.fieldNames())


def failure_alerts(runs: DataFrame) -> DataFrame:
    """One alert per failed task attempt, re-sent with recovered=true when a
    later try of the same task and day succeeds. State is per task and day."""
    first = F.when(F.col("message").isNotNull(), trim_ws(F.split(F.col("message"), "\n", 2)[0]))
    rows = runs.select("attempt_id", "dag_id", "task_id", "logical_date", "try_number", "state", "ended_at",
                       first.alias("first_line"))
    return rows.groupBy("dag_id", "task_id", "logical_date").applyInPandasWithState(
        _alert_group, _ALERT_OUT, _ALERT_STATE, "update", GroupStateTimeout.NoTimeout)


def run_failure_alerts(spark: SparkSession, runs: DataFrame, checkpoint: str, out: str) -> DataFrame:
    q = (failure_alerts(runs).writeStream.outputMode("update").foreachBatch(log_batch(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return current_rows(spark, out, ["attempt_id"])


# ------------------------------------------------------------- bronze landing


def land_settled_attempts(staging: str, open_attempts: str, settled: str, bronze: str):
    """foreachBatch step of the continuous ingest.

    New pages (request_ids not staged before) are parsed once and staged,
    partitioned by request day; every attempt touched by the batch is then
    settled from its staged pages: skipped on a 204, rejected on a fault,
    accepted once all pages from the first to a short final one have arrived,
    in whatever order. Accepted attempts are landed as their own CSV partition
    and every settlement is recorded once.

    Reads stay bounded: duplicates are looked up only in the batch's request
    days, and pages only from the first day of the oldest still-open attempt
    (a small table of open attempts is versioned per batch). Every write is
    keyed by batch_id, so a replayed batch replaces its own output.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / DAY_US).cast("int"))
        new = materialize(batch.dropDuplicates(["request_id"]).withColumn("request_day", day))
        days = [r[0] for r in new.select("request_day").distinct().collect()]
        if not days:
            return
        staged_rows = att.parse_pages(new).withColumn("batch_id", F.lit(batch_id))
        staged_schema = staged_rows.schema
        if _exists(spark, staging):
            seen = (spark.read.schema(staged_schema).parquet(staging)
                    .where(F.col("request_day").isin(days)).select("request_id"))
            staged_rows = staged_rows.join(seen, "request_id", "left_anti")
        (staged_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("request_day", "batch_id").parquet(staging))

        touched = new.groupBy("attempt_id").agg(F.min("request_day").alias("first_day"))
        before = _latest_version(spark, open_attempts, OPEN_SCHEMA, batch_id)
        if before is not None:
            before = before.drop("batch_id")
            touched = touched.join(before.withColumnRenamed("first_day", "_prev"), "attempt_id", "left").select(
                "attempt_id", F.least("first_day", F.coalesce("_prev", "first_day")).alias("first_day"))
        touched = materialize(touched)
        lo = touched.select(F.min("first_day")).first()[0]
        pages = (spark.read.schema(staged_schema).parquet(staging).where(F.col("request_day") >= F.lit(lo))
                 .join(touched.select("attempt_id"), "attempt_id", "left_semi").drop("request_day", "batch_id"))
        outcomes = att.attempt_outcomes(pages)
        short = (F.col("status") == 200) & F.col("problem").isNull() & (F.col("n_elements") < F.col("per_page"))
        walked = pages.groupBy("attempt_id", "page").agg(F.max(short).alias("short"))
        ended = walked.groupBy("attempt_id").agg(
            ((F.count(F.lit(1)) == F.max("page")) & F.max_by("short", "page")).alias("_ended"))
        decided = outcomes.join(ended, "attempt_id").where(
            (F.col("outcome") != att.ACCEPTED) | F.coalesce(F.col("_ended"), F.lit(False))
        ).select("attempt_id", "outcome", "reason")
        if _exists(spark, settled):
            done = (spark.read.schema(SETTLED_SCHEMA).parquet(settled)
                    .where(F.col("batch_id") != batch_id).select("attempt_id"))
            decided = decided.join(done, "attempt_id", "left_anti")
        decided = materialize(decided.withColumn("batch_id", F.lit(batch_id)))
        accepted = decided.where(F.col("outcome") == att.ACCEPTED).select("attempt_id", "outcome", "reason")
        records = att.bronze_records(pages.join(accepted.select("attempt_id"), "attempt_id", "left_semi"), accepted)
        att.land_attempts(records, bronze)
        (decided.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(settled))
        still_open = touched.unionByName(before) if before is not None else touched
        still_open = still_open.groupBy("attempt_id").agg(F.min("first_day").alias("first_day")).join(
            decided.select("attempt_id"), "attempt_id", "left_anti")
        (still_open.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(open_attempts))

    return step


def _latest_version(spark: SparkSession, path: str, schema: str, before: int | None = None):
    """The newest version of a per-batch table, or the newest one written before
    batch ``before``; None if there is none."""
    if not _exists(spark, path):
        return None
    versions = spark.read.schema(schema).parquet(path)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.select(F.max("batch_id")).first()[0]
    return None if last is None else versions.where(F.col("batch_id") == last)


def _write_version(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Store a batch's rows under its number, in place of those of an earlier try."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_bronze_landing(spark: SparkSession, pages: DataFrame, checkpoint: str, root: str) -> DataFrame:
    """Land API responses into bronze as they are logged; returns the stored
    bronze rows of every landed (accepted) attempt."""
    staging, settled, bronze = f"{root}/staging", f"{root}/settled", f"{root}/bronze"
    open_attempts = f"{root}/open_attempts"
    q = (pages.writeStream.foreachBatch(land_settled_attempts(staging, open_attempts, settled, bronze))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    accepted = spark.read.schema(SETTLED_SCHEMA).parquet(settled).where(
        F.col("outcome") == att.ACCEPTED).select("attempt_id")
    return att.read_attempts(spark, bronze, accepted)


# ------------------------------------------------------- reference SQL (DuckDB)

STATUS_WINDOWS_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       status, count(*) AS n_requests, count(*) FILTER (WHERE elapsed_ms >= 10000) AS n_slow
FROM (SELECT DISTINCT ON (request_id) * FROM api_pages) p
GROUP BY ALL
"""

FAILURE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (attempt_id) * FROM task_runs)
SELECT f.attempt_id, f.dag_id, f.task_id, f.logical_date, f.try_number, f.ended_at,
       CASE WHEN f.message IS NOT NULL THEN trim(split_part(f.message, chr(10), 1)) END AS first_line,
       EXISTS (SELECT 1 FROM r s WHERE s.dag_id = f.dag_id AND s.task_id = f.task_id
               AND s.logical_date = f.logical_date AND s.state = 'success'
               AND s.try_number > f.try_number) AS recovered
FROM r f WHERE f.state = 'failed'
"""
