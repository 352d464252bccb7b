"""Build a lake's feed days from logged fetches, and rerun missed ones with the pages fetched for them since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taproom.operators import attempts as att
from taproom.operators.aggregate import count_by_keys
from taproom.plans.lake import Lake
from taproom.sinks.files import write_parquet
from taproom.sources.files import read_parquet_tree
from taproom.sources.tables import DIRECTORY_FIELDS, LOCATION_KEYS
from taproom.workdirs import materialize

DAY = ["dag_id", "logical_date"]
FETCH = "fetch_pages"
_FETCH_FIELDS = ["attempt_id", *DAY, "try_number"]
_SILVER_FIELDS = [f for f in DIRECTORY_FIELDS if f != "state"]
_SILVER_SCHEMA = ", ".join(f"{f} string" for f in _SILVER_FIELDS) + ", attempt_id bigint, dag_id string, logical_date date"
_GOLD_SCHEMA = ", ".join(f"{k} string" for k in LOCATION_KEYS) + ", attempt_id bigint, count_breweries bigint, dag_id string, logical_date date"


def completed_days(spark: SparkSession, lake: Lake) -> DataFrame:
    """The feed days that the lake has built: dag_id and logical_date."""
    path, schema = f"{lake.reports}/completed_days", "dag_id string, logical_date date"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def newest_fetches(days: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each day with the attempt_id of its feed's newest accepted fetch up to that day; null if there is none.

    One pass over a feed's days in order, which hold one row each.
    """
    own = accepted.groupBy(*DAY).agg(F.max(F.struct("try_number", "attempt_id"))["attempt_id"].alias("own"))
    marks = days.select(*DAY, F.lit(True).alias("asked")).distinct().join(own, DAY, "full")
    before = Window.partitionBy("dag_id").orderBy("logical_date")
    return marks.withColumn("attempt_id", F.last("own", ignorenulls=True).over(before)).where("asked").select(*DAY, "attempt_id")


def settled_fetches(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """The fetches that were accepted or had no content, with their outcome. No records are built for this."""
    own = att.distinct_requests(pages.join(fetches.select("attempt_id"), "attempt_id", "left_semi"))
    outcomes = att.attempt_outcomes(att.parse_pages(own, "problem")).where(F.col("outcome") != att.REJECTED)
    return materialize(outcomes.join(fetches, "attempt_id"))


def build_days(spark: SparkSession, days: DataFrame, settled: DataFrame, pages: DataFrame, lake: Lake) -> None:
    """Land, convert and count the given feed days, each from its newest accepted fetch, and record them as completed."""
    days = materialize(newest_fetches(days, settled.where(F.col("outcome") == att.ACCEPTED)))
    used = days.select("attempt_id").distinct()
    parsed = att.parse_pages(att.distinct_requests(pages.join(used, "attempt_id", "left_semi")), "elements")
    att.land_attempts(att.directory_columns(att.page_records(parsed, "attempt_id", "page"), "attempt_id", "page", "position"), lake.bronze)

    rows = att.read_attempts(spark, lake.bronze, used).join(days, "attempt_id")
    silver = rows.select(*[F.nullif(F.col(f), F.lit("")).alias(f) for f in _SILVER_FIELDS], "attempt_id", *DAY)
    write_parquet(silver, lake.silver, DAY, overwrite_partitions="dynamic")
    stored = read_parquet_tree(spark, lake.silver, _SILVER_SCHEMA).join(days.select(*DAY), DAY, "left_semi")
    write_parquet(count_by_keys(stored, [*DAY, *LOCATION_KEYS, "attempt_id"]), lake.gold, DAY, overwrite_partitions="dynamic")
    days.select(*DAY).write.mode("append").parquet(f"{lake.reports}/completed_days")


def build_complete_days(spark: SparkSession, complete: DataFrame, runs: DataFrame, pages: DataFrame, lake: Lake) -> None:
    """Build the days that the daily runs completed, where the lake lacks them."""
    todo = materialize(complete.select(*DAY).join(completed_days(spark, lake), DAY, "left_anti"))
    fetches = runs.where(F.col("task_id") == FETCH).join(todo.select("dag_id").distinct(), "dag_id", "left_semi")
    build_days(spark, todo, settled_fetches(fetches.select(*_FETCH_FIELDS), pages), pages, lake)


def rerun_missed_days(spark: SparkSession, missed: DataFrame, runs: DataFrame, backfills: DataFrame,
                      pages: DataFrame, lake: Lake) -> DataFrame:
    """Rerun the missed days in ``lake``; return those still incomplete.

    A day that resumes at fetch_pages takes its pages from ``backfills``, the
    fetches made for it since; later tasks resume from the day's own fetch in
    ``runs``. A day whose fetch was accepted or had no content completes, with
    the newest directory accepted up to that day. So all days can be built in one
    go and hold what reruns from the oldest on would give. Completed days are
    recorded under the lake's reports, so a further run leaves them as they are.
    Logs of feeds without missed days are not read.
    """
    done = completed_days(spark, lake)
    missed = materialize(missed.join(done, DAY, "left_anti"))
    refetched = missed.where(F.col("resume_task") == FETCH)
    own = runs.where(F.col("task_id") == FETCH).join(missed.select("dag_id").distinct(), "dag_id", "left_semi")
    fetches = own.select(*_FETCH_FIELDS).unionByName(backfills.join(refetched, DAY, "left_semi").select(*_FETCH_FIELDS))
    settled = settled_fetches(fetches, pages)
    build_days(spark, materialize(missed.select(*DAY).join(settled, DAY, "left_semi")), settled, pages, lake)
    left = materialize(missed.join(completed_days(spark, lake), DAY, "left_anti"))
    write_parquet(left, f"{lake.reports}/incomplete_days")
    return left


def gold_by_day(spark: SparkSession, lake: Lake) -> DataFrame:
    """The lake's gold counts of all feed days, each with the fetch it was built from."""
    return read_parquet_tree(spark, lake.gold, _GOLD_SCHEMA).select(*DAY, *LOCATION_KEYS, "attempt_id", "count_breweries")
