"""Directories that are replaced feed by feed while others read them.

Each replacement writes its rows to a folder of its own (``run=...``) and then a
new version of one small table, the pointer, that names the run of every feed.
Readers follow the newest complete version of it, so they find either the old or
the new rows of a feed and never a mix, also on object stores, which can't rename
folders. Rows of earlier runs stay for readers that have begun."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.operators.compaction import newest_version, next_version
from taproom.sinks.files import write_parquet

POINTER_SCHEMA = "feed string, run string, as_of date, since timestamp"

def live_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds that are live: feed, run, as_of (the day its rows are for, if any) and since."""
    try:
        path = newest_version(spark, f"{root}/pointer")
    except FileNotFoundError:
        return spark.createDataFrame([], POINTER_SCHEMA)
    return spark.read.schema(POINTER_SCHEMA).parquet(path)


def replace_feeds(rows: DataFrame, feeds: DataFrame, root: str) -> None:
    """Make ``rows`` the live rows of all ``feeds`` at once.

    ``rows`` has a column feed, ``feeds`` has feed and maybe as_of; it has one row for
    each feed, also for those that have no rows now. Other feeds stay as they are.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    write_parquet(rows, f"{root}/rows/run={run}", "feed")
    as_of = F.col("as_of") if "as_of" in feeds.columns else F.lit(None).cast("date")
    new = feeds.select("feed", F.lit(run).alias("run"), as_of.alias("as_of"), F.current_timestamp().alias("since"))
    kept = live_feeds(spark, root).join(new.select("feed"), "feed", "left_anti")
    kept.unionByName(new).coalesce(1).write.parquet(next_version(spark, f"{root}/pointer"))


def live_rows(spark: SparkSession, root: str, fields: str) -> DataFrame:
    """The live rows of all feeds: feed and ``fields`` (name and type of each stored column, in order)."""
    live = live_feeds(spark, root)
    runs = [r[0] for r in live.select("run").distinct().collect()]  # at most one for each feed
    if not runs:
        return spark.createDataFrame([], f"feed string, {fields}")
    stored = spark.read.schema(f"{fields}, run string, feed string").parquet(f"{root}/rows")
    own = stored.where(F.col("run").isin(runs)).join(live.select("run", "feed"), ["run", "feed"], "left_semi")
    return own.select("feed", *[c for c in own.columns if c not in ("run", "feed")])
