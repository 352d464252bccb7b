"""Directory history from the weekly bronze snapshots.

Each job first reduces a snapshot to one record per id (``dedup_snapshots``),
which bounds every later per-id window by the number of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taproom.functions.text import blank_to_null
from taproom.operators.aggregate import count_by_keys
from taproom.operators.compaction import newest_version, next_version
from taproom.operators.snapshots import (
    ATTRIBUTE_FIELDS, both_roles, consecutive_pairs, dedup_snapshots, snapshot_dates, two_latest_dates,
    with_dates,
)
from taproom.plans.lake import Lake
from taproom.plans.medallion import build_silver, gold_schema, land_bronze, read_silver
from taproom.sources.files import read_parquet_tree
from taproom.sinks.files import write_parquet
from taproom.sources import tables
from taproom.sources.tables import DIRECTORY_FIELDS, LOCATION_KEYS
from taproom.workdirs import materialize, new_path

CLOSED = "closed"


def snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per snapshot and id: the newest landed row, ties by record text."""
    return dedup_snapshots(tables.brewery_raw(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots, with the
    changed fields in column order."""
    raw = tables.brewery_raw(spark, tables_dir)
    pairs = consecutive_pairs(dedup_snapshots(raw), snapshot_dates(raw))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{f}").eqNullSafe(F.col(f"prev.{f}")), F.lit(f)) for f in ATTRIBUTE_FIELDS
    ]))
    change = (
        F.when(F.col("prev").isNull(), F.lit("added"))
        .when(F.col("now").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return pairs.select(
        "snapshot_date", "prev_date", "id", change.alias("change"),
        F.when(F.col("now").isNull() | F.col("prev").isNull(), empty).otherwise(changed).alias("changed_fields"),
    ).where(F.col("change").isNotNull())


def brewery_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each id's attributes over consecutive snapshots.

    A version ends when the attributes change or the id is absent from a
    snapshot; a return after absence starts a new version.
    """
    raw = tables.brewery_raw(spark, tables_dir)
    dates = snapshot_dates(raw)
    recs = with_dates(dedup_snapshots(raw), dates).select(
        "id", "snapshot_date", "snapshot_index", F.struct(*ATTRIBUTE_FIELDS).alias("attrs")
    )
    w = Window.partitionBy("id").orderBy("snapshot_index")
    starts = (
        F.lag("snapshot_index").over(w).isNull()
        | (F.lag("snapshot_index").over(w) != F.col("snapshot_index") - 1)
        | ~F.lag("attrs").over(w).eqNullSafe(F.col("attrs"))
    )
    versions = recs.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = versions.groupBy("id", "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_index").alias("_last"),
        F.first("attrs").alias("attrs"),
    )
    following = dates.select(
        (F.col("snapshot_index") - 1).alias("_last"), F.col("snapshot_date").alias("valid_to")
    )
    return runs.join(F.broadcast(following), "_last", "left").select(
        "id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"attrs.{f}").alias(f) for f in ATTRIBUTE_FIELDS],
    )


def merge_snapshot(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Upsert the records of one or more snapshots (one per id and snapshot) into the current directory.

    Ids missing from the snapshots are kept. The attributes come from the
    newest snapshot that holds the id, so applying a snapshot twice, or out
    of order, gives the same table.
    """
    attrs = F.struct(*ATTRIBUTE_FIELDS).alias("attrs")
    day = F.col("snapshot_date")
    rows = snapshots.select("id", attrs, day.alias("first_seen"), day.alias("last_seen"), F.lit(True).alias("is_new"))
    if current is not None:
        rows = rows.unionByName(current.select("id", attrs, "first_seen", "last_seen", F.lit(False).alias("is_new")))
    merged = rows.groupBy("id").agg(
        F.max_by("attrs", F.struct("last_seen", "is_new")).alias("attrs"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return merged.select("id", *[F.col("attrs")[f].alias(f) for f in ATTRIBUTE_FIELDS], "first_seen", "last_seen")


def update_directory(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Merge snapshots into the directory stored at ``root``, which is begun if there
    is none; returns it as stored. Each update is a new version, so readers always
    find a full table and a stopped update leaves the one before."""
    try:
        current = spark.read.parquet(newest_version(spark, root))
    except FileNotFoundError:
        current = None
    write_parquet(merge_snapshot(current, dedup_snapshots(snapshots)), next_version(spark, root))
    return spark.read.parquet(newest_version(spark, root))


def current_directory_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshots merged into a stored directory, with whether the latest one lists each id."""
    raw = tables.brewery_raw(spark, tables_dir)
    current = update_directory(spark, raw, new_path(spark, "current-directory"))
    last = raw.select(F.max("snapshot_date")).scalar()
    return current.select(
        "id", *ATTRIBUTE_FIELDS, "first_seen", "last_seen",
        (F.col("last_seen") == last).alias("is_listed"),
    )


def openings_and_closures_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and country: ids added, removed, marked closed and reopened."""
    raw = tables.brewery_raw(spark, tables_dir)
    pairs = consecutive_pairs(dedup_snapshots(raw), snapshot_dates(raw))
    both = F.col("now").isNotNull() & F.col("prev").isNotNull()
    now_t, prev_t = F.col("now.brewery_type"), F.col("prev.brewery_type")
    closed = both & now_t.eqNullSafe(F.lit(CLOSED)) & ~prev_t.eqNullSafe(F.lit(CLOSED))
    reopened = both & prev_t.eqNullSafe(F.lit(CLOSED)) & ~now_t.eqNullSafe(F.lit(CLOSED))
    country = F.when(F.col("now").isNotNull(), F.col("now.country")).otherwise(F.col("prev.country"))
    out = pairs.groupBy("snapshot_date", country.alias("country")).agg(
        F.count_if(F.col("prev").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_removed"),
        F.count_if(closed).alias("n_closed"),
        F.count_if(reopened).alias("n_reopened"),
    )
    return out.where("n_added + n_removed + n_closed + n_reopened > 0")


def directory_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The directory as of a date: each id's record in the newest snapshot taken
    on or before it (default: the first snapshot date plus 45 days)."""
    raw = tables.brewery_raw(spark, tables_dir)
    limit = (
        F.lit(as_of).cast("date") if as_of is not None
        else F.date_add(raw.select(F.min("snapshot_date")).scalar(), 45)
    )
    used = raw.where(F.col("snapshot_date") <= limit).select(F.max("snapshot_date")).scalar()
    rows = raw.where(F.col("snapshot_date") == used)
    return dedup_snapshots(rows).select(*DIRECTORY_FIELDS, "snapshot_date")


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than 48 hours after their snapshot date (00:00 UTC)."""
    raw = tables.brewery_raw(spark, tables_dir)
    due_us = (F.unix_date("snapshot_date").cast("long") * 86400 + 48 * 3600) * 1_000_000
    late = F.unix_micros("landed_at") > due_us
    return raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def _daily_counts(raw: DataFrame) -> DataFrame:
    keys = [blank_to_null(k).alias(k) for k in LOCATION_KEYS]
    return count_by_keys(raw.select("snapshot_date", *keys), ("snapshot_date", *LOCATION_KEYS))


def gold_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts for every kept snapshot."""
    return _daily_counts(tables.brewery_raw(spark, tables_dir))


def gold_diff_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group counts that changed between consecutive snapshots.

    Each snapshot's counts take part twice, as 'now' of its own pair and as
    'prev' of the next pair (one pass); one grouped sum lines them up (null
    keys are ordinary group values, so no null-safe join is needed).
    """
    raw = tables.brewery_raw(spark, tables_dir)
    roles = both_roles(_daily_counts(raw), snapshot_dates(raw))
    out = roles.groupBy(
        F.col("pair_date").alias("snapshot_date"), F.col("pair_prev").alias("prev_date"), *LOCATION_KEYS
    ).agg(
        F.sum(F.when(~F.col("is_now"), F.col("count_breweries")).otherwise(0)).alias("n_prev"),
        F.sum(F.when(F.col("is_now"), F.col("count_breweries")).otherwise(0)).alias("n_now"),
    )
    return out.withColumn("delta", F.col("n_now") - F.col("n_prev")).where(F.col("delta") != 0)


def silver_dated_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver for every snapshot, partitioned by snapshot_date; reprocessing the
    latest date replaces only that date's partition."""
    raw = tables.brewery_raw(spark, tables_dir)
    lake = Lake(new_path(spark, "dated-silver"))
    strings = [blank_to_null(f).alias(f) for f in DIRECTORY_FIELDS if f != "state"]
    silver = raw.select(*strings, "landed_at", "snapshot_date")
    write_parquet(silver, lake.silver, "snapshot_date", overwrite_partitions="dynamic")
    latest = raw.select(F.max("snapshot_date")).scalar()
    write_parquet(silver.where(F.col("snapshot_date") == latest), lake.silver, "snapshot_date",
                  overwrite_partitions="dynamic")
    return read_parquet_tree(spark, lake.silver, silver.schema)


def incremental_gold_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold of the older snapshot brought up to date from the newest one by
    applying only the rows that changed (multiset difference on the 16 fields)."""
    raw = tables.brewery_raw(spark, tables_dir)
    older, latest = two_latest_dates(raw)
    lake = Lake(new_path(spark, "incremental-gold"))
    base = f"{lake.gold}/version={older}"
    first = materialize(raw.where(F.col("snapshot_date") == F.lit(older)))
    silver = build_silver(spark, lake, land_bronze(first, lake))
    write_parquet(count_by_keys(read_silver(spark, lake, silver)), base)
    return apply_gold_update(spark, raw, lake, older, latest, gold_schema(silver))


def gold_changes(raw: DataFrame, older, latest) -> DataFrame:
    """Per group, the count change from older to latest, matching identical rows
    one for one (rows compared on the 16 fields)."""
    sign = F.when(F.col("snapshot_date") == F.lit(latest), 1).otherwise(-1)
    rows = raw.where(F.col("snapshot_date").isin(F.lit(older), F.lit(latest))).groupBy(*DIRECTORY_FIELDS).agg(
        F.sum(sign).alias("d"))
    changed = rows.where(F.col("d") != 0)
    keys = [blank_to_null(k).alias(k) for k in LOCATION_KEYS]
    return changed.select(*keys, "d").groupBy(*LOCATION_KEYS).agg(F.sum("d").alias("d"))


def apply_gold_update(spark: SparkSession, raw: DataFrame, lake: Lake, older, latest, schema) -> DataFrame:
    """Write gold version ``latest`` = gold version ``older`` + the changes.

    A version is written once: applying the same update again is refused.
    """
    target = f"{lake.gold}/version={latest}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if older == latest:
        return spark.read.schema(schema).parquet(f"{lake.gold}/version={older}")
    if fs.exists(path):
        raise RuntimeError(f"gold version {latest} exists already; the update was applied")
    stored = spark.read.schema(schema).parquet(f"{lake.gold}/version={older}")
    changes = gold_changes(raw, older, latest)
    updated = (
        stored.select(*LOCATION_KEYS, F.col("count_breweries").alias("d"))
        .unionByName(changes)
        .groupBy(*LOCATION_KEYS).agg(F.sum("d").alias("count_breweries"))
        .where(F.col("count_breweries") != 0)
    )
    write_parquet(updated, target)
    return spark.read.schema(schema).parquet(target)


# ------------------------------------------------------- reference SQL (DuckDB)

_FIELDS = ", ".join(DIRECTORY_FIELDS)
_ATTRS = ATTRIBUTE_FIELDS
_TIE_ORDER = ", ".join(f"{f} DESC NULLS LAST" for f in DIRECTORY_FIELDS)

SNAPSHOT_RECORDS_SQL = f"""
SELECT {_FIELDS}, snapshot_date, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, id
                               ORDER BY landed_at DESC, {_TIE_ORDER}) AS rn
  FROM brewery_raw) ranked
WHERE rn = 1
"""

_DATES = """(SELECT snapshot_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date,
        row_number() OVER (ORDER BY snapshot_date) AS snapshot_index
 FROM (SELECT DISTINCT snapshot_date FROM brewery_raw) ds)"""

_PAIRS = f"""
WITH d AS ({SNAPSHOT_RECORDS_SQL}),
dates AS {_DATES},
pairs AS (SELECT snapshot_date, prev_date FROM dates WHERE prev_date IS NOT NULL),
n AS (SELECT pairs.snapshot_date AS sd, pairs.prev_date AS pd, d.* FROM d JOIN pairs USING (snapshot_date)),
o AS (SELECT pairs.snapshot_date AS sd, pairs.prev_date AS pd, d.* FROM d JOIN pairs ON d.snapshot_date = pairs.prev_date),
j AS (
  SELECT coalesce(n.sd, o.sd) AS snapshot_date, coalesce(n.pd, o.pd) AS prev_date,
         coalesce(n.id, o.id) AS id, n.id IS NOT NULL AS has_now, o.id IS NOT NULL AS has_prev,
         {", ".join(f"n.{f} AS n_{f}, o.{f} AS o_{f}" for f in _ATTRS)}
  FROM n FULL OUTER JOIN o ON n.sd = o.sd AND n.id = o.id)
"""

SNAPSHOT_CHANGES_SQL = _PAIRS + f"""
SELECT snapshot_date, prev_date, id,
       CASE WHEN NOT has_prev THEN 'added' WHEN NOT has_now THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN has_now AND has_prev THEN list_filter([{", ".join(f"CASE WHEN n_{f} IS DISTINCT FROM o_{f} THEN '{f}' END" for f in _ATTRS)}], lambda x: x IS NOT NULL)
            ELSE []::VARCHAR[] END AS changed_fields
FROM j
WHERE NOT has_now OR NOT has_prev OR {" OR ".join(f"n_{f} IS DISTINCT FROM o_{f}" for f in _ATTRS)}
"""

COUNTRY_OPENINGS_SQL = _PAIRS + """
SELECT snapshot_date, CASE WHEN has_now THEN n_country ELSE o_country END AS country,
       count(*) FILTER (WHERE NOT has_prev) AS n_added,
       count(*) FILTER (WHERE NOT has_now) AS n_removed,
       count(*) FILTER (WHERE has_now AND has_prev AND n_brewery_type IS NOT DISTINCT FROM 'closed'
                        AND o_brewery_type IS DISTINCT FROM 'closed') AS n_closed,
       count(*) FILTER (WHERE has_now AND has_prev AND o_brewery_type IS NOT DISTINCT FROM 'closed'
                        AND n_brewery_type IS DISTINCT FROM 'closed') AS n_reopened
FROM j
GROUP BY ALL
HAVING n_added + n_removed + n_closed + n_reopened > 0
"""

_ATTR_EQ = " AND ".join(f"r.{f} IS NOT DISTINCT FROM p.{f}" for f in _ATTRS)

ATTRIBUTE_HISTORY_SQL = f"""
WITH d AS ({SNAPSHOT_RECORDS_SQL}),
dates AS {_DATES},
r AS (SELECT d.*, dates.snapshot_index FROM d JOIN dates USING (snapshot_date)),
s AS (
  SELECT r.*, CASE WHEN p.id IS NULL OR NOT ({_ATTR_EQ}) THEN 1 ELSE 0 END AS is_start
  FROM r LEFT JOIN r p ON p.id = r.id AND p.snapshot_index = r.snapshot_index - 1),
v AS (SELECT s.*, sum(is_start) OVER (PARTITION BY id ORDER BY snapshot_index) AS version FROM s),
runs AS (
  SELECT id, version, min(snapshot_date) AS valid_from, max(snapshot_index) AS last_index,
         {", ".join(f"any_value({f}) AS {f}" for f in _ATTRS)}
  FROM v GROUP BY id, version)
SELECT id, valid_from, dates.snapshot_date AS valid_to, dates.snapshot_date IS NULL AS is_current,
       {", ".join(_ATTRS)}
FROM runs LEFT JOIN dates ON dates.snapshot_index = runs.last_index + 1
"""

CURRENT_DIRECTORY_SQL = f"""
WITH d AS ({SNAPSHOT_RECORDS_SQL}),
last AS (SELECT id, max(snapshot_date) AS last_seen, min(snapshot_date) AS first_seen FROM d GROUP BY id)
SELECT d.id, {", ".join(f"d.{f}" for f in _ATTRS)}, last.first_seen, last.last_seen,
       last.last_seen = (SELECT max(snapshot_date) FROM brewery_raw) AS is_listed
FROM d JOIN last ON d.id = last.id AND d.snapshot_date = last.last_seen
"""

DIRECTORY_AS_OF_SQL = f"""
WITH d AS ({SNAPSHOT_RECORDS_SQL})
SELECT {_FIELDS}, snapshot_date FROM d
WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw
                       WHERE snapshot_date <= (SELECT min(snapshot_date) FROM brewery_raw) + INTERVAL 45 DAY)
"""

LATE_LANDINGS_SQL = """
SELECT snapshot_date, count(*) AS n_rows,
       count(*) FILTER (WHERE landed_at > timezone('UTC', snapshot_date::TIMESTAMP) + INTERVAL 48 HOUR) AS n_late,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (count(*) FILTER (WHERE landed_at > timezone('UTC', snapshot_date::TIMESTAMP) + INTERVAL 48 HOUR))::DOUBLE / count(*) AS late_share
FROM brewery_raw GROUP BY snapshot_date
"""

DAILY_COUNTS_SQL = """
SELECT snapshot_date, nullif(brewery_type, '') AS brewery_type, nullif(country, '') AS country,
       nullif(state_province, '') AS state_province, nullif(city, '') AS city,
       count(*) AS count_breweries
FROM brewery_raw GROUP BY ALL
"""

DAILY_COUNT_CHANGES_SQL = f"""
WITH c AS ({DAILY_COUNTS_SQL}),
dates AS {_DATES},
pairs AS (SELECT snapshot_date, prev_date FROM dates WHERE prev_date IS NOT NULL),
u AS (
  SELECT p.snapshot_date, p.prev_date, brewery_type, country, state_province, city,
         0 AS n_prev, count_breweries AS n_now
  FROM c JOIN pairs p ON c.snapshot_date = p.snapshot_date
  UNION ALL
  SELECT p.snapshot_date, p.prev_date, brewery_type, country, state_province, city,
         count_breweries, 0
  FROM c JOIN pairs p ON c.snapshot_date = p.prev_date)
SELECT snapshot_date, prev_date, brewery_type, country, state_province, city,
       sum(n_prev)::BIGINT AS n_prev, sum(n_now)::BIGINT AS n_now, (sum(n_now) - sum(n_prev))::BIGINT AS delta
FROM u GROUP BY ALL HAVING sum(n_now) <> sum(n_prev)
"""

DATED_SILVER_SQL = f"""
SELECT {", ".join(f"nullif({f}, '') AS {f}" for f in DIRECTORY_FIELDS if f != "state")}, landed_at, snapshot_date
FROM brewery_raw
"""
