"""Data-quality jobs over raw bronze rows: profiles, rule checks, quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.functions.geo import plain_decimal
from taproom.functions.text import is_blank, is_padded, normalize_key, trim_ws
from taproom.operators.aggregate import count_by_keys
from taproom.operators.columns import drop_columns
from taproom.operators.snapshots import latest_snapshot
from taproom.sinks.files import write_parquet
from taproom.sources import tables
from taproom.sources.tables import DIRECTORY_FIELDS, LOCATION_KEYS
from taproom.workdirs import new_path

# Rule names of the directory checks, in the order they are reported.
RULES = ("type_unknown", "name_missing", "location_missing", "coords_invalid", "state_mismatch")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty strings, padded values, distinct values and longest value
    of each directory column, in one scan (the 16 columns are unpivoted and
    profiled in one grouped aggregate)."""
    raw = tables.brewery_raw(spark, tables_dir)
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).alias("v")) for f in DIRECTORY_FIELDS
    ])).alias("c")).select("c.column_name", "c.v")
    per_value = cells.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("v") == "", F.col("n"))), F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce(F.sum(F.when(is_padded("v"), F.col("n"))), F.lit(0)).cast("long").alias("n_padded"),
        F.count("v").alias("n_distinct"),
        F.max(F.length("v")).cast("int").alias("max_chars"),
    )


def _type_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known type codes; a fixed table of a handful of rows, so broadcast."""
    return F.broadcast(tables.type_codes(spark, tables_dir).select(F.col("type_code").alias("_code")))


def rule_flags(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds failed_rules: the names of the directory rules each row breaks."""
    t = F.lower(trim_ws("brewery_type"))
    joined = raw.join(codes, t == F.col("_code"), "left")
    lat_blank, lon_blank = is_blank("latitude"), is_blank("longitude")
    lat, lon = plain_decimal("latitude"), plain_decimal("longitude")
    coords_bad = (lat_blank != lon_blank) | (
        ~lat_blank & ~lon_blank & (
            lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
            | ((lat == 0.0) & (lon == 0.0))
        )
    )
    state_bad = ~is_blank("state") & ~is_blank("state_province") & (
        F.lower(trim_ws("state")) != F.lower(trim_ws("state_province"))
    )
    checks = [
        F.col("_code").isNull(),
        is_blank("name"),
        is_blank("country") | is_blank("city"),
        coords_bad,
        state_bad,
    ]
    failed = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in zip(checks, RULES)]))
    return joined.withColumn("failed_rules", failed).drop("_code")


def record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every bronze row against the directory rules; passing rows go on,
    failing rows go to a quarantine table with the rules they broke."""
    raw = tables.brewery_raw(spark, tables_dir)
    checked = rule_flags(raw, _type_lookup(spark, tables_dir))
    root, broken = new_path(spark, "record-validation"), F.size("failed_rules") > 0
    write_parquet(checked.where(~broken).drop("failed_rules"), f"{root}/valid")
    write_parquet(checked.where(broken), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("id", "snapshot_date", "landed_at", "failed_rules")


FIXABLE, MISSING, UNKNOWN = "fixable", "missing", "unknown"


def split_by_type(rows: DataFrame, known: DataFrame, valid: str, quarantine: str) -> None:
    """Write rows whose brewery_type is a known code to the table at ``valid``, and the
    others to the one at ``quarantine`` with a reason and, where trimming and
    lower-casing finds a code, the fix. Both tables are replaced."""
    t = F.col("brewery_type")
    joined = rows.join(known, F.lower(trim_ws(t)) == F.col("_code"), "left")
    reason = (
        F.when(t == F.col("_code"), F.lit(None).cast("string"))
        .when(F.col("_code").isNotNull(), F.lit(FIXABLE))
        .when(t.isNull() | (t == ""), F.lit(MISSING))
        .otherwise(F.lit(UNKNOWN))
    )
    judged = joined.withColumn("reason", reason).withColumn(
        "fixed_type", F.when(F.col("reason") == FIXABLE, F.col("_code")))
    write_parquet(judged.where(F.col("reason").isNull()).select(*rows.columns), valid)
    write_parquet(judged.where(F.col("reason").isNotNull()).drop("_code"), quarantine)


def type_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined rows after all bronze rows are split by whether their type is a known code."""
    root = new_path(spark, "type-validation")
    split_by_type(tables.brewery_raw(spark, tables_dir), _type_lookup(spark, tables_dir), f"{root}/valid", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def state_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of (state_province, state) that differ in the latest snapshot."""
    latest = latest_snapshot(tables.brewery_raw(spark, tables_dir))
    differ = latest.where(~F.col("state_province").eqNullSafe(F.col("state")))
    per_id = differ.groupBy("state_province", "state", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("state_province", "state").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids")
    )


def conflicting_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with more than one distinct record inside one snapshot."""
    raw = tables.brewery_raw(spark, tables_dir)
    versions = raw.groupBy("snapshot_date", *DIRECTORY_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("snapshot_date", "id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_versions") > 1)


def key_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values spelled several ways that fold to one normalized value.

    Raw values are first counted per column (map-side combined), so the
    normalization runs once per distinct value, not once per row.
    """
    raw = tables.brewery_raw(spark, tables_dir)
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("column_name"), F.col(k).alias("raw")) for k in LOCATION_KEYS
    ])).alias("c")).select("c.column_name", "c.raw").where(F.col("raw").isNotNull())
    spelled = cells.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    families = spelled.withColumn("normalized", normalize_key("raw")).where(F.col("normalized").isNotNull())
    return families.groupBy("column_name", "normalized").agg(
        F.sort_array(F.collect_list("raw")).alias("spellings"), F.sum("n").alias("n_rows")
    ).where(F.size("spellings") > 1)


def drop_state_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bronze rows without the columns named 'STATE' and 'no_such_column'
    (names matched without regard to case; unknown names ignored)."""
    return drop_columns(tables.brewery_raw(spark, tables_dir), "STATE", "no_such_column")


def bronze_history_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact (brewery_type, country, state_province, city) over every snapshot."""
    return count_by_keys(tables.brewery_raw(spark, tables_dir), LOCATION_KEYS, "count_breweries")


# ------------------------------------------------------- reference SQL (DuckDB)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null,
       count(*) FILTER (WHERE {f} = '') AS n_empty,
       count(*) FILTER (WHERE {f} <> '' AND {f} <> trim({f})) AS n_padded,
       count(DISTINCT {f}) AS n_distinct, max(length({f}))::INTEGER AS max_chars
FROM brewery_raw"""
    for f in DIRECTORY_FIELDS
)

_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

RULE_FAILURES_SQL = f"""
WITH r AS (
  SELECT b.*, t.type_code IS NULL AS type_unknown,
         (name IS NULL OR trim(name) = '') AS name_missing,
         (country IS NULL OR trim(country) = '' OR city IS NULL OR trim(city) = '') AS location_missing,
         (latitude IS NULL OR trim(latitude) = '') AS lat_blank,
         (longitude IS NULL OR trim(longitude) = '') AS lon_blank,
         CASE WHEN regexp_full_match(trim(latitude), {_DECIMAL}) THEN trim(latitude)::DOUBLE END AS lat,
         CASE WHEN regexp_full_match(trim(longitude), {_DECIMAL}) THEN trim(longitude)::DOUBLE END AS lon
  FROM brewery_raw b LEFT JOIN type_codes t ON lower(trim(b.brewery_type)) = t.type_code),
f AS (
  SELECT id, snapshot_date, landed_at, list_filter([
    CASE WHEN type_unknown THEN 'type_unknown' END,
    CASE WHEN name_missing THEN 'name_missing' END,
    CASE WHEN location_missing THEN 'location_missing' END,
    CASE WHEN lat_blank <> lon_blank OR (NOT lat_blank AND NOT lon_blank AND (
           lat IS NULL OR lon IS NULL OR lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
           OR (lat = 0 AND lon = 0))) THEN 'coords_invalid' END,
    CASE WHEN state IS NOT NULL AND trim(state) <> '' AND state_province IS NOT NULL AND trim(state_province) <> ''
              AND lower(trim(state)) <> lower(trim(state_province)) THEN 'state_mismatch' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM r)
SELECT * FROM f WHERE len(failed_rules) > 0
"""

TYPE_QUARANTINE_SQL = """
SELECT b.*, CASE WHEN t.type_code IS NOT NULL THEN 'fixable'
                 WHEN b.brewery_type IS NULL OR b.brewery_type = '' THEN 'missing'
                 ELSE 'unknown' END AS reason,
       t.type_code AS fixed_type
FROM brewery_raw b LEFT JOIN type_codes t ON lower(trim(b.brewery_type)) = t.type_code
WHERE t.type_code IS NULL OR b.brewery_type <> t.type_code
"""

STATE_MISMATCH_SQL = """
SELECT state_province, state, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM brewery_raw
WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw)
  AND state_province IS DISTINCT FROM state
GROUP BY ALL
"""

CONFLICTING_IDS_SQL = f"""
SELECT snapshot_date, id, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT snapshot_date, {", ".join(DIRECTORY_FIELDS)}, count(*) AS n FROM brewery_raw GROUP BY ALL) v
GROUP BY snapshot_date, id HAVING count(*) > 1
"""

KEY_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS column_name, lower(trim(nfc_normalize({k}))) AS normalized,
       list_sort(list(DISTINCT {k})) AS spellings, count(*) AS n_rows
FROM brewery_raw WHERE {k} IS NOT NULL AND lower(trim(nfc_normalize({k}))) <> ''
GROUP BY 1, 2 HAVING count(DISTINCT {k}) > 1"""
    for k in LOCATION_KEYS
)

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (state) FROM brewery_raw"

BRONZE_HISTORY_COUNTS_SQL = """
SELECT brewery_type, country, state_province, city, count(*) AS count_breweries
FROM brewery_raw GROUP BY ALL
"""
