"""Directories for analysts: one clean record for each brewery id, and one master record for each real brewery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.functions.geo import located, plain_decimal
from taproom.functions.text import clean_text, is_blank
from taproom.operators.components import connected_components
from taproom.operators.snapshots import dedup_snapshots, latest_snapshot
from taproom.plans.matching import link_edges
from taproom.sinks.files import write_parquet
from taproom.sources import tables
from taproom.sources.tables import DIRECTORY_FIELDS
from taproom.workdirs import materialize, new_path

PLACES = ("city", "state_province", "country")
CURATED_FIELDS = (
    "id", "name", "brewery_type", "is_operating", "address_1", "address_2", "address_3", "city", "state_province",
    "postal_code", "country", "longitude", "latitude", "phone", "website_url", "street",
)
#: Fields that a master record may take from a further listing.
FILLED = ("name", "brewery_type", "phone", "website_url")


def common_spellings(records: DataFrame, columns) -> DataFrame:
    """The spelling of each value that most records use: column, folded (the value in lower case) and spelling.

    Equally frequent spellings give the smallest. Values are counted before they are
    compared, so a frequent one costs no more than a rare one.
    """
    cells = records.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))))
    counts = cells.where("value is not null").groupBy("column", "value").count()
    best = F.min(F.struct(-F.col("count"), "value"))["value"]
    return counts.groupBy("column", F.lower("value").alias("folded")).agg(best.alias("spelling"))


def curate(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Clean records: text in NFC without surrounding white space, empty as null, known types,
    coordinates as numbers (both or neither), and one spelling of each place."""
    text = [f for f in DIRECTORY_FIELDS if f not in ("id", "state", "longitude", "latitude")]
    lat, lon = plain_decimal("latitude"), plain_decimal("longitude")
    usable = located(lat, lon)
    clean = materialize(records.select(
        "id", *(clean_text(f).alias(f) for f in text), F.when(usable, lon).alias("longitude"), F.when(usable, lat).alias("latitude")))
    # The known codes are a fixed table of a handful of rows.
    codes = F.broadcast(codes.select(F.col("type_code").alias("_code"), "is_operating"))
    clean = clean.join(codes, F.lower("brewery_type") == F.col("_code"), "left").drop("brewery_type").withColumnRenamed("_code", "brewery_type")
    spellings = materialize(common_spellings(clean, PLACES))
    for place in PLACES:
        own = spellings.where(F.col("column") == place).select("folded", "spelling")
        clean = clean.join(own, F.lower(place) == F.col("folded"), "left").drop(place, "folded").withColumnRenamed("spelling", place)
    return clean.select(*CURATED_FIELDS)


def _latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_snapshots(latest_snapshot(tables.brewery_raw(spark, tables_dir)))


def curated_directory(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The latest snapshot as a clean directory, stored at ``path`` (a new folder by default) in place of the previous one."""
    path = path or new_path(spark, "curated-directory")
    write_parquet(curate(_latest_records(spark, tables_dir), tables.type_codes(spark, tables_dir)), path)
    return spark.read.parquet(path)


def merge_listings(records: DataFrame, members: DataFrame) -> DataFrame:
    """One record for each master_id of ``members`` (id, master_id): that of its listing which landed last.

    Blank values of FILLED come from the next listing that has one. Only the best
    listing so far is kept while a group is read, so no group is held whole but for its ids.
    """
    rank = (-F.unix_micros("landed_at")).alias("age"), F.col("id")
    fields = [f for f in DIRECTORY_FIELDS if f != "id"]
    first = F.min(F.struct(*rank, *fields)).alias("first")
    filled = [F.min(F.when(~is_blank(f), F.struct(*rank, F.col(f).alias("value"))))["value"].alias(f"own_{f}") for f in FILLED]
    groups = records.join(members, "id").groupBy("master_id").agg(F.array_sort(F.collect_list("id")).alias("member_ids"), first, *filled)
    return groups.select("master_id", "member_ids", *(F.col(f"own_{f}" if f in FILLED else f"first.{f}").alias(f) for f in fields))


def master_directory(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Listings of the same brewery in the latest snapshot merged into one master record.

    Listings belong together if a chain of shared phones, websites, or names and cities
    links them. Under ``path`` (a new folder by default) the records are stored as
    ``masters``, and the master of every id as ``members``.
    """
    path = path or new_path(spark, "master-directory")
    records = materialize(_latest_records(spark, tables_dir))
    groups = connected_components(link_edges(records)).withColumnRenamed("component", "master_id")
    write_parquet(records.select("id").join(groups, "id", "left").select("id", F.coalesce("master_id", "id").alias("master_id")), f"{path}/members")
    write_parquet(merge_listings(records, spark.read.parquet(f"{path}/members")), f"{path}/masters")
    return spark.read.parquet(f"{path}/masters")


# ------------------------------------------------------- reference SQL (DuckDB)

_RECORDS = "(" + r"""
SELECT DISTINCT ON (id) * FROM brewery_raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw)
ORDER BY id, landed_at DESC, """ + ", ".join(f"{f} DESC NULLS LAST" for f in DIRECTORY_FIELDS if f != "id") + ")"
_SPACE = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"


def _cleaned(field: str) -> str:
    return rf"nullif(regexp_replace(nfc_normalize({field}), '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


_NUMBER = r"CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim({0})::DOUBLE END"

CURATED_DIRECTORY_SQL = f"""
WITH c AS (
  SELECT id, {", ".join(f"{_cleaned(f)} AS {f}" for f in DIRECTORY_FIELDS if f not in ("id", "state", "longitude", "latitude"))},
         {_NUMBER.format("longitude")} AS lon, {_NUMBER.format("latitude")} AS lat
  FROM {_RECORDS}),
v AS (SELECT unnest(['city', 'state_province', 'country']) AS col, unnest([city, state_province, country]) AS value FROM c),
n AS (SELECT col, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
w AS (SELECT col, lower(value) AS folded, arg_min(value, (-n, value)) AS spelling FROM n GROUP BY ALL),
u AS (SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) AS usable FROM c)
SELECT id, name, type_code AS brewery_type, is_operating, address_1, address_2, address_3, a.spelling AS city,
       b.spelling AS state_province, postal_code, d.spelling AS country, CASE WHEN usable THEN lon END AS longitude,
       CASE WHEN usable THEN lat END AS latitude, phone, website_url, street
FROM u LEFT JOIN type_codes ON lower(brewery_type) = type_code
LEFT JOIN w a ON a.col = 'city' AND a.folded = lower(city)
LEFT JOIN w b ON b.col = 'state_province' AND b.folded = lower(state_province)
LEFT JOIN w d ON d.col = 'country' AND d.folded = lower(country)
"""
