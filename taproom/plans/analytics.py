"""Gold analytics over the latest snapshot: rollups, folded keys, shares, rankings,
centroids and approximate summaries.

Jobs that fold key spellings first count rows per raw key combination (a
map-side combined aggregate), then normalize only those distinct
combinations, so the Unicode folding never runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taproom.functions.geo import located, plain_decimal
from taproom.functions.text import blank_to_null, normalize_key
from taproom.operators.aggregate import rollup_counts
from taproom.operators.snapshots import dedup_snapshots, latest_snapshot
from taproom.sources import tables
from taproom.sources.tables import LOCATION_KEYS


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(tables.brewery_raw(spark, tables_dir))


def folded_counts(rows: DataFrame, keys) -> DataFrame:
    """Row counts per normalized key combination, with the number of raw
    spellings (exact combinations, null a value) folded into each."""
    keys = list(keys)
    raw = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    folded = raw.select(*[normalize_key(k).alias(k) for k in keys], "n")
    return folded.groupBy(*keys).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_spellings"))


def gold_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot counts at levels 4 (all keys) down to 0 (grand total)."""
    rows = _latest(spark, tables_dir).select(*[blank_to_null(k).alias(k) for k in LOCATION_KEYS])
    return rollup_counts(rows, LOCATION_KEYS, "count_breweries")


def normalized_gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot gold counts with case, padding and accent encoding folded."""
    out = folded_counts(_latest(spark, tables_dir), LOCATION_KEYS)
    return out.select(*LOCATION_KEYS, F.col("n_rows").alias("count_breweries"), "n_spellings")


def type_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each (folded) brewery type within each (folded) country."""
    counts = folded_counts(_latest(spark, tables_dir), ("country", "brewery_type"))
    per_country = Window.partitionBy("country")
    return counts.select(
        "country", "brewery_type", "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(per_country)).alias("share"),
    )


def top_cities_by_type(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k (folded) locations with most rows per (folded) type, ties kept.

    rank = 1 + the number of the type's groups with a larger count. It is
    computed over the distinct count values of each type (far fewer than the
    groups of a large type), and only the counts ranked within k are joined
    back, so no task has to order every group of a type.
    """
    counts = folded_counts(_latest(spark, tables_dir), LOCATION_KEYS).where(
        F.col("brewery_type").isNotNull() & F.col("city").isNotNull()
    )
    per_value = counts.groupBy("brewery_type", "n_rows").agg(F.count(F.lit(1)).alias("_groups"))
    larger = Window.partitionBy("brewery_type").orderBy(F.desc("n_rows")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = per_value.select(
        "brewery_type", "n_rows",
        (F.coalesce(F.sum("_groups").over(larger), F.lit(0)) + 1).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    # At most k count values per type survive, so the ranked side is small.
    return counts.join(ranked, ["brewery_type", "n_rows"]).select(
        *LOCATION_KEYS, "n_rows", "rank")


def city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position of located records (one per id) per folded city."""
    recs = dedup_snapshots(_latest(spark, tables_dir))
    lat, lon = plain_decimal("latitude"), plain_decimal("longitude")
    pos = recs.select("country", "state_province", "city", lat.alias("lat"), lon.alias("lon")).where(
        located(F.col("lat"), F.col("lon"))
    )
    keys = ("country", "state_province", "city")
    per_raw = pos.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("slat"), F.sum("lon").alias("slon")
    )
    folded = per_raw.select(*[normalize_key(k).alias(k) for k in keys], "n", "slat", "slon")
    return folded.groupBy(*keys).agg(
        F.sum("n").alias("n_located"),
        (F.sum("slat") / F.sum("n")).alias("lat"),
        (F.sum("slon") / F.sum("n")).alias("lon"),
    )


def approx_distinct_breweries_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per exact country over all snapshots, estimated with
    HyperLogLog++ at 1% relative standard deviation (fixed memory per group)."""
    raw = tables.brewery_raw(spark, tables_dir)
    return raw.groupBy("country").agg(F.approx_count_distinct("id", 0.01).cast("double").alias("est_ids"))


def approx_top_cities(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of the non-null-city rows.

    One grouped count with map-side combining gives every city's row count;
    the total is the sum of those counts (a scalar subquery over the same
    aggregate), so the rows are read once. The counts are exact, which is
    within any error bound.
    """
    raw = tables.brewery_raw(spark, tables_dir).where(F.col("city").isNotNull())
    per_city = raw.groupBy("city").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    total = per_city.select(F.sum("est_rows")).scalar()
    return per_city.where(F.col("est_rows") >= F.lit(share) * total)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 response times per feed (host of the URL),
    from mergeable quantile summaries with 1e-4 relative rank error."""
    pages = tables.api_pages(spark, tables_dir).where(F.col("elapsed_ms").isNotNull())
    feed = F.parse_url(F.col("url"), F.lit("HOST"))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], 10000)
    return pages.groupBy(feed.alias("feed")).agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q")).select(
        "feed", "n_requests",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ------------------------------------------------------- reference SQL (DuckDB)

_LATEST = "(SELECT * FROM brewery_raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw))"


def _fold(c: str) -> str:
    return f"nullif(lower(trim(nfc_normalize({c}))), '')"


ROLLUP_COUNTS_SQL = f"""
WITH r AS (SELECT nullif(brewery_type, '') AS brewery_type, nullif(country, '') AS country,
                  nullif(state_province, '') AS state_province, nullif(city, '') AS city FROM {_LATEST} l)
SELECT 4 AS level, brewery_type, country, state_province, city, count(*) AS count_breweries FROM r GROUP BY ALL
UNION ALL SELECT 3, brewery_type, country, state_province, NULL, count(*) FROM r GROUP BY 2, 3, 4
UNION ALL SELECT 2, brewery_type, country, NULL, NULL, count(*) FROM r GROUP BY 2, 3
UNION ALL SELECT 1, brewery_type, NULL, NULL, NULL, count(*) FROM r GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, NULL, NULL, count(*) FROM r
"""

FOLDED_GOLD_COUNTS_SQL = f"""
SELECT {_fold('brewery_type')} AS brewery_type, {_fold('country')} AS country,
       {_fold('state_province')} AS state_province, {_fold('city')} AS city,
       count(*) AS count_breweries,
       count(DISTINCT (brewery_type, country, state_province, city)) AS n_spellings
FROM {_LATEST} l GROUP BY 1, 2, 3, 4
"""

TYPE_SHARES_SQL = f"""
SELECT country, brewery_type, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY country) AS share
FROM (SELECT {_fold('country')} AS country, {_fold('brewery_type')} AS brewery_type, count(*) AS n_rows
      FROM {_LATEST} l GROUP BY 1, 2) c
"""

TOP_LOCATIONS_SQL = f"""
SELECT * FROM (
  SELECT *, rank() OVER (PARTITION BY brewery_type ORDER BY n_rows DESC)::INTEGER AS rank FROM (
    SELECT {_fold('brewery_type')} AS brewery_type, {_fold('country')} AS country,
           {_fold('state_province')} AS state_province, {_fold('city')} AS city, count(*) AS n_rows
    FROM {_LATEST} l GROUP BY 1, 2, 3, 4) c
  WHERE brewery_type IS NOT NULL AND city IS NOT NULL) r
WHERE rank <= 10
"""

CITY_CENTROIDS_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC,
           {", ".join(f"{f} DESC NULLS LAST" for f in tables.DIRECTORY_FIELDS)}) AS rn
    FROM {_LATEST} l) x WHERE rn = 1),
p AS (
  SELECT country, state_province, city,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim(latitude)::DOUBLE END AS lat,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim(longitude)::DOUBLE END AS lon
  FROM d)
SELECT {_fold('country')} AS country, {_fold('state_province')} AS state_province, {_fold('city')} AS city,
       count(*) AS n_located, avg(lat) AS lat, avg(lon) AS lon
FROM p
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY 1, 2, 3
"""
