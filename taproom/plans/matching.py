"""Record matching: duplicate listings (connected components over shared keys)
and nearby pairs (an exact spatial join on a 3-D grid)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.functions.geo import EARTH_RADIUS_KM, haversine_km, located, plain_decimal
from taproom.functions.text import name_key, phone_key, web_key
from taproom.operators.snapshots import dedup_snapshots, latest_snapshot
from taproom.operators.components import connected_components
from taproom.sources import tables
from taproom.workdirs import materialize


def _latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_snapshots(latest_snapshot(tables.brewery_raw(spark, tables_dir)))


def link_edges(records: DataFrame) -> DataFrame:
    """Links (a, b) from every id to the smallest id sharing one of its keys. A key
    shared by k ids gives k - 1 links (a star), never the k^2 pairs of the group."""
    keyed = records.select(
        "id", phone_key("phone").alias("phone_k"), web_key("website_url").alias("web_k"),
        F.when(name_key("name").isNotNull() & name_key("city").isNotNull(),
               F.concat_ws("\u0000", name_key("name"), name_key("city"))).alias("place_k"))
    keys = keyed.select("id", F.explode(F.array(
        F.when(F.col("phone_k").isNotNull(), F.concat(F.lit("p:"), "phone_k")),
        F.when(F.col("web_k").isNotNull(), F.concat(F.lit("w:"), "web_k")),
        F.when(F.col("place_k").isNotNull(), F.concat(F.lit("n:"), "place_k")),
    )).alias("k")).where(F.col("k").isNotNull())
    hub = keys.groupBy("k").agg(F.min("id").alias("hub"))
    star = keys.join(hub, "k").where(F.col("id") != F.col("hub")).select("id", "hub")
    return star.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def duplicate_brewery_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the latest snapshot linked through a shared phone, website, or
    name and city, grouped into connected components of two or more."""
    records = _latest_records(spark, tables_dir)
    comp = connected_components(link_edges(records)).withColumnRenamed("component", "cluster_id")
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2).select(
        "id", "cluster_id", "cluster_size")


def nearby_brewery_pairs(spark: SparkSession, tables_dir: str, radius_km: float = 0.1) -> DataFrame:
    """All pairs of located ids within ``radius_km`` on the sphere.

    Points are placed on a 3-D grid of ``radius_km`` cells over their
    Cartesian position; a chord is never longer than its arc, so every pair
    within the radius lies in the same or a neighbouring cell. Each point
    meets only the 27 cells around it, which keeps the candidates local to
    the result instead of comparing all pairs.
    """
    recs = _latest_records(spark, tables_dir)
    lat, lon = plain_decimal("latitude"), plain_decimal("longitude")
    pts = recs.select("id", lat.alias("lat"), lon.alias("lon")).where(located(F.col("lat"), F.col("lon")))
    rl, ro = F.radians("lat"), F.radians("lon")
    xyz = [EARTH_RADIUS_KM * F.cos(rl) * F.cos(ro), EARTH_RADIUS_KM * F.cos(rl) * F.sin(ro),
           EARTH_RADIUS_KM * F.sin(rl)]
    cells = pts.select("id", "lat", "lon", *[F.floor(c / radius_km).alias(n) for c, n in zip(xyz, "xyz")])
    cells = materialize(cells)
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k))
                        for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    probe = cells.select(
        F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
        F.col("x").alias("bx"), F.col("y").alias("by"), F.col("z").alias("bz"),
        F.explode(offsets).alias("o")).select(
        "id_b", "lat_b", "lon_b", (F.col("bx") + F.col("o")[0]).alias("x"),
        (F.col("by") + F.col("o")[1]).alias("y"), (F.col("bz") + F.col("o")[2]).alias("z"))
    cand = cells.join(probe, ["x", "y", "z"]).where(F.col("id") < F.col("id_b"))
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    return cand.select(F.col("id").alias("id_a"), "id_b", dist.alias("distance_km")).where(
        F.col("distance_km") <= radius_km)


# ------------------------------------------------------- reference SQL (DuckDB)

NEARBY_PAIRS_SQL = """
WITH latest AS (SELECT * FROM brewery_raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw)),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, id DESC NULLS LAST,
      name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST, address_2 DESC NULLS LAST,
      address_3 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST,
      country DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
      website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) AS rn
    FROM latest) x WHERE rn = 1),
p AS (
  SELECT id,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim(latitude)::DOUBLE END AS lat,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim(longitude)::DOUBLE END AS lon
  FROM d),
q AS (SELECT * FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM q a JOIN q b ON a.id < b.id)
SELECT * FROM pairs WHERE distance_km <= 0.1
"""

_CLUSTERS = r"""
WITH RECURSIVE latest AS (
  SELECT * FROM brewery_raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw)),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, id DESC NULLS LAST,
      name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST, address_2 DESC NULLS LAST,
      address_3 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST,
      country DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
      website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) AS rn
    FROM latest) x WHERE rn = 1),
k AS (
  SELECT id,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
              THEN 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') END AS pk,
         'w:' || nullif(regexp_replace(regexp_replace(regexp_replace(lower(trim(website_url)),
              '^[a-z][a-z0-9+.-]*://', ''), '^www\.', ''), '/+$', ''), '') AS wk,
         CASE WHEN nullif(regexp_replace(lower(trim(nfc_normalize(name))), '\s+', ' ', 'g'), '') IS NOT NULL
               AND nullif(regexp_replace(lower(trim(nfc_normalize(city))), '\s+', ' ', 'g'), '') IS NOT NULL
              THEN 'n:' || regexp_replace(lower(trim(nfc_normalize(name))), '\s+', ' ', 'g') || chr(0)
                   || regexp_replace(lower(trim(nfc_normalize(city))), '\s+', ' ', 'g') END AS nk
  FROM d),
keys AS (
  SELECT id, pk AS key FROM k WHERE pk IS NOT NULL
  UNION ALL SELECT id, wk FROM k WHERE wk IS NOT NULL
  UNION ALL SELECT id, nk FROM k WHERE nk IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.key = b.key AND a.id <> b.id),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS id, least(src, min(dst)) AS cluster_id FROM reach GROUP BY src)
"""

DUPLICATE_CLUSTERS_SQL = _CLUSTERS + """
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

MASTER_DIRECTORY_SQL = _CLUSTERS + r""",
m AS (
  SELECT d.*, coalesce(cluster_id, id) AS master_id, row_number() OVER (PARTITION BY coalesce(cluster_id, id) ORDER BY landed_at DESC, id) AS place
  FROM d LEFT JOIN comp USING (id)),
f AS (
  SELECT master_id, list(id ORDER BY id) AS member_ids,
         arg_min(name, place) FILTER (WHERE regexp_matches(name, '[^\s\p{Z}]')) AS name,
         arg_min(brewery_type, place) FILTER (WHERE trim(brewery_type) <> '') AS brewery_type,
         arg_min(phone, place) FILTER (WHERE trim(phone) <> '') AS phone,
         arg_min(website_url, place) FILTER (WHERE trim(website_url) <> '') AS website_url
  FROM m GROUP BY master_id)
SELECT master_id, member_ids, f.name, f.brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       country, longitude, latitude, f.phone, f.website_url, state, street
FROM f JOIN (FROM m WHERE place = 1) USING (master_id)
"""
