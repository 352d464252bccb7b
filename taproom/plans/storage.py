"""Storage jobs: write directory rows with each sink and read them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taproom.operators.snapshots import latest_snapshot
from taproom.sinks.files import write_csv_snapshot, write_parquet
from taproom.sources import tables
from taproom.sources.files import read_csv_snapshot, read_parquet_tree
from taproom.sources.tables import DIRECTORY_FIELDS, LOCATION_KEYS
from taproom.workdirs import new_path


def csv_snapshot_round_trip(spark: SparkSession, first: DataFrame, second: DataFrame) -> DataFrame:
    """Write ``first`` as the CSV snapshot, replace it with ``second``, read back."""
    path = new_path(spark, "csv-snapshot")
    write_csv_snapshot(first, path)
    write_csv_snapshot(second, path)
    return read_csv_snapshot(spark, path)


def sink_parquet(spark: SparkSession, tables_dir: str, partition_by=None) -> DataFrame:
    """All bronze rows written unpartitioned as Snappy Parquet and read back."""
    raw = tables.brewery_raw(spark, tables_dir)
    path = new_path(spark, "parquet")
    write_parquet(raw, path, partition_by)
    return read_parquet_tree(spark, path, raw.schema)


def _partitioned_schema(schema: T.StructType, keys) -> T.StructType:
    keys = list(keys)
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([f for f in schema.fields if f.name not in keys] + [by_name[k] for k in keys])


def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot rows written with one directory level per location key
    (in key order, clustered so each directory gets few files), read back
    with declared types."""
    rows = latest_snapshot(tables.brewery_raw(spark, tables_dir))
    path = new_path(spark, "parquet-partitioned")
    write_parquet(rows, path, LOCATION_KEYS, stored=True)
    return read_parquet_tree(spark, path, _partitioned_schema(rows.schema, LOCATION_KEYS))


def sink_parquet_single_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and country written partitioned by the bare key name 'country'."""
    rows = latest_snapshot(tables.brewery_raw(spark, tables_dir)).select("id", "country")
    path = new_path(spark, "parquet-single-key")
    write_parquet(rows, path, "country")
    return read_parquet_tree(spark, path, rows.schema)


SAVE_MODE_DEMO = ("overwrite", "append", "ignore", "error")


def sink_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each save mode does when a second write (the 'micro' rows) meets the
    first write (the latest snapshot) at the same path."""
    rows = latest_snapshot(tables.brewery_raw(spark, tables_dir))
    second = rows.where(F.col("brewery_type") == "micro")
    results = []
    for mode in SAVE_MODE_DEMO:
        path = new_path(spark, f"save-mode-{mode}")
        write_parquet(rows, path, None, mode="overwrite")
        failed = False
        try:
            write_parquet(second, path, None, mode=mode)
        except AnalysisException:
            failed = True
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
        results.append(n.select(F.lit(mode).alias("mode"), "n_rows", F.lit(failed).alias("second_write_failed")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ------------------------------------------------------- reference SQL (DuckDB)

_LATEST = "(SELECT * FROM brewery_raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_raw))"
_NON_KEYS = [f for f in DIRECTORY_FIELDS if f not in LOCATION_KEYS]

ALL_ROWS_SQL = "SELECT * FROM brewery_raw"

PARTITIONED_ROWS_SQL = f"""
SELECT {", ".join(_NON_KEYS)}, snapshot_date, landed_at,
       {", ".join(f"nullif({k}, '') AS {k}" for k in LOCATION_KEYS)}
FROM {_LATEST} l
"""

SINGLE_KEY_ROWS_SQL = f"SELECT id, nullif(country, '') AS country FROM {_LATEST} l"

SAVE_MODE_COUNTS_SQL = f"""
WITH n AS (SELECT count(*) AS n, count(*) FILTER (WHERE brewery_type = 'micro') AS m FROM {_LATEST} l)
SELECT 'overwrite' AS mode, m AS n_rows, false AS second_write_failed FROM n
UNION ALL SELECT 'append', n + m, false FROM n
UNION ALL SELECT 'ignore', n, false FROM n
UNION ALL SELECT 'error', n, true FROM n
"""

SNAPSHOT_FIELDS_SQL = f"""
SELECT {", ".join(f"nullif({f}, '') AS {f}" for f in DIRECTORY_FIELDS)} FROM {_LATEST} l
"""

WRAPPED_NAMES_SQL = f"""
SELECT {", ".join((f"nullif(' \"' || name || '\",' || chr(10) || 'x ', '') AS name" if f == "name" else f"nullif({f}, '') AS {f}") for f in DIRECTORY_FIELDS)}
FROM {_LATEST} l
"""

SILVER_GERMANY_SQL = f"""
SELECT {", ".join(f"nullif({f}, '') AS {f}" for f in DIRECTORY_FIELDS if f not in LOCATION_KEYS and f != "state")},
       snapshot_date, landed_at,
       {", ".join(f"nullif({k}, '') AS {k}" for k in LOCATION_KEYS)}
FROM {_LATEST} l WHERE country = 'Germany'
"""
