"""Compact a partitioned Parquet tree: few large files per partition directory.

A compacted table lives in numbered folders under one root. A version counts once
its write is complete, which Spark marks with one ``_SUCCESS`` file at the end.
Readers take the newest complete version and so always find a full table, also
while the next one is written and on object stores, which can't rename folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taproom.functions.paths import directory_of, file_key
from taproom.workdirs import materialize

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
#: A task writes about so many files at most.
FILES_PER_TASK = 500


def partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and data files per partition directory, from a distributed listing
    (file contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).select("path", "length"))
    return files.groupBy(directory_of(file_key(F.col("path"), False)).alias("_dir")).agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))


def compact_tree(spark: SparkSession, source: str, target: str, schema: T.StructType,
                 partition_by: Sequence[str], target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Rewrite the tree at ``source`` into ``target`` with ceil(bytes / target_bytes)
    files per partition directory: one file for every directory below the
    target size. Rows are unchanged; big directories are split by a hash of
    the row, so no task writes more than about ``target_bytes``.

    Small files cost time for each file, not for their bytes, so the number of
    tasks follows both."""
    keys = list(partition_by)
    rows = spark.read.schema(schema).parquet(source).withColumn(
        "_dir", directory_of(file_key(F.input_file_name(), True)))
    sizes = materialize(partition_sizes(spark, source).select(
        "_dir", "bytes", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).alias("_n")))
    files, size = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).head()
    tasks = max(1, min(files, spark.sparkContext.defaultParallelism), files // FILES_PER_TASK, size // target_bytes)
    salted = rows.join(sizes.select("_dir", "_n"), "_dir", "left").withColumn(
        "_part", F.pmod(F.xxhash64(*schema.fieldNames()), F.coalesce(F.col("_n"), F.lit(1))))
    out = salted.repartition(tasks, *keys, "_part").drop("_dir", "_n", "_part")
    (out.write.mode("errorifexists").option("compression", "snappy").partitionBy(*keys).parquet(target))


def _versions(spark: SparkSession, root: str, inside: str = "") -> list[str]:
    """The version folders under ``root``, oldest first; only those that hold ``inside`` if it is given."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/v*{inside}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [f.getPath() for f in found]
    return sorted(str((p.getParent() if inside else p).getName()) for p in paths)


def newest_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version of the table at ``root``."""
    complete = _versions(spark, root, "/_SUCCESS")
    if not complete:
        raise FileNotFoundError(f"{root} has no complete version")
    return f"{root}/{complete[-1]}"


def next_version(spark: SparkSession, root: str) -> str:
    """The folder to write the next version to; unfinished ones are never written again."""
    begun = _versions(spark, root)
    return f"{root}/v{int(begun[-1][1:]) + 1 if begun else 1:010d}"


def compact_newest(spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str],
                   target_bytes: int = DEFAULT_TARGET_BYTES) -> str:
    """Write the newest version of a table anew in large files, as its next version;
    returns that folder. Older versions stay for readers that have begun."""
    compact_tree(spark, newest_version(spark, root), target := next_version(spark, root), schema, partition_by, target_bytes)
    return target
