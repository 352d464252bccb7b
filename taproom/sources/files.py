"""File scans that keep directory values exactly as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# One CSV dialect for writing and reading snapshots: quotes doubled, newlines
# kept inside quoted fields, no trimming, empty and null both as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_csv_snapshot(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV snapshot whose first line names the columns.

    Without a schema every column is a string (no inference). Multi-line
    files cannot be split, so parallelism comes from the number of part files.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet_tree(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a (possibly partitioned) Parquet tree.

    With a declared schema the partition keys keep the declared types (text
    stays text: '007' is not 7), and filters on keys prune directories.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Characters Spark escapes as %XX in partition directory names.
_ESCAPED = {chr(c) for c in range(0x01, 0x20)} | set("\"#%'*/:=?\\\x7f{[]^")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dir_value(value) -> str:
    """A key value as it appears in a partition directory name."""
    if value is None or value == "":
        return NULL_PARTITION
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))


def read_partitions(
    spark: SparkSession, root: str, schema: StructType, partition_by, equals: dict
) -> DataFrame:
    """Read only the partition directories whose keys equal the given values.

    The path is a glob down to the deepest given key, with the escaped value at
    each given level and a wildcard at the others, so only matching directories
    are listed; the ``basePath`` option keeps the keys as columns. The equality
    is also applied as a filter, so the result is exact whatever the listing.
    Without a matching directory there are no rows.
    """
    from pyspark.sql import functions as F

    keys = list(partition_by)
    unknown = set(equals) - set(keys)
    if unknown:
        raise ValueError(f"{sorted(unknown)} are not partition keys {keys}")
    levels = [f"{k}={partition_dir_value(equals[k])}" if k in equals else f"{k}=*" for k in keys]
    deepest = max((n for n, k in enumerate(keys, 1) if k in equals), default=0)
    glob = "/".join([root.rstrip("/"), *levels[:deepest]])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(glob)
    for k, v in equals.items():
        df = df.where(F.col(k).isNull() if v is None else F.col(k) == v)
    return df
