"""Snapshot and table writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taproom.sources.files import CSV_OPTIONS

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def partition_list(partition_by: str | Sequence[str] | None) -> list[str]:
    """None, [] or '' mean unpartitioned; a bare name is a list of one key."""
    if not partition_by:
        return []
    if isinstance(partition_by, str):
        return [partition_by]
    return list(partition_by)


# Multi-line CSV files cannot be split on read, so part files are capped.
CSV_RECORDS_PER_FILE = 1_000_000


def write_csv_snapshot(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
    records_per_file: int = CSV_RECORDS_PER_FILE,
) -> None:
    """Write a CSV snapshot with a header row and no index column.

    Leading and trailing white space is kept, quotes are doubled and newlines
    stay inside quoted fields, so the snapshot reads back unchanged. Each part
    file holds at most ``records_per_file`` rows, so reading the snapshot (one
    task per file) keeps its parallelism as the snapshot grows.
    """
    keys = partition_list(partition_by)
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", records_per_file)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.csv(path)


#: A task writes about so many directories, and a file about so many rows, at most.
FOLDERS_PER_TASK = 100
ROWS_PER_FILE = 1_000_000


def cluster_by_folder(df: DataFrame, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deal the rows of a stored table over tasks for a write with very many directories.

    A directory or file costs time to make, however little it holds. So the number of
    tasks follows that of the directories as well as the rows, and each task gets
    neighbouring ones: the levels above them are made about once, not by every task.
    A directory gets one file for each ``rows_per_file`` rows. Reads ``df`` three times.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    folders, rows, most = sizes.agg(F.count(F.lit(1)), F.sum("_rows"), F.max("_rows")).first()
    if not folders:
        return df
    spread = min(folders, df.sparkSession.sparkContext.defaultParallelism)
    tasks = max(spread, folders // FOLDERS_PER_TASK, rows // rows_per_file)
    if most <= rows_per_file:
        return df.repartitionByRange(tasks, *keys)
    # At most one row here for each rows_per_file rows of the table, so it is small.
    large = F.broadcast(sizes.where(F.col("_rows") > rows_per_file).toDF(*[f"_{k}" for k in keys], "_rows"))
    same = [df[k].eqNullSafe(large[f"_{k}"]) for k in keys]
    part = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("_rows") / rows_per_file))
    split = df.join(large, same, "left").select(*[df[c] for c in df.columns], F.coalesce(part, F.lit(0)).alias("_part"))
    return split.repartitionByRange(tasks, *keys, "_part").drop("_part")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | Sequence[str] | None = None,
    mode: str = "overwrite",
    tasks: int | None = None,
    overwrite_partitions: str = "static",
    stored: bool = False,
) -> None:
    """Write Snappy Parquet, optionally with one directory level per key.

    Before a partitioned write the rows are clustered by the keys, so each
    directory gets few files: by default with the ``rebalance`` hint, which
    lets adaptive execution size the tasks and split a hot key over several;
    with an explicit task count; or, if ``stored`` says that the rows are cheap
    to read again, as `cluster_by_folder` does. ``overwrite_partitions`` is 'static'
    (an overwrite replaces the whole tree) or 'dynamic' (it replaces only the
    partitions being written).
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    keys = partition_list(partition_by)
    if keys:
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"partition keys {missing} are not columns of {df.columns}")
        if len(keys) >= len(df.columns):
            raise ValueError("at least one column must remain outside the partition keys")
        if tasks:
            df = df.repartition(tasks, *keys)
        else:
            df = cluster_by_folder(df, keys) if stored else df.hint("rebalance", *keys)
    writer = (
        df.write.mode(mode)
        .option("compression", "snappy")
        .option("partitionOverwriteMode", overwrite_partitions)
    )
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)
