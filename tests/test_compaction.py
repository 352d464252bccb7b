"""Compaction: fewer files, the same rows, and a full table for readers at any time."""

import re

import pytest

from taproom.operators.compaction import compact_newest, newest_version, next_version
from taproom.workdirs import new_path


def _files(spark, path):
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(path).count()


def test_readers_find_a_full_table_while_it_is_compacted(spark):
    root = new_path(spark, "versions")
    with pytest.raises(FileNotFoundError):
        newest_version(spark, root)
    rows = spark.range(200).selectExpr("id", "if(id % 3 = 0, null, concat('k', id % 3)) k")
    rows.repartition(8).write.partitionBy("k").parquet(next_version(spark, root))
    first = newest_version(spark, root)
    # A write that was stopped: it has a file but no mark of completion.
    stopped = next_version(spark, root)
    rows.limit(5).write.partitionBy("k").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert newest_version(spark, root) == first

    compacted = compact_newest(spark, root, rows.schema, ["k"])
    assert newest_version(spark, root) == compacted not in (first, stopped)
    read = spark.read.schema(rows.schema).parquet(compacted)
    assert sorted(map(str, read.collect())) == sorted(map(str, rows.collect()))
    assert _files(spark, compacted) == 3 < _files(spark, first)
    assert spark.read.schema(rows.schema).parquet(first).count() == 200


def test_many_small_directories_are_written_by_several_tasks(spark):
    root = new_path(spark, "small-directories")
    rows = spark.range(40).selectExpr("id", "concat('k', id) k")
    rows.write.partitionBy("k").parquet(next_version(spark, root))
    files = spark.read.parquet(compact_newest(spark, root, rows.schema, ["k"])).inputFiles()
    assert len(files) == 40
    assert len({re.search(r"/part-(\d+)", f)[1] for f in files}) > 1
