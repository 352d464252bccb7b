"""Scanned and listed paths of the same file compare equal, awkward keys included."""

from pyspark.sql import functions as F

from taproom.functions.paths import directory_of, file_key
from taproom.operators.compaction import partition_sizes
from taproom.workdirs import new_path


def test_scan_and_listing_paths_agree(spark):
    path = new_path(spark, "paths")
    # Made-up key values with characters that partition paths escape.
    rows = [("a", "Zürich/A=50% x"), ("b", "a+b"), ("c", "plain")]
    spark.createDataFrame(rows, "id string, city string").write.partitionBy("city").parquet(path)
    scanned = {r[0] for r in spark.read.parquet(path).select(
        directory_of(file_key(F.input_file_name(), True))).collect()}
    listed = {r[0] for r in partition_sizes(spark, path).select("_dir").collect()}
    assert scanned == listed and len(listed) == 3


def test_read_partitions_lists_only_matching_dirs(spark):
    from taproom.sources.files import read_partitions

    path = new_path(spark, "glob")
    # Made-up key values, including characters that directory names escape.
    rows = [("a", "Zürich/A=50% x", "micro"), ("b", "Zürich/A=50% x", "pub"), ("c", "Bend", "micro"),
            ("d", None, "micro"), ("e", "a*b[1]", "nano")]
    df = spark.createDataFrame(rows, "id string, city string, kind string")
    df.write.partitionBy("kind", "city").parquet(path)
    schema = df.select("id", "kind", "city").schema
    got = read_partitions(spark, path, schema, ["kind", "city"], {"city": "Zürich/A=50% x"})
    assert sorted(r.id for r in got.collect()) == ["a", "b"]
    assert all("Z" in f for f in got.inputFiles())
    assert [r.id for r in read_partitions(spark, path, schema, ["kind", "city"], {"city": "a*b[1]"}).collect()] == ["e"]
    assert [r.id for r in read_partitions(spark, path, schema, ["kind", "city"], {"city": None}).collect()] == ["d"]
