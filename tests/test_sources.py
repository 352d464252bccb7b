"""The REST data source on local files, and empty inputs through the lake job."""

import glob
import os
import re
import tempfile

import pytest
from taproom.sinks.files import cluster_by_folder, write_parquet
from taproom.workdirs import new_path


def test_csv_rows_shorter_or_longer_than_header(spark):
    from taproom.sources.files import read_csv_snapshot

    folder = tempfile.mkdtemp(prefix="ragged-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name,city\n1,Alpha\n2,Beta,Bend,extra\n3,\"Gamma, \"\"G\"\"\",\n")
    rows = sorted(tuple(r) for r in read_csv_snapshot(spark, folder).collect())
    assert rows == [("1", "Alpha", None), ("2", "Beta", "Bend"), ("3", 'Gamma, "G"', None)]


def test_all_null_key_stays_text(spark):
    from taproom.sinks.files import write_parquet
    from taproom.sources.files import read_parquet_tree

    df = spark.createDataFrame([("a", None), ("b", None)], "id string, city string")
    path = new_path(spark, "null-key")
    write_parquet(df, path, ["city"])
    back = read_parquet_tree(spark, path, df.schema)
    assert dict(back.dtypes)["city"] == "string"
    assert sorted(tuple(r) for r in back.collect()) == [("a", None), ("b", None)]


def _tasks_by_folder(path, levels):
    """The tasks that wrote below each directory that is ``levels`` deep."""
    found = {}
    for file in glob.glob(f"{path.removeprefix('file:')}/**/part-*.parquet", recursive=True):
        folder = "/".join(file.split("/")[:-1][-2:][:levels])
        found.setdefault(folder, []).append(re.search(r"/part-(\d+)", file)[1])
    return found


def test_many_small_folders_are_shared_out_among_tasks(spark):
    df = spark.range(1200).selectExpr("id", "concat('s', id % 20) AS state", "concat('c', id % 400) AS city")
    write_parquet(df, path := new_path(spark, "many-folders"), ["state", "city"], stored=True)
    cities, states = _tasks_by_folder(path, 2), _tasks_by_folder(path, 1)
    assert len(cities) == 400 and all(len(tasks) == 1 for tasks in cities.values())
    tasks = {t for written in cities.values() for t in written}
    assert len(tasks) >= 4
    # Neighbours go to the same task, so only one state for each task lies across two of them.
    assert sum(len(set(written)) for written in states.values()) <= 20 + len(tasks)
    assert sorted(spark.read.schema(df.schema).parquet(path).collect()) == sorted(df.collect())


def test_large_folders_are_split_over_tasks(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 900, null, 'a') AS state", "if(id < 900, 'x', concat('c', id % 10)) AS city")
    clustered = cluster_by_folder(df, ["state", "city"], rows_per_file=100)
    assert clustered.columns == df.columns
    clustered.write.partitionBy("state", "city").parquet(path := new_path(spark, "large-folder"))
    files = _tasks_by_folder(path, 2)
    assert len(files) == 11 and len(files.pop("state=__HIVE_DEFAULT_PARTITION__/city=x")) > 4
    assert all(len(tasks) == 1 for tasks in files.values())
    assert spark.read.schema(df.schema).parquet(path).exceptAll(df).count() == 0
    assert clustered.count() == 1000
