"""Rows split by type: every row lands in one of the two tables."""

from taproom.plans.quality import split_by_type
from taproom.workdirs import new_path


def test_valid_and_quarantined_rows_equal_the_input(spark):
    rows = spark.createDataFrame(
        [("a", "micro"), ("a", "micro"), ("b", " Micro "), ("c", ""), ("d", None), ("e", "castle")], "id string, brewery_type string")
    root = new_path(spark, "split")
    split_by_type(rows, spark.createDataFrame([("micro",)], "_code string"), f"{root}/valid", f"{root}/quarantine")
    assert [tuple(r) for r in spark.read.parquet(f"{root}/valid").collect()] == [("a", "micro")] * 2
    assert {tuple(r) for r in spark.read.parquet(f"{root}/quarantine").collect()} == {
        ("b", " Micro ", "fixable", "micro"), ("c", "", "missing", None), ("d", None, "missing", None), ("e", "castle", "unknown", None)}
