"""Missed feed days are rerun with the pages fetched for them since."""

import datetime
import json

from taproom.plans.catchup import rerun_missed_days
from taproom.plans.lake import Lake
from taproom.plans.scheduler import catchup_rerun, missed_days, missed_run_catchup
from taproom.workdirs import new_path

from .helpers import rows_of


def test_missed_days_are_rerun_once(spark):
    # Made-up log of one feed: day 1 is complete, 2 and 3 have no run, 4 stopped after its fetch, 5 has no run, 6 is complete.
    day = lambda n: datetime.date(2026, 1, n)
    runs = [(n * 10 + k, "feed", task, day(n), 1, "success") for n in (1, 6) for k, task in enumerate(("fetch_pages", "convert_to_silver", "build_gold"))]
    runs += [(40, "feed", "fetch_pages", day(4), 1, "success"), (41, "feed", "convert_to_silver", day(4), 1, "failed")]
    late = [(20, "feed", "fetch_pages", day(2), 1, "success"), (30, "feed", "fetch_pages", day(3), 1, "success"), (50, "feed", "fetch_pages", day(5), 1, "failed"), (42, "feed", "fetch_pages", day(4), 2, "success")]
    kind = "attempt_id long, dag_id string, task_id string, logical_date date, try_number int, state string"
    found = lambda n: json.dumps([{"id": str(k), "city": "", "country": "Peru"} for k in range(n)])
    pages = [(a, a, 1, s, None, b) for a, s, b in [(10, 200, found(1)), (20, 200, found(2)), (30, 204, ""), (40, 200, found(4)), (42, 200, found(9)), (50, 500, "{}"), (60, 200, found(6))]]
    runs, late = spark.createDataFrame(runs, kind), spark.createDataFrame(late, kind)
    pages = spark.createDataFrame(pages, "request_id long, attempt_id long, page int, status int, error string, body string")

    lake = Lake(new_path(spark, "catchup-test"))
    for _ in range(2):
        left = rerun_missed_days(spark, missed_days(runs), runs, late, pages, lake)
        assert [r["logical_date"] for r in left.collect()] == [day(5)]
        gold = spark.read.parquet(lake.gold).orderBy("logical_date").collect()
        assert [(r["logical_date"], r["attempt_id"], r["city"], r["count_breweries"]) for r in gold] == [
            (day(2), 20, None, 2), (day(3), 20, None, 2), (day(4), 40, None, 4)]


def test_a_second_catch_up_changes_nothing(spark, data_root):
    tables_dir, root = f"{data_root}/odd", new_path(spark, "catchup-test")
    first = missed_run_catchup(spark, tables_dir, root)
    gold = rows_of(catchup_rerun(spark, tables_dir, root))
    later = missed_run_catchup(spark, tables_dir, root)
    assert later.count() < first.count() and later.exceptAll(first).count() == 0
    assert gold and rows_of(catchup_rerun(spark, tables_dir, root)) == gold
    assert later.exceptAll(spark.read.parquet(f"{Lake(root).reports}/incomplete_days")).count() == 0
