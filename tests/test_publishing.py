"""Only fetches that pass their checks reach readers."""

import datetime
import json

from taproom.plans.lake import Lake
from taproom.plans.publishing import live_directory, publish_directories
from taproom.workdirs import new_path

PAGES = "request_id long, attempt_id long, url string, page int, per_page int, status int, error string, body string"
RUNS = "attempt_id long, dag_id string, logical_date date, try_number int"
DAY = lambda n: datetime.date(2026, 1, n)


def logs(spark, fetches):
    """Made-up logs: (attempt, feed, day, try, ids of each page of three)."""
    body = lambda ids: json.dumps([{"id": i, "city": "" if i == "a" else "Lima"} for i in ids])
    pages = [(100 * a + n, a, "http://x", n, 3, 200, None, body(ids)) for a, _, _, _, walk in fetches for n, ids in enumerate(walk, 1) if ids is not None]
    return spark.createDataFrame(pages, PAGES), spark.createDataFrame([(a, f, DAY(d), t) for a, f, d, t, _ in fetches], RUNS)


def test_failed_fetches_are_held_back(spark):
    root = new_path(spark, "publish-test")
    first = [
        (1, "f", 1, 1, ["abc", "de"]), (2, "f", 2, 1, ["abc", "def", ""]),  # a fifth more: passes
        (3, "f", 3, 1, ["abc", "cde", ""]), (4, "f", 4, 1, ["abc"]), (5, "f", 5, 1, ["abc", None, "d"]),
        (6, "g", 1, 1, [""]), (7, "g", 2, 1, ["x"]), (8, "g", 2, 2, ["xy"]), (9, "h", 1, 1, ["zz"]),
    ]
    judged = {(r["dag_id"], r["logical_date"].day): (r["attempt_id"], r["n_records"], r["failed_checks"], r["live_date"] and r["live_date"].day)
              for r in publish_directories(spark, *logs(spark, first), root).collect()}
    assert judged == {
        ("f", 1): (1, 5, [], 1), ("f", 2): (2, 6, [], 2), ("f", 3): (3, 6, ["repeated_id"], 2), ("f", 4): (4, 3, ["paging", "volume"], 2),
        ("f", 5): (5, 4, ["paging", "volume"], 2), ("g", 1): (6, 0, [], 1), ("g", 2): (8, 2, [], 2), ("h", 1): (9, 2, ["repeated_id"], None),
    }
    seen = lambda: sorted((r["feed"], r["id"]) for r in live_directory(spark, root).collect())
    assert seen() == [("f", c) for c in "abcdef"] + [("g", "x"), ("g", "y")]
    gold = spark.read.parquet(Lake(root).gold).collect()
    assert sorted((r["city"] or "", r["count_breweries"]) for r in gold) == [("", 1), ("Lima", 7)]
    held = spark.read.parquet(Lake(root).zone("held_back"))
    assert {(r["dag_id"], r["logical_date"].day, tuple(r["failed_checks"])) for r in held.collect()} == {(f, d, tuple(c[2])) for (f, d), c in judged.items() if c[2]}
    assert held.count() == 6 + 3 + 4 + 2

    # The next day's log alone: f gets a new directory, g a bad one, and an older day of f no longer counts.
    later = [(11, "f", 6, 1, ["pq"]), (12, "g", 3, 1, ["xxy", ""]), (13, "f", 1, 3, ["old", ""])]
    publish_directories(spark, *logs(spark, later[1:]), root)
    assert seen() == [("f", c) for c in "abcdef"] + [("g", "x"), ("g", "y")]
    publish_directories(spark, *logs(spark, later[:1]), root)
    assert seen() == [("f", "p"), ("f", "q"), ("g", "x"), ("g", "y")]
