"""Feeds are fetched page by page from local documents, as from any other URL."""

import json

import pytest

from taproom.plans.fetching import fetch_feeds, read_feeds
from taproom.plans.lake import Lake
from taproom.workdirs import new_path


def serve(folder, feed, *pages):
    """Write made-up pages, each a list of records or a text, so that a file URL with a query finds them."""
    for n, page in enumerate(pages, 1):
        (folder / f"{feed}?page={n}&per_page=2").write_text(page if isinstance(page, str) else json.dumps(page), encoding="utf-8")


@pytest.fixture
def feeds(spark, tmp_path):
    rows = lambda *names: spark.createDataFrame([(n, f"file://{tmp_path}/{n}?page=1&per_page=2", 2) for n in names], "feed string, url string, per_page int")
    return tmp_path, rows


def landed(df):
    return sorted((r["feed"], r["page"], r["position"], r["id"], r["city"]) for r in df.collect())


def test_pages_are_walked_to_the_first_short_one(spark, feeds):
    folder, rows = feeds
    one = lambda n, **more: {"id": f"b{n}"} | more
    serve(folder, "full", [one(1, city=""), one(2, city=None)], [one(3), one(2, city="é,\n\"x\"")], [], [one(9)])
    serve(folder, "short", [one(4, city="\\N")], [one(9)])
    serve(folder, "none", [])
    root = new_path(spark, "fetch-test")
    stored = landed(fetch_feeds(spark, rows("full", "short", "none"), root))
    assert stored == [("full", 1, 1, "b1", ""), ("full", 1, 2, "b2", None), ("full", 2, 1, "b3", None), ("full", 2, 2, "b2", "é,\n\"x\""), ("short", 1, 1, "b4", "\\N")]
    log = spark.read.parquet(f"{Lake(root).reports}/fetch_log").collect()
    assert sorted((r["feed"], r["page"], r["status"]) for r in log) == [("full", 1, 200), ("full", 2, 200), ("full", 3, 200), ("none", 1, 200), ("short", 1, 200)]

    # A later fetch replaces only the feeds it asks for, also by nothing.
    serve(folder, "full", [])
    assert landed(fetch_feeds(spark, rows("full"), root)) == [("short", 1, 1, "b4", "\\N")]


@pytest.mark.parametrize("page, named", [("{broken", "invalid_json"), ('{"message": "x"}', "not_array"), (None, "no response")])
def test_a_bad_response_stops_the_job_and_leaves_bronze(spark, feeds, page, named):
    folder, rows = feeds
    root = new_path(spark, "fetch-test")
    serve(folder, "good", [{"id": "old"}])
    before = landed(fetch_feeds(spark, rows("good"), root))
    serve(folder, "good", [{"id": "new"}])
    serve(folder, "bad", [{"id": "x"}, {"id": "y"}], *([page] if page else []))
    with pytest.raises(Exception, match=named) as caught:
        fetch_feeds(spark, rows("good", "bad"), root)
    assert f"{folder}/bad?page=2&per_page=2" in str(caught.value)
    assert landed(read_feeds(spark, root)) == before
    assert spark.read.parquet(f"{Lake(root).reports}/fetch_log").where("feed = 'bad'").count() == 2


@pytest.mark.parametrize("status", [204, 404])
def test_other_statuses(spark, feeds, status, monkeypatch):
    """Files have no status, so the log of a walk that met one is made up here."""
    folder, rows = feeds
    root = new_path(spark, "fetch-test")
    serve(folder, "a", [{"id": "old"}])
    before = landed(fetch_feeds(spark, rows("a"), root))
    walked = [("a", 1, "http://a/?page=1", 200, '[{"id": "new"}]'), ("a", 2, "http://a/?page=2", status, ""), ("b", 1, "http://b/?page=1", 200, '[{"id": "b"}]')]
    log = spark.createDataFrame(walked, "feed string, page int, url string, status int, body string").selectExpr("*", "cast(null as string) as error", "current_timestamp() as requested_at")
    monkeypatch.setattr("taproom.plans.fetching.walk_pages", lambda *_: log)
    if status == 404:
        with pytest.raises(Exception, match="HTTP 404 from http://a/[?]page=2"):
            fetch_feeds(spark, rows("a", "b"), root)
        assert landed(read_feeds(spark, root)) == before
    else:
        assert landed(fetch_feeds(spark, rows("a", "b"), root)) == before + [("b", 1, 1, "b", None)]
        skips = spark.read.parquet(f"{Lake(root).reports}/fetch_skips").collect()
        assert [(r["feed"], r["url"], r["reason"]) for r in skips] == [("a", "http://a/?page=2", "HTTP 204")]
