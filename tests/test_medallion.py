"""The lake job on hand-made payloads: golden groups, failures and plan shape."""

import json

import pytest
from pyspark.errors import AnalysisException

from taproom.operators import attempts as att
from taproom.operators.http import accept_responses, http_decision
from taproom.sinks.files import write_parquet
from taproom.workdirs import new_path

# A made-up feed page with awkward records; the expected gold is hand-computed.
EDGE_PAGE = [
    {"id": "1", "name": "Plain", "brewery_type": "micro", "city": "Bend", "state_province": "Oregon", "postal_code": "00701", "country": "US", "state": "Oregon"},
    {"id": "1", "name": "Plain", "brewery_type": "micro", "city": "Bend", "state_province": "Oregon", "postal_code": "00701", "country": "US", "state": "Oregon"},
    {"id": "2", "name": "The \"Tap\", Inc.\nAnnex", "brewery_type": "micro", "city": "Bend", "state_province": "Oregon", "country": "US", "state": "OR"},
    {"id": "3", "name": "Case", "brewery_type": "Micro", "city": "Bend", "state_province": "Oregon", "country": "US"},
    {"id": "4", "name": "Padded", "brewery_type": "micro", "city": " Bend ", "state_province": "Oregon", "country": "US"},
    {"id": "5", "name": "Null", "brewery_type": "micro", "city": None, "state_province": "Oregon", "country": "US"},
    {"id": "6", "name": "Empty", "brewery_type": "micro", "city": "", "state_province": "Oregon", "country": "US"},
    {"id": "7", "name": "Absent", "brewery_type": "micro", "state_province": "Oregon", "country": "US"},
    {"id": "8", "name": "Path", "brewery_type": "pub", "city": "Zürich/A=50%", "state_province": "ZH", "country": "CH"},
]
EXPECTED_GOLD = {
    ("micro", "US", "Oregon", "Bend", 3),
    ("Micro", "US", "Oregon", "Bend", 1),
    ("micro", "US", "Oregon", " Bend ", 1),
    ("micro", "US", "Oregon", None, 3),
    ("pub", "CH", "ZH", "Zürich/A=50%", 1),
}
PAGES_SCHEMA = ("request_id bigint, attempt_id bigint, url string, page int, per_page int, "
                "status int, body string, error string")


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_attempt_outcomes(spark):
    rows = [
        (1, 1, "u", 1, 2, 200, '[{"id": "a"}, {"id": "b"}]', None),
        (2, 1, "u", 2, 2, 200, '[{"id": "b"}]', None),
        (3, 2, "u", 1, 2, 204, "", None),
        (4, 3, "u", 1, 2, 503, "<html>", None),
        (5, 4, "u", 1, 2, None, None, "timeout"),
        (6, 5, "u", 1, 2, 200, '{"message": "slow down"}', None),
    ]
    parsed = att.parse_pages(_pages(spark, rows))
    outcomes = {r.attempt_id: (r.outcome, r.reason) for r in att.attempt_outcomes(parsed).collect()}
    assert outcomes[1] == ("accepted", None)
    assert outcomes[2][0] == "skipped"
    assert outcomes[3] == ("rejected", "page 1: HTTP 503")
    assert outcomes[4] == ("rejected", "page 1: no response: timeout")
    assert outcomes[5] == ("rejected", "page 1: body not_array")
    bronze = att.bronze_records(parsed).collect()
    assert [(r.page, r.position, r.id) for r in sorted(bronze)] == [(1, 1, "a"), (1, 2, "b"), (2, 1, "b")]


def test_failed_request_raises_with_url(spark):
    pages = _pages(spark, [(1, 1, "https://feed.example/p1", 1, 20, 404, "", None)])
    with pytest.raises(Exception, match="HTTP 404 from https://feed.example/p1"):
        accept_responses(pages).collect()
    skipped = _pages(spark, [(1, 1, "u", 1, 20, 204, "", None)])
    assert accept_responses(skipped).count() == 0
    decisions = spark.createDataFrame([(200,), (204,), (404,), (503,), (None,), (302,)], "status int")
    assert [r[0] for r in decisions.select(http_decision()).collect()] == [
        "accept", "skip", "fail", "fail", "fail", "skip"]


def test_keys_stay_text(spark):
    df = spark.createDataFrame([("a", "007"), ("b", "7"), ("c", None)], "id string, city string")
    path = new_path(spark, "keys")
    write_parquet(df, path, "city")
    back = spark.read.schema(df.schema).parquet(path)
    assert sorted((r.id, r.city) for r in back.collect()) == [("a", "007"), ("b", "7"), ("c", None)]


def test_save_mode_error_keeps_first_write(spark):
    df = spark.createDataFrame([("a",), ("b",)], "id string")
    path = new_path(spark, "modes")
    write_parquet(df, path)
    with pytest.raises(AnalysisException):
        write_parquet(df.limit(1), path, mode="error")
    assert spark.read.parquet(path).count() == 2
