"""Clean and merged directories on made-up listings with odd text."""

import datetime

from taproom.plans.directories import curate, merge_listings
from taproom.sources.tables import DIRECTORY_FIELDS


def listings(spark, *rows):
    """Records with the given fields; the others are null. A later row landed later unless it says so."""
    at = lambda n: datetime.datetime(2026, 1, 1, n, tzinfo=datetime.timezone.utc)
    schema = ", ".join(f"{f} string" for f in DIRECTORY_FIELDS) + ", landed_at timestamp"
    return spark.createDataFrame([(*(r.get(f) for f in DIRECTORY_FIELDS), at(r.get("hour", n))) for n, r in enumerate(rows)], schema)


def test_clean_records(spark):
    codes = spark.createDataFrame([("micro", True), ("closed", False)], "type_code string, is_operating boolean")
    rows = listings(
        spark,
        {"id": "1", "name": " Café  Bar\n", "brewery_type": " MICRO", "city": "Köln", "country": "PERU", "latitude": " 1.50", "longitude": "2"},
        {"id": "2", "name": " 　", "brewery_type": "closed", "city": "Köln ", "country": "Peru", "latitude": "91", "longitude": "2"},
        {"id": "3", "name": "007", "brewery_type": "pub", "city": "KÖLN", "country": "Peru ", "latitude": "0", "longitude": "0.0"},
        {"id": "4", "name": "", "city": "", "latitude": "1e3", "longitude": "5"},
        {"id": "5", "city": "b", "state_province": "B", "latitude": "3"},
        {"id": "6", "city": "B", "state_province": "b"},
    )
    found = {r["id"]: r for r in curate(rows, codes).collect()}
    assert len(found) == 6 and (found["1"]["name"], found["2"]["name"], found["3"]["name"], found["4"]["name"]) == ("Café  Bar", None, "007", None)
    assert [(found[i]["brewery_type"], found[i]["is_operating"]) for i in "1234"] == [("micro", True), ("closed", False), (None, None), (None, None)]
    assert {found[i]["city"] for i in "123"} == {"Köln"} and {found[i]["country"] for i in "123"} == {"Peru"}
    assert found["4"]["city"] is None and {found[i]["city"] for i in "56"} == {"B"} == {found[i]["state_province"] for i in "56"}
    assert [(found[i]["latitude"], found[i]["longitude"]) for i in "12345"] == [(1.5, 2.0)] + [(None, None)] * 4


def test_master_records_take_blanks_from_other_listings(spark):
    rows = listings(
        spark,
        {"id": "a", "name": "old", "phone": "1", "city": "Lima", "website_url": "w", "hour": 1},
        {"id": "b", "name": " ", "phone": "", "city": None, "country": "", "hour": 5},
        {"id": "c", "name": "tie", "phone": " ", "brewery_type": "micro ", "hour": 5},
        {"id": "d", "name": None},
    )
    members = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")], "id string, master_id string")
    found = {r["master_id"]: r for r in merge_listings(rows, members).collect()}
    one = found["a"]
    assert one["member_ids"] == ["a", "b", "c"] and (one["name"], one["phone"], one["website_url"], one["brewery_type"]) == ("tie", "1", "w", "micro ")
    assert (one["city"], one["country"]) == (None, "") and found["d"]["name"] is None and found["d"]["member_ids"] == ["d"]
