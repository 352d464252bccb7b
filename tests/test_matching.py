"""Duplicate clusters against a brute-force union-find, nearby pairs against
brute-force SQL, and the type classifier on held-out rows."""

import os
import re
import unicodedata

from taproom.operators.components import connected_components
from taproom.plans import classifier, matching

from .conftest import duck
from .helpers import assert_same


def _phone(p):
    d = re.sub("[^0-9]", "", p or "")
    return d if len(d) >= 7 else None


def _web(w):
    if w is None:
        return None
    v = re.sub("/+$", "", re.sub("^www\\.", "", re.sub("^[a-z][a-z0-9+.-]*://", "", w.strip().lower())))
    return v or None


def _fold(v):
    if v is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", v).strip().lower()) or None


def _expected_clusters(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = {}
    for r in records:
        keys = [("p", _phone(r.phone)), ("w", _web(r.website_url))]
        if _fold(r.name) and _fold(r.city):
            keys.append(("n", _fold(r.name) + "\0" + _fold(r.city)))
        for k in keys:
            if k[1]:
                groups.setdefault(k, []).append(r.id)
    for ids in groups.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {(i, min(v), len(v)) for v in comps.values() if len(v) > 1 for i in v}


def test_clusters_match_union_find(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    got = {tuple(r) for r in matching.duplicate_brewery_clusters(spark, tables_dir).collect()}
    records = matching._latest_records(spark, tables_dir).collect()
    assert got == _expected_clusters(records)


def test_clusters_link_transitively(spark):
    # Made-up listings: a-b share a phone, b-c a website, c-d name and city.
    rows = [("a", "Alpha", "Bend", "541-555-0101", None), ("b", "Beta", "Bend", "(541) 555 0101", "https://b.example/"),
            ("c", "Gamma  Ales", "Bend", None, "www.B.example"), ("d", "gamma ales", " bend ", None, None),
            ("e", "Solo", "Bend", "123", None)]
    df = spark.createDataFrame(rows, "id string, name string, city string, phone string, website_url string")
    comp = connected_components(matching.link_edges(df))
    assert {tuple(r) for r in comp.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "a")}


def test_components_settle_on_a_long_chain(spark):
    # Ids fall towards one end, where a label would move one link a round.
    links = spark.range(1000).selectExpr("1000 - id as a", "999 - id as b")
    far = links.union(spark.sql("select 5000L, 5001L union all select 7000L, 7000L union all select null, 1L"))
    found = {r["id"]: r["component"] for r in connected_components(far).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 5000: 5000, 5001: 5000, 7000: 7000}


def test_nearby_pairs_match_brute_force(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    assert_same(matching.nearby_brewery_pairs(spark, tables_dir), duck(tables_dir), matching.NEARBY_PAIRS_SQL)


def test_classifier_learns_what_names_tell(spark):
    # Made-up breweries whose names tell the type; the larger class holds three fifths.
    kinds = ["micro", "micro", "micro", "brewpub", "brewpub"]
    words = {"micro": "Small Barrel", "brewpub": "Kitchen Taps"}
    rows = [(str(i), f"{words[kinds[i % 5]]} {i}", "US", "Ohio", f"Town {i % 7}", kinds[i % 5]) for i in range(200)]
    df = classifier.with_tokens(spark.createDataFrame(rows, "id string, name string, country string, state_province string, city string, known_type string"))
    model, to_type = classifier.train_type_model(df.where("int(id) < 150"))
    scored = classifier.predict_types(model, to_type, df.where("int(id) >= 150"))
    assert scored.where("predicted_type = known_type").count() == 50


def test_classifier_predicts_all_snapshots(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    out = classifier.brewery_type_classifier(spark, tables_dir).collect()
    codes = {r[0] for r in spark.read.parquet(f"{tables_dir}/type_codes.parquet").collect()}
    assert {r.predicted_type for r in out} <= codes
    raw = spark.read.parquet(f"{tables_dir}/brewery_raw.parquet")
    assert {r.snapshot_date for r in out} == {r[0] for r in raw.where("brewery_type is null").select("snapshot_date").distinct().collect()}
