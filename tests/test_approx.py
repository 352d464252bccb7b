"""Approximate jobs against exact answers, within their stated error bounds."""

import os

import pytest

from taproom.plans import analytics

from .conftest import duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip("no tables")
    return d


def test_distinct_ids_within_five_percent(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(
        "SELECT country, count(DISTINCT id) FROM brewery_raw GROUP BY country").fetchall())
    got = {r.country: r.est_ids for r in analytics.approx_distinct_breweries_by_country(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_heavy_hitter_cities(spark, tables_dir):
    con = duck(tables_dir)
    counts = dict(con.execute("SELECT city, count(*) FROM brewery_raw WHERE city IS NOT NULL GROUP BY city").fetchall())
    total = sum(counts.values())
    got = {r.city: r.est_rows for r in analytics.approx_top_cities(spark, tables_dir).collect()}
    for city, n in counts.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.005 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.005 * total


def test_latency_quantiles_rank_error(spark, tables_dir):
    con = duck(tables_dir)
    rows = con.execute("""
        SELECT regexp_extract(url, '^[a-z]+://([^/:?#]+)', 1) AS feed, elapsed_ms
        FROM (SELECT DISTINCT ON (request_id) * FROM api_pages) p WHERE elapsed_ms IS NOT NULL""").fetchall()
    by_feed = {}
    for feed, ms in rows:
        by_feed.setdefault(feed, []).append(ms)
    out = {r.feed: r for r in analytics.approx_latency_percentiles(spark, tables_dir).collect()}
    assert set(out) == set(by_feed)
    for feed, values in by_feed.items():
        r = out[feed]
        assert r.n_requests == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            frac = sum(x <= v for x in values) / len(values)
            assert abs(frac - q) <= 0.01 or (min(values) <= v <= max(values) and
                                              sum(x < v for x in values) / len(values) <= q <= frac)
