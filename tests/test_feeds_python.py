"""Feed jobs whose values are JSON literals, checked against plain Python over
the same logged pages (an independent per-row implementation)."""

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from taproom.plans import feeds
from taproom.sources.tables import DIRECTORY_FIELDS


class _Lit(str):
    pass


def _no_constants(name):
    raise ValueError(name)


def _parse(body):
    if body is None or body.strip() == "":
        return "empty", None, None
    try:
        v = json.loads(body, parse_float=_Lit, parse_int=_Lit, parse_constant=_no_constants)
    except ValueError:
        return "invalid_json", None, None
    if not isinstance(v, list):
        return "not_array", None, None
    if not all(isinstance(e, dict) for e in v):
        return "non_object_element", len(v), None
    return None, len(v), v


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str.__str__(v)
    if v is True or v is False:
        return "true" if v else "false"
    return json.dumps(json.loads(json.dumps(v)), separators=(",", ":"), ensure_ascii=False)


def _pages(tables_dir):
    p = pd.read_parquet(f"{tables_dir}/api_pages.parquet").drop_duplicates("request_id")
    p["status"] = p["status"].astype("Int64")
    parsed = [_parse(b) for b in p["body"]]
    p["problem"] = [x[0] for x in parsed]
    p["n"] = [x[1] for x in parsed]
    p["elements"] = [x[2] for x in parsed]
    return p


def _outcomes(p):
    out = {}
    for aid, g in p.groupby("attempt_id"):
        if (g["status"] == 204).fillna(False).any():
            out[aid] = "skipped"
        elif g["status"].isna().any() or (g["status"] != 200).any() or g["problem"].notna().any():
            out[aid] = "rejected"
        else:
            out[aid] = "accepted"
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip("no tables")
    return d


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def test_json_records_to_rows(spark, tables_dir):
    p = _pages(tables_dir)
    p = p[(p["status"] == 200).fillna(False) & p["problem"].isna()]
    df = feeds.json_records_to_rows(spark, tables_dir)
    fields = df.columns[2:]
    expected = [(r.request_id, i, *[_text(e.get(f)) for f in fields])
                for r in p.itertuples() for i, e in enumerate(r.elements, 1)]
    assert sorted(map(tuple, df.collect()), key=_key) == sorted(expected, key=_key)
    assert fields == sorted(fields)


def test_json_field_discovery(spark, tables_dir):
    p = _pages(tables_dir)
    p = p[(p["status"] == 200).fillna(False) & p["problem"].isna()]
    stats = defaultdict(lambda: [0, 0, set()])
    for els in p["elements"]:
        for e in els:
            for k, v in e.items():
                s = stats[k]
                s[0] += 1
                s[1] += v is None
                s[2].add("null" if v is None else "boolean" if isinstance(v, bool) else "number"
                         if isinstance(v, _Lit) else "string" if isinstance(v, str) else "array"
                         if isinstance(v, list) else "object")
    expected = sorted((k, s[0], s[1], sorted(s[2])) for k, s in stats.items())
    got = sorted((r.field, r.n_records, r.n_null, list(r.json_types))
                 for r in feeds.json_field_discovery(spark, tables_dir).collect())
    assert got == expected


def test_body_quarantine(spark, tables_dir):
    p = _pages(tables_dir)
    bad = p[(p["status"] == 200).fillna(False) & p["problem"].notna()]
    expected = sorted((r.request_id, r.attempt_id, r.url, r.problem, 0 if r.body is None else len(r.body))
                      for r in bad.itertuples())
    assert _rows(feeds.body_quarantine(spark, tables_dir)) == expected


def test_fetch_attempt_audit_and_paging(spark, tables_dir):
    p = _pages(tables_dir)
    outcome = _outcomes(p)
    audit = {r.attempt_id: r for r in feeds.fetch_attempt_audit(spark, tables_dir).collect()}
    paging = {r.attempt_id: r for r in feeds.paging_completeness(spark, tables_dir).collect()}
    assert set(audit) == set(outcome) == set(paging)
    for aid, g in p.groupby("attempt_id"):
        a = audit[aid]
        ok200 = g[(g["status"] == 200).fillna(False) & g["n"].notna()]
        assert (a.n_requests, a.n_records, a.outcome) == (len(g), int(ok200["n"].sum()), outcome[aid])
        assert a.total_elapsed_ms == int(g["elapsed_ms"].fillna(0).sum())
        pages = set(g["page"])
        mx = max(pages)
        missing = [i for i in range(1, mx + 1) if i not in pages]
        is_arr = (g["status"] == 200).fillna(False) & g["n"].notna()
        full = is_arr & (g["n"] == g["per_page"])
        below_full = full[g["page"] < mx].all()
        last = g[g["page"] == mx]
        last_ok = ((last["status"] == 200).fillna(False) & last["n"].notna() & (last["n"] < last["per_page"])).all()
        q = paging[aid]
        assert (q.n_pages, q.max_page, list(q.missing_pages)) == (len(pages), mx, missing)
        assert q.complete == bool(not missing and below_full and last_ok)


def test_cross_page_duplicates(spark, tables_dir):
    p = _pages(tables_dir)
    outcome = _outcomes(p)
    seen = defaultdict(list)
    for r in p.itertuples():
        if outcome[r.attempt_id] == "accepted":
            for e in r.elements:
                if e.get("id") is not None:
                    seen[(r.attempt_id, e["id"])].append(r.page)
    expected = sorted((a, i, len(pg), sorted(set(pg))) for (a, i), pg in seen.items() if len(pg) > 1)
    got = sorted((r.attempt_id, r.id, r.n_occurrences, list(r.pages))
                 for r in feeds.cross_page_duplicates(spark, tables_dir).collect())
    assert got == expected


def test_filter_http_status(spark, tables_dir):
    p = _pages(tables_dir)

    def decide(s):
        if pd.isna(s) or 400 <= s <= 599:
            return "fail"
        return "accept" if s == 200 else "skip"

    expected = sorted((r.request_id, None if pd.isna(r.status) else int(r.status), decide(r.status))
                      for r in p.itertuples())
    assert sorted(tuple(r) for r in feeds.filter_http_status(spark, tables_dir).collect()) == sorted(
        expected, key=lambda r: r)


def test_feed_record_churn(spark, tables_dir):
    p = _pages(tables_dir)
    outcome = _outcomes(p)
    runs = pd.read_parquet(f"{tables_dir}/task_runs.parquet").drop_duplicates("attempt_id").set_index("attempt_id")
    chosen = {}
    for aid, kind in outcome.items():
        if kind == "accepted" and aid in runs.index:
            r = runs.loc[aid]
            key = (r.dag_id, r.logical_date)
            if key not in chosen or r.try_number > chosen[key][0]:
                chosen[key] = (r.try_number, aid)
    fields = [f for f in DIRECTORY_FIELDS if f != "id"]

    def order(rec):
        return tuple((0, "") if v is None else (1, v) for v in rec)

    records = {}
    for (dag, day), (_, aid) in chosen.items():
        recs = {}
        for els in p[p["attempt_id"] == aid]["elements"]:
            for e in els:
                i = _text(e.get("id"))
                if i is None:
                    continue
                rec = tuple(_text(e.get(f)) for f in fields)
                if i not in recs or order(rec) > order(recs[i]):
                    recs[i] = rec
        records[(dag, day)] = recs
    expected = []
    by_dag = defaultdict(list)
    for dag, day in records:
        by_dag[dag].append(day)
    for dag, days in by_dag.items():
        days.sort()
        for prev, day in zip(days, days[1:]):
            now, before = records[(dag, day)], records[(dag, prev)]
            expected.append((dag, day, prev, len(now), len(set(now) - set(before)), len(set(before) - set(now)),
                             sum(1 for i in set(now) & set(before) if now[i] != before[i])))
    got = sorted(tuple(r) for r in feeds.feed_record_churn(spark, tables_dir).collect())
    assert got == sorted(expected)
