"""The body parser against Python's json module as a brute-force reference."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from taproom.functions import json_text as jt


def test_literals_kept_as_sent():
    body = '[{"a": 1.50, "b": -122.40, "c": true, "d": {"x": 1.0, "y": [1, 2.50, "s"]}, "e": null, "f": "\\u00e9 x "}]'
    problem, n, elements, kinds = jt.parse_body(body)
    assert problem is None and n == 1
    rec = elements[0]
    assert rec == {"a": "1.50", "b": "-122.40", "c": "true", "d": '{"x":1.0,"y":[1,2.50,"s"]}', "e": None, "f": "é x "}
    assert kinds[0] == {"a": "number", "b": "number", "c": "boolean", "d": "object", "e": "null", "f": "string"}


def test_problems():
    assert jt.parse_body(None)[0] == jt.EMPTY
    assert jt.parse_body("  \n ")[0] == jt.EMPTY
    assert jt.parse_body('[{"a":')[0] == jt.INVALID_JSON
    assert jt.parse_body("<html>503</html>")[0] == jt.INVALID_JSON
    assert jt.parse_body('[{"a": NaN}]')[0] == jt.INVALID_JSON
    assert jt.parse_body('{"message": "x"}')[0] == jt.NOT_ARRAY
    assert jt.parse_body('[1, {"a": 2}]')[:2] == (jt.NON_OBJECT_ELEMENT, 2)
    assert jt.parse_body("  [ ]  ")[:3] == (None, 0, [])


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.text(max_size=6), json_values, max_size=4), max_size=4))
def test_round_trip_matches_json_module(records):
    body = json.dumps(records)
    problem, n, elements, _ = jt.parse_body(body)
    assert problem is None and n == len(records)
    for rec, got in zip(records, elements):
        assert list(got) == list(rec)
        for k, v in rec.items():
            if v is None:
                assert got[k] is None
            elif isinstance(v, str):
                assert got[k] == v
            else:
                assert json.loads(got[k]) == v


def test_parsed_bodies_are_handed_on_in_slices():
    """Records take far more memory than their text, so a large batch must not be held as a whole."""
    body = json.dumps([{"id": "x" * 90, "n": None}])
    batch = pa.array([body, None, "{", *[body] * 97])
    slices = list(jt.parse_slices(iter([batch]), ["problem", "elements"], slice_chars=1000))
    assert max(map(len, slices)) <= 12 and sum(map(len, slices)) == 100
    rows = [r for s in slices for r in s.to_pylist()]
    assert [r["problem"] for r in rows[:4]] == [None, "empty", "invalid_json", None]
    assert rows[99]["elements"] == [[("id", "x" * 90), ("n", None)]]
