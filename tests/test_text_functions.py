"""Column functions against per-value Python versions (odd values included)."""

import unicodedata

from pyspark.sql import functions as F

from taproom.functions.geo import haversine_km, located, plain_decimal
from taproom.functions.text import is_padded, normalize_key, phone_key, trim_ws, web_key

# Made-up key values for the test: case, padding, decomposed accents, scripts.
VALUES = ["Micro", " micro ", "MICRO", "Zürich", "Zürich", " Bend　", "", "   ",
          None, "Köln/A=50%", "ΣΟΦΟΣ", "İstanbul", "x y", "\tTab\n"]


def py_fold(v):
    if v is None:
        return None
    out = unicodedata.normalize("NFC", v).strip().lower()
    return out or None


def test_normalize_key_matches_python(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    got = [r[0] for r in df.select(normalize_key("v")).collect()]
    assert got == [py_fold(v) for v in VALUES]


def test_trim_and_padding(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select(trim_ws("v"), is_padded("v")).collect()
    for v, (t, p) in zip(VALUES, rows):
        assert t == (None if v is None else v.strip())
        assert p == (None if v is None else (v != "" and v != v.strip()))


def test_phone_and_web_keys(spark):
    df = spark.createDataFrame([("(940) 555-0265", " HTTPS://www.Example.com/ "), ("+1 2", "http://"),
                                (None, None)], "p string, w string")
    assert df.select(phone_key("p"), web_key("w")).collect() == [
        ("9405550265", "example.com"), (None, None), (None, None)]


def test_coordinates(spark):
    df = spark.createDataFrame([(" 45.10 ", "-122.40"), ("0", "0"), ("91", "1"), ("1e5", "2"), ("", None)],
                               "lat string, lon string")
    out = df.select(plain_decimal("lat").alias("a"), plain_decimal("lon").alias("o")).select(
        "a", "o", located(F.col("a"), F.col("o")).alias("ok")).collect()
    assert [r.ok for r in out] == [True, False, False, False, False]
    assert out[0].a == 45.1 and out[3].a is None
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert abs(d - 111.195) < 0.01
