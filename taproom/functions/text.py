"""Text column functions that stay in the JVM wherever the semantics allow."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every code point Python's str.isspace() accepts: Unicode white space.
_WHITE_SPACE = [c for c in range(0x110000) if chr(c).isspace()]
WS = "[" + "".join(f"\\x{{{c:x}}}" for c in _WHITE_SPACE) + "]"
_WS_CHARS = "".join(chr(c) for c in _WHITE_SPACE)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty string to null, as a text snapshot stores it."""
    return F.nullif(col(c), F.lit(""))


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(col(c), F.lit(_WS_CHARS))


def is_padded(c) -> Column:
    """Non-empty value with leading or trailing Unicode white space."""
    c = col(c)
    return (c != "") & (trim_ws(c) != c)


def is_blank(c) -> Column:
    """Null, empty or only white space."""
    c = col(c)
    return c.isNull() | (trim_ws(c) == "")


def collapse_ws(c) -> Column:
    """Runs of inner white space as one space."""
    return F.regexp_replace(col(c), f"{WS}+", " ")


@F.pandas_udf(T.StringType())
def _fold_unicode(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFC", v).strip().lower(), na_action="ignore"
    )


def normalize_key(c) -> Column:
    """NFC, then surrounding white space removed, then default lower-case; '' -> null.

    ASCII values are already in NFC, so they are folded in the JVM; only values
    with other characters are sent to the Arrow-batched Python helper (the
    others reach it as nulls), because Spark has no Unicode normalization.
    """
    c = col(c)
    ascii_only = ~c.rlike("[^\\x00-\\x7F]")
    folded = F.when(ascii_only, F.lower(trim_ws(c))).otherwise(
        _fold_unicode(F.when(~ascii_only, c))
    )
    return F.nullif(folded, F.lit(""))


@F.pandas_udf(T.StringType())
def _compose_unicode(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def clean_text(c) -> Column:
    """NFC without surrounding white space; '' -> null. ASCII values never leave the JVM."""
    c = col(c)
    other = c.rlike("[^\\x00-\\x7F]")
    return F.nullif(trim_ws(F.when(other, _compose_unicode(F.when(other, c))).otherwise(c)), F.lit(""))


def name_key(c) -> Column:
    """NFC, trimmed, lower-cased, inner white space runs as one space; '' -> null."""
    return F.nullif(collapse_ws(normalize_key(c)), F.lit(""))


def phone_key(c) -> Column:
    """The digits of a phone number, when there are at least seven."""
    digits = F.regexp_replace(col(c), "[^0-9]", "")
    return F.when(F.length(digits) >= 7, digits)


def web_key(c) -> Column:
    """Website without scheme, leading 'www.' or trailing '/', trimmed and lower-cased."""
    v = F.lower(trim_ws(col(c)))
    v = F.regexp_replace(v, "^[a-z][a-z0-9+.-]*://", "")
    v = F.regexp_replace(v, "^www\\.", "")
    v = F.regexp_replace(v, "/+$", "")
    return F.nullif(v, F.lit(""))
