"""Parse JSON response bodies into records whose values are kept as text.

Spark's JSON readers re-render numbers (``1.50`` becomes ``1.5``), while a
directory must keep coordinates exactly as the feed sent them. This module is
the one small per-body Python helper: it parses each body once, keeping
number literals verbatim, and returns per element a map of field to text and
a map of field to JSON type. Everything around it (dedup, grouping, joins,
writes) is plain Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Problems a body can have, in the order they are tested.
EMPTY = "empty"
INVALID_JSON = "invalid_json"
NOT_ARRAY = "not_array"
NON_OBJECT_ELEMENT = "non_object_element"

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
PARSED_BODY = T.StructType(
    [
        T.StructField("problem", T.StringType()),
        T.StructField("n_elements", T.IntegerType()),
        T.StructField("elements", T.ArrayType(_TEXT_MAP)),
        T.StructField("kinds", T.ArrayType(_TEXT_MAP)),
    ]
)
_ARROW_MAPS = pa.list_(pa.map_(pa.string(), pa.string()))
_ARROW_TYPES = dict(zip(PARSED_BODY.names, (pa.string(), pa.int32(), _ARROW_MAPS, _ARROW_MAPS)))

#: Parsed bodies go back to Spark after about this many characters of text. Records
#: take many times the memory of their text, and a batch can hold thousands of bodies.
SLICE_CHARS = 1_000_000


class _Number(str):
    """A JSON number, kept as the literal text it was sent as."""


def _reject_constant(name):
    raise ValueError(f"not standard JSON: {name}")


def number_preserving_decoder() -> json.JSONDecoder:
    """A standard-JSON decoder that keeps number literals as text."""
    return json.JSONDecoder(
        parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant
    )


def _kind(v) -> str:
    if v is None:
        return "null"
    if v is True or v is False:
        return "boolean"
    if isinstance(v, _Number):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


_UNPAIRED = re.compile("[\ud800-\udfff]")


def _compact(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, _Number):
        return str.__str__(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(
        json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()
    ) + "}"


def _whole(text: str) -> str:
    """Text that UTF-8 can hold: half of a surrogate pair becomes U+FFFD."""
    return _UNPAIRED.sub("\ufffd", text)


def value_text(v):
    """A top-level value as text: strings decoded, literals as sent, nested compact."""
    if v is None:
        return None
    return _whole(str.__str__(v) if isinstance(v, str) else _compact(v))


def parse_body(body, decoder: json.JSONDecoder | None = None, fields=PARSED_BODY.names):
    """(problem, n_elements, elements, kinds) for one body; elements and kinds only if ``fields`` names them."""
    decoder = decoder or number_preserving_decoder()
    if body is None or body.strip() == "":
        return EMPTY, None, None, None
    try:
        value = decoder.decode(body.strip())
    except (ValueError, RecursionError):
        return INVALID_JSON, None, None, None
    if not isinstance(value, list):
        return NOT_ARRAY, None, None, None
    if not all(isinstance(e, dict) for e in value):
        return NON_OBJECT_ELEMENT, len(value), None, None
    elements = [{_whole(k): value_text(v) for k, v in e.items()} for e in value] if "elements" in fields else None
    kinds = [{_whole(k): _kind(v) for k, v in e.items()} for e in value] if "kinds" in fields else None
    return None, len(value), elements, kinds


def parse_slices(batches: Iterator[pa.Array], fields, slice_chars: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """Parse batches of bodies; each array that comes back stands for about ``slice_chars`` of text."""
    decoder = number_preserving_decoder()
    places = [PARSED_BODY.names.index(f) for f in fields]

    def array(rows):
        columns = [pa.array([r[i] for r in rows], _ARROW_TYPES[f]) for i, f in zip(places, fields)]
        return pa.StructArray.from_arrays(columns, list(fields))

    for batch in batches:
        rows, chars = [], 0
        for value in batch:
            body = value.as_py()
            rows.append(parse_body(body, decoder, fields))
            chars += len(body or "")
            if chars >= slice_chars:
                yield array(rows)
                rows, chars = [], 0
        yield array(rows)


def parsed_body(body, *fields: str) -> Column:
    """Struct column of the given fields (all if none is given): problem (null when
    the body is an array of objects), n_elements (array length when the top level
    is an array), elements and kinds. Only these are built and sent back to Spark."""
    wanted = list(fields or PARSED_BODY.names)

    @F.arrow_udf(T.StructType([PARSED_BODY[f] for f in wanted]))
    def parse_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_slices(batches, wanted)

    return parse_bodies(F.col(body) if isinstance(body, str) else body)
