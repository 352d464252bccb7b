"""Run an array function over a text column inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from taproom.llm.words import SLICE_BYTES, Texts, slices

Compute = Callable[[Texts], Sequence[pa.Array]]


def add_from_text(df: DataFrame, start: Callable[[], Compute], fields: str, text: str = "text", keep_text: bool = False, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns that are computed from the whole text of each row.

    `start` runs once in each task and returns the function that turns a slice of
    texts into one array per new column. The text itself is dropped unless
    `keep_text`. Other columns pass through, but those that share a new column's
    name are replaced. Nothing is shuffled.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names} | (set() if keep_text else {text.lower()})
    kept = [c for c in df.columns if c.lower() not in taken]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("_text"))
    schema = StructType(source.schema.fields[:-1] + new.fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for texts in slices(batch.column(len(kept)), slice_bytes):
                rows = batch.slice(texts.first, len(texts.offsets) - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *compute(texts)], names=schema.names)

    return source.mapInArrow(scan, schema)
