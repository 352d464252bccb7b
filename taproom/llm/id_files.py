"""Write texts as token ids in coded blocks, and read them back.

Texts are dealt out by ranges of their key and sorted, so files follow one another
in key order. Each row of the files is a segment of whole texts: their keys, their
lengths, the coded blocks (`id_coder`) of all their ids, and how many ids the same
file has before. Spark's Parquet writer
commits them, so a lost or repeated task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from taproom.llm.id_coder import decode_ids, encode_ids
from taproom.llm.word_ids import text_encoder
from taproom.llm.words import slices

#: Ids in a segment, unless one text has more.
SEGMENT = 1 << 22
#: Text encoded at once.
SLICE_TEXT = 2 << 20


def write_ids(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text", end: int = 0) -> None:
    """Tokenize each text with a `tokenizers` vocabulary (given as JSON) and write its ids and `end` to `path`.

    Special tokens in a text are read as plain text. Null and empty texts are an end
    alone. Ids must be below 65,536. Rows with equal keys keep no set order.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, start, keys, ids, sizes, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            own = pa.concat_arrays(keys)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start]), pa.array([held]), one(own), one(pa.array(np.concatenate(sizes))), one(pa.array(encode_ids(np.concatenate(ids)), pa.binary()))],
                ["part", "start", "n_ids", "keys", "sizes", "blocks"],
            )

        for batch in batches:
            for texts in slices(batch.column(1), SLICE_TEXT):
                own, bounds = encoder.encode(texts)
                keys.append(batch.column(0).slice(texts.first, len(bounds) - 1))
                ids.append(np.insert(own, bounds[1:], end))
                sizes.append(np.diff(bounds) + 1)
                held += len(ids[-1])
                if held >= SEGMENT:
                    yield segment()
                    start, keys, ids, sizes, held = start + held, [], [], [], 0
        if keys:
            yield segment()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, f"part int, start bigint, n_ids bigint, keys array<{kind}>, sizes array<bigint>, blocks array<binary>").write.parquet(path)


def read_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The texts written to `path`: `key`, start (ids of all texts before it) and ids.

    ids is binary, little-endian 32-bit integers. Every block is checked against its checksum.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["keys"].dataType.elementType.simpleString()
    # One row for each task that wrote, so this stays small whatever the files hold.
    totals = stored.groupBy("part").agg(F.max(F.col("start") + F.col("n_ids")).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = totals.select("part", before.alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = decode_ids(batch.column("blocks")[i].as_py()).astype("<i4")
                ends = np.concatenate([[0], np.cumsum(batch.column("sizes")[i].values)])
                for at in range(0, len(ends) - 1, 4096):
                    cut = ends[at : at + 4097]
                    own = pa.array([ids[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
                    first = batch.column("before")[i].as_py() + batch.column("start")[i].as_py()
                    yield pa.RecordBatch.from_arrays([batch.column("keys")[i].values[at : at + len(own)], pa.array(first + cut[:-1]), own], ["key", "start", "ids"])

    rows = stored.join(F.broadcast(parts), "part").select("keys", "sizes", "blocks", "start", "before")
    return rows.mapInArrow(decode, f"key {kind}, start bigint, ids binary").withColumnRenamed("key", key)
