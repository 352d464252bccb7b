"""Stored token slices of a corpus, and counts of keys over all of them.

Corpus-wide statistics of n-grams need every n-gram of every document to meet its
equals. As table rows that would be one row for each word of the corpus. Here a
row is a slice of some megabytes of text: its words as codes into the slice's own
vocabulary. To count keys, each slice sends its distinct keys, dealt out by hash,
and gets the totals back in the same order. A frequent key thus costs one entry a
slice however often it occurs, and no task holds more than its share of the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from taproom.llm.words import LOWER, UNSPACED, find_words, hash_words, slices
from taproom.workdirs import new_path

#: Text in a slice. Larger slices repeat fewer vocabulary entries but need more memory.
SLICE_TEXT = 6 << 20


class Slice(NamedTuple):
    """Word hashes of some documents; words `bounds[i]:bounds[i + 1]` belong to document i."""

    docs: list
    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def pack(values: np.ndarray, width: int = 4) -> bytes:
    """The low `width` bytes of each value, all lowest bytes first, which compresses small values well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, width: int = 4) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def store_slices(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Write the words of all texts, A-Z in lower case, as slices and read them back.

    Columns: slice (its number), docs (keys of its rows, in order), sizes, vocabulary,
    codes. Null and empty texts have no words.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, counts, hashes, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            nonlocal number
            vocabulary, codes, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            own = pa.concat_arrays(keys)
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([pack(np.concatenate(counts))], pa.binary()),
                 pa.array([vocabulary[order].tobytes()], pa.binary()), pa.array([pack(rank[codes], 3 if len(order) < 1 << 24 else 4)], pa.binary()), pa.array([3 if len(order) < 1 << 24 else 4], pa.int32())],
                ["slice", "docs", "sizes", "vocabulary", "codes", "width"],
            )

        for batch in batches:
            for texts in slices(batch.column(1)):
                words = find_words(texts, UNSPACED)
                keys.append(batch.column(0).slice(texts.first, len(texts.offsets) - 1))
                counts.append(np.diff(words.bounds))
                hashes.append(hash_words(LOWER[texts.data], words))
                held += len(texts.data)
                if held >= SLICE_TEXT:
                    yield row()
                    keys, counts, hashes, held = [], [], [], 0
        if keys:
            yield row()

    schema = f"slice bigint, docs array<{kind}>, sizes binary, vocabulary binary, codes binary, width int"
    stored = docs.select(key, text).mapInArrow(cut, schema)
    stored.write.option("compression", "zstd").parquet(path := new_path(docs.sparkSession, "token-slices"))
    return docs.sparkSession.read.parquet(path)


def read_slice(row: dict) -> Slice:
    sizes = unpack(row["sizes"]).astype(np.int64)
    return Slice(row.get("docs", []), np.frombuffer(row["vocabulary"], np.uint64), unpack(row["codes"], row["width"]).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]))


#: Finds the keys of a slice: for each kind of key its distinct keys, sorted by `deal`, and a weight for each.
Find = Callable[[Slice], list[tuple[np.ndarray, np.ndarray]]]

_KEY_BYTES = 6


def deal(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in the order of the part that counts them, the place of each given key, and where parts end.

    A part tells keys apart by their upper six bytes, which is ample for the few million that it gets.
    """
    distinct, place = np.unique(keys, return_inverse=True)
    part = (distinct & np.uint64(0xFFFF)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[place], np.searchsorted(part[order], np.arange(parts + 1))


def count_keys(stored: DataFrame, find: Find, parts: int, marks: bool = False) -> DataFrame:
    """Total weight of each key over all slices, returned to every slice that has the key.

    With `marks`, `find` gives 2 * weight, plus 1 to mark a key, and each slice also
    learns whether any slice marked the key: totals then are 4 * total, plus 2 for a
    marked key, plus 1 as below.

    Result: slice, kind, part, totals (as `pack` writes them, in the slice's order,
    each 2 * total, plus 1 in the one slice that is the key's first) and, for each
    part and kind, `tally`: how many keys have total 1, 2, ... 7 and 8 or more,
    and the sum of all totals.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, (keys, weights, ends) in enumerate(find(read_slice(row))):
                    cuts = list(zip(ends, ends[1:]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(parts, dtype=np.int32)), pa.array(np.full(parts, kind, np.int32)), pa.array(np.full(parts, row["slice"])),
                         pa.array([pack(keys[a:b] >> np.uint64(16), _KEY_BYTES) for a, b in cuts], pa.binary()), pa.array([pack(weights[a:b]) for a, b in cuts], pa.binary())],
                        ["part", "kind", "slice", "keys", "weights"],
                    )

    def total(table: pa.Table) -> pa.Table:
        keys = [unpack(k, _KEY_BYTES) for k in table["keys"].to_pylist()]
        weights = np.concatenate([unpack(w) for w in table["weights"].to_pylist()])
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(place, weights >> np.uint64(marks), len(first)).astype(np.int64)
        out = 2 * totals[place]
        if marks:
            out = 2 * (out + (np.bincount(place, weights & np.uint64(1), len(first)) > 0)[place])
        out[first] += 1
        seen = totals[totals > 0]
        tally = [*np.bincount(np.minimum(seen, 8), minlength=9)[1:].tolist(), int(totals.sum())]
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({
            "slice": table["slice"], "kind": table["kind"], "part": table["part"],
            "totals": pa.array([pack(x) for x in np.split(out, ends[:-1])], pa.binary()),
            "tally": pa.array([tally] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
        })

    sent = stored.mapInArrow(send, "part int, kind int, slice bigint, keys binary, weights binary")
    return sent.groupBy("part", "kind").applyInArrow(total, "slice bigint, kind int, part int, totals binary, tally array<bigint>")


def with_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Slices with the answers of `count_keys` as `answers`, an array of structs of kind, part, totals."""
    own = totals.groupBy(F.col("slice").alias("_slice")).agg(F.array_sort(F.collect_list(F.struct("kind", "part", "totals"))).alias("answers"))
    return stored.join(own, F.col("slice") == F.col("_slice")).drop("_slice")


def read_totals(row: dict, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals of a slice's keys of one kind, and whether the slice is the first with each."""
    values = np.concatenate([unpack(a["totals"]) for a in row["answers"] if a["kind"] == kind])
    return (values >> np.uint64(1)).astype(np.int64), (values & np.uint64(1)).astype(bool)


def read_marked_totals(row: dict, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `read_totals`, for keys counted with `marks`; last, whether any slice marked the key."""
    values, first = read_totals(row, kind)
    return values >> 1, first, (values & 1).astype(bool)
