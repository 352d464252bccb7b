"""Pack texts as token ids into sequences of one length, with little room left over.

Each task packs its own texts as they come (online best fit). It keeps a fixed
number of sequences open. A bitset holds a bit for every amount of free space that
some open sequence has, so the lowest bit from a piece's size on names the fullest
sequence that still takes it. If none does, a new one is opened, and the fullest
open one is closed when there are too many. Nothing is shuffled, and a task that is
run again packs its texts in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taproom.llm.word_ids import text_encoder
from taproom.llm.words import slices

#: Sequences that a task keeps open.
OPEN = 4096
#: Text encoded at once. Larger slices repeat fewer words.
SLICE_TEXT = 8 << 20


class Piece(NamedTuple):
    """Part of a text: its key, number in the text, the text's ids before it, and its ids."""

    key: object
    piece: int
    start: int
    ids: np.ndarray


class OpenSequences:
    """At most `limit` partly filled sequences of `length` ids; full and surplus ones move to `closed`."""

    def __init__(self, length: int, limit: int = OPEN):
        self.length, self.limit = length, limit
        self.by_space: list[list[list[Piece]]] = [[] for _ in range(length + 1)]
        self.spaces = self.count = 0
        self.closed: list[list[Piece]] = []

    def _take(self, least: int) -> tuple[list[Piece], int]:
        """Remove the fullest sequence with `least` or more ids of free space."""
        fitting = self.spaces >> least
        space = least + (fitting & -fitting).bit_length() - 1
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return found, space

    def add(self, piece: Piece) -> None:
        size = len(piece.ids)
        if self.spaces >> size:
            own, space = self._take(size)
        else:
            own, space = [], self.length
        own.append(piece)
        if space == size:
            self.closed.append(own)
            return
        if self.count == self.limit:
            self.closed.append(self._take(0)[0])
        self.by_space[space - size].append(own)
        self.spaces |= 1 << (space - size)
        self.count += 1

    def finish(self) -> None:
        while self.spaces:
            self.closed.append(self._take(0)[0])


def cut_text(key: object, ids: np.ndarray, length: int) -> list[Piece]:
    """Pieces of `length` ids, the first one shorter if need be."""
    edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
    return [Piece(key, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack_texts(docs: DataFrame, vocabulary: str, length: int = 1024, end: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of at most `length` ids that hold all texts, each text's ids followed by `end`.

    `vocabulary` is that of a `tokenizers` file, as JSON. Only texts with more than
    `length` ids are cut, into pieces of `length` ids of which the first may be shorter.

    Returns sequence_id (unique, without further meaning), ids (binary, little-endian
    32-bit integers) and pieces, an array of what the sequence holds, in order: key,
    piece (its number in the text), start (the text's ids before it), offset (its place in
    the sequence) and length. Null and empty texts are an end alone. Keys may be null
    or repeat; each row is packed as a text of its own.
    """
    keys = docs.select(key).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins, number = text_encoder(vocabulary), OpenSequences(length), TaskContext.get().partitionId() << 33

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            while bins.closed:
                some, bins.closed = bins.closed[:1024], bins.closed[1024:]
                held = [p for own in some for p in own]
                counts = np.cumsum([0, *map(len, some)])
                sizes = np.array([len(p.ids) for p in held])
                before = np.cumsum(sizes) - sizes
                offset = before - np.repeat(before[counts[:-1]], np.diff(counts))
                members = pa.StructArray.from_arrays(
                    [pa.array([p.key for p in held], key_type), pa.array([p.piece for p in held], pa.int32()), pa.array([p.start for p in held], pa.int64()),
                     pa.array(offset.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                    ["key", "piece", "start", "offset", "length"],
                )
                ids = [b"".join(p.ids.tobytes() for p in own) for own in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + len(some))), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), members)],
                    ["sequence_id", "ids", "pieces"],
                )
                number += len(some)

        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for texts in slices(batch.column(1), SLICE_TEXT):
                ids, bounds = encoder.encode(texts)
                own = batch.column(0).slice(texts.first, len(bounds) - 1).to_pylist()
                pieces = [p for k, a, b in zip(own, bounds, bounds[1:]) for p in cut_text(k, np.append(ids[a:b], np.int32(end)), length)]
                # Of pieces that arrive together, large ones go first: small ones then fill the gaps they leave.
                for piece in sorted(pieces, key=lambda p: -len(p.ids)):
                    bins.add(piece)
                yield from closed()
        bins.finish()
        yield from closed()

    return docs.select(key, text).mapInArrow(
        pack, f"sequence_id bigint, ids binary, pieces array<struct<key:{keys},piece:int,start:bigint,offset:int,length:int>>")
