"""Turn texts into fill-in-the-middle examples: a middle part is moved to the end.

The places where a text may be cut form a set of byte offsets. As in Roaring
bitmaps, each 65,536 offsets have a container of their own, which holds them as a
sorted array, a bitmap or runs, whichever is smallest. Cumulative cardinalities say
which container has the k-th place, and a select within it gives the offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from taproom.llm.words import UNSPACED, slices

#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SPAN = 1 << 16


def _characters(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _after(ends: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """Marks the first byte and each byte right after one that `ends` marks."""

    def starts(data: np.ndarray) -> np.ndarray:
        found = np.ones(len(data), bool)
        found[1:] = ends(data)[:-1]
        return found

    return starts


#: Units that a text can be cut into: which bytes of it start one. A word has the white space after it.
UNITS = {
    "character": _characters,
    "word": _after(lambda data: ~UNSPACED[data] & np.append(UNSPACED[data[1:]], False)),
    "line": _after(lambda data: data == 10),
}


class _Array:
    """Offsets as they are."""

    def __init__(self, inside: np.ndarray):
        self.offsets = np.flatnonzero(inside).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class _Bitmap:
    """One bit for each offset, and the number of bits set before each 64-byte row."""

    def __init__(self, inside: np.ndarray):
        bits = np.zeros(_SPAN, bool)
        bits[: len(inside)] = inside
        self.rows = np.packbits(bits).reshape(-1, 64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.rows).sum(1, dtype=np.int64))])

    def select(self, k: int) -> int:
        row = int(np.searchsorted(self.before, k, "right")) - 1
        return row * 512 + int(np.flatnonzero(np.unpackbits(self.rows[row]))[k - self.before[row]])


class _Runs:
    """First offset of each run, and the number of offsets before it."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.before = starts, np.cumsum(ends - starts) - (ends - starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def _container(inside: np.ndarray) -> _Array | _Bitmap | _Runs:
    """The smallest form for these offsets: 2 bytes for each, 4 for each run, or a bit for each possible one."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    count = int(np.count_nonzero(inside))
    if 2 * len(edges) <= min(2 * count, _SPAN // 8):
        return _Runs(edges[::2], edges[1::2])
    return _Array(inside) if 2 * count <= _SPAN // 8 else _Bitmap(inside)


class Boundaries:
    """The set of marked offsets of `inside`; `select(k)` is the k-th of them, from 0."""

    def __init__(self, inside: np.ndarray):
        parts = [inside[at : at + _SPAN] for at in range(0, len(inside), _SPAN)]
        self.containers = [_container(part) for part in parts]
        self.before = np.cumsum([0, *map(np.count_nonzero, parts)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        own = int(np.searchsorted(self.before, k, "right")) - 1
        return own * _SPAN + self.containers[own].select(k - int(self.before[own]))


def _draws(key: Column, seed: int) -> Column:
    """Four numbers below 2 ** 32 that depend on the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)))


def move_middles(docs: DataFrame, unit: str = "character", percent: int = 90, suffix_first: int = 20, seed: int = 1,
                 marks: tuple[str, str, str] = MARKS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut `percent` hundredths of the texts in two random places and move what is between to the end.

    Texts are cut between units (see UNITS). A cut text becomes prefix, suffix and
    middle, each behind its mark (form `psm`); `suffix_first` hundredths of them become
    suffix, prefix and middle (form `spm`). The rest, empty texts and texts that hold a
    mark stay as they are (form `plain`). A key's choices never change.

    Adds n_units, form, prefix_chars and middle_chars (code points; null for plain
    texts), and replaces the text by the new one. A null text counts as empty, a null
    key as the empty key. Other columns and all rows stay, except columns that share a
    new column's name.
    """
    names = ["n_units", "form", "prefix_chars", "middle_chars", text]
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in names}]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), _draws(F.col(f"`{key}`"), seed).alias("_draws"), F.col(f"`{text}`").alias("_text"))
    kinds = (LongType(), StringType(), LongType(), LongType(), StringType())
    schema = StructType([*source.schema.fields[:-2], *map(StructField, names, kinds)])
    starts, tags = UNITS[unit], [m.encode() for m in marks]

    def change(own: bytes, inside: np.ndarray, characters: np.ndarray, draws: list[int]) -> tuple:
        places = Boundaries(inside)
        n = len(places)
        if not own or draws[2] % 100 >= percent or any(tag in own for tag in tags):
            return n, PLAIN, None, None, own
        first, last = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
        a, b = (places.select(k) if k < n else len(own) for k in (first, last))
        parts = [tags[0], own[:a], tags[1], own[b:]]
        form = SUFFIX_FIRST if draws[3] % 100 < suffix_first else PREFIX_FIRST
        parts = parts[2:] + parts[:2] if form == SUFFIX_FIRST else parts
        count = lambda part: int(np.count_nonzero(part))
        return n, form, count(characters[:a]), count(characters[a:b]), b"".join([*parts, tags[2], own[a:b]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(len(kept) + 1)):
                rows = batch.slice(texts.first, len(texts.offsets) - 1)
                data, characters, ends = texts.data.tobytes(), _characters(texts.data), texts.offsets.tolist()
                inside = characters if unit == "character" else None
                found = [
                    change(data[a:b], starts(texts.data[a:b]) if inside is None else inside[a:b], characters[a:b], draws)
                    for a, b, draws in zip(ends, ends[1:], rows.column(len(kept)).to_pylist())
                ]
                *columns, changed = zip(*found)
                columns = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-2], *columns, pa.array(changed, pa.binary()).cast(pa.string())], names=schema.names)

    return source.mapInArrow(scan, schema)


def restored_text(text: str = "text", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original of a text that `move_middles` changed."""
    parts = F.split(F.col(text), "|".join(rf"\Q{m}\E" for m in marks), -1)
    order = {PREFIX_FIRST: (1, 3, 2), SUFFIX_FIRST: (2, 3, 1)}
    whole = F.col(text)
    for name, places in order.items():
        whole = F.when(F.col(form) == name, F.concat(*(parts[i] for i in places))).otherwise(whole)
    return whole
