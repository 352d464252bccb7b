"""Words of many texts at once, as byte positions and 64-bit hashes.

Arrow hands a task the texts of a batch as one run of UTF-8 bytes. Word
boundaries, hashes and rolling n-gram hashes are computed on those bytes with
array operations, so no Python string is made per word. Everything here works
on slices of a few megabytes, which bounds a task's memory whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
NEVER = np.uint64(2**64 - 1)

_bytes = np.arange(256)
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Bytes inside a word, for words that end at ASCII white space.
UNSPACED = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Bytes inside a word made of ASCII letters, digits and all non-ASCII characters.
ALNUM = (
    ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90))
    | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
)
#: Bytes inside a line.
LINE = _bytes != 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix((_bytes + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD6E8FEB86659FD93)


class Texts(NamedTuple):
    """Consecutive texts of a batch: bytes `data[offsets[i]:offsets[i + 1]]` are text `first + i`."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word spans in bytes; words `bounds[i]:bounds[i + 1]` belong to text i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of texts of about `limit` bytes; null counts as empty.

    A text longer than `limit` forms a slice of its own and stays whole.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        cut = offsets[at : to + 1]
        yield Texts(at, data[cut[0] : cut[-1]], cut - cut[0])
        at = to


def find_words(texts: Texts, members: np.ndarray) -> Words:
    """Spans of the longest runs of `members` bytes that stay inside one text."""
    inside = members[texts.data]
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[filled] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[filled[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    size = words.end - words.start
    if not len(size):
        return np.zeros(0, np.uint64)
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    power = np.full(int(size.max()), _BASE)
    power[0] = 1
    power = np.multiply.accumulate(power)
    letters = data[place + np.repeat(words.start, size)]
    return mix(np.add.reduceat(_CODES[letters] * power[place], first))


def hash_grams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Hash of the `n` words from each word on; NEVER where the text has fewer left."""
    out = np.full(len(hashes), NEVER)
    if len(hashes) < n:
        return out
    whole = len(hashes) - n + 1
    total = np.zeros(whole, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + whole]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    fits = left[:whole] >= n
    out[:whole][fits] = np.minimum(mix(total[fits]), NEVER - np.uint64(1))
    return out


def owners(bounds: np.ndarray) -> np.ndarray:
    """Text number of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Mark each value that is the minimum of some run of `window` values.

    The choice within a run depends on the run's values alone, so two texts
    that share a run mark the same places in it. Equal minima are all marked.
    """
    runs = len(values) - window + 1
    if runs < 1:
        return np.zeros(len(values), bool)
    least = values[:runs].copy()
    for k in range(1, window):
        np.minimum(least, values[k : k + runs], out=least)
    most = np.zeros(len(values), np.uint64)
    for k in range(window):
        np.maximum(most[k : k + runs], least, out=most[k : k + runs])
    return (values == most) & (values != NEVER)
