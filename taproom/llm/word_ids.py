"""Encode many texts with a `tokenizers` vocabulary, each distinct word once.

Byte-level vocabularies split a text into words before they merge bytes, and no
merge reaches over such a split. So a text's ids are those of its words, and a task
asks the library only for words that it has not met before.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from taproom.llm.words import Texts

_bytes = np.arange(256)
_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
#: First bytes of characters that can't be white space. Characters from U+0080 on that are start with C2, E1, E2 or E3.
_SOLID = (_bytes > 32) & ~np.isin(_bytes, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
#: Words that a worker process remembers, and their bytes.
REMEMBERED, REMEMBERED_BYTES = 1_200_000, 64 << 20
#: Words are handed to the library in runs of about this many bytes.
_TOGETHER = 1 << 15


def word_starts(texts: Texts) -> np.ndarray:
    """Places where the texts can be cut without changing their ids: text starts among them, ends not.

    The last space before other characters belongs to what follows it. Any other white
    space there is a word of its own, whatever white space comes before.
    """
    data = texts.data
    cut = np.zeros(len(data) + 1, bool)
    cut[: len(data) - 1] = _SPACE[data[:-1]] & _SOLID[data[1:]]
    filled = np.diff(texts.offsets) > 0
    cut[texts.offsets[1:][filled] - 1] = False
    own = np.flatnonzero(cut)
    cut[own[data[own] != 32] + 1] = True
    cut[texts.offsets[:-1][filled]] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Gives texts the ids that the library gives them. Special tokens in a text are read as plain text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        rules = json.loads(vocabulary)
        split = rules.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not rules.get("normalizer")
        #: Bytes that each id stands for; byte-level vocabularies write a byte as one character.
        self.bytes_of = np.zeros(self.library.get_vocab_size(), np.int64)
        for piece, i in self.library.get_vocab().items():
            self.bytes_of[i] = len(piece)

        self.words, self.ids, self.ends = pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, whole: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.int32) for found in self.library.encode_batch_fast(whole, add_special_tokens=False)]

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each start as `word_starts` asks for, and how many each has.

        Joined, they are still split between them, with a line end put before those that
        lack a space. What bytes an id stands for tells where a word's ids end.
        """
        led = ~np.array(pc.starts_with(words, b" "), bool)
        words = pc.binary_join_element_wise(pa.array(np.where(led, b"\n", b""), pa.large_binary()), words, pa.scalar(b"", pa.large_binary()))
        data, ends = _bytes_of(words)
        cuts = np.unique(np.searchsorted(ends, [*range(0, len(data), _TOGETHER), len(data)]))
        found = self._encode([data[ends[a] : ends[b]].tobytes().decode() for a, b in zip(cuts, cuts[1:])])
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        reached = np.cumsum(self.bytes_of[ids])
        first = np.searchsorted(reached, ends[:-1] + led, "right")
        last = np.searchsorted(reached, ends[1:], "right")
        keep = np.ones(len(ids), bool)
        keep[first[led] - 1] = False
        return ids[keep], last - first

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Remember the ids of new words; returns their numbers."""
        data, ends = _bytes_of(words)
        first = ends[:-1] + ((data[ends[:-1]] == 32) & (np.diff(ends) > 1))
        joined = _SOLID[data[first]] & self.by_word
        alone = self._encode([w.decode() for w in words.filter(pa.array(~joined)).to_pylist()])
        ids, sizes = self._joined(words.filter(pa.array(joined)))
        numbers = np.empty(len(words), np.int64)
        numbers[np.argsort(joined, kind="stable")] = np.arange(len(self.words), len(self.words) + len(words))
        self.words = pa.concat_arrays([self.words, words.filter(pa.array(~joined)), words.filter(pa.array(joined))])
        self.ids = np.concatenate([self.ids, *alone, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, alone), *sizes], dtype=np.int64)])
        return numbers

    def _keep(self, number: np.ndarray) -> None:
        """Forget all words but these."""
        size = self.ends[number + 1] - self.ends[number]
        self.words, self.ids = self.words.take(pa.array(number)), self.ids[_spread(self.ends[number], size)]
        self.ends = np.concatenate([[0], np.cumsum(size)])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another; ids `bounds[i]:bounds[i + 1]` belong to text i."""
        starts = word_starts(texts) if self.by_word else np.unique(texts.offsets[:-1][np.diff(texts.offsets) > 0])
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        edges = np.append(starts, len(texts.data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(texts.data))])
        coded = words.dictionary_encode()
        distinct, code = coded.dictionary, coded.indices.to_numpy()
        if len(self.words) > REMEMBERED or self.words.nbytes > REMEMBERED_BYTES:
            self._keep(pc.index_in(distinct, self.words).drop_null().to_numpy())
        known = pc.index_in(distinct, self.words)
        number = known.fill_null(0).to_numpy().astype(np.int64)
        if known.null_count:
            number[np.array(known.is_null())] = self._learn(distinct.filter(known.is_null()))
        number = number[code]
        size = self.ends[number + 1] - self.ends[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[_spread(self.ends[number], size)], ends[np.searchsorted(starts, texts.offsets)]


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of each run of `size` places, one run after another."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(first - before, size)


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, and where each ends, after a 0."""
    if not len(words):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


_encoders: dict[str, TextEncoder] = {}


def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this worker process, kept from task to task."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = TextEncoder(vocabulary)
    return _encoders[vocabulary]
