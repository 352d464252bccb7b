"""Encode texts as SentencePiece ids and decode them again.

An Aho-Corasick automaton holds all pieces. It reads a word once, and at each
character its output links give every piece that ends there; each of these may
improve the best score that reaches the place (Viterbi). Pieces never reach over
the start of a run of spaces, so a text's best encoding is that of its words one
by one, and a worker process remembers the words it has met.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from taproom.llm.scan import Compute, add_from_text
from taproom.llm.words import Texts

_SPACE = "▁"  # how piece files write a space
_WORD = re.compile(" *[^ ]+| +")
#: Words remembered by a worker process, and the longest that is worth remembering.
REMEMBERED, REMEMBERED_LENGTH = 700_000, 40


class PieceModel(NamedTuple):
    """Pieces by id: the bytes each stands for (none for control pieces), its score, and whether text may match it.

    `merges` tells that scores give the order in which pairs are merged, the highest first.
    """

    pieces: list[bytes]
    scores: list[float]
    matched: list[bool]
    byte_ids: list[int]
    unknown: int
    digest: str
    merges: bool = False


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file on the machine that plans the job."""
    source = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, matched, byte_ids = [], [], {}
    for i in range(source.vocab_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            pieces.append(bytes([int(piece[3:5], 16)]))
            byte_ids[pieces[-1][0]] = i
        else:
            pieces.append(b"" if source.is_control(i) or source.is_unknown(i) else piece.replace(_SPACE, " ").encode())
        matched.append(not source.is_byte(i) and pieces[-1] != b"")
    if any(m and b" " in p.lstrip(b" ") for p, m in zip(pieces, matched)):
        raise ValueError(f"{path} has pieces that reach over a space; words can't be encoded one by one")
    scores = [source.get_score(i) for i in range(len(pieces))]
    written = source.serialized_model_proto()
    kind = ModelProto.FromString(written).trainer_spec.model_type  # 1 for unigram models, 2 for BPE
    return PieceModel(pieces, scores, matched, [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else [], source.unk_id(), hashlib.sha256(written).hexdigest(), kind == 2)


class Encoder(dict):
    """Maps a word, spaces before it included, to its ids as little-endian 32-bit integers."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.automaton = ahocorasick.Automaton()
        self.order: dict[str, float] = {}
        self.stays: dict[int, bool] = {}
        self.texts: dict[int, str] = {}
        for i, (piece, matched) in enumerate(zip(model.pieces, model.matched)):
            if matched:
                text = piece.decode()
                self.automaton.add_word(text, (i, len(text), model.scores[i]))
                self.order[text] = model.scores[i]
                self.texts[i] = text
        self.automaton.make_automaton()
        #: A character that no piece covers costs more than any piece.
        self.uncovered = min((s for s, m in zip(model.scores, model.matched) if m), default=0.0) - 10.0

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merged_ids(word) if self.model.merges else self.best_ids(word), np.int32).tobytes()
        if len(word) <= REMEMBERED_LENGTH and len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def best_ids(self, word: str) -> list[int]:
        """Ids of the segmentation with the highest total score; of equal ones, that with longer last pieces."""
        best = [0.0] * (len(word) + 1)
        last: list[tuple[int, int]] = [(-1, 1)] * (len(word) + 1)
        reached = 0
        for end, (piece, size, score) in self.automaton.iter(word):
            while reached <= end:
                best[reached + 1] = best[reached] + self.uncovered
                reached += 1
            total = best[end + 1 - size] + score
            if total > best[end + 1]:
                best[end + 1] = total
                last[end + 1] = piece, size
        return self._read_back(word, last)

    def merged_ids(self, word: str) -> list[int]:
        """Ids that merging neighbours gives, the pair with the highest score first, of equal ones the leftmost."""
        last: list[tuple[int, int]] = [(-1, 1)] * (len(word) + 1)
        ahead = [0] * (len(word) + 1)  # what the piece that ends at a place adds to a pair
        stays, ids = self.stays, len(self.model.pieces)
        for end, (piece, size, _) in self.automaton.iter(word):
            end += 1
            if not ahead[end]:
                pair = ahead[end - size] + piece
                if stays[pair] if pair in stays else self._stay_apart(pair):
                    ahead[end] = (piece + 1) * ids
                    last[end] = piece, size
        return self._read_back(word, last)

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging keeps a piece whole and apart from the piece before it, if there is one.

        `pair` is the piece's id, plus the number of pieces times 1 + the id of the one before.
        """
        if len(self.stays) > REMEMBERED:
            self.stays.clear()
        before, piece = divmod(pair, len(self.model.pieces))
        own = [self.texts[p] for p in (before - 1, piece) if p >= 0]
        self.stays[pair] = self._merge("".join(own)) == own
        return self.stays[pair]

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.order.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -math.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _read_back(self, word: str, last: list[tuple[int, int]]) -> list[int]:
        """Ids of the pieces that `last` names for each place, from the end of the word on; -1 is an uncovered character."""
        ids: list[int] = []
        at = len(word)
        while at:
            piece, size = last[at]
            if piece >= 0:
                ids.append(piece)
            elif self.model.byte_ids:
                ids.extend(self.model.byte_ids[b] for b in reversed(word[at - 1].encode()))
            else:
                ids.append(self.model.unknown)
            at -= size
        return ids[::-1]


_encoders: dict[str, Encoder] = {}


def _encoder(model: PieceModel) -> Encoder:
    """The encoder of this worker process, kept from task to task."""
    if model.digest not in _encoders:
        _encoders.clear()
        _encoders[model.digest] = Encoder(model)
    return _encoders[model.digest]


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add `pieces`, the SentencePiece ids of each text, and `n_pieces`.

    A space is put before each text, as the piece vocabularies expect, and taken off
    on decoding. Characters without a piece become byte pieces, so any text comes
    back unchanged; without byte pieces in the model they become its unknown id.
    Null and empty texts have no ids. Other columns and all rows stay, except
    columns that share a new column's name.
    """

    def start() -> Compute:
        encoder = _encoder(model)

        def compute(texts: Texts) -> list[pa.Array]:
            data, ends = texts.data.tobytes(), texts.offsets.tolist()
            encoded = [
                b"".join(map(encoder.__getitem__, _WORD.findall(" " + data[a:b].decode()))) if b > a else b""
                for a, b in zip(ends, ends[1:])
            ]
            sizes = np.array([len(e) // 4 for e in encoded], np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = np.frombuffer(b"".join(encoded), np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(sizes)]

        return compute

    return add_from_text(docs, start, "pieces array<int>, n_pieces int", text, keep_text)


def decode_texts(docs: DataFrame, model: PieceModel, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Replace the ids in column `pieces` by the text they stand for, in column `text`.

    Null ids give null, no ids the empty text. Control ids and ids outside the model
    stand for nothing, and bytes that are no valid UTF-8 become U+FFFD.
    """
    kept = [c for c in docs.columns if c.lower() not in (pieces.lower(), text.lower())]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{pieces}`").cast(ArrayType(IntegerType())).alias("_ids"))
    schema = StructType([*source.schema.fields[:-1], StructField(text, StringType())])

    def decode(batches):
        values = np.array([*model.pieces, b""], object)
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, len(whole), 512)):
            out = []
            for ids in batch.column(len(kept)):
                if not ids.is_valid:
                    out.append(None)
                    continue
                own = np.asarray(ids.values.fill_null(-1))
                own = np.where((own >= 0) & (own < len(model.pieces)), own, len(model.pieces))
                out.append(b"".join(values[own].tolist())[1:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.string())], names=schema.names)

    return source.mapInArrow(decode, schema)
