"""Label the languages of a text word by word.

Each word's script narrows the languages that it may belong to. Byte n-gram
counts, learned from labelled documents, score a word for each of them, and
Viterbi's algorithm finds the labelling with the best total, where each switch
between neighbouring words costs `SWITCH`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from taproom.llm.scan import Compute, add_from_text
from taproom.llm.words import LOWER, Texts, find_words, owners, slices

SLOTS = 1 << 14
SWITCH = 8.0
UNDETERMINED = "und"
#: A language is a candidate for a script that writes at least this share of its words.
SCRIPT_SHARE = 0.02
#: Score of a word for a language that its script rules out.
RULED_OUT = -50.0

_bytes = np.arange(256)
LETTERS = ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)

#: Script by the first bytes of a UTF-8 character: (first lead byte, last lead byte).
SCRIPTS = {
    "latin": (0x00, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED),
}
_SCRIPT_OF = np.full(256, len(SCRIPTS), np.uint8)
for _n, (_low, _high) in enumerate(SCRIPTS.values()):
    _SCRIPT_OF[_low : _high + 1] = _n

_LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    """`scores[slot, i]`: log probability of an n-gram slot in languages[i]; `writes[script, i]`: its script is in use there."""

    languages: list[str]
    scores: np.ndarray
    writes: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes around each byte; bytes outside words count as a space."""
    code = np.where(LETTERS[data], LOWER[data], 32).astype(np.uint32)
    total = code * np.uint32(0x01000193)
    total[1:] += code[:-1] * np.uint32(0x85EBCA6B)
    total[:-1] += code[1:] * np.uint32(0xC2B2AE35)
    total ^= total >> np.uint32(15)
    return (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Count n-grams and scripts by language over all rows with a text and a language.

    What reaches the driver has at most SLOTS + 10 rows a language. Without such
    rows the model has no languages.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for texts in slices(batch.column(1)):
                own = names[texts.first : texts.first + len(texts.offsets) - 1]
                words = find_words(texts, LETTERS)
                values = np.concatenate([_grams(texts.data), SLOTS + _SCRIPT_OF[texts.data[words.start]].astype(np.uint32)])
                inside = np.concatenate([LETTERS[texts.data], np.ones(len(words.start), bool)])
                row = np.concatenate([np.repeat(np.arange(len(own)), np.diff(texts.offsets)), owners(words.bounds)])
                for name in set(own):
                    mine = inside & (own == name)[row]
                    totals[name] = totals.get(name, 0) + np.bincount(values[mine], minlength=SLOTS + len(SCRIPTS) + 1)
        for name, total in totals.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot.astype(np.int32)), pa.array(total[slot].astype(np.int64))], ["lang", "slot", "n"])

    counts = known.mapInArrow(count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((SLOTS + len(SCRIPTS) + 1, len(languages)))
    table[counts["slot"].to_numpy(int), counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)] = counts["n"]
    grams, scripts = table[:SLOTS], table[SLOTS:]
    scores = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * SLOTS))
    return Model(languages, scores.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(0)))


def _word_scores(texts: Texts, start: np.ndarray, end: np.ndarray, model: Model) -> np.ndarray:
    """Score of each word for each language."""
    slot = _grams(texts.data)[LETTERS[texts.data]]
    first = np.cumsum(end - start) - (end - start)
    out = np.where(model.writes[_SCRIPT_OF[texts.data[start]]], 0.0, RULED_OUT).astype(np.float32)
    for i in range(len(model.languages)):
        out[:, i] += np.add.reduceat(model.scores[:, i][slot], first)
    return out


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH, cells: int = 1 << 20) -> np.ndarray:
    """Best column for each row of `scores`, where a change within a text costs `switch`.

    Rows `bounds[i]:bounds[i + 1]` are text i. Texts of similar length advance
    together, one word a step; `cells` bounds the words held at once.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    labels = np.zeros(len(scores), np.int16)
    while len(order):
        steps = int(sizes[order[0]])
        group, order = np.split(order, [max(1, cells // steps)])
        start = bounds[group]
        live = np.searchsorted(-sizes[group], -np.arange(steps), "left")  # texts that have a word at each step
        best = np.zeros((len(group), scores.shape[1]), np.float32)
        stays, tops = [], []
        for t, n in enumerate(live):
            now = best[:n]
            top = now.argmax(1)
            entered = now[np.arange(n), top] - (switch if t else 0)
            stay = now >= entered[:, None]
            best[:n] = np.where(stay, now, entered[:, None]) + scores[start[:n] + t]
            stays.append(stay)
            tops.append(top.astype(np.int16))
        label = best.argmax(1).astype(np.int16)
        for t in range(steps - 1, -1, -1):
            n = live[t]
            labels[start[:n] + t] = label[:n]
            label[:n] = np.where(stays[t][np.arange(n), label[:n]], label[:n], tops[t])
    return labels


def _label(model: Model):
    def start() -> Compute:
        names = np.array([*model.languages, UNDETERMINED], object)

        def compute(texts: Texts) -> list[pa.Array]:
            size = len(texts.offsets) - 1
            words = find_words(texts, LETTERS)
            count = np.diff(words.bounds)
            plain = np.concatenate([[0], np.cumsum(LETTERS[texts.data] & (texts.data < 128))])[texts.offsets]
            lettered = np.diff(plain) > 0
            for i in np.flatnonzero(~lettered & (count > 0)):
                lettered[i] = bool(_LETTER.search(texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()))
            text = owners(words.bounds)
            if not model.languages or not len(words.start):
                lettered[:] = False
                labels, own = np.zeros(len(words.start), np.int16), np.zeros(len(words.start))
            else:
                scores = _word_scores(texts, words.start, words.end, model)
                labels = best_labels(scores, words.bounds)
                own = scores[np.arange(len(labels)), labels]
            letters = np.bincount(text, words.end - words.start, size)
            fit = np.where(lettered, np.bincount(text, own, size) / np.maximum(1, letters) + np.log(SLOTS), 0.0)
            share = np.bincount(text * len(names) + labels, minlength=size * len(names)).reshape(size, -1)
            main = np.where(lettered, share.argmax(1), len(names) - 1)
            score = np.where(lettered, share.max(1, initial=0) / np.maximum(1, count), 0.0)

            first = np.flatnonzero(np.diff(labels, prepend=-1).astype(bool) | (np.diff(text, prepend=-1) > 0))
            first = first[lettered[text[first]]]
            end = np.minimum(np.append(first[1:], len(labels))[: len(first)], words.bounds[text[first] + 1])
            low = words.bounds[text[first]]
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[first]], pa.string()), pa.array((first - low).astype(np.int32)), pa.array((end - low).astype(np.int32))],
                ["lang", "first", "end"],
            )
            ends = np.searchsorted(text[first], np.arange(size + 1)).astype(np.int32)
            return [pa.array(names[main], pa.string()), pa.array(score), pa.array(fit), pa.ListArray.from_arrays(pa.array(ends), spans)]

        return compute

    return start


def label_languages(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the language of each text and its spans of one language.

    lang_pred is the language of most words, and score (0 to 1) their share. fit tells
    how well the words suit the languages found for them: the log of how much likelier
    than chance their letters are, on average. It is above 0 for text in learned
    languages and mostly below for other text, whatever language comes closest. spans
    lists runs of words in one language, as places among the text's words (runs of
    letters), first included and end not. Texts that are null or have no letter,
    and all texts under a model without languages, get `und`, score and fit 0 and no spans.
    Of equally frequent languages the first by name counts. Other columns and all
    rows stay, except columns that share a new column's name.
    """
    return add_from_text(
        docs, _label(model), "lang_pred string, score double, fit double, spans array<struct<lang:string,first:int,end:int>>",
        text, keep_text, slice_bytes=8 << 20,
    )
