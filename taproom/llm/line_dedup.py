"""Remove lines that an earlier document has, and runs of lines that the text itself already has.

Each line is compared on its own, however short it is: of a line that several
documents have, the first occurrence stays. Runs of lines are found by grams.

A gram is the shortest run of lines from some line on that holds `GRAM_WORDS`
words (or, to reach the last lines of a passage, up to some line). Among the grams inside each run of lines with `RUN_WORDS` words the one
with the smallest hash is kept as a fingerprint (winnowing), so two texts that
share a run of that length share a fingerprint in it. Spark joins fingerprints
and extends each match to all grams that a run of `RUN_WORDS` words can hold
together with it. Of each repeated gram the first occurrence stays; the lines of
later ones go.

Occurrences meet at the first one only, which Spark finds with partial minima in
the map tasks. A passage that a third of all documents share thus makes one row
for each of its places and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType

from taproom.llm.words import LINE, UNSPACED, Texts, find_words, hash_words, mix, owners, slices
from taproom.workdirs import new_path

GRAM_WORDS = 25
RUN_WORDS = 50


def _spread(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges first..end one after another, and the range of each."""
    size = end - first
    own = np.repeat(np.arange(len(size)), size)
    return np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + first[own], own


def filled_lines(texts: Texts) -> tuple[np.ndarray, ...]:
    """Lines that aren't blank: text, number in the text (blank ones count), hash, and number of words."""
    lines = find_words(texts, LINE)
    filled = np.concatenate([[0], np.cumsum(find_starts(texts))])
    n_words = filled[lines.end] - filled[lines.start]
    hashes, text = hash_words(texts.data, lines), owners(lines.bounds)
    breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
    number = breaks[lines.start] - breaks[texts.offsets[text]]
    used = n_words > 0
    return text[used], number[used], hashes[used], n_words[used]


def line_grams(texts: Texts) -> tuple[np.ndarray, ...]:
    """Grams of all texts: text, first line, line after the last, hash; then the fingerprints among them, and which of these each gram is tied to (from, to).

    A gram is tied to every fingerprint that can share a run of `RUN_WORDS` words with it.
    Lines are numbered from 0 in their text, blank ones included, but blank lines don't count in hashes.
    """
    text, number, hashes, n_words = filled_lines(texts)
    before = np.concatenate([[0], np.cumsum(n_words)])
    end = np.searchsorted(before, before[:-1] + GRAM_WORDS)
    first = np.flatnonzero(end <= np.searchsorted(text, text, "right"))
    end = end[first]
    last = np.arange(1, len(text) + 1)
    from_end = np.searchsorted(before, before[last] - GRAM_WORDS, "right") - 1
    fits = from_end >= np.searchsorted(text, text)
    n_forward, first, end = len(first), np.append(first, from_end[fits]), np.append(end, last[fits])
    place, own = _spread(first, end)
    grams = np.zeros(len(first), np.uint64)
    if len(first):
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        grams = mix(np.add.reduceat(mix(hashes[place] + (place - first[own]).astype(np.uint64)), starts))

    picked = np.zeros(len(first), bool)
    run = np.searchsorted(before, before[first[:n_forward]] + RUN_WORDS)
    whole = np.flatnonzero(run <= np.searchsorted(text, text[first[:n_forward]], "right"))
    if len(whole):
        place, own = _spread(whole, np.searchsorted(end[:n_forward], run[whole], "right"))
        least = np.minimum.reduceat(grams[place], np.flatnonzero(np.diff(own, prepend=-1)))
        picked[place[grams[place] == least[own]]] = True
    picked = np.flatnonzero(picked)
    # The shortest runs around a gram reach from `low`, if they end with it, to `high`, if they start with it.
    low = np.searchsorted(before, before[end] - RUN_WORDS, "right") - 1
    low = np.minimum(first, np.maximum(low, np.searchsorted(text, text[first])))
    high = np.searchsorted(before, before[first] + RUN_WORDS)
    high = np.maximum(end, np.minimum(high, np.searchsorted(text, text[first], "right")))
    tied = np.searchsorted(first[picked], low), np.searchsorted(end[picked], high, "right")
    return text[first], number[first], number[end - 1] + 1, grams, picked, *tied


def find_starts(texts: Texts) -> np.ndarray:
    """Mark the first byte of each word."""
    marks = np.zeros(len(texts.data), np.int32)
    marks[find_words(texts, UNSPACED).start] = 1
    return marks


def _anchored(texts: Texts, only_picked: bool) -> tuple[np.ndarray, ...]:
    """Each gram with the fingerprints it is tied to, or only fingerprints with themselves."""
    text, first, end, grams, picked, tied_from, tied_to = line_grams(texts)
    anchor, gram = picked, picked
    if not only_picked:
        near, gram = _spread(tied_from, np.maximum(tied_from, tied_to))
        anchor = picked[near]
    return text[gram], grams[anchor].view(np.int64), grams[gram].view(np.int64), first[gram].astype(np.int32), end[gram].astype(np.int32)


def _gram_rows(source: DataFrame, only_picked: bool) -> DataFrame:
    """`source` of (doc, text) as rows of doc, anchor, gram, first, end."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                text, *columns = _anchored(texts, only_picked)
                docs = batch.column(0).take(pa.array(texts.first + text))
                yield pa.RecordBatch.from_arrays([docs, *map(pa.array, columns)], ["doc", "anchor", "gram", "first", "end"])

    kind = source.schema["doc"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc {kind}, anchor bigint, gram bigint, first int, end int")


def _line_rows(source: DataFrame) -> DataFrame:
    """`source` of (doc, text) as rows of doc, gram, first, end, one for each line that isn't blank."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                text, number, hashes, _ = filled_lines(texts)
                docs, number = batch.column(0).take(pa.array(texts.first + text)), number.astype(np.int32)
                yield pa.RecordBatch.from_arrays([docs, pa.array(hashes.view(np.int64)), pa.array(number), pa.array(number + np.int32(1))], ["doc", "gram", "first", "end"])

    kind = source.schema["doc"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc {kind}, gram bigint, first int, end int")


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there."""
    rows.write.parquet(path := new_path(rows.sparkSession, label))
    return rows.sparkSession.read.parquet(path)


def _later_places(rows: DataFrame, repeated: Column) -> DataFrame:
    """Places of each gram after its first one, where `repeated` holds for the structs `origin` and `latest`, its first and last place.

    First places are stored, so that Spark sees both sides of the join and can split the places of a frequent gram.
    """
    rows = rows.withColumn("place", F.struct("doc", "first"))
    origin = rows.groupBy("gram").agg(F.min("place").alias("origin"), F.max("place").alias("latest")).where(repeated).drop("latest")
    return rows.join(_stored(origin, "first-places"), "gram").where("place > origin").select("doc", "first", "end")


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places whose lines occur earlier: doc (a struct of `key` and a hash of the text), first line, line after the last.

    These are runs of lines, and single lines that more than one document has. Earlier means a smaller key, or the same text further up. Places may overlap.
    """
    source = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("copy")).alias("doc"), F.col(text).alias("text"))
    shared = _gram_rows(source, True).groupBy("anchor").count().where("count > 1").select("anchor")
    near = _gram_rows(source, False).join(shared, "anchor", "left_semi").drop("anchor")
    runs = _later_places(_stored(near, "repeated-lines"), F.col("origin") < F.col("latest"))
    return runs.union(_later_places(_stored(_line_rows(source), "lines"), F.col("origin.doc") < F.col("latest.doc")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the lines that occur earlier, with n_removed, the number of lines taken out.

    Every line that an earlier document has is removed, and so are repeats of a
    line within a text if other documents have it too. Of lines that only one text
    has, every run with 50 words or more that stands further up is removed; runs
    below 25 words never are, and those between may be. Lines must match in every
    character; blank lines between them don't count, and go with the run around
    them. The order of documents is
    that of `key`, nulls first. A row that repeats in full, key included, is the
    same document and doesn't count as an earlier one.

    All rows and columns stay (n_removed is replaced): a text of which nothing is
    left is empty, and a null text stays null.
    """
    runs = repeated_runs(docs, key, text).groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("_runs"))
    kept = [c for c in docs.columns if c.lower() not in ("n_removed", text.lower())]
    keyed = docs.withColumn("doc_", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("copy")))
    joined = keyed.join(runs, keyed["doc_"] == runs["doc"], "left").select(*(keyed[c] for c in kept), keyed[text], "_runs")
    schema = docs.select(*(F.col(f"`{c}`") for c in kept), text).schema.add("n_removed", IntegerType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for own, places in zip(batch.column(len(kept)), batch.column(len(kept) + 1)):
                if not places.is_valid:
                    texts.append(own.as_py())
                    removed.append(0)
                    continue
                lines = own.as_py().split("\n")
                ends = places.values
                edges = np.bincount(ends.field("first"), minlength=len(lines) + 1) - np.bincount(ends.field("end"), minlength=len(lines) + 1)
                gone = np.cumsum(edges)[: len(lines)] > 0
                texts.append("\n".join(line for line, g in zip(lines, gone) if not g))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, batch.schema.field(len(kept)).type), pa.array(removed, pa.int32())], names=schema.names)

    return joined.mapInArrow(cut, schema).select(*(docs.columns if "n_removed" in docs.columns else [*docs.columns, "n_removed"]))
