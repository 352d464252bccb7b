"""Find benchmark passages inside training documents by winnowed fingerprints.

Every run of `WINDOW` consecutive words has `WINDOW - GRAM + 1` grams of `GRAM`
words, and its smallest gram hash is kept as a fingerprint. Two texts that share
such a run therefore share a fingerprint in it. Spark joins the fingerprints of
documents and benchmark items, and each hit is extended word by word both ways;
it counts once the common run is as long as a window. An item shorter than a
window has one fingerprint, the hash of all its words.

Only fingerprints that may occur in the benchmark leave the tasks that read the
documents. A bit table of fixed size decides that, so nothing broadcast grows
with either side, and the join after it is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from taproom.llm.scan import Compute, add_from_text
from taproom.llm.words import ALNUM, LOWER, NEVER, Texts, find_words, hash_grams, hash_words, mix, window_minima
from taproom.workdirs import materialize

WINDOW = 13
GRAM = 5
REACH = WINDOW - GRAM
SLOTS = 1 << 22

_MARKS = "n_words bigint, marks array<struct<mark:bigint,place:int,size:int,before:array<bigint>,after:array<bigint>>>"


def _near(hashes: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, steps: np.ndarray) -> pa.Array:
    """Word hashes at `places` + `steps`, as one list a place, without those outside low..high."""
    at = places[:, None] + steps
    inside = (at >= low[:, None]) & (at < high[:, None])
    ends = np.concatenate([[0], np.cumsum(inside.sum(1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[at[inside]].view(np.int64)))


def _marker(whole: bool, sizes: list[int], table: bytes | None) -> Callable[[], Compute]:
    """Word count and fingerprints of each text.

    `sizes` are the word counts of items below a window. With `whole`, texts of
    those sizes get one fingerprint of all their words (benchmark items);
    otherwise every run of such a size gets one (documents). `table` has a bit
    for each slot that a benchmark fingerprint falls into.
    """

    def start() -> Compute:
        bits = None if table is None else np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)

        def compute(texts: Texts) -> list[pa.Array]:
            words = find_words(texts, ALNUM)
            hashes = hash_words(LOWER[texts.data], words)
            counts = np.diff(words.bounds)
            grams = hash_grams(hashes, words.bounds, GRAM)
            found = [(grams, np.flatnonzero(window_minima(grams, REACH + 1)), GRAM, REACH)]
            for n in sizes:
                grams = mix(hash_grams(hashes, words.bounds, n) + np.uint64(n))
                at = words.bounds[:-1][counts == n] if whole else np.flatnonzero(grams != mix(NEVER + np.uint64(n)))
                found.append((grams, at, n, 0))
            columns = []
            for grams, at, size, reach in found:
                marks = grams[at]
                if bits is not None:
                    likely = bits[marks & np.uint64(SLOTS - 1)]
                    marks, at = marks[likely], at[likely]
                columns.append((marks, at, np.full(len(at), size), np.full(len(at), reach)))
            marks, at, size, reach = (np.concatenate(c) for c in zip(*columns))
            order = np.argsort(at, kind="stable")
            marks, at, size, reach = marks[order], at[order], size[order], reach[order]
            text = np.repeat(np.arange(len(counts)), counts)[at]
            low, high = words.bounds[text], words.bounds[text + 1]
            steps = np.arange(1, REACH + 1)
            before = _near(hashes, at, np.maximum(low, at - reach), high, -steps)
            after = _near(hashes, at + size - 1, low, np.minimum(high, at + size + reach), steps)
            values = [marks.view(np.int64), (at - low).astype(np.int32), size.astype(np.int32), before, after]
            ends = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in values], ["mark", "place", "size", "before", "after"])
            return [pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), rows)]

        return compute

    return start


def _agreement(a: Column, b: Column) -> Column:
    """How many leading elements two lists have in common."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def _covered(runs: Column) -> Column:
    """Number of places inside any of the runs, each a struct of first place and end."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    step = lambda seen, run: F.struct(
        (seen["n"] + F.greatest(F.lit(0), run["to"] - F.greatest(run["at"], seen["to"]))).alias("n"),
        F.greatest(seen["to"], run["to"]).alias("to"),
    )
    return F.aggregate(F.array_sort(runs), start, step, lambda seen: seen["n"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document shares with the benchmark.

    Returns the columns of `docs` but `text`, and n_words, n_hit (words inside any
    occurrence of an item's 13-word window, or of a whole shorter item) and items
    (sorted distinct ids, as strings, of the items found). Only ASCII letters,
    digits and non-ASCII characters make words; the case of A-Z is ignored.

    Null and empty texts have no words and no hits, and items without words match
    nothing. An item without an id counts its words but is not listed. Repeated
    rows stay, with equal values. Columns that share a new column's name are
    replaced. An empty table on either side gives no hits.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    items = add_from_text(items, _marker(True, list(range(1, WINDOW)), None), _MARKS)
    # A short item has its whole fingerprint; its grams can't fill a window and drop out at the join.
    items = materialize(items.select("item", F.least("n_words", F.lit(WINDOW)).cast("int").alias("need"), F.explode("marks").alias("its")).where("its.size = need or need = 13"))
    sizes = sorted(r[0] for r in items.where(F.col("need") < WINDOW).select("need").distinct().collect())
    slots = items.select(F.expr(f"int(its.mark & {SLOTS - 1})").alias("slot")).distinct().toPandas()["slot"]  # SLOTS at most
    bits = np.zeros(SLOTS, np.uint8)
    bits[slots.to_numpy(int)] = 1

    marked = add_from_text(docs.withColumn("_row", F.monotonically_increasing_id()), _marker(False, sizes, np.packbits(bits).tobytes()), _MARKS, text)
    marked = materialize(marked)
    own = marked.select("_row", F.explode("marks").alias("own"))
    before, after = _agreement(F.col("own.before"), F.col("its.before")), _agreement(F.col("own.after"), F.col("its.after"))
    hits = (
        own.join(items, (F.col("own.mark") == F.col("its.mark")) & (F.col("own.size") == F.col("its.size")))
        .select("_row", "item", "need", "own.place", "own.size", before.alias("before"), after.alias("after"))
        .where("before + size + after >= need")
        .groupBy("_row")
        .agg(
            _covered(F.collect_set(F.struct((F.col("place") - F.col("before")).alias("at"), (F.col("place") + F.col("size") + F.col("after")).alias("to")))).alias("n_hit"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
    )
    plain = [c for c in marked.columns if c.lower() not in ("n_hit", "items", "marks")]
    return (
        marked.select(*(F.col(f"`{c}`") for c in plain))
        .join(hits, "_row", "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))})
        .drop("_row")
    )
