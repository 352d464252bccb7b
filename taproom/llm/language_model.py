"""Score texts with a Katz back-off model of word triples, counted over a whole corpus.

A seen run of words keeps its relative frequency after its first words, discounted
by Good-Turing's estimate. What discounts free goes to the words not seen there, in
proportion to their probability after one word less: triples back off to pairs,
pairs to single words. A back-off weight for each context makes the probabilities
after it sum to exactly 1. Unseen words share what the discounts of single words free.

Counts come back to each slice of the corpus (`tokens.count_keys`), so seen runs
are scored where the text is. Every run of a text that is learned from is seen, so
only other texts back off, and only contexts that they hold need a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from taproom.llm.tokens import Slice, count_keys, deal, read_marked_totals, read_slice, store_slices, with_totals
from taproom.llm.words import mix, owners
from taproom.workdirs import new_path

#: Counts above TRUSTED only give up RESERVE, so that something is left for unseen words after any context.
TRUSTED, RESERVE = 5, 0.1
START, END = np.uint64(0x5BD1E995C0FFEE01), np.uint64(0x1B873593DEADBEA7)
_STEP = np.uint64(0x9FB21C651E98DF25)


def discounts(tally: list[int]) -> np.ndarray:
    """Factor for each count from 0 to TRUSTED, by how many keys have count 1, 2, ...

    Where Good-Turing's estimate is no proper discount, as in small or odd corpora, half a count is taken off.
    """
    n = [0.0, *map(float, tally)]
    factors = np.ones(TRUSTED + 1)
    tail = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        better = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (better - tail) / (1 - tail) if tail < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Counts(NamedTuple):
    """What all slices need to know: training tokens, distinct ones, discounts for runs of 1, 2, ... words, and the share of unseen words."""

    tokens: int
    distinct: int
    factors: list[np.ndarray]
    unseen: float
    scale: float


def summarise(tallies: list[list[int]]) -> Counts:
    """From a tally for each length of runs: how many have count 1 to 7 and more, and the sum of counts."""
    words, factors = tallies[0], [discounts(t[:-1]) for t in tallies]
    n = max(1, words[-1])
    freed = sum(r * words[r - 1] * (1 - factors[0][r]) for r in range(1, TRUSTED + 1))
    freed = (freed + RESERVE * sum(words[TRUSTED:-1])) / n
    unseen = min(max(freed, 0.5 / (n + 1)), 1.0) if words[-1] else 1.0
    return Counts(words[-1], sum(words[:-1]), factors, unseen, (1 - unseen) / max(1 - freed, 1e-300))


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts > TRUSTED, counts - RESERVE, counts * factors[np.minimum(counts, TRUSTED)])


class Tokens(NamedTuple):
    """Tokens of a slice with an end for each document.

    `doc` numbers each token's document, `learned` tells whether to learn from it and
    `first` whether it begins one. `runs` has, for runs of 1, 2, ... tokens, a hash of the
    run that ends at each token and whether the document is that long by then. A
    document begins with START, which counts as a token of its first runs.
    """

    doc: np.ndarray
    learned: np.ndarray
    first: np.ndarray
    runs: list[tuple[np.ndarray, np.ndarray]]


def _shifted(values: np.ndarray, first: np.ndarray, start: object) -> np.ndarray:
    """The value of the token before each token, or `start` where a document begins."""
    out = np.concatenate([values[:1], values[:-1]])
    out[first] = start
    return out


def _tokens(own: Slice, order: int) -> Tokens:
    doc = np.concatenate([owners(own.bounds), np.arange(len(own.docs))])
    place = np.argsort(doc, kind="stable")
    doc, tokens = doc[place], np.concatenate([own.hashes, np.full(len(own.docs), END)])[place]
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    runs = [(tokens, np.ones(len(tokens), bool))]
    for n in range(2, order + 1):
        run, whole = runs[-1]
        runs.append((mix(_shifted(run, first, START) * _STEP + tokens), _shifted(whole, first, n == 2)))
    return Tokens(doc, np.array([d["learn"] for d in own.docs], bool)[doc], first, runs)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Log10 probability of each text under a model of the texts where `learn` is true.

    Tokens are words that end at ASCII white space, A-Z in lower case, and one end a
    text. The model looks at runs of up to `order` tokens (2 or more). Null and empty
    texts are an end alone. Returns `key`, n_tokens, n_known (tokens that the model has
    seen), train_tokens, base_score (single words with half a count added to each) and
    score (the Katz model). Keys must be distinct and not null; rows without one are
    left out. With nothing to learn from, every token is unseen and has probability 1
    under the Katz model.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = docs.where(F.col(key).isNotNull()).select(F.struct(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn")).alias("doc"), text)
    stored = store_slices(known, "doc", text)

    def find(own: Slice) -> list[tuple]:
        """Distinct runs of each length with their count in texts to learn from; those in other texts are marked."""
        tokens, found = _tokens(own, order), []
        for run, whole in tokens.runs:
            distinct, place, ends = deal(run[whole], parts)
            learned = tokens.learned[whole]
            times = np.bincount(place, learned, len(distinct)).astype(np.int64)
            found.append((distinct, 2 * times + (np.bincount(place, ~learned, len(distinct)) > 0), ends))
        return found

    totals = count_keys(stored, find, parts, marks=True)
    totals.write.partitionBy("kind").option("compression", "zstd").parquet(path := new_path(spark, "ngram-counts"))
    totals = spark.read.parquet(path)
    tallies = {r["kind"]: r["t"] for r in totals.where("tally is not null").groupBy("kind").agg(F.array(*(F.sum(F.col("tally")[i]) for i in range(9))).alias("t")).collect()}
    counts = summarise([tallies.get(n, [0] * 9) for n in range(order)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                own = read_slice(row)
                tokens, size = _tokens(own, order), len(own.docs)
                doc, value, backs, sums = tokens.doc, None, [], []
                for n, (run, whole) in enumerate(tokens.runs):
                    distinct, place, _ = deal(run[whole], parts)
                    total, new, marked = read_marked_totals(row, n)
                    c, asked = np.zeros(len(run), np.int64), np.zeros(len(run), bool)
                    c[whole], asked[whole] = total[place], marked[place]
                    if n == 0:
                        known = np.bincount(doc, c > 0, size).astype(np.int64)
                        base = np.bincount(doc, np.log10((c + 0.5) / (counts.tokens + 0.5 * (counts.distinct + 1))), size)
                        value = np.where(c > 0, _discounted(c, counts.factors[0]) / max(1, counts.tokens) * counts.scale, counts.unseen)
                        # START is as frequent as END, and in the same texts.
                        end = np.flatnonzero(run == END)[0]
                        start = (c[end], asked[end])
                    else:
                        context, c_context, wanted = (_shifted(v, tokens.first, s) for v, s in zip(before, (START, *start)))
                        # Of each seen run the first slice that has it adds to the sums of its context.
                        at = np.zeros(len(distinct), np.int64)
                        at[place] = np.flatnonzero(whole)
                        at = at[new & (total > 0)]
                        at = at[wanted[at]]
                        kept = _discounted(c, counts.factors[n])
                        words, group = np.unique(context[at], return_inverse=True)
                        sums.append((words, np.bincount(group, (c - kept)[at] / c_context[at], len(words)), np.bincount(group, value[at], len(words))))
                        backs.append((context, np.flatnonzero(whole & (c == 0) & (c_context > 0))))
                        value = np.where(c > 0, kept / np.maximum(c_context, 1), value)
                        start = (0, False)
                    before = (run, c, asked)

                owner, back = (np.concatenate(v) for v in zip(*((doc[at], context[at]) for context, at in backs)))
                place = np.lexsort((back, owner))
                owner, back = owner[place], back[place]
                new = np.flatnonzero((np.diff(owner, prepend=-1) > 0) | (back != np.roll(back, 1)))
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=size))]).astype(np.int32)
                back = pa.StructArray.from_arrays([pa.array(back[new].view(np.int64)), pa.array(np.diff(new, append=len(back)))], fields=list(_BACK.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("docs")[i].values.field("key"), pa.array(np.bincount(doc, minlength=size)), pa.array(known),
                     pa.array(base), pa.array(np.bincount(doc, np.log10(value), size)),
                     pa.ListArray.from_arrays(pa.array(ends), back), pa.nulls(size, _SUMS)],
                    names,
                )
                words, *values = (np.concatenate(v) for v in zip(*sums))
                if len(words):
                    rows = pa.StructArray.from_arrays([pa.array(words.view(np.int64)), *(pa.array(v) for v in values)], fields=list(_SUMS.value_type))
                    nothing = [pa.nulls(1, t) for t in (batch.column("docs").type.value_type.field("key").type, *[pa.int64()] * 2, *[pa.float64()] * 2, _BACK)]
                    yield pa.RecordBatch.from_arrays([*nothing, pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], names)

    names = ["key", "n_tokens", "n_known", "base_score", "seen_score", "back", "sums"]
    kind = docs.schema[key].dataType.simpleString()
    scored = with_totals(stored, totals.drop("tally")).mapInArrow(
        score, f"key {kind}, n_tokens bigint, n_known bigint, base_score double, seen_score double, back array<struct<context:bigint,times:bigint>>, sums array<struct<context:bigint,freed:double,lower:double>>")
    scored.write.option("compression", "zstd").parquet(path := new_path(spark, "scored-texts"))
    scored = spark.read.parquet(path)

    sums = scored.where("sums is not null").select(F.explode("sums").alias("s")).groupBy("s.context").agg(*(F.sum(f"s.{c}").alias(c) for c in ("freed", "lower")))
    weight = F.log10(F.col("freed") / F.greatest(1 - F.col("lower"), F.lit(1e-9)))
    backed = scored.where("size(back) > 0").select("key", F.inline("back"))
    backed = backed.join(sums.select("context", weight.alias("weight")), "context").groupBy("key").agg(F.sum(F.col("times") * F.col("weight")).alias("backed"))
    return scored.where("sums is null").join(backed, "key", "left").select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(counts.tokens).cast("bigint").alias("train_tokens"), "base_score",
        (F.col("seen_score") + F.coalesce("backed", F.lit(0.0))).alias("score"),
    )


_BACK = pa.list_(pa.struct([("context", pa.int64()), ("times", pa.int64())]))
_SUMS = pa.list_(pa.struct([("context", pa.int64()), ("freed", pa.float64()), ("lower", pa.float64())]))
