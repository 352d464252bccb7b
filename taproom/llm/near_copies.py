"""Join documents whose sets of word n-grams have a high Jaccard similarity.

The n-grams of a document are ordered by how many documents have them, rarest
first. Two sets that are similar enough share an n-gram in the short prefixes of
that order, so only prefixes are joined. An n-gram of one document alone joins
nothing; most documents without a near copy have a prefix full of those and drop
out before the join. Pairs that length, place and the spread of the remaining
n-grams leave possible are verified on the whole sets, each pair once.

Documents with equal sets count as one, and a prefix n-gram first pairs its
documents with one of them only. What that leaves in different groups is then
compared pair by pair. So a group of copies costs as many pairs as it has
members, while no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taproom.llm.tokens import Slice, count_keys, deal, read_slice, read_totals, store_slices, with_totals
from taproom.llm.words import NEVER, hash_grams, mix, owners
from taproom.operators.components import connected_components
from taproom.workdirs import materialize, new_path


#: Classes into which a set's n-grams are counted; sets that differ in the counts differ in as many n-grams.
SPREAD = 32


def _sets(own: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each document of a slice: document and hash; a shorter text is one gram."""
    hashes = own.hashes
    grams = hash_grams(hashes, own.bounds, n)
    at = np.flatnonzero(grams != NEVER)
    doc, gram = owners(own.bounds)[at], grams[at]
    sizes = np.diff(own.bounds)
    for size in range(1, n):
        short = np.flatnonzero(sizes == size)
        doc = np.concatenate([doc, short])
        gram = np.concatenate([gram, mix(hash_grams(hashes, own.bounds, size)[own.bounds[short]] + np.uint64(size))])
    order = np.lexsort((gram, doc))
    doc, gram = doc[order], gram[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1])
    return doc[new], gram[new]


def _describe(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """Size, signature (a, b), shared prefix and spread of each document's set.

    `grams` has the whole set where the prefix holds an n-gram that another document has too.
    """
    stored = store_slices(docs, key, text)
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(own: Slice):
        _, gram = _sets(own, n)
        keys, place, ends = deal(gram, parts)
        return [(keys, np.bincount(place, minlength=len(keys)), ends)]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns("docs").to_pylist()):
                own = read_slice(row)
                doc, gram = _sets(own, n)
                keys, place, _ = deal(gram, parts)
                frequency = read_totals(row, 0)[0][place]
                size = len(own.bounds) - 1
                ids = batch.column("docs")[i].values
                n_grams = np.bincount(doc, minlength=size)
                rank = np.lexsort((gram, frequency, doc))
                doc, gram, frequency = doc[rank], gram[rank], frequency[rank]
                first = np.cumsum(n_grams) - n_grams
                needed = -(-percent * n_grams // 100)
                place = np.arange(len(doc)) - first[doc]
                head = (place <= (n_grams - needed)[doc]) & (frequency > 1)
                full = np.bincount(doc[head], minlength=size) > 0
                kept = full[doc]

                def lists(mask: np.ndarray, values: np.ndarray) -> pa.Array:
                    ends = np.concatenate([[0], np.cumsum(np.bincount(doc[mask], minlength=size))])
                    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[mask].view(np.int64)))

                spread = np.bincount(doc * SPREAD + (gram & np.uint64(SPREAD - 1)).astype(np.int64), minlength=size * SPREAD)
                spread = pa.ListArray.from_arrays(pa.array(np.arange(0, size * SPREAD + 1, SPREAD, dtype=np.int32)), pa.array(spread.astype(np.int32)))
                with np.errstate(over="ignore"):
                    sums = [np.zeros(size, np.uint64), np.zeros(size, np.uint64)]
                    np.add.at(sums[0], doc, mix(gram))
                    np.add.at(sums[1], doc, mix(gram + np.uint64(1)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n_grams), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists(head, gram), lists(head, place), lists(kept, gram), spread],
                    ["doc", "n_grams", "a", "b", "prefix", "places", "grams", "spread"],
                )

    kind = docs.schema[key].dataType.simpleString()
    counted = with_totals(stored, count_keys(stored, find, parts))
    described = counted.mapInArrow(order, f"doc {kind}, n_grams bigint, a bigint, b bigint, prefix array<bigint>, places array<bigint>, grams array<bigint>, spread array<int>")
    described.write.parquet(path := new_path(docs.sparkSession, "gram-sets"))
    return docs.sparkSession.read.parquet(path)


def _possible(percent: int):
    """Whether the sizes and the places of a shared n-gram allow documents x and y to be similar enough."""
    small, large = F.least("x.n_grams", "y.n_grams"), F.greatest("x.n_grams", "y.n_grams")
    rest = F.least(F.col("x.n_grams") - F.col("x.place"), F.col("y.n_grams") - F.col("y.place"))
    shared = F.least("x.place", "y.place") + rest
    return (100 * small >= percent * large) & (100 * shared >= percent * (small + large - shared))


def _first_and_close(percent: int):
    """Whether a shared n-gram is the first that x and y share, and the spread of both sets lets them be similar enough."""
    first = F.element_at(F.array_intersect("x.prefix", "y.prefix"), 1) == F.col("x.gram")
    apart = F.aggregate(F.zip_with("x.spread", "y.spread", lambda a, b: F.abs(a - b)), F.lit(0), lambda a, b: a + b)
    both = F.col("x.n_grams") + F.col("y.n_grams")
    return F.when(first, 100 * (both - apart) >= percent * (both + apart)).otherwise(False)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    x = sets.select(F.col("doc").alias("a"), F.col("grams").alias("x"))
    y = sets.select(F.col("doc").alias("b"), F.col("grams").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return materialize(pairs.join(y, "b").join(x, "a").where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group of each document under links between similar ones.

    Documents link when their sets of distinct `n`-word runs have a Jaccard
    similarity of `percent` hundredths or more. Words end at ASCII white space, the
    case of A-Z is ignored, and a text with fewer than `n` words is one run.

    Returns `key`, n_grams (the size of the set) and component, the smallest key
    reachable by links. Null texts and texts without words have an empty set and
    link with nothing. Keys must be distinct; rows without one are left out.
    """
    described = _describe(docs.where(F.col(key).isNotNull()), key, text, n, percent)
    linked = described.where(F.size("prefix") > 0)
    # First documents and hubs are stored, so that Spark can split the many others of a frequent set or n-gram.
    same = materialize(linked.groupBy("a", "b", "n_grams").agg(F.min("doc").alias("first")))
    copies = materialize(linked.select("doc", "a", "b", "n_grams").join(same, ["a", "b", "n_grams"]).select("doc", "first"))
    sets = linked.join(copies.where("doc = first").select("doc"), "doc", "left_semi")
    marks = sets.select("doc", "n_grams", F.explode(F.arrays_zip("prefix", "places")).alias("p"))
    marks = materialize(marks.select("doc", "n_grams", F.col("p.prefix").alias("gram"), F.col("p.places").alias("place")))

    # One document of each n-gram, the first and then the last, meets all others of it.
    links = None
    for pick in ("min", "max"):
        hub = materialize(marks.groupBy("gram").agg(F.expr(f"{pick}(struct(doc, n_grams, place))").alias("x")))
        pairs = marks.alias("y").join(hub, "gram").where((F.col("x.doc") != F.col("y.doc")) & _possible(percent))
        pairs = pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
        if links is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        tried = materialize(pairs)
        found = _verified(tried, sets, percent)
        links = found if links is None else links.union(found)
    groups = materialize(connected_components(links))

    # Whatever is still apart is compared pair by pair.
    marks = marks.join(groups, F.col("doc") == F.col("id"), "left").withColumn("group", F.coalesce("component", "doc")).drop("id", "component")
    apart = marks.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("gram")
    marks = materialize(marks.join(apart, "gram", "left_semi").join(sets.select("doc", "prefix", "spread"), "doc"))
    pairs = marks.alias("x").join(marks.alias("y"), F.col("x.gram") == F.col("y.gram"))
    pairs = pairs.where((F.col("x.doc") < F.col("y.doc")) & (F.col("x.group") != F.col("y.group")) & _possible(percent) & _first_and_close(percent))
    pairs = materialize(pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")))
    links = links.union(_verified(pairs, sets, percent))

    groups = connected_components(links)
    members = copies.join(groups, F.col("first") == F.col("id"), "left").select("doc", F.coalesce("component", "first").alias("component"))
    return described.select("doc", "n_grams").join(members, "doc", "left").select(F.col("doc").alias(key), "n_grams", F.coalesce("component", "doc").alias("component"))
