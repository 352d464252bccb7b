"""Draw documents so that their words become distributed as in a target collection.

Importance resampling over hashed n-gram features: a bucket's gain says how much
more frequent its features are in the target than in the corpus, and a document's
weight is the sum of the gains of its features. Random noise that each document
draws from its key turns the highest scores into a weighted sample.

Arrow kernels do the work on whole batches: they lower-case and split the texts,
flatten the lists of words and code the words as indices of a dictionary. Shifted
against one another, the indices give the n-grams, of which only distinct ones are
hashed. The gains are then taken for all places and summed by document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from taproom.llm.words import slices
from taproom.workdirs import new_path

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, n: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to `n` words, and the number of words of each text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo `buckets`.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    owner = owner.filter(filled).to_numpy().astype(np.int64)
    word, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.binary()).to_pylist()
    run, checksums = word, np.array([zlib.crc32(w) for w in distinct], np.int64)
    found, owners = [checksums[run] % buckets], [owner]
    for size in range(2, n + 1):
        # A run is the one that is a word shorter and the word after it.
        same = owner[size - 1 :] == owner[: len(owner) - size + 1]
        shorter, last = run[: len(same)], word[size - 1 :]
        pairs, run = np.unique(np.where(same, shorter * len(distinct) + last, -1), return_inverse=True)
        before, after = np.divmod(pairs, max(1, len(distinct)))
        checksums = np.array([zlib.crc32(b" " + distinct[b], checksums[a]) if a >= 0 else 0 for a, b in zip(before.tolist(), after.tolist())], np.int64)
        found.append(checksums[run[same]] % buckets)
        owners.append(owner[: len(same)][same])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def count_features(docs: DataFrame, text: str = "text", n: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket. At most `buckets` rows reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                bucket, _, _ = hashed_features(batch.column(0).slice(part.first, len(part.offsets) - 1), n, buckets)
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy(int)] = found["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, each count one higher."""
    s, t, size = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", n: int = 1) -> DataFrame:
    """`key`, n_words, n_features and weight, the sum of the gains of a text's features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                rows = batch.slice(part.first, len(part.offsets) - 1)
                bucket, owner, n_words = hashed_features(rows.column(1), n, len(gains))
                order = np.argsort(owner, kind="stable") if n > 1 else slice(None)
                size = np.bincount(owner, minlength=len(rows))
                weight = np.zeros(len(rows), np.int64)
                if len(bucket):
                    weight[size > 0] = np.add.reduceat(gains[bucket[order]], (np.cumsum(size) - size)[size > 0])
                yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(x.astype(np.int64)) for x in (n_words, size, weight))], schema.names)

    schema = StructType([docs.select(key).schema[0], *(StructField(c, LongType()) for c in ("n_words", "n_features", "weight"))])
    return docs.select(key, text).mapInArrow(weigh, schema)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def _places(rows: DataFrame, *order: Column) -> DataFrame:
    """`rows` with `place`, their place from 1 in the given order over all rows.

    Rows are dealt out by ranges and sorted there, so no task holds more than its
    range; the sizes of the ranges before it, one number for each task, give the rest.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered.write.parquet(path := new_path(spark, "ranked"))
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = stored.groupBy("_range").count()
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(sizes), "_range").withColumn("place", F.col("_before") + inside + 1).drop("_at", "_range", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, n: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw `percent` hundredths of the documents, those most like the texts of `target` being likeliest.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
    case; features are all runs of 1 to `n` words. Only documents with `least_words`
    words or more are drawn from.

    Returns for every row `key`, n_words, n_features, weight, score (weight and noise)
    and rank: 1, 2, ... from the highest score, of equal ones the smallest key first,
    and null where the document isn't drawn. Null and empty texts have no features and
    weight 0. Rows with equal keys draw equal noise; a null key counts as empty text.
    With an empty target or corpus all its buckets count as equally frequent.
    """
    gains = bucket_gains(count_features(docs, text, n, buckets), count_features(target, text, n, buckets))
    weighed = weigh_texts(docs, gains, key, text, n).withColumn("score", F.col("weight") + noise(F.col(key), seed))
    weighed.write.parquet(path := new_path(docs.sparkSession, "weighed-texts"))
    weighed = docs.sparkSession.read.parquet(path)
    eligible = F.col("n_words") >= least_words
    drawn = weighed.where(eligible).count() * percent // 100
    placed = _places(weighed, eligible.desc(), F.col("score").desc(), F.col(key).asc())
    return placed.withColumn("rank", F.when(eligible & (F.col("place") <= drawn), F.col("place"))).drop("place")
