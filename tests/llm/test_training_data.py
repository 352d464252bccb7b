"""Packing, resampling and fill-in-the-middle examples against plain Python, on small made-up tables."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taproom.llm import queries
from taproom.llm.fill_middle import UNITS, Boundaries, move_middles, restored_text
from taproom.llm.packing import OpenSequences, cut_text, pack_texts
from taproom.llm.resampling import hashed_features, resample
from taproom.llm.word_ids import TextEncoder
from taproom.llm.words import slices

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ODD = ["a", "b", " ", "  ", "\n", "\t", "'s", "'", "é", "\xa0", "　", " ", "12", "!", "—", "中", "\x1c", "\x85", "\x7f", "\r\n", "\x00", "<|endoftext|>", "𝟘", "́"]
draw = np.random.default_rng(7)
# Invented rows: null, empty and blank texts, repeats, marks inside a text, one very long word and long texts.
TEXTS = [
    None, "", " \n ", "one", "has <S> inside", "Ünï ☃ 😀\r\n" * 40, "x" * 70_000, "same words here " * 9, "same words here " * 9,
    *(" ".join(f"w{n}" for n in draw.zipf(1.3, size) % 999) for size in (19, 20, 300, 900, 5000)),
    *("".join(draw.choice(ODD, 60)) for _ in range(60)),
]
BENCHMARK = ["w1 w2 w3 w2", None, "", "W1 other"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, and one of empty ones; documents have columns that clash with what operators add."""
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    docs = spark.createDataFrame([(3 * i, t, "x", -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, form string, rank int").repartition(3)
    items = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(BENCHMARK)], "item_id string, text string")
    for folder, keep in ((full, True), (empty, False)):
        docs.where(F.lit(keep)).write.parquet(f"{folder}/documents.parquet")
        items.where(F.lit(keep)).write.parquet(f"{folder}/benchmark.parquet")
    return full, empty


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_ids_by_word_are_those_of_whole_texts(vocabulary):
    encoder, library = TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    texts = TEXTS + ["".join(draw.choice(ODD, draw.integers(0, 12))) for _ in range(5000)]
    for _ in range(2):  # new words, then remembered ones
        found = []
        for part in slices(pa.array(texts), 1 << 14):
            ids, bounds = encoder.encode(part)
            found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_open_sequences_take_the_fullest_that_fits():
    bins, model, closed = OpenSequences(10, 3), [], []
    for size in draw.integers(1, 11, 2000).tolist():
        bins.add(cut_text(None, np.zeros(size, np.int32), 10)[0])
        fitting = [space for space in model if space >= size]
        space = min(fitting, default=10)
        if fitting:
            model.remove(space)
        if space == size:
            closed.append(10)
        else:
            if len(model) == 3:
                closed.append(10 - min(model))
                model.remove(min(model))
            model.append(space - size)
    bins.finish()
    assert [sum(len(p.ids) for p in own) for own in bins.closed] == closed + [10 - s for s in sorted(model)]


def test_pieces_hold_all_documents(spark, tables, vocabulary):
    library, length = Tokenizer.from_str(vocabulary), 1024
    library.encode_special_tokens = True
    found = [r.asDict() for r in queries.packed_pieces(spark, tables[0]).collect()]
    by_doc = {}
    for row in sorted(found, key=lambda r: r["piece"]):
        by_doc.setdefault(row["doc_id"], []).append(row)
    total = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own, at = by_doc.pop(3 * i), 0
        total += len(ids)
        for n, row in enumerate(own):
            part = ids[row["start"] : row["start"] + row["length"]]
            assert (row["piece"], row["start"], row["ids_crc32"]) == (n, at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            assert row["length"] == length or n == 0
            at += row["length"]
        assert at == len(ids) and len(own) == -(-len(ids) // length)
    sequences = {}
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= length
    assert not by_doc and len(sequences) <= total / length + 4  # one partly filled sequence a task, and one more
    assert queries.packed_pieces(spark, tables[1]).count() == 0


def test_packing_takes_any_key(spark, vocabulary):
    rows = spark.createDataFrame([("a", "one two"), ("a", "one two"), (None, None)], "name string, body string")
    packed = pack_texts(rows, vocabulary, length=2, end=9, key="name", text="body").collect()
    assert sorted((p["key"] or "", p["piece"], p["length"]) for r in packed for p in r["pieces"]) == [("", 0, 1), ("a", 0, 1), ("a", 0, 1), ("a", 1, 2), ("a", 1, 2)]


def test_features_are_all_runs_of_words():
    texts = ["a b a b c", None, "", "B.a-b", "??", "c", "é\x00É"]
    found, owner, n_words = hashed_features(pa.array(texts), 3, 97)
    for i, text in enumerate(texts):
        words = WORDS.findall(lower(text))
        runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        assert Counter(found[owner == i].tolist()) == Counter(zlib.crc32(r.encode()) % 97 for r in runs)
        assert n_words[i] == len(words)


def expected_sample(texts, benchmark, percent=10, least=20, buckets=10_000):
    bucket = lambda text: [zlib.crc32(w.encode()) % buckets for w in WORDS.findall(lower(text))]
    s, t = (Counter(b for text in own for b in bucket(text)) for own in (texts, benchmark))
    size, target = sum(s.values()), sum(t.values())
    rows = []
    for i, text in enumerate(texts):
        own = bucket(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (size + buckets) / ((s[b] + 1) * (target + buckets)))) for b in own)
        h = int(hashlib.sha256(f"2024:{3 * i}".encode()).hexdigest()[:8], 16)
        rows.append((3 * i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((-score, key) for key, n, _, score in rows if n >= least)
    rank = {key: n for n, (_, key) in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {key: (n, weight, score, rank.get(key)) for key, n, weight, score in rows}


def test_sample_follows_the_rule(spark, tables):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_like_sample(spark, tables[0]).collect()}
    assert found == expected_sample(TEXTS, BENCHMARK)
    assert queries.benchmark_like_sample(spark, tables[1]).count() == 0


def test_ranks_run_through_all_tasks(spark):
    # Equal texts, so that weights tie and the noise decides; some keys repeat.
    rows = spark.range(500).selectExpr("id % 490 as doc_id", "repeat('alpha beta ', 10) as text").repartition(7)
    found = resample(rows, rows.limit(0), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 251))
    ordered = sorted(found, key=lambda r: (-r["score"], r["doc_id"]))
    assert all(r["rank"] for r in ordered[:249]) and not any(r["rank"] for r in ordered[251:])


def expected_example(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, tables):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.fill_in_middle_examples(spark, tables[0]).collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    for i, text in enumerate(TEXTS):
        *numbers, changed = expected_example(3 * i, text)
        assert found.pop(3 * i) == (*numbers, digest(changed), digest(text))
    assert not found and queries.fill_in_middle_examples(spark, tables[1]).count() == 0


@pytest.mark.parametrize("unit", ["word", "line"])
def test_other_units_stay_whole(spark, unit):
    # Markless random text with all kinds of white space; the clashing column is replaced.
    texts = ["".join(draw.choice(ODD, 80)) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, N_units int")
    changed = move_middles(rows, unit).withColumn("back", restored_text()).collect()
    end = {"word": r"[\x20\x09-\x0d](?=[^\x20\x09-\x0d])", "line": "\n(?=.|\n)"}[unit]
    for row in changed:
        text = texts[row["doc_id"]]
        cuts = {0, len(text), *(m.end() for m in re.finditer(end, text, re.S))}
        assert row["back"] == text and row["n_units"] == len(cuts) - 1
        assert row["form"] == "plain" or {row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]} <= cuts


@pytest.mark.parametrize("share", [0, 0.001, 0.3, 0.9, 1])
def test_boundaries_select_in_every_kind_of_container(share):
    inside = np.concatenate([draw.random(150_000) < share, np.ones(70_000, bool), np.zeros(70_000, bool), draw.random(9) < 0.5])
    places, offsets = Boundaries(inside), np.flatnonzero(inside)
    assert len(places) == len(offsets)
    for k in [0, len(offsets) - 1, *draw.integers(0, len(offsets), 500)]:
        assert places.select(int(k)) == offsets[k]


def test_units_of_no_text():
    assert all(not len(starts(np.zeros(0, np.uint8))) for starts in UNITS.values())
