"""Searches of whole texts against plain Python: licences, personal data, pieces and likelihoods, long texts included."""

import hashlib
import os
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from taproom.llm import queries
from taproom.llm.language_model import score_texts
from taproom.llm.pieces import Encoder, encode_texts, load_pieces

draw = np.random.default_rng(11)
WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LICENCE_PARTS = ["MIT", "license", "Apache", "General", "public", "é", "x", " ", "\n", ", ", "-", "mit license", "general public license"]
# Made-up identifiers, whole and broken; the card numbers are public test numbers.
PRIVATE_PARTS = ["a@b.c", "@", "x.y@d-e.org", ".", " ", "\n", "10.0.0.1", "256.1.1.1", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100",
                 "+", "12", "5", "é", "😀", "-", "key=\"ab12\""]
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    mixed = lambda parts: ["".join(draw.choice(parts, draw.integers(0, 25))) for _ in range(300)]
    texts = [None, "", *mixed(LICENCE_PARTS), *mixed(PRIVATE_PARTS), "12 " * 50_000, "a@b.c " * 20_000, "MIT license. " * 50_000]
    folder = str(tmp_path_factory.mktemp("scans"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_search(spark, tables):
    folder, texts = tables
    found = {r["doc_id"]: r for r in queries.personal_data_places(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if holds(kind, m[0])]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        counts = tuple(sum(k == kind for k, _, _ in spans) for kind in FORMS)
        row = found[i]
        assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == counts, text[:200]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and row["spans"].startswith(listed)


def test_licences_match_plain_search(spark, tables):
    folder, texts = tables
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = {r["doc_id"]: r for r in queries.document_licences(spark, folder).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, label) for k in range(len(words)) for phrase, label in phrases.items() if tuple(words[k : k + len(phrase)]) == phrase]
        at, labels = [k for k, _ in places], sorted({label for _, label in places})
        row = found.pop(i)
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(at), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert not found


def test_long_texts_take_time_in_proportion(spark):
    seconds = []
    for n in (50_000, 400_000):
        rows = spark.createDataFrame([(1, "MIT license " * n)], "doc_id long, text string")
        begun = time.monotonic()
        assert queries.licence_notices(rows).first()["last_word"] == 2 * n - 2
        seconds.append(time.monotonic() - begun)
    assert seconds[1] < 16 * max(seconds[0], 0.5)


def test_merged_pieces_are_the_librarys(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), load_pieces(path)
    assert model.merges
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text")
    odd = ["".join(draw.choice(["a", "b", " ", "   ", "\n", "é", "中", "the", " th", "in", "1", "😀", "ing"], draw.integers(1, 14))) for _ in range(3000)]
    for row in encode_texts(docs.union(spark.createDataFrame([(t,) for t in odd], "text string")), model, keep_text=True).collect():
        assert row["pieces"] == library.encode(row["text"] or "")


def test_score_sums_decide_in_other_models():
    encoder = Encoder(load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))._replace(merges=False))
    ids = np.frombuffer(encoder[" quizzed"], np.int32).tolist()
    assert ids == encoder.best_ids(" quizzed")


@pytest.mark.parametrize("kind", ["string", "int"])
def test_likelihoods_take_any_key(spark, kind):
    rows = spark.range(30).select(F.col("id").cast(kind).alias("name"), F.concat(F.lit("a b "), F.col("id") % 7).alias("text"))
    found = score_texts(rows, F.col("name").cast("int") < 20, key="name").collect()
    assert len(found) == 30 and found[0].asDict().keys() >= {"name", "score"} and all(r["score"] < 0 for r in found)
