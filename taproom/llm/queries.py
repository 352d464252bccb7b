"""Corpus jobs over the document tables: each reads whole tables and returns its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from taproom.llm.contamination import benchmark_hits
from taproom.llm.fill_middle import move_middles, restored_text
from taproom.llm.id_files import read_ids, write_ids
from taproom.llm.language import label_languages, learn_languages
from taproom.llm.language_model import score_texts
from taproom.llm.licences import licence_notices
from taproom.llm.line_dedup import remove_repeated_lines
from taproom.llm.near_copies import near_copy_groups
from taproom.llm.packing import pack_texts
from taproom.llm.personal_data import personal_data
from taproom.llm.pieces import decode_texts, encode_texts, load_pieces
from taproom.llm.quality import labelled_features, learn_rules, rule_expression, text_statistics
from taproom.llm.resampling import resample
from taproom.workdirs import materialize, new_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(tokenizer: str | None) -> str:
    """The text of a vocabulary file, by default of the one in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains, and whether they fill a twentieth of it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated():
    """The rule that a document counts as contaminated: a twentieth of its words or more are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the documents not held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document and how freely they let it be reused."""
    return licence_notices(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    measured = materialize(text_statistics(_table(spark, tables_dir, "documents").select("doc_id", "text")))
    rules = learn_rules(labelled_features(measured, _table(spark, tables_dir, "labels")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rule_expression(rules)).alias("kept"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str, pieces: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again to prove that they hold its whole text.

    `pieces` is a model file; by default the one in the folder that TOKENIZER_DIR names.
    """
    model = load_pieces(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_texts(docs.withColumn("original", F.xxhash64("text")), model)
    decoded = decode_texts(encoded.withColumn("ids", F.col("pieces")), model, "ids")
    return decoded.select("doc_id", "pieces", "n_pieces", (F.xxhash64("text") == F.col("original")).alias("restored"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    groups = near_copy_groups(_table(spark, tables_dir, "documents"), n=3, percent=90)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of the documents not held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or secrets."""
    found = personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(listed("fixed"), 256).alias("base_sha256"), listed(F.concat("fixed", "learned")).alias("spans"),
    )


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document as token ids and report what the files hold of each.

    `tokenizer` is a vocabulary file; by default the one in the folder that TOKENIZER_DIR names.
    """
    write_ids(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer), path := new_path(spark, "token-ids"))
    return read_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's pieces stand in training sequences of 1,024 token ids.

    `tokenizer` is a vocabulary file; by default the one in the folder that TOKENIZER_DIR names.
    """
    packed = pack_texts(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer))
    own = lambda p: F.substring(F.col("ids"), 4 * p["offset"] + 1, 4 * p["length"])
    described = F.transform("pieces", lambda p: F.struct(
        p["key"].alias("doc_id"), p["piece"].alias("piece"), p["start"].alias("start"), p["length"].cast("long").alias("length"),
        F.crc32(own(p)).alias("ids_crc32"), F.col("sequence_id"), p["offset"].cast("long").alias("offset")))
    return packed.select(F.inline(described))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn to resemble the benchmark texts in their words."""
    found = resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    changed = move_middles(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return changed.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
