"""Turn raw documents into token ids for training.

Documents without a recognised language go, then passages that earlier documents
have, then near copies, then documents that contain benchmark items. The rest is
encoded as SentencePiece ids. Each stage is a function of (spark, docs, tables_dir);
`run` writes its result as Parquet in the shared folder and reads it back, so a
failed run loses one stage at most.

All stages accept nulls in any column, empty and very long texts, repeated rows,
empty tables and further columns, which they pass on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from taproom.llm.contamination import benchmark_hits
from taproom.llm.language import UNDETERMINED, label_languages, learn_languages
from taproom.llm.line_dedup import remove_repeated_lines
from taproom.llm.near_copies import near_copy_groups
from taproom.llm.pieces import encode_texts, load_pieces
from taproom.llm.queries import contaminated
from taproom.workdirs import new_path

#: Documents whose letters suit the languages found for them less than this go (see `fit` of `label_languages`).
#: Whole texts in other languages fall below it; short ones that hold a key or an address do not.
LEAST_FIT = -2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in other languages than the known ones; `lang` becomes the language of most words.

    Documents that mix known languages stay. The languages are learned from the documents that have a `lang`. If none has one, nothing is known and all go.
    """
    model = learn_languages(docs)
    others = F.struct(*(c for c in docs.columns if c not in ("text", "lang"))).alias("others")  # their names may clash with new ones
    found = label_languages(docs.select(others, "text"), model, keep_text=True)
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("fit") >= LEAST_FIT))
    return found.select("others.*", "text", F.col("lang_pred").alias("lang")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier document has, and documents that had nothing else. Null texts stay."""
    cut = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").isNull() | F.col("text").rlike(r"[^ \t-\r]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of each repeated row.

    Documents without an id can't be told apart and all stay.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count():
        docs = docs.dropDuplicates()
    copies = near_copy_groups(docs).where("component <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    own = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    hit = benchmark_hits(own, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).where(contaminated())
    hit = hit.select(F.struct("doc_id", "copy").alias("hit")).distinct()
    return docs.join(hit, F.struct("doc_id", F.xxhash64("text").alias("copy")) == F.col("hit"), "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document in place of its text, by the model in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(path := new_path(spark, f"corpus-{name.replace(' ', '-')}"))
        docs = spark.read.parquet(path)
    return docs
