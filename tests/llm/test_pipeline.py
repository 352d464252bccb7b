"""The stages of the corpus pipeline on small made-up tables, odd rows included."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from taproom.llm.pieces import decode_texts, load_pieces

COLUMNS = "doc_id long, source string, lang string, text string, n_chars int, score double"
ITEM = " ".join(f"q{i}" for i in range(20))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with one benchmark item and no documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", ITEM), ("null", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


def documents(spark, texts, langs=None):
    rows = [(i, "s", langs and langs[i], t, len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def kept(df):
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return {r["doc_id"]: r for r in df.collect()}


def test_unknown_languages_go_and_mixed_texts_stay(spark, tables):
    # Made-up languages; the last texts are in a script and in letters that no labelled text has.
    a, b = "kala moro tiva sulo " * 9000, "strengz grumpf knirx blatz " * 9000
    texts = [a, b, a + b, a, None, "", "12 !", "шыр зог крен дум " * 9, "qyjw wqyj xqcj jwqy " * 9]
    found = kept(pipeline.keep_known_languages(spark, documents(spark, texts, ["aa", "bb", *[None] * 7]), tables))
    assert sorted(found) == [0, 1, 2, 3]
    assert (found[1]["lang"], found[3]["lang"], found[2]["text"], found[3]["score"]) == ("bb", "aa", a + b, 0.5)
    assert not kept(pipeline.keep_known_languages(spark, documents(spark, texts), tables))


def test_lines_of_earlier_documents_go(spark, tables):
    found = kept(pipeline.cut_repeated_lines(spark, documents(spark, ["head\none", "head\ntwo", "head", None, ""]), tables))
    assert {i: (r["text"], r["n_chars"]) for i, r in found.items()} == {
        0: ("head\none", 8), 1: ("two", 3), 3: (None, None), 4: ("", 0)}


def test_one_of_each_group_of_copies_stays(spark, tables):
    text = " ".join(f"w{i}" for i in range(90))
    docs = documents(spark, ["other words than those of the rest", text, text + " end", text, None, ""])
    nameless = docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    found = pipeline.drop_near_copies(spark, docs.union(docs.where("doc_id < 2")).union(nameless), tables)
    assert sorted(str(r["doc_id"]) for r in found.collect()) == ["0", "1", "4", "5", "None"]


def test_documents_with_benchmark_text_go(spark, tables):
    texts = [f"see {ITEM} here", ITEM + " x" * 500, "q1 q2 q3", None, ""]
    assert sorted(kept(pipeline.drop_contaminated(spark, documents(spark, texts), tables))) == [1, 2, 3, 4]


def test_pieces_come_back_as_text(spark, tables):
    texts = ["One  two\nthrée ☃", None, ""]
    encoded = pipeline.encode_pieces(spark, documents(spark, texts), tables)
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r["doc_id"]: r["text"] for r in decode_texts(encoded, model).collect()} == {0: texts[0], 1: "", 2: ""}


def test_all_stages_accept_an_empty_table(spark, tables):
    assert pipeline.run(spark, tables).count() == 0
