"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import itertools
import math
import os
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from taproom.llm.contamination import benchmark_hits
from taproom.llm.id_coder import BLOCK, decode_ids, encode_ids
from taproom.llm.id_files import read_ids, write_ids
from taproom.llm.language import best_labels, label_languages, learn_languages
from taproom.llm.language_model import RESERVE, TRUSTED, score_texts, summarise
from taproom.llm.licences import licence_notices, read_expression
from taproom.llm.line_dedup import remove_repeated_lines
from taproom.llm.near_copies import near_copy_groups
from taproom.llm.personal_data import personal_data
from taproom.llm.pieces import Encoder, decode_texts, encode_texts, load_pieces
from taproom.llm.quality import labelled_features, learn_rules, rule_expression, text_statistics

SPACED = re.compile("[^\x20\x09-\x0d]+")
PASSAGE = " ".join(f"w{i}" for i in range(60))
# Invented rows: null, empty, blank and long texts, repeats, and text that only looks like data.
TEXTS = [
    None, "", " \n\t ", "One two three.", PASSAGE, "x " + PASSAGE + " y", "Ünïcode ☃ ▁ 😀\r\n end", "a" * 5000,
    "same words again\n" * 30, "ONE TWO three.", "l\n" + PASSAGE + "\nm", PASSAGE.replace("w59", "v"), PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with columns that clash with what operators add."""
    return spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, note string, n_words int").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_statistics_match_plain_counts(docs):
    found = by_id(text_statistics(docs))
    assert len(found) == len(TEXTS) and found[3]["note"] == "kept"
    for i, text in enumerate(TEXTS):
        words = SPACED.findall(text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))


def test_rules_separate_labelled_rows(spark):
    rows = [(i, "fine plain words here " * 5 if i % 3 else "#$ %% && ** odd") for i in range(300)]
    measured = text_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(None, 1), (4, None)], "doc_id long, quality int")
    rules = learn_rules(labelled_features(measured, labels))
    kept = by_id(measured.select("doc_id", rule_expression(rules).alias("kept")))
    assert rules and all(kept[i]["kept"] == (i % 3 > 0) for i in range(300))
    assert learn_rules(labelled_features(measured, labels.limit(0))) == []


def test_best_labels_match_all_labellings():
    random = np.random.default_rng(5)
    scores, bounds = random.normal(size=(11, 3)), np.array([0, 4, 4, 11])
    found = best_labels(scores.astype(np.float32), bounds, switch=0.7, cells=4)
    for a, b in ((0, 4), (4, 11)):
        total = lambda path: sum(scores[a + i, x] for i, x in enumerate(path)) - 0.7 * sum(x != y for x, y in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=b - a), key=total)
        assert tuple(found[a:b]) == best


def test_languages_and_mixed_text(spark, docs):
    words = {"aa": "kala moro tiva sulo", "bb": "шыр зог крен дум", "cc": "strengz grumpf knirx blatz"}
    known = [(lang, text * n) for lang, text in words.items() for n in range(1, 9)] + [(None, "kala"), ("aa", None)]
    model = learn_languages(spark.createDataFrame(known, "lang string, text string"))
    mixed = " ".join([words["aa"]] * 5 + [words["cc"]] * 9)
    rows = spark.createDataFrame([(0, mixed), (1, "шыр дум"), (2, "12 — !"), (3, None)], "doc_id long, text string")
    found = by_id(label_languages(rows, model))
    assert [found[i]["lang_pred"] for i in range(4)] == ["cc", "bb", "und", "und"]
    assert [tuple(s) for s in found[0]["spans"]] == [("aa", 0, 20), ("cc", 20, 56)]
    nothing = label_languages(docs, learn_languages(rows.withColumn("lang", F.lit(None).cast("string"))))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_licence_expressions():
    assert read_expression("mit or (gpl-2.0-only and cc0-1.0)") == (["cc0", "gpl", "mit"], 1.0)
    assert read_expression("gpl-2.0 and mit") == (["gpl", "mit"], 0.4)
    assert read_expression("gpl-2.0 with classpath-exception-2.0 */ text")[1] == pytest.approx(0.6)
    assert read_expression("(mit or") == (["mit"], 1.0)
    assert read_expression("") is None and read_expression(")(") is None


def test_licence_notices(spark):
    texts = ["The MIT\nLicense, mit license", "// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode", "permit licenses", None]
    found = by_id(licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert tuple(found[0])[1:7] == (5, 2, 1, 3, "mit", "mit")
    assert (found[1]["n_base"], found[1]["labels"]) == (0, "apache,mit")
    assert tuple(found[2])[1:] == tuple([2, 0, None, None, "", "", 1.0]) and found[3]["n_words"] == 0


def test_benchmark_hits_match_all_windows(spark, docs):
    items = [("long", PASSAGE), ("short", "two three"), ("none", "?!"), (None, "unicode"), ("null", None), ("thirteen", " ".join(f"w{i}" for i in range(20, 33)))]
    found = by_id(benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")))
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    for i, text in enumerate(TEXTS):
        own, hit, names = words.findall(lower(text)), set(), set()
        for name, item in items:
            parts = words.findall(lower(item))
            n = min(13, len(parts))
            windows = {tuple(parts[k : k + n]) for k in range(len(parts) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(name)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(own), len(hit), sorted(names - {None}))
    assert {r["n_hit"] for r in benchmark_hits(docs, spark.createDataFrame([], "item_id string, text string")).collect()} == {0}


def test_repeated_lines_go_and_first_ones_stay(spark, docs):
    found = by_id(remove_repeated_lines(docs.withColumn("n_removed", F.lit(9))))
    assert found[4]["text"] == PASSAGE and found[12]["text"] == ""
    assert found[10]["text"] == "l\nm" and found[10]["n_removed"] == 1
    assert found[0]["text"] is None and found[3]["text"] == TEXTS[3] and found[5]["text"] == TEXTS[5]
    assert found[8]["text"].count("same") < 30
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_of_earlier_documents_go(spark):
    # Made-up texts; only the second and third share lines with an earlier one.
    texts = ["menu\nnew here\nla\nla", "own words\nmenu\n\nmenu", "menu", "other words\nMenu", None]
    found = by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(5)] == [texts[0], "own words\n", "", texts[3], None]
    assert [found[i]["n_removed"] for i in range(5)] == [0, 2, 1, 0, 0]


def lines_of_repeated_runs(lines, least):
    """Numbers of the lines in runs of `least` words or more that stand further up too."""
    gone = set()
    for i, j in itertools.combinations(range(len(lines)), 2):
        same = 0
        while j + same < len(lines) and lines[i + same] == lines[j + same]:
            same += 1
        if sum(len(line.split()) for line in lines[j : j + same]) >= least:
            gone.update(range(j, j + same))
    return gone


def test_passages_of_many_lines_go_whole(spark):
    # Made-up lines of random words: a passage stands twice in each text, between different neighbours.
    draw = np.random.default_rng(5)
    texts = []
    for i in range(300):
        size = (3, 5, 10, 17)[i % 4]
        some = lambda words: [" ".join(f"w{n}" for n in draw.integers(0, 10**9, draw.integers(1, 2 * size))) for _ in range(-(-words // size))]
        passage = some(80)
        texts.append([*some(60), *passage, *some(60), *passage, *some(60)])
    found = by_id(remove_repeated_lines(spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")))
    for i, lines in enumerate(texts):
        left = found[i]["text"].split("\n")
        assert all(left.count(lines[k]) == 1 for k in lines_of_repeated_runs(lines, 50))
        assert found[i]["n_removed"] <= len(lines_of_repeated_runs(lines, 25))
        assert list(dict.fromkeys(left)) == list(dict.fromkeys(lines))


def test_near_copies_match_all_pairs(docs):
    found = by_id(near_copy_groups(docs, n=3, percent=90))
    sets = {}
    for i, text in enumerate(TEXTS):
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["n_grams"], r["component"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_pieces_are_optimal_and_come_back(docs):
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = Encoder(model)
    known = {p.decode(): (i, s) for i, (p, s, m) in enumerate(zip(model.pieces, model.scores, model.matched)) if m}

    def best(word):
        options = [known[word][1]] if word in known else []
        return max(options + [known[word[:k]][1] + best(word[k:]) for k in range(1, len(word)) if word[:k] in known], default=-math.inf)

    for word in (" the", " thanon", " quizzed", "  a"):
        assert sum(model.scores[i] for i in encoder.best_ids(word)) == pytest.approx(best(word))
    back = by_id(decode_texts(encode_texts(docs, model), model))
    assert all(back[i]["text"] == (text or "") for i, text in enumerate(TEXTS))


def test_personal_data_places(spark):
    # Made-up identifiers; the card numbers are public test numbers.
    texts = [f'key token = "{n:040x}" end' for n in range(10**40, 10**40 + 5)]
    texts += ["é a.b@c.org, 10.0.0.256 10.0.0.1", "4111 1111 1111 1111 and 4111 1111 1111 1112", "+1 (555) 555-0100.", None, "1 " * 300]
    found = by_id(personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    fixed = lambda i: [tuple(s) for s in found[i]["fixed"]]
    assert fixed(5) == [("email", 2, 11), ("ip", 24, 32)] and fixed(6) == [("card", 0, 19)] and fixed(7) == [("phone", 0, 17)]
    assert fixed(8) == fixed(9) == []
    secret = found[0]["learned"][0]
    assert texts[0][secret["start"] : secret["end"]] == f"{10**40:040x}"


def test_secrets_are_found_however_rare_their_surroundings(spark):
    # Made-up keys: alone in their surroundings, at the start of a text, after a number, and a short one that others reveal.
    key = lambda n: f"{10**39 + n:040x}"
    texts = [f"only once {key(1)}!!", f"{key(2)} first", f"7 {key(3)}"]
    texts += [f'my token = "{key(n)}"{end}' for n, end in enumerate(["", "", "", "", "###", "!!"], 4)] + ['my token = "ab12"###']
    found = by_id(personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    secrets = [[texts[i][s["start"] : s["end"]] for s in found[i]["learned"]] for i in range(len(texts))]
    assert secrets == [[key(n)] for n in range(1, 10)] + [["ab12"]]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_plain_normalised_model(spark, order):
    learned = ["a b a c a b d", "b a b", "a a c", "c a b a"] * 3 + ["d c", "b a d a b", None]
    held = ["a b zz", "zz", "c d a", "", "a b c a b b", "a c a b a d zz a b"]
    rows = [(i, t, i < len(learned)) for i, t in enumerate(learned + held)]
    scored = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"), order=order))

    tokens = lambda text: ("START", *(text or "").split(), "END")
    runs = [Counter(t[i : i + n] for t in map(tokens, learned) for i in range(n == 1, len(t) - n + 1)) for n in range(1, order + 1)]
    known = summarise([[*(sum(min(v, 8) == r for v in c.values()) for r in range(1, 9)), sum(c.values())] for c in runs])

    def kept(run):
        count = runs[len(run) - 1][run]
        return count - RESERVE if count > TRUSTED else count * known.factors[len(run) - 1][count]

    @cache
    def after(context, w):
        """Probability of `w` after `context`, by the definition."""
        if not context:
            return kept((w,)) / known.tokens * known.scale if runs[0][w,] else known.unseen
        followers = [r for r in runs[len(context)] if r[:-1] == context]
        total = sum(runs[len(context)][r] for r in followers)
        if runs[len(context)][*context, w]:
            return kept((*context, w)) / total
        if not total:
            return after(context[1:], w)
        free = 1 - sum(map(kept, followers)) / total
        return free * after(context[1:], w) / (1 - sum(after(context[1:], r[-1]) for r in followers))

    vocabulary = [w for w, in runs[0]] + ["unseen"]
    for context in {r[:-1] for c in runs for r in c} | {("unseen",), ("d", "unseen")}:
        assert sum(after(context[1 - order :], w) for w in vocabulary) == pytest.approx(1)
    for i, text, _ in rows:
        t = tokens(text)
        expected = sum(math.log10(after(t[max(0, k + 1 - order) : k], t[k])) for k in range(1, len(t)))
        assert scored[i]["score"] == pytest.approx(expected, rel=1e-9)
        assert (scored[i]["n_tokens"], scored[i]["train_tokens"]) == (len(t) - 1, known.tokens)


@pytest.mark.parametrize("ids", [[], [0], [65535] * (BLOCK + 1), list(range(9000)), [i * i % 50257 for i in range(3 * BLOCK)]])
def test_coded_ids_come_back(ids):
    coded = encode_ids(np.array(ids, int))
    assert decode_ids(coded).tolist() == ids
    if ids:
        spoiled = [coded[0][:-9] + bytes([coded[0][-9] ^ 255]) + coded[0][-8:], *coded[1:]] if len(coded[0]) > 20 else None
        if spoiled:
            with pytest.raises(ValueError):
                decode_ids(spoiled)


def test_id_files_hold_all_texts_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        write_ids(docs, file.read(), str(tmp_path / "ids"))
    found, at, vocabulary = by_id(read_ids(spark, str(tmp_path / "ids"))), 0, Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        ids = [*vocabulary.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<i4").tolist()) == (at, ids)
        at += len(ids)
