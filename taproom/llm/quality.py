"""Keep or drop documents by an ordered list of threshold rules learned from labels.

Text statistics are measured in one pass. Sequential covering then learns rules
from labelled statistics: it grows a conjunction of thresholds on two thirds of
the rows, prunes it on the rest, keeps it if it is precise enough, removes the
rows that it covers and starts again. The list is plain data, and
`rule_expression` turns it into one Spark CASE expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from taproom.llm.scan import Compute, add_from_text
from taproom.llm.words import LINE, NEVER, UNSPACED, Texts, find_words, hash_grams, hash_words, mix, owners

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?|#*$%&<>=_~^{}[]\\/", np.uint8))
REPEAT = 5

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")

#: What rules may look at. Each is 0 where its divisor is 0.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
}


class Condition(NamedTuple):
    """`feature` is at least (or below) `bound`."""

    feature: str
    at_least: bool
    bound: float


Rule = tuple[Condition, ...]


def _measure() -> Compute:
    def compute(texts: Texts) -> list[pa.Array]:
        size = len(texts.offsets) - 1

        def total(flags: np.ndarray, ends: np.ndarray = texts.offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

        data = texts.data
        words = find_words(texts, UNSPACED)
        grams = hash_grams(hash_words(data, words), words.bounds, REPEAT)
        at = np.flatnonzero(grams != NEVER)
        _, same, times = np.unique(mix(grams[at] + owners(words.bounds)[at].astype(np.uint64)), return_inverse=True, return_counts=True)
        again = at[times[same] > 1]
        edges = np.bincount(again, minlength=len(grams) + REPEAT) - np.bincount(again + REPEAT, minlength=len(grams) + REPEAT)
        repeated = np.cumsum(edges)[: len(grams)] > 0

        lines = find_words(texts, LINE)
        filled = np.concatenate([[0], np.cumsum(UNSPACED[data])])
        filled = filled[lines.end] > filled[lines.start]
        text = owners(lines.bounds)[filled]
        n_lines = np.bincount(text, minlength=size)
        _, first = np.unique(mix(hash_words(data, lines)[filled] + text.astype(np.uint64)), return_index=True)
        counts = (
            np.diff(words.bounds), total(UNSPACED[data] & ((data & 0xC0) != 0x80)), total(SYMBOLS[data]), n_lines,
            n_lines - np.bincount(text[first], minlength=size), total(repeated, words.bounds), total(UPPER[data]), total(MARKS[data]),
        )
        return [pa.array(c.astype(np.int64)) for c in counts]

    return compute


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts that describe each text; the text is dropped, other columns and all rows stay.

    Words end at ASCII white space. n_words, word_chars (code points in words),
    n_symbols (any of #*$%&|<>), n_lines (lines with a word), n_dup_lines (such
    lines equal to an earlier one), n_repeat_words (words inside a run of five
    words that occurs twice or more), n_upper (A-Z), n_marks (odd punctuation).
    All are 0 for null and empty texts. Columns of the same names are replaced.
    """
    return add_from_text(docs, _measure, ", ".join(f"{c} bigint" for c in _COUNTS), text)


def labelled_features(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = 50_000) -> pd.DataFrame:
    """Features and `bad` (label 0) of labelled documents, for `learn_rules`.

    Rules are fitted on `most` rows at the most, chosen by a hash of the key.
    Rows without a key or label are left out.
    """
    known = labels.select(F.col(key).alias("_key"), (F.col(label) == 0).alias("bad")).dropna()
    rows = statistics.join(known, F.col(key) == F.col("_key"))
    rows = rows.select("_key", "bad", *(F.coalesce(F.expr(f), F.lit(0.0)).alias(n) for n, f in FEATURES.items()))
    return rows.orderBy(F.xxhash64("_key"), *rows.columns).limit(most).drop("_key").toPandas()


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for c in rule:
        hit &= (rows[c.feature] >= c.bound if c.at_least else rows[c.feature] < c.bound).to_numpy()
    return hit


def _grow(rows: pd.DataFrame, longest: int) -> Rule:
    """Add the threshold with the best information gain until only bad rows are covered."""
    rule: Rule = ()
    while len(rule) < longest and len(rows) and not rows["bad"].all():
        bad = rows["bad"].to_numpy()
        share = np.log2(max(bad.mean(), 1e-9))
        best, gain = None, 1e-6
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            for bound in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 49))):
                above = values >= bound
                for at_least, hit in ((True, above), (False, ~above)):
                    p = bad[hit].sum()
                    if p and (g := p * (np.log2(p / hit.sum()) - share)) > gain:
                        best, gain = Condition(feature, at_least, float(bound)), g
        if best is None:
            break
        rule += (best,)
        rows = rows[_covers((best,), rows)]
    return rule


def learn_rules(rows: pd.DataFrame, precision: float = 0.9, longest: int = 4, most: int = 12) -> list[Rule]:
    """Ordered rules that recognise bad rows.

    A rule is kept while at least `precision` of the rows that it covers, among
    those held back for pruning, are bad. No rows, or rows of one class only,
    give no rules.
    """
    if rows.empty or rows["bad"].nunique() < 2:
        return []
    held = np.arange(len(rows)) % 3 == 2
    grow, prune, rules = rows[~held], rows[held], []
    while len(rules) < most and grow["bad"].any():
        grown = _grow(grow, longest)

        def worth(rule: Rule) -> tuple[float, int]:
            hit = prune["bad"].to_numpy()[_covers(rule, prune)]
            return (2 * hit.sum() - len(hit)) / max(1, len(hit)), -len(rule)

        if not grown:
            break
        rule = max((grown[:n] for n in range(1, len(grown) + 1)), key=worth)
        covered = prune["bad"].to_numpy()[_covers(rule, prune)]
        if not len(covered) or covered.mean() < precision:
            break
        rules.append(rule)
        grow, prune = grow[~_covers(rule, grow)], prune[~_covers(rule, prune)]
    return rules


def rule_expression(rules: list[Rule]) -> Column:
    """True for rows to keep: the first rule that covers a row drops it."""
    verdict = None
    for rule in rules:
        fits = F.lit(True)
        for c in rule:
            value = F.coalesce(F.expr(FEATURES[c.feature]), F.lit(0.0))
            fits = fits & (value >= c.bound if c.at_least else value < c.bound)
        verdict = F.when(fits, False) if verdict is None else verdict.when(fits, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)
