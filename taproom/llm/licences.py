"""Find licence notices and identifier tags in texts, and read what they permit.

One Aho-Corasick automaton holds every notice phrase and the identifier tag. It
runs once over the words of a text, so a phrase is found whatever stands between
its words. The expression after a tag (`MIT OR (GPL-2.0 AND CC0-1.0)`) is read by
a shunting-yard parser.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from taproom.llm.scan import Compute, add_from_text
from taproom.llm.words import Texts

#: Phrases whose places are counted, with their labels.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases that only add a label.
FURTHER = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}

#: How freely text under a licence may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0,
}
#: For licences that are named but not in the table.
UNKNOWN_FREEDOM = 0.5
#: What an exception (`GPL-2.0 WITH Classpath-exception-2.0`) adds.
EXCEPTION_FREEDOM = 0.2

_TAG = "spdx license identifier"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[0-9a-z.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """Label of a licence identifier: its longest known beginning, else the identifier itself."""
    known = [f for f in FREEDOM if identifier == f or identifier.startswith((f + "-", f + "+"))]
    return max(known, key=len, default=identifier.rstrip("+"))


def read_expression(text: str) -> tuple[list[str], float] | None:
    """Labels and freedom of a lower-case licence expression; None if there is none.

    `or` lets the user choose the freer side, `and` binds to the stricter one, and
    `with` adds an exception. Reading stops at the first token that can't follow,
    so comment marks and prose after the expression are left alone.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: list[str] = []

    def apply() -> None:
        how, b, a = waiting.pop(), values.pop(), values.pop()
        values.append(max(a, b) if how == "or" else min(a, b) if how == "and" else min(1.0, a + EXCEPTION_FREEDOM))

    operand = True
    for token in _TOKEN.findall(text):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in _BINDS and re.search("[0-9a-z]", token):
            operand = False
            if waiting and waiting[-1] == "with":
                values.append(0.0)
                continue
            labels.append(family(token))
            values.append(FREEDOM.get(labels[-1], UNKNOWN_FREEDOM))
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            break
    while operand and waiting:  # an operator that nothing follows goes, with brackets opened after it
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (sorted(set(labels)), values[0]) if values else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *FURTHER, _TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan() -> Compute:
    automaton = _automaton()

    def read(text: bytes) -> tuple:
        words = _WORD.findall(text)
        joined = b" ".join([b"", *words, b""]).decode("latin-1")
        places, longest, labels, freedom = [], {}, set(), 1.0
        reached = number = 0  # words are counted on from the last notice
        for end, phrase in automaton.iter(joined):
            start = end - len(phrase) - 1
            longest[start] = max(longest.get(start, ""), phrase, key=len)
            if phrase in NOTICES:
                number += joined.count(" ", reached, start) - joined.count(" ", start, reached)
                reached = start
                places.append((number, NOTICES[phrase]))
        base = {label for _, label in places}
        for phrase in longest.values():
            if phrase != _TAG:
                labels.add(NOTICES.get(phrase) or FURTHER[phrase])
        freedom = min((FREEDOM[x] for x in labels), default=1.0)
        if _TAG in longest.values():
            for expression in _EXPRESSION.findall(text):
                if known := read_expression(expression.decode("utf-8", "replace")):
                    labels.update(known[0])
                    freedom = min(freedom, known[1])
        at = [place for place, _ in places]
        return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), freedom

    def compute(texts: Texts) -> list[pa.Array]:
        data = texts.data.tobytes().lower()  # bytes.lower changes A-Z alone
        ends = texts.offsets.tolist()
        rows = [read(data[a:b]) for a, b in zip(ends, ends[1:])]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]

    return compute


def licence_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licence notices in each text; the text is dropped, other columns and all rows stay.

    Words are runs of ASCII letters, digits and non-ASCII characters; the case of
    A-Z is ignored. n_words; n_base, the places where a phrase of NOTICES stands;
    first_word and last_word, the first and last such place counted in words from
    0 (null without one); base_labels, their labels; labels, those and what further
    phrases and identifier tags name (both distinct, sorted, comma-joined); score,
    how freely the notices let the text be reused, that of the strictest one.
    Null and empty texts, like texts without a notice, have no labels and score 1.
    Columns of the same names are replaced.
    """
    return add_from_text(
        docs, _scan,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
        text,
    )
