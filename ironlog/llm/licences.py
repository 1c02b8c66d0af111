"""Licence notices and identifier tags in texts.

One automaton finds every notice phrase in a single pass over a text's words.  The
expression after an identifier tag (``MIT OR (Apache-2.0 AND BSD-3-Clause)``) is put
in postfix order by operator precedence and evaluated: of alternatives the most
permissive counts, of joint terms the strictest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ironlog.llm.words import words

# The standard notices: words that must stand consecutively, and their label.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices, and labels by the beginning of an identifier in an expression.
MORE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4": "cc-by",
    "creative commons attribution": "cc-by",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
IDENTIFIERS = {
    "mit": "mit", "apache-2": "apache-2", "bsd": "bsd", "isc": "isc", "unlicense": "public-domain",
    "cc0": "cc0", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa",
    "cc-by": "cc-by", "mpl": "mpl", "epl": "epl", "agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl",
}
# How freely a text under each licence may be reused; licences not listed count 0.5.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.95, "bsd": 0.95, "isc": 0.95, "apache-2": 0.9,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}
# A line may hold several tags, each in a comment of its own.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*((?:(?!SPDX-License-Identifier:)[^\r\n])*)", re.IGNORECASE)
TERM = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
EXPRESSION = re.compile(r"[()A-Za-z0-9.+: \t-]*")
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, places array<struct<label string, word long>>")


def identifier_label(name: str) -> str:
    name = name.lower()
    return next((label for start, label in IDENTIFIERS.items() if name.startswith(start)), name)


def postfix(expression: str) -> list[str]:
    """Terms and operators in evaluation order; stops at the first term out of place.

    Text may follow a tag's expression on its line, such as the end of a comment."""
    out: list[str] = []
    waiting: list[str] = []
    want_term = True
    for term in TERM.findall(EXPRESSION.match(expression)[0]):
        operator = term.upper() if term.upper() in PRECEDENCE else None
        if (operator is not None or term == ")") == want_term:
            break
        if term == "(":
            waiting.append(term)
        elif term == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif operator:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[operator]:
                out.append(waiting.pop())
            waiting.append(operator)
            want_term = True
        else:
            out.append(term)
            want_term = False
    if want_term and waiting and waiting[-1] != "(":
        waiting.pop()
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels of a licence expression and how freely it lets a text be reused.

    An exception after WITH loosens its licence by a tenth.  No licence: no value."""
    stack: list[tuple[set[str], float]] = []
    for term in postfix(expression):
        if term in PRECEDENCE and len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if term == "WITH":
                stack.append((left[0], min(1.0, left[1] + 0.1)))
            else:
                stack.append((left[0] | right[0], (max if term == "OR" else min)(left[1], right[1])))
        elif term not in PRECEDENCE:
            label = identifier_label(term)
            stack.append(({label}, FREEDOM.get(label, 0.5)))
    return stack[-1] if stack else (set(), None)


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """The row of RESULT for one text."""
    found = words(text)
    line = " " + b" ".join(found).decode("utf-8", "replace") + " "
    places, base, labels, freedom = [], [], set(), []
    word, seen = 0, 0
    for end, (phrase, label) in automaton().iter(line):
        # The blank before the phrase has as many blanks before it as words precede it.
        word, seen = word + line.count(" ", seen, end + 1), end + 1
        start = word - 1 - len(phrase.split())
        places.append((label, start))
        if phrase in NOTICES:
            base.append((label, start))
        freedom.append(FREEDOM[label])
        labels.add(label)
    for tag in TAG.finditer(text):
        named, value = evaluate(tag[1])
        labels |= named
        if value is not None:
            freedom.append(value)
    at = [start for _, start in base]
    return (len(found), len(base), min(at, default=None), max(at, default=None),
            ",".join(sorted({b for b, _ in base})), ",".join(sorted(labels)),
            min(freedom, default=0.0), places)


def licences(text: Column) -> Column:
    """What a text column states about its licence, as a struct (see ``RESULT``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the standard
    notices (places null if there is none); ``labels`` adds further notices and tags.
    ``score`` tells how freely the text may be reused: the strictest of its statements,
    0 if it makes none.  Null counts as empty."""

    @F.pandas_udf(RESULT)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ("n_words", "n_base", "first_word", "last_word",
                                        "base_labels", "labels", "score", "places")]
        for batch in texts:
            rows = pd.DataFrame([scan(t or "") for t in batch], columns=names)
            for c in ("first_word", "last_word"):
                rows[c] = rows[c].astype("Int64")
            rows["places"] = [[{"label": a, "word": b} for a, b in p] for p in rows["places"]]
            yield rows

    return found(text)
