"""License scans: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick automaton walks over a text's words and finds every notice phrase and every
``SPDX-License-Identifier`` tag in a single pass. The expression after a tag is parsed with the
shunting-yard method and evaluated against a list of permitted licenses.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.text import plain_words, utf8_texts

#: Phrases whose every place is counted, with the label they give.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases that only add a label.
FURTHER_NOTICES = {
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0",
    "creative commons attribution": "cc-by", "creative commons zero": "cc0",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd",
    "isc license": "isc", "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"SPDX-License-Identifier[^\w\n(]*([^\n]*)", re.IGNORECASE)
#: A parenthesis, or a name: it ends in a letter, a digit or a plus, so that punctuation after it stays out.
TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
BINDS = {"OR": 1, "AND": 2, "WITH": 3}
#: Licenses whose terms allow use with attribution alone.
PERMISSIVE = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by-4.0", "unlicense", "zlib"})

LICENSE_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
                  "labels array<string>, expressions array<string>, permitted boolean, score double")


def parse_expression(text: str) -> list[str]:
    """The license expression at the start of ``text`` in postfix order; empty if there is none.

    Reading stops where the text can't continue the expression, as before the end of a comment.
    An expression that stops short (``MIT AND``, or an open parenthesis) gives nothing.
    """
    out: list[str] = []
    waiting: list[str] = []
    wants_name, at = True, 0
    while match := TOKEN.match(text, at):
        token = match[1]
        word = token.upper() if token.upper() in BINDS else token
        if wants_name and word == "(":
            waiting.append(word)
        elif wants_name and word not in BINDS and word != ")":
            out.append(word)
            wants_name = False
        elif not wants_name and word in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            wants_name = True
        elif not wants_name and word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
        at = match.end()
    return [] if wants_name or "(" in waiting else out + waiting[::-1]


def expression_holds(postfix: list[str], permits: Callable[[str], bool]) -> bool:
    """Whether the terms can be met: all sides of AND, one side of OR, the license before WITH."""
    stack: list[bool] = []
    for token in postfix:
        if token not in BINDS:
            stack.append(permits(token.lower()))
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(left if token == "WITH" else left and right if token == "AND" else left or right)
    return stack[0]


def license_names(postfix: list[str]) -> set[str]:
    """The licenses that an expression names, in lower case, without the exceptions after WITH."""
    return {t.lower() for t, after in zip(postfix, [*postfix[1:], ""], strict=True) if t not in BINDS and after != "WITH"}


def phrase_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *FURTHER_NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, automaton: ahocorasick.Automaton, permitted: frozenset[str]) -> dict:
    words = plain_words(text)
    spaced = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places, further, tagged = [], set(), False
    at = words_read = 0
    for end, phrase in automaton.iter(spaced):
        words_read, at = words_read + spaced.count(" ", at, end), end
        if phrase in NOTICES:
            places.append((words_read - len(phrase.split()), NOTICES[phrase]))
        elif phrase == TAG:
            tagged = True
        else:
            further.add(FURTHER_NOTICES[phrase])
    lines = TAG_LINE.findall(text.decode("utf-8", "replace")) if tagged else []
    expressions = [e for e in map(parse_expression, lines) if e]
    base = {label for _, label in places}
    doubt = 0.4 ** min(len(places), 50) * 0.6 ** len(further) * (0.02 if expressions else 1.0)
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places)[0] if places else None, "last_word": max(places)[0] if places else None,
        "base_labels": sorted(base), "labels": sorted(base.union(further, *map(license_names, expressions))),
        "expressions": [" ".join(e) for e in expressions],
        "permitted": all(expression_holds(e, permitted.__contains__) for e in expressions) if expressions else None,
        "score": 1.0 - doubt}


def license_scan(text: str | Column, permitted: frozenset[str] = PERMISSIVE) -> Column:
    """What a whole text says about its license, as a struct.

    ``n_base``, ``first_word`` and ``last_word`` tell how many places of the main notices there are
    and the word numbers of the first and last; ``labels`` adds those of further notices and tags.
    ``expressions`` are the tagged expressions in postfix order, ``permitted`` whether ``permitted``
    licenses can meet them all (null without a tag) and ``score`` the certainty that there is a
    license. A null text counts as empty.
    """

    @F.arrow_udf(LICENSE_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = phrase_automaton()
        text_list = pa.list_(pa.string())
        kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                          ("last_word", pa.int64()), ("base_labels", text_list), ("labels", text_list),
                          ("expressions", text_list), ("permitted", pa.bool_()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array([scan_text(t, automaton, permitted) for t in utf8_texts(texts)], kind)

    return scan(text)
