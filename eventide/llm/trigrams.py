"""Boolean trigram queries derived from regular expressions."""

from __future__ import annotations

import re
from re import _constants as kinds
from re import _parser as parser

#: Stands for any text at all between two pieces of fixed text.
GAP = "\0"
#: Alternatives beyond this number are given up for a gap, which only makes a query weaker.
MOST_ALTERNATIVES = 64


def _joined(left: list[str], right: list[str]) -> list[str]:
    both = list(dict.fromkeys(a + b for a in left for b in right))
    return both if len(both) <= MOST_ALTERNATIVES else list(dict.fromkeys(a + GAP for a in left))


def _fixed_texts(parsed: parser.SubPattern) -> list[str]:
    """What a match can look like: alternatives of fixed text with gaps, in lower case."""
    found = [""]
    for op, value in parsed:
        if op is kinds.LITERAL:
            part = [chr(value).lower()]
        elif op is kinds.IN and len(value) <= 8 and all(kind is kinds.LITERAL for kind, _ in value):
            part = list({chr(c).lower() for _, c in value})
        elif op is kinds.BRANCH:
            part = list(dict.fromkeys(text for branch in value[1] for text in _fixed_texts(branch)))
        elif op is kinds.SUBPATTERN:
            part = _fixed_texts(value[3])
        elif op is kinds.MAX_REPEAT:
            least, most, inner = value
            once = _fixed_texts(inner)
            part = [*once, ""] if (least, most) == (0, 1) else once if least == most == 1 else [x + GAP for x in once] if least else [GAP]
        elif op is kinds.AT:
            continue
        else:
            part = [GAP]
        found = _joined(found, part)
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams such that each match of ``pattern`` holds all of one set.

    None if some match needs no trigram, so that an index can't narrow the search.
    """
    clauses = {frozenset(piece[i:i + 3] for piece in text.split(GAP) for i in range(len(piece) - 2))
               for text in _fixed_texts(parser.parse(pattern))}
    if frozenset() in clauses:
        return None
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)
