"""Fill-in-middle: texts cut in three and reordered, so that a model learns to fill a gap.

A text is counted in units: a word with the white space before it, or white space at the end. Units
and characters are counted once per fixed block of the text and kept in a Fenwick tree. A cut after
so many units is found by descending the tree to its block and looking for the place only there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.text import utf8_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
INFILLING = pa.struct([("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                       ("middle_chars", pa.int64()), ("output", pa.string())])
INFILLING_SCHEMA = "n_units long, form string, prefix_chars long, middle_chars long, output string"


def _is_space(text: np.ndarray) -> np.ndarray:
    return (text == 32) | (text - np.uint8(9) < 5)


class UnitIndex:
    """How many units begin and how many characters lie in each block of a UTF-8 text."""

    def __init__(self, text: bytes, block: int = 4096):
        self.text, self.block = np.frombuffer(text, np.uint8), block
        edges = np.arange(0, len(text), block)
        counts = np.array([(self._begins(at).sum(), self._chars(at, at + block)) for at in edges], np.int64).reshape(-1, 2)
        self.total = counts.sum(axis=0)
        self.tree = np.vstack([np.zeros((1, 2), np.int64), counts])
        for i in range(1, len(self.tree)):
            parent = i + (i & -i)
            if parent < len(self.tree):
                self.tree[parent] += self.tree[i]

    def _begins(self, at: int) -> np.ndarray:
        """Whether a unit begins at each byte of the block at ``at``."""
        space = _is_space(self.text[max(at - 1, 0):at + self.block])
        after_word = space[1:] & ~space[:-1]
        return after_word if at else np.concatenate([[True], after_word])

    def _chars(self, begin: int, end: int) -> int:
        return int(np.count_nonzero(self.text[begin:end] & 0xC0 != 0x80))

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters that the first ``units`` units take."""
        if units >= self.total[0]:
            return len(self.text), int(self.total[1])
        block, units_before, chars = 0, 0, 0
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and units_before + self.tree[block + step][0] <= units:
                block += step
                units_before += int(self.tree[block][0])
                chars += int(self.tree[block][1])
        at = block * self.block
        end = at + int(np.flatnonzero(self._begins(at))[units - units_before])
        return end, chars + self._chars(at, end)


def infill(text: bytes, key: str, seed: int = 42, share: int = 50, suffix_first: int = 80) -> tuple:
    """Units, form, characters of prefix and middle, and the reordered text, for one text."""
    index = UnitIndex(text)
    n = int(index.total[0])
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4))
    if not text or any(m in text for m in MARKS) or chosen % 100 >= share:
        return n, "plain", None, None, text
    (a, chars_a), (b, chars_b) = map(index.cut, sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = MARKS[0] + text[:a], MARKS[2] + text[a:b], MARKS[1] + text[b:]
    form = "spm" if order % 100 < suffix_first else "psm"
    return n, form, chars_a, chars_b - chars_a, b"".join([suffix, prefix, middle] if form == "spm" else [prefix, suffix, middle])


def fill_in_middle(text: str | Column, key: str | Column, seed: int = 42, share: int = 50, suffix_first: int = 80) -> Column:
    """Reorder ``share`` percent of the texts for infilling, as a struct.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) for ``suffix_first``
    percent of those reordered, or plain for a text left as it is. ``n_units`` counts the whole text,
    ``prefix_chars`` and ``middle_chars`` are null if it is plain. Cuts and form depend on ``seed``
    and the string ``key`` alone; a null key counts as an empty one. A null text counts as empty;
    empty texts and those that hold a mark themselves stay plain.
    """

    @F.arrow_udf(INFILLING_SCHEMA)
    def reorder(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for at in range(0, len(texts), 256):  # small results, so that no batch is held twice
                rows = [infill(t, k.as_py() or "", seed, share, suffix_first)
                        for t, k in zip(utf8_texts(texts[at:at + 256]), keys[at:at + 256], strict=True)]
                columns = [pa.array(c, pa.binary() if f.name == "output" else f.type).cast(f.type)
                           for c, f in zip(zip(*rows, strict=True), INFILLING, strict=True)]
                yield pa.StructArray.from_arrays(columns, fields=list(INFILLING))

    return reorder(text, key)


def without_infilling(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(mark: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
