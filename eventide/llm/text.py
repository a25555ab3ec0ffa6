"""Splitting and hashing of texts inside Arrow batches.

Texts are handled as UTF-8 bytes: ``bytes.split`` and ``bytes.lower`` treat exactly the ASCII
white space (0x20, 0x09-0x0D) and the letters A-Z, and leave every other character alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Maps A-Z to a-z and every other ASCII character that is no digit or letter to a space.
LETTERS_AND_DIGITS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string array as UTF-8 bytes, one at a time; null is empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of digits, Latin letters and all characters beyond ASCII."""
    return text.translate(LETTERS_AND_DIGITS).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``most`` distinct words at a time."""

    def __init__(self, seed: int = 0, most: int = 500_000):
        super().__init__()
        self.seed, self.most = seed, most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return value

    def of(self, words: Iterable[bytes], count: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, count)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for each run of ``n`` consecutive words; none if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for i in range(1, n):
        out = scramble(out) + hashes[i:i + size]
    return scramble(out)
