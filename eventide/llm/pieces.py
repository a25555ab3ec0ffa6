"""SentencePiece encoding that keeps, for every piece, the bytes of the original text behind it.

A SentencePiece model first normalises a text: at each position the longest entry of its compiled
character map that matches is replaced. Doing the same here, while noting which source bytes each
normalised byte comes from, lets every piece be projected back onto the original text. The pieces
themselves come from the sentencepiece library.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from eventide.llm.text import utf8_texts

SPACE = "▁".encode()
#: What an encoding can return.
FIELDS = {x: pa.list_(pa.int32()) for x in ("ids", "begins", "ends")} | {"decoded": pa.string(), "spans_sha256": pa.string()}


class CharacterMap:
    """The compiled character map of a model: a double-array trie and the texts its keys turn into."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0]
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``text`` holds at ``at``."""
        units, found = self.units, None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = offset(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1]:self.texts.index(0, found[1])])


class Normalizer:
    """A model's normalisation with, for each normalised byte, the source bytes behind it."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.chars = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        if not spec.escape_whitespaces:
            raise ValueError("models that leave spaces unescaped aren't supported")

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised text, and where the source of each of its bytes begins and ends."""
        if self.chars is None and not self.trim:
            return self._only_spaces(text)
        parts: list[tuple[bytes, int, int]] = []
        at, after_space = 0, self.trim
        while at < len(text):
            size, new = (self.chars and self.chars.longest_prefix(text, at)) or (0, b"")
            if not size:  # no entry: one character stays as it is
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at:at + size]
            if after_space:
                new = new.lstrip(b" ")
            if new:
                parts.append((new, at, at + size))
                after_space = self.trim and new.endswith(b" ")
            at += size
        while self.trim and parts and parts[-1][0].endswith(b" "):
            new, begin, end = parts.pop()
            if new.rstrip(b" "):
                parts.append((new.rstrip(b" "), begin, end))
        if self.prefix and parts:
            parts.insert(0, (b" ", parts[0][1], parts[0][1]))
        parts = [(new.replace(b" ", SPACE), begin, end) for new, begin, end in parts]
        sizes = [len(new) for new, _, _ in parts]
        return (b"".join(new for new, _, _ in parts), np.repeat([b for _, b, _ in parts], sizes).astype(np.int32),
                np.repeat([e for _, _, e in parts], sizes).astype(np.int32))

    def _only_spaces(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        prefix = self.prefix and len(text) > 0
        source = np.repeat(np.arange(len(text), dtype=np.int32), np.where(np.frombuffer(text, np.uint8) == 32, len(SPACE), 1))
        ahead = np.zeros(len(SPACE) * prefix, np.int32)
        return SPACE * prefix + text.replace(b" ", SPACE), np.concatenate([ahead, source]), np.concatenate([ahead, source + 1])


class PieceCodec:
    """Encodes texts to piece ids with byte spans, and decodes ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec)
        ids = range(self.library.get_piece_size())
        self.sizes = np.array([1 if self.library.is_byte(i) else len(self.library.id_to_piece(i).encode()) for i in ids])

    def spans(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the source bytes of each piece begin and end."""
        _, begins, ends = self.normalize(text)
        sizes = self.sizes[ids]
        if (ids == self.library.unk_id()).any():  # an unknown piece is as long as what it stands for
            sizes = np.array([len(p.encode()) for p in self.library.encode(text.decode(), out_type=str)])
        last = np.cumsum(sizes) - 1
        return begins[last - sizes + 1], ends[last]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(x, np.int32) for x in self.library.encode([t.decode() for t in texts], num_threads=1)]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist()) if len(ids) else ""


def encode_pieces(text: str | Column, model: bytes, fields: tuple[str, ...] = ("ids", "begins", "ends")) -> Column:
    """Encode whole texts with a SentencePiece ``model`` (the bytes of its file), as a struct of ``fields``.

    ``ids`` are the piece ids without begin or end marks, ``begins`` and ``ends`` the UTF-8 byte
    spans of the original text that they cover. On request, ``decoded`` is the text that the ids
    decode to, and ``spans_sha256`` the hex digest of all begins and then all ends as little-endian
    32-bit integers. A null text counts as empty and has no pieces.
    """

    @F.arrow_udf(", ".join(f"{f} {'string' if FIELDS[f] == pa.string() else 'array<int>'}" for f in fields))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for array in batches:
            for at in range(0, len(array), 64):  # results go on in small parts, as they take several times the text
                texts = list(utf8_texts(array[at:at + 64]))
                ids = codec.encode(texts)
                spans = [codec.spans(t, i) for t, i in zip(texts, ids, strict=True)]
                starts = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                columns = {
                    "ids": lambda: ids, "begins": lambda: [b for b, _ in spans], "ends": lambda: [e for _, e in spans],
                    "decoded": lambda: [codec.decode(i) for i in ids],
                    "spans_sha256": lambda: [sha256(np.concatenate(x).astype("<i4").tobytes()).hexdigest() for x in spans]}
                found = [pa.array(columns[f](), pa.string()) if FIELDS[f] == pa.string()
                         else pa.ListArray.from_arrays(starts, pa.array(np.concatenate(columns[f]()), pa.int32())) for f in fields]
                yield pa.StructArray.from_arrays(found, fields)

    return encode(text)
