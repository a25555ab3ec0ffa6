"""SimHash near-duplicates, found by fuzzy hashing with the Golay code.

A fingerprint has 64 bits; documents link if their fingerprints differ in two bits or fewer. The
fingerprint is cut into segments of 23, 23 and 18 bits. The perfect Golay code decodes any 23 bits
to the nearest of 4,096 codewords, and two segments that differ in up to two bits have a decoded
neighbour in common. So each fingerprint gets several keys, made of one segment as it is and the
codeword numbers around another; by the pigeonhole principle, two linked fingerprints share at
least one key. Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.components import connected_components
from eventide.llm.text import utf8_texts
from eventide.session import checkpointed

#: Generator polynomial of the binary Golay code with 12 data and 11 check bits.
GOLAY = 0b110001110101


def fingerprint_of(text: bytes, n: int) -> int:
    """Majority vote, bit by bit, over the XXH64 hashes (seed 42) of all runs of ``n`` words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(n)), strict=False) if len(words) >= n else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in map(b" ".join, runs)), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a whole text as a long; 0 if the text is null or has no words."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t, shingle_words) for t in utf8_texts(texts)], pa.int64())

    return fingerprints(text)


@lru_cache(1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit value, and the error pattern that each set of check bits tells."""
    checks = np.zeros(4096, np.int64)
    for value in range(4096):
        rest = value << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY << (bit - 11)
        checks[value] = rest
    errors = np.zeros(2048, np.int64)
    for n in range(4):
        for bits in combinations(range(23), n):
            error = sum(1 << b for b in bits)
            errors[checks[error >> 11] ^ (error & 2047)] = error
    return checks, errors


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Codeword numbers of 23-bit segments and of all their one-bit neighbours, one row each."""
    checks, errors = golay_tables()
    around = segments[:, None] ^ np.array([0] + [1 << b for b in range(23)])
    return (around ^ errors[checks[around >> 11] ^ (around & 2047)]) >> 11


@F.arrow_udf(T.ArrayType(T.LongType()))
def golay_keys(fingerprints: pa.Array) -> pa.Array:
    """Keys of a fingerprint, of which any two fingerprints within two bits share one."""
    f = np.asarray(fingerprints).astype(np.int64)
    high, middle, low = f >> 41 & 0x7FFFFF, f >> 18 & 0x7FFFFF, f & 0x3FFFF
    keys = np.hstack([
        (low << 12)[:, None] | nearby_codewords(high),                    # no error in the low segment
        1 << 40 | (high << 12)[:, None] | nearby_codewords(middle),       # else one at most in the others,
        2 << 40 | (middle << 12)[:, None] | nearby_codewords(high)])      # so one of them has none
    return pa.array([np.unique(row) for row in keys], pa.list_(pa.int64()))


def close_fingerprints(fingerprints: DataFrame, crowd: int = 50) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other.

    ``fingerprints`` holds distinct values in column fp. Where more than ``crowd`` of them share a
    key, comparing all pairs would grow with the square of the crowd. Those instead meet at
    points: two values within two bits have a value within one bit of both, and no more than 65
    values lie around a point, so linking all around a point to one of them connects the same
    values.
    """
    keyed = checkpointed(fingerprints.select("fp", F.explode(golay_keys("fp")).alias("key")))
    shared = checkpointed(keyed.groupBy("key").count().where("count > 1"))
    usual = keyed.join(shared.where(F.col("count") <= crowd), "key").select("key", "fp")
    pairs = (usual.withColumnRenamed("fp", "a").join(usual.withColumnRenamed("fp", "b"), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
             .select("a", "b"))

    crowded = keyed.join(shared.where(F.col("count") > crowd), "key").select("fp").distinct()
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = (crowded.select("fp", F.explode(F.concat(F.array("fp"), flipped)).alias("point"))
              .groupBy("point").agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1))
    stars = (around.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
             .where("a < b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (as a long) and component_id.

    Documents whose fingerprints differ in two bits or fewer are linked; component_id is the
    smallest doc_id that links lead to, the document's own included. Null texts and texts without
    words share fingerprint 0. Repeated rows stay; a component without any doc_id has a null id.
    """
    prints = checkpointed(docs.select("doc_id", simhash("text", shingle_words).alias("fp")))
    groups = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_fingerprints(groups.select("fp")))
    rooted = (groups.join(roots, groups.fp == roots.node, "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component_of = checkpointed(rooted.join(smallest, "root").select("fp", "component_id"))
    return prints.join(component_of, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
