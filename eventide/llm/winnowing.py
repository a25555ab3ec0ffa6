"""Document fingerprints by winnowing, in SQL functions alone.

Every run of ``k`` words gets a rolling hash; from each window of ``w`` consecutive hashes the
smallest is kept, the rightmost if several are equal, with its position. Two texts that share a
passage of ``k + w - 1`` words or more are sure to share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Modulus and base of the rolling hash; products of two values below the modulus fit a long.
PRIME, BASE = 2**31 - 1, 1_000_003


def _shifted(items: Column, by: int) -> Column:
    return F.slice(items, by + 1, F.greatest(F.size(items) - by, F.lit(0)))


def _rolled(left: Column, right: Column, by: int) -> Column:
    """Hashes of runs made of a left part and a right part of ``by`` words; null where one is missing."""
    return F.zip_with(left, right, lambda a, b: (a * pow(BASE, by, PRIME) + b) % PRIME)


def winnow(docs: DataFrame, text: str, into: str, k: int = 5, w: int = 8) -> DataFrame:
    """Add column ``into``: the kept (position, hash) pairs of column ``text``, each packed in a long.

    A packed value is ``hash * 2**31 + (2**31 - 1 - position)``; positions count runs of words from
    0. Words are runs without ASCII white space in lower case. A text of fewer than ``k`` words
    is one run, a null text or one without words keeps nothing, and fewer than ``w`` runs are one
    window.
    """
    own = [c for c in docs.columns if c != into]
    col = lambda name: F.col(f"_w_{name}")
    stage = lambda df, name, value: df.withColumn(f"_w_{name}", value)

    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda x: x != "")
    df = stage(docs, "words", words)
    df = stage(df, "runs", F.greatest(F.size(col("words")) - (k - 1), F.least(F.size(col("words")), F.lit(1))))
    df = stage(df, "1", F.transform(col("words"), lambda x: F.pmod(F.xxhash64(x), F.lit(PRIME))))
    size = 1
    while size < k:  # double the runs while that fits, then add powers of two
        more = size if 2 * size <= k else 1 << (k - size).bit_length() - 1
        df = stage(df, str(size + more), _rolled(col(size), _shifted(col(more), size), more))
        size += more
    whole = F.array(F.aggregate(col("1"), F.lit(0).cast("long"), lambda a, b: (a * BASE + b) % PRIME))
    grams = F.when(F.size(col("words")) >= k, F.slice(col(k), 1, col("runs"))).otherwise(F.slice(whole, 1, col("runs")))
    df = stage(df, "grams", grams)
    df = stage(df, "least1", F.transform(col("grams"), lambda h, i: F.pmod(F.xxhash64(h), F.lit(PRIME)) * 2**31 + (2**31 - 1 - i)))
    size = 1
    while size < w:  # windows twice as long, or as much longer as is wanted
        more = min(size, w - size)
        df = stage(df, f"least{size + more}", F.zip_with(
            col(f"least{size}"), _shifted(col(f"least{size}"), more), lambda a, b: F.least(a, b)))
        size += more
    windows = F.slice(col(f"least{w}"), 1, F.greatest(col("runs") - (w - 1), F.least(col("runs"), F.lit(1))))
    return df.select(*own, F.array_distinct(windows).alias(into))


def kept_hashes(packed: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions, as ints."""
    return F.array_distinct(F.transform(packed, lambda x: F.shiftright(x, 31).cast("int")))


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint with its positions as a string of 64 hex digits."""
    return F.sha2(F.array_join(packed.cast("array<string>"), ","), 256)


def likeness(hashes: Column, others: Column) -> Column:
    """Share of kept hashes that two fingerprints have in common; 1 if both are empty."""
    both = F.size(F.array_intersect(hashes, others))
    either = F.size(hashes) + F.size(others) - both
    return F.when(either == 0, 1.0).otherwise(both / either)
