"""Running aggregates in a global order, computed in parallel.

A window ordered over a whole stream (``Window.orderBy(...)`` with no partition) moves every
row into one task. Here the order is cut into *blocks*: a column that never decreases along the
order, such as broker time in whole seconds. Each row's running value is the combination of

* a window inside its block (``partitionBy(block)``), which runs in parallel across blocks, and
* a carry from all earlier blocks, computed by a window over the small table of per-block
  aggregates (one row per block, bounded by the time span, not by the number of rows).

The carry table is joined back on the block key, which the in-block window has already
hash-partitioned, so the large side is not shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(fn: str, a: Column, b: Column) -> Column:
    if fn == "max":
        return F.greatest(a, b)
    if fn == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def running(
    df: DataFrame,
    value: str | Column,
    fn: str,
    order: Sequence[str],
    block: Column,
    out: str,
    partition: Sequence[str] = (),
    exclusive: bool = True,
    descending: bool = False,
    coarse: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``fn`` (max, min or sum) of ``value`` over the rows before each row.

    Rows are ordered by ``order`` within each ``partition`` group; ``exclusive`` leaves the
    row itself out. ``descending`` runs the order backwards (a suffix aggregate). ``block`` must
    never decrease along ``order``. With ``coarse``, the carry itself is computed in two levels, from
    groups of so many consecutive blocks, so that blocks can be small. For ``max`` and ``min`` the result is null when no row
    precedes; for ``sum`` it is 0. ``value`` may be a struct, compared field by field.
    """
    if fn not in _AGG:
        raise ValueError(f"unsupported running aggregate: {fn}")
    agg = _AGG[fn]
    part = list(partition)
    val = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_blk", block).withColumn("_val", val)

    def ordered(cols):
        return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]

    end = -1 if exclusive else Window.currentRow
    inside = Window.partitionBy(*part, "_blk").orderBy(*ordered(order)).rowsBetween(Window.unboundedPreceding, end)
    d = base.withColumn("_in", agg("_val").over(inside))

    blocks = base.groupBy(*part, "_blk").agg(agg("_val").alias("_bv"))
    if coarse:
        carry = running(
            blocks.withColumnRenamed("_blk", "_key"), "_bv", fn, ["_key"], F.floor(F.col("_key") / coarse), "_earlier",
            partition=part, descending=descending,
        ).select(*part, F.col("_key").alias("_blk"), F.col("_earlier").alias("_carry"))
        return _with_carry(d, carry, part, fn, out)
    across = Window.partitionBy(*part).orderBy(F.col("_blk").desc() if descending else F.col("_blk").asc())
    carry = blocks.select(
        *part, "_blk", agg("_bv").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    return _with_carry(d, carry, part, fn, out)


def _with_carry(inside: DataFrame, carry: DataFrame, part: list[str], fn: str, out: str) -> DataFrame:
    joined = inside.join(carry, [*part, "_blk"], "left")
    result = _combine(fn, F.col("_in"), F.col("_carry"))
    return joined.withColumn(out, result).drop("_blk", "_val", "_in", "_carry")

