"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal slots. Slot i asks for the source into whose share of the weights
the i-th golden-ratio point falls, so every stretch of the sequence holds the sources close to
their weights. The documents of a source, in a shuffled order, form one stream of words that is cut
into blocks as large as a slot; the n-th slot of a source takes its n-th block and starts over when
the stream is used up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpointed

GOLDEN = 0.6180339887498949
#: Sources are named collections; a table with more of them than this is refused.
MOST_SOURCES = 10_000


@dataclass(frozen=True)
class Source:
    number: int
    name: str | None
    size: int
    target: float


def water_fill(sizes: Sequence[float], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Share out the sum of ``sizes`` by weight, no share above ``most_repeats`` times its size."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    order = sorted(range(len(sizes)), key=lambda i: most_repeats * sizes[i] / weights[i])
    weight = float(sum(weights))
    for i in order:
        targets[i] = min(float(most_repeats * sizes[i]), left * weights[i] / weight if weight > 0 else left)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def plan_sources(sized: DataFrame, weights: Sequence[float], most_repeats: float) -> list[Source]:
    """The sources by code point, null last, with their sizes and targets; ``weights`` repeat."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = water_fill([r["size"] for r in rows], [weights[i % len(weights)] for i in range(len(rows))], most_repeats)
    return [Source(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(rows, targets, strict=True))]


def running_total(df: DataFrame, group: str, part: str, order: Sequence[str], value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of a group, which go by ``part``, then ``order``.

    Rows are summed within each part, and the sums of whole parts are carried on, so that a group
    with most of the rows is spread over as many tasks as it has parts.
    """
    parts = df.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(group, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(carried, [group, part])
            .withColumn(into, F.col("_carried") + F.col("_inside")).drop("_carried", "_inside"))


def schedule(df: DataFrame, sources: list[Source], block: int, most_repeats: int) -> DataFrame:
    """(slot, source_no, block_no): which block each slot of the mix takes.

    A source gets as many slots as its blocks, of their mean size, need to reach its target, so one
    smaller than a block gets its share too. A slot that would repeat a source more than
    ``most_repeats`` times stays empty.
    """
    n_blocks = [-(-s.size // block) for s in sources]
    wanted = [s.target * n / s.size if s.size else 0.0 for s, n in zip(sources, n_blocks, strict=True)]
    total = sum(wanted)
    bounds = [x / total for x in accumulate(wanted[:-1])] if total else []
    # i * GOLDEN loses digits for large i, so its high and low bits are taken apart
    high, low = F.shiftright("id", 20), F.col("id").bitwiseAND(F.lit(2**20 - 1))
    point = (high * (2**20 * GOLDEN % 1) + low * GOLDEN) % 1
    n_slots = round(total)
    stretch = F.floor(F.col("id") / max(1, isqrt(n_slots)))
    slots = (df.sparkSession.range(n_slots)
             .select(F.col("id").alias("slot"), point.alias("point"), stretch.alias("stretch"), F.lit(1).alias("one"))
             .withColumn("source_no", F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("point")))))
    ranked = running_total(slots, "source_no", "stretch", ["slot"], "one", "rank")
    blocks = F.get(F.array(*map(F.lit, n_blocks)), F.col("source_no"))
    return (ranked.where(F.col("rank") < most_repeats * blocks)
            .select("slot", "source_no", (F.col("rank") % blocks).alias("block_no")))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
                most_block: int = 1024, seed: int = 0) -> DataFrame:
    """What a mix as large as the corpus takes of each document.

    ``docs`` has doc_id and source, and ``size`` gives a document's words. The sources by code
    point, null last, weigh ``weights`` in turn; no source is asked for more than ``most_repeats``
    times its size, and the excess goes to the others by weight. Returns doc_id, size,
    source_size, target (the source's), taken (words, repeats counted) and copies (how often the
    mix takes the block in which the document begins). Documents without words are taken 0 times.
    The same call gives the same mix; repeated rows are documents of their own.
    """
    sized = checkpointed(docs.select("doc_id", "source", size.cast("long").alias("size")))
    sources = plan_sources(sized, weights, most_repeats)
    block = max(1, min(most_block, sum(s.size for s in sources) // 20_000))
    table = sized.sparkSession.createDataFrame(
        [(s.number, s.name, s.size, s.target) for s in sources], "source_no int, name string, source_size long, target double")
    parts = max(1, isqrt(sized.count()))  # as many parts as rows in each
    known = (sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))  # no more than MOST_SOURCES rows
             .withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("part", F.pmod(F.col("shuffled"), F.lit(parts)))
             .withColumn("row_no", F.monotonically_increasing_id()))
    placed = running_total(known, "source_no", "part", ["shuffled", "row_no"], "size", "start")

    last = F.col("start") + F.col("size") - 1
    pieces = placed.withColumn("block_no", F.explode_outer(F.when(
        F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), F.floor(last / block)))))
    begin, end = F.greatest("start", F.col("block_no") * block), F.least(last + 1, (F.col("block_no") + 1) * block)
    uses = schedule(sized, sources, block, most_repeats).groupBy("source_no", "block_no").agg(F.count("*").alias("uses"))
    first = F.col("block_no") == F.floor(F.col("start") / block)
    return (pieces.withColumn("words", end - begin).join(uses, ["source_no", "block_no"], "left")
            .groupBy("row_no", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"),
                 F.coalesce(F.max(F.when(first, F.col("uses"))), F.lit(0)).alias("copies"))
            .drop("row_no"))
