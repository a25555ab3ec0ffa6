"""Importance resampling: draw documents that look like a target text out of a raw corpus.

Two generative models give each hashed word n-gram a probability: one counted over the target,
one over the whole raw corpus. A document's importance is the ratio of the probabilities that they
give to it, and a sample in proportion to importance, without replacement, is the top k of log
importance plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import WordHashes, utf8_texts, word_ngrams
from eventide.session import checkpointed


def _buckets(text: bytes, known: WordHashes, n_buckets: int) -> np.ndarray:
    """Buckets of all single words and word pairs of a text."""
    words = text.lower().split()
    hashes = known.of(words, len(words))
    grams = np.concatenate([word_ngrams(hashes, 1), word_ngrams(hashes, 2)])
    return (grams % np.uint64(n_buckets)).astype(np.int64)


def ngram_counts(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``, over all rows.

    Every task adds up its own rows, so at most ``n_buckets`` rows a task are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordHashes(), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in utf8_texts(batch["text"]):
                total += np.bincount(_buckets(text, known, n_buckets), minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(n_buckets)
    counts[[r.bucket for r in rows]] = [r.n for r in rows]
    return counts


def importance(docs: DataFrame, target: DataFrame, n_buckets: int = 10_000) -> Column:
    """Log importance of the column ``text``: the target model's log-probability less the raw one's.

    ``docs`` is the raw corpus and ``target`` holds texts to resemble. The log ratio is taken per
    square root of the text's n-grams, so that long texts do not crowd out short ones. Texts
    without words, and every text if either side has no words, get 0.
    """
    raw, wanted = ngram_counts(docs, n_buckets), ngram_counts(target, n_buckets)
    ratio = np.zeros(n_buckets)
    if raw.sum() and wanted.sum():
        ratio = np.log((wanted + 1) / (wanted.sum() + n_buckets)) - np.log((raw + 1) / (raw.sum() + n_buckets))

    @F.arrow_udf("double")
    def log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in batches:
            found = [_buckets(t, known, n_buckets) for t in utf8_texts(texts)]
            yield pa.array([float(ratio[b].sum() / max(len(b), 1) ** 0.5) for b in found], pa.float64())

    return log_ratio("text")


def gumbel_noise(key: str, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, fan_out: int = 1024) -> int | None:
    """The k-th largest value of a long column, found by counting ever finer ranges.

    Only counts of up to ``fan_out`` ranges reach the driver. None if there are fewer than k rows.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return None
    while low < high:
        step = (high - low) // fan_out + 1
        at = F.floor((F.col(column) - low) / step).cast("int")
        counts = dict(df.where(F.col(column).between(low, high)).groupBy(at.alias("at")).count().collect())
        for part in sorted(counts, reverse=True):
            if k <= counts[part]:
                low, high = low + part * step, min(high, low + (part + 1) * step - 1)
                break
            k -= counts[part]
        else:
            return None
    return low


def importance_sample(docs: DataFrame, target: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """Draw ``fraction`` of the documents without replacement, in proportion to importance.

    ``docs`` has doc_id and text, ``target`` has text. Returns doc_id, log_importance and
    sampling_key of the drawn documents; the same call draws the same ones. Rows that repeat a
    doc_id and text are drawn together; a null text counts as an empty one.
    """
    keyed = checkpointed(
        docs.select("doc_id", importance(docs, target).alias("log_importance"))
        .withColumn("sampling_key", F.col("log_importance") + gumbel_noise("doc_id", seed))
        .withColumn("at", (F.col("sampling_key") * 2**20).cast("long")))
    cut = kth_largest(keyed, "at", round(keyed.count() * fraction))
    return keyed.where(F.lit(False) if cut is None else F.col("at") >= cut).drop("at")
