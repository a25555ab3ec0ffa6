"""Quality rules: text statistics and a calibrated classifier against fixed thresholds.

The classifier is a logistic regression over hashed word and character n-grams, fitted to labelled
documents and calibrated on labelled documents that were held back from fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.linear import SparseRows, fit_calibration, fit_logistic, sigmoid
from eventide.llm.samples import labelled_sample
from eventide.llm.text import WordHashes, utf8_texts, word_ngrams

#: Characters that prose seldom uses.
SYMBOLS = b"#*$%&|<>"
#: Hash buckets of word n-grams; those of character n-grams follow them.
WORD_BUCKETS = CHAR_BUCKETS = 1 << 16
RULES_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "quality double")


def char_buckets(text: bytes) -> np.ndarray:
    """Buckets of all runs of three bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.array([], np.int64)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return (grams >> np.uint32(16)).astype(np.int64) + WORD_BUCKETS


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all words and word pairs."""
    grams = np.concatenate([word_ngrams(hashes, 1), word_ngrams(hashes, 2)])
    return (grams % np.uint64(WORD_BUCKETS)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a run of three words which the text holds twice or more."""
    runs = word_ngrams(hashes, 3)
    ordered = np.sort(runs)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    inside = np.zeros(len(hashes), bool)
    repeated = np.isin(runs, again)
    for i in range(3):
        inside[i:len(runs) + i] |= repeated
    return int(inside.sum())


@dataclass
class QualityModel:
    """Weight of each bucket, and the calibration that turns a score into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: bytes, hashes: np.ndarray) -> float:
        """Probability of good quality; word and character n-grams each count by their mean."""
        parts = [self.weights[x].mean() for x in (word_buckets(hashes), char_buckets(text)) if len(x)]
        return float(sigmoid(np.array(self.slope * sum(parts) + self.offset)))


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        features, values = [], []
        for text in utf8_texts(batch["text"]):
            words = text.split()
            parts = [np.unique(x, return_counts=True) for x in
                     (word_buckets(known.of(words, len(words))), char_buckets(text)) if len(x)]
            features.append(b"".join(x.astype(np.int32).tobytes() for x, _ in parts))
            values.append(b"".join((n / n.sum()).astype(np.float32).tobytes() for _, n in parts))
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array(features, pa.binary()), pa.array(values, pa.binary())], ["label", "features", "values"])


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 5_000) -> QualityModel:
    """Fit and calibrate the classifier on up to ``most_rows`` labelled rows.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1). A fifth of the rows
    is used for the calibration alone. Without labelled rows every text gets 0.9.
    """
    rows = (labelled_sample(docs, labels, "quality", most_rows)
            .mapInArrow(_sampled_features, "label int, features binary, values binary").collect())

    def part(chosen: list) -> tuple[SparseRows, np.ndarray]:
        return (SparseRows.of([np.frombuffer(r.features, np.int32) for r in chosen],
                              [np.frombuffer(r["values"], np.float32) for r in chosen]),
                np.array([r.label for r in chosen], float))

    fitting, truth = part([r for i, r in enumerate(rows) if i % 5])
    weights, bias = fit_logistic(fitting, truth, WORD_BUCKETS + CHAR_BUCKETS, penalty=1e-6, steps=60, rate=2.0, prior=0.9)
    held_back, truth = part(rows[::5])
    slope, offset = fit_calibration(held_back.dot(weights) + bias, truth)
    return QualityModel(weights.astype(np.float32), slope, slope * bias + offset)


def quality_rules(text: str | Column, model: QualityModel) -> Column:
    """Statistics of a whole text and its calibrated probability of good quality, as a struct.

    Words are runs without ASCII white space. The struct holds n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word runs that occur again) and quality. A null text counts as empty.
    """

    def one(text: bytes, known: WordHashes) -> tuple:
        words = text.split()
        hashes = known.of(words, len(words))
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (len(words), len(b"".join(words).decode("utf-8", "replace")),
                len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                repeated_words(hashes), model.probability(text, hashes))

    @F.arrow_udf(RULES_SCHEMA)
    def rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in batches:
            columns = list(zip(*(one(t, known) for t in utf8_texts(texts)), strict=True)) or [[]] * 6
            names = [x.split()[0] for x in RULES_SCHEMA.split(", ")]
            kinds = [pa.int64()] * 5 + [pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return rules(text)


def passes_base_rules(rules: Column, least_words: int = 50, most_repeated: int = 50) -> Column:
    """Whether a text is long enough and at most ``most_repeated`` percent of its words are repeats."""
    return (rules.n_words >= least_words) & (100 * rules.n_repeat_words <= most_repeated * rules.n_words)
