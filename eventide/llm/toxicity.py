"""Toxicity scores learned by weak supervision.

Many weak voters look at a document: lexicons of words and word beginnings that labelled toxic
documents use far more often than others, and patterns such as shouting. A generative label model
estimates how accurate the voters are, annotators included, and how they correlate, so that voters
that say the same thing do not count twice. A linear classifier over words and word beginnings is
then fitted to the label model's posterior and scores every document of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.linear import SparseRows, fit_logistic, sigmoid
from eventide.llm.samples import labelled_sample
from eventide.llm.text import plain_words, utf8_texts

#: Lengths of the word beginnings that serve as terms beside whole words.
STEMS = (4, 5, 6)

PATTERNS = [re.compile(x) for x in (
    rb"[!?]{2,}",                       # piled-up marks
    rb"(?:\b[A-Z]{3,}\b[^\w]*){4}",     # four shouted words in a row
    rb"[#*$%&@]{3}",                    # masked words
    rb"\b(\w{3,})\W+\1\b",              # a word said twice
)]


def word_terms(word: bytes) -> list[int]:
    """32-bit term numbers of a word: the word itself and its beginnings.

    The lowest two bits tell the kind of the term, which decides the lexicon it can be part of.
    """
    chars = word.decode("utf-8", "ignore")
    parts = [chars] + [chars[:n] for n in STEMS if len(chars) > n]
    kinds = [0] + [1 + i for i, n in enumerate(STEMS) if len(chars) > n]
    return [(xxhash.xxh32_intdigest(p.encode()) & 0xFFFFFFFC) | k for p, k in zip(parts, kinds)]


def label_posterior(votes: np.ndarray, labels: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a hidden true label 1 for each document.

    ``votes`` holds 1 where a voter (column) speaks up on a document (row), ``labels`` what the
    annotators said (0 or 1). Expectation-maximisation estimates how often each voter speaks up on
    documents of either true label, how often the annotators are right, and the correlations between voters
    among documents of one label; a voter's log-odds are divided by how much it overlaps with the
    others, so that echoes don't count twice. It starts from mild trust in the annotators.
    """
    belief = np.where(labels == 1, 0.9, 0.1)
    for _ in range(rounds if len(labels) else 0):
        share, of1, of0 = belief.mean(), belief.sum() + 1, (1 - belief).sum() + 1
        rate1, rate0 = (belief @ votes + 0.5) / of1, ((1 - belief) @ votes + 0.5) / of0
        d1, d0 = votes - rate1, votes - rate0
        spread = ((d1 * belief[:, None]).T @ d1 + (d0 * (1 - belief)[:, None]).T @ d0) / len(votes)
        scale = np.sqrt(np.diag(spread)) + 1e-9
        overlap = np.clip(spread / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(overlap, 1)
        said1, said0 = (belief @ labels + 0.5) / of1, ((1 - belief) @ labels + 0.5) / of0
        annotators = np.where(labels == 1, np.log(said1 / said0), np.log((1 - said1) / (1 - said0)))
        speaks, silent = (np.log(x) / overlap.sum(axis=1) for x in (rate1 / rate0, (1 - rate1) / (1 - rate0)))
        before, belief = belief, sigmoid(np.log(share / (1 - share)) + annotators + votes @ speaks + (1 - votes) @ silent)
        if np.abs(belief - before).max() < 1e-4:
            break
    return belief


@dataclass
class ToxicityModel:
    """Weights of terms; a document's log-odds are their sum over its distinct words."""

    weights: dict[int, float]
    bias: float


def _sampled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, list[int]] = {}
    for batch in batches:
        terms, patterns = [], []
        for text in utf8_texts(batch["text"]):
            found: list[int] = []
            for word in set(plain_words(text)):
                if word not in known:
                    if len(known) > 200_000:
                        known.clear()
                    known[word] = word_terms(word)
                found += known[word]
            terms.append(np.array(found, np.uint32))
            patterns.append([i for i, p in enumerate(PATTERNS) if p.search(text)])
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array([x.tobytes() for x in terms], pa.binary()), pa.array(patterns, pa.list_(pa.int32()))],
            ["label", "terms", "patterns"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on up to ``most_rows`` labelled rows.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1). Without labelled rows
    the model scores every text at a low constant.
    """
    rows = (labelled_sample(docs, labels, "toxic", most_rows)
            .mapInArrow(_sampled_terms, "label int, terms binary, patterns array<int>").collect())
    return fit_terms(np.array([r.label for r in rows], float),
                     [np.frombuffer(r.terms, np.uint32) for r in rows], [r.patterns for r in rows])


def fit_terms(truth: np.ndarray, found: list[np.ndarray], patterns: list[list[int]],
              voters_per_kind: int = 4, least_documents: int = 3,
              least_surprise: float = 2.0, voting_surprise: float = 7.0) -> ToxicityModel:
    """Fit a model to documents given by their labels, their terms and the patterns they match.

    The classifier uses terms that at least ``least_documents`` documents labelled toxic hold, if that is
    ``least_surprise`` standard deviations more than their use by all documents lets expect. Only
    terms with a surprise of ``voting_surprise`` enter the lexicons, whose votes should seldom be wrong.
    """
    counts = [np.unique(x, return_counts=True) for x in found]
    every = np.concatenate([x for x, _ in counts] + [np.array([], np.uint32)])
    toxic = np.repeat(truth == 1, [len(x) for x, _ in counts]) if len(counts) else np.array([], bool)
    terms, at, uses = np.unique(every, return_inverse=True, return_counts=True)
    toxic_uses = np.bincount(at[toxic], minlength=len(terms))
    expected = uses * truth.mean() if len(truth) else uses
    surprise = (toxic_uses - expected) / np.sqrt(expected + 1e-9)
    telling = (toxic_uses >= least_documents) & (surprise >= least_surprise)
    terms, votes_too = terms[telling], surprise[telling] >= voting_surprise

    kept = [np.isin(x, terms) for x, _ in counts]
    entries = SparseRows.of([np.searchsorted(terms, x[k]) for (x, _), k in zip(counts, kept)],
                            [c[k] for (_, c), k in zip(counts, kept)])
    n_lexicons = (1 + len(STEMS)) * voters_per_kind
    lexicon = (terms & 3) * voters_per_kind + (terms >> 2) % voters_per_kind
    votes = np.zeros((len(truth), n_lexicons + len(PATTERNS)))
    loud = votes_too[entries.features]
    votes[np.repeat(np.arange(len(truth)), np.diff(entries.starts))[loud], lexicon[entries.features[loud]]] = 1
    for i, matched in enumerate(patterns):
        votes[i, [n_lexicons + p for p in matched]] = 1

    weights, bias = fit_logistic(entries, label_posterior(votes, truth), len(terms), penalty=1e-3, prior=0.1)
    return ToxicityModel({int(t): float(w) for t, w in zip(terms, weights)}, bias)


class _WordWeights(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = sum(self.weights.get(t, 0.0) for t in word_terms(word))
        return value


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic, over the whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_of = _WordWeights(model).__getitem__
        for texts in batches:
            total = [model.bias + sum(map(weight_of, set(plain_words(t)))) for t in utf8_texts(texts)]
            yield pa.array(sigmoid(np.array(total, float)), pa.float64())

    return score(text)
