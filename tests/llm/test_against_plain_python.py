"""Text statistics, license mentions and secrets of whole tables against regular expressions in plain Python."""

import hashlib
import re
from collections import Counter

import pytest

from eventide.llm import queries
from eventide.session import load_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SECRETS = [  # kind, pattern, group that must be long enough, and how long
    ("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 20),
    ("hex", r"[0-9a-f]+", 0, 0, 24),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def table(request, data_root, spark):
    folder = f"{data_root}/{request.param}"
    return folder, {r.doc_id: r.text or "" for r in load_table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_quality_statistics(spark, table):
    folder, texts = table
    for r in queries.quality_verdicts(spark, folder).collect():
        text = texts[r.doc_id]
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_license_mentions(spark, table):
    folder, texts = table
    for r in queries.license_mentions(spark, folder).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i] == phrase.split()[0] and words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(","))


def test_secrets(spark, table):
    folder, texts = table
    for r in queries.secret_findings(spark, folder).collect():
        spans = [(m.start(), no, f"{kind}:{m.start()}:{m.end()}") for no, (kind, pattern, flags, group, least) in enumerate(SECRETS)
                 for m in re.finditer(pattern, texts[r.doc_id], flags) if len(m[group]) >= least]
        counts = Counter(no for _, no, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts[0], counts[1], counts[2])
        assert r.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
        assert {s for *_, s in spans} <= set(r.spans.split(","))
