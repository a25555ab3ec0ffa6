"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

from eventide.llm.spelling import near_words, spelling_variants, word_counts
from tests.llm.rows import documents, empty


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def rows_of(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_words(pick, n):
    """Short words over few letters, so that many are near, and longer ones with edits on edits."""
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 9))) for _ in range(n)}
    for _ in range(n // 10):
        word = "".join(pick.choice("abcdefghijÿ") for _ in range(pick.randrange(7, 30)))
        for _ in range(8):
            words.add(word)
            at = pick.randrange(len(word))
            word = pick.choice([word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]])
    return {w: 10 ** pick.randrange(5) for w in sorted(words) if w}


def test_variants_equal_all_pairs(spark):
    counts = made_up_words(random.Random(5), 300)
    counts["z" * 3000] = 7
    counts["z" * 2999] = 70
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows_of(spelling_variants(frame)) == plain_variants(counts)
    want = {w: r[3] for w, r in plain_variants(counts).items() if r[3]}
    for key_chars, together in ((1, 50), (3, 7)):  # crowded keys, whose words are dealt to several tasks
        assert {r.word: r.n_near for r in near_words(frame, key_chars, together).collect()} == want


def test_counts_and_misspelt_words(spark):
    pick = random.Random(6)
    vocabulary = ["Lettering", "lettering", "ÉTAGÈRES", "straßenbahn", "short", "a×b÷cdefg", "x" * 40_000]
    made = [(i, pick.choice(" ,1\n_").join(pick.choice(vocabulary) for _ in range(i % 30)), "a") for i in range(200)]
    want = Counter()
    for doc_id, text, _ in made:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            if len(word) >= 7:
                want[word] += 1
    got = word_counts(documents(spark, made).repartition(5), misspell=31, most=3)
    assert {r.word: r.n for r in got.collect()} == want


def test_odd_texts(spark):
    assert {r.word: r.n for r in word_counts(documents(spark), 4).collect()} == {
        "word": 1, "same": 3, "text": 4, "here": 3, "again": 3, "long": 60_000, "x" * 300_000: 1, "Ünïcode": 1}
    assert word_counts(empty(spark)).count() == 0
    assert spelling_variants(word_counts(empty(spark))).count() == 0
