"""Spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary is searched with an FM-index: a delimited text of words, its suffixes in order, and
intervals of suffix ranks that begin with what has been matched so far. Of two words one edit
apart, either the first or the second half of one stands unchanged in the other. So each word is
searched twice, once from each end: its half there must match exactly, then the interval is
extended across the other half with one error allowed. Reading from the front uses an index of
reversed words, so that both searches extend their interval in the direction that an index allows.

Words are dealt to tasks by the characters that their exact half begins with at its end of the word.
Each task builds the index of its own words and searches it for many words at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import utf8_texts
from eventide.session import checkpointed

#: Letters of Western European languages, with all that lies between them in Unicode.
WORD = "[A-Za-zÀ-ÿ]"
#: An interval larger than this is split by trying all characters, a smaller one by looking at each of its suffixes.
FEW = 64
#: Words dealt to a task: the end from which to read one, whether to look for its neighbours, and whether it can be found.
DEALT = ["word", "n", "part", "back", "asks", "listed"]


def word_counts(docs: DataFrame, least_chars: int = 7, misspell: int | None = None, most: int = 300_000) -> DataFrame:
    """(word, n): how often each word of at least ``least_chars`` characters occurs in all texts.

    Words are runs of letters with A-Z in lower case. With ``misspell``, one of so many
    pairs of document and word loses a character, always the same one, as made-up typing errors. Null
    texts have no words. ``docs`` has doc_id and text. A task adds up its own words and sends them
    on whenever it holds ``most`` of them.
    """
    longest_first = re.compile(WORD + "{%d,}" % least_chars)

    def batch_of(total: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                found = Counter(longest_first.findall(text.lower().decode()))
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in found.items():
                    if misspell and (h := crc32(word.encode(), start)) % misspell == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < least_chars:
                            continue
                    total[word] = total.get(word, 0) + n
                if len(total) >= most:
                    yield batch_of(total)
                    total = {}
        yield batch_of(total)

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in their order, by doubling the length compared."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    size, length = len(text), 1
    while True:
        following = np.zeros(size, np.int64)
        following[:max(size - length, 0)] = rank[length:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if size < 2 or rank[order[-1]] == size - 1:
            return order
        length *= 2


class WordIndex:
    """FM-index of words, which are matched from their first character on.

    The text holds each word backwards between delimiters (character 0), because an interval is
    extended by the character before what was matched.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        """``codes`` are the characters (from 1) of all words in a row, ``sizes`` their lengths."""
        ends = np.cumsum(sizes + 1)
        text = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
        word_of = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text[ends[word_of] - 1 - place] = codes
        order = suffix_order(text)
        self.size = len(text)
        self.word_at = np.searchsorted(ends - sizes - 1, order, "right") - 1
        self.before = text[order - 1]
        self.by_char = np.sort(self.before * self.size + np.arange(self.size))
        self.n_chars = int(codes.max()) + 1 if len(codes) else 1

    def extend(self, chars: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have ``chars`` before those of the given intervals."""
        # Suffixes ordered by the character before them, then by rank, are all suffixes in order.
        return (np.searchsorted(self.by_char, chars * self.size + low),
                np.searchsorted(self.by_char, chars * self.size + high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval number, character) for each character before the suffixes of each interval."""
        few = np.flatnonzero(high - low <= FEW)
        counts = (high - low)[few]
        rows = np.arange(counts.sum()) + np.repeat(low[few] - (np.cumsum(counts) - counts), counts)
        pairs = np.unique(np.repeat(few, counts) * self.n_chars + self.before[rows])
        many = np.flatnonzero(high - low > FEW)
        every = (many[:, None] * self.n_chars + np.arange(self.n_chars)).ravel()
        pairs = np.concatenate([pairs, every])
        return pairs // self.n_chars, pairs % self.n_chars


def search_one_error(index: WordIndex, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                     exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (query, word number) that differ by one edit behind the first ``exact`` characters.

    Query i is ``codes[starts[i]:starts[i] + sizes[i]]``. All queries read their next character
    together; the intervals that match so far without an error are kept apart from those with one.
    """
    def joined(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def read_on(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = index.extend(codes[starts[query] + at], low, high)
        alive = high > low
        return query[alive], low[alive], high[alive]

    query, zero = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    clean = (query, *index.extend(zero, zero, zero + index.size))  # every word begins after a delimiter
    wrong = tuple(np.zeros((3, 0), np.int64))
    found = [np.zeros((2, 0), np.int64)]
    for at in range(int(sizes.max(initial=0)) + 1):
        query, low, high = (x[exact[clean[0]] <= at] for x in clean)
        which, char = index.branches(low, high)
        b_low, b_high = index.extend(char, low[which], high[which])
        real = (b_high > b_low) & (char > 0)
        which, char, b_low, b_high = which[real], char[real], b_low[real], b_high[real]
        # The word found has one character more here, another one, or lacks this one.
        wrong = joined(wrong, (query[which], b_low, b_high))
        more = at < sizes[query]
        expected = np.where(more, codes[np.where(more, starts[query] + at, 0)], -1)[which]
        other = more[which] & (char != expected)
        lacks = more & (sizes[query] > 1)
        behind = [(query[which[other]], b_low[other], b_high[other]), (query[lacks], low[lacks], high[lacks])]

        ended = sizes[wrong[0]] == at
        query, low, high = (x[ended] for x in wrong)
        low, high = index.extend(np.zeros(len(low), np.int64), low, high)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        found.append(np.stack([np.repeat(query, counts), index.word_at[rows]]))

        wrong = joined(read_on(*(x[~ended] for x in wrong)), *behind)
        clean = read_on(*(x[at < sizes[clean[0]]] for x in clean))
        if not len(clean[0]) and not len(wrong[0]):
            break
    query, word = np.unique(np.concatenate(found, axis=1), axis=1)
    return query, word


def _near_in_task(batches: Iterator[pa.RecordBatch], at_once: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Counts the near words of all words that ask, and picks the most common, among the words of a task."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    words, n, part = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["part"].to_numpy()
    back, asks, listed = (rows[c].to_numpy() for c in ("back", "asks", "listed"))
    read = [w[::-1] if b else w for w, b in zip(words, back, strict=True)]
    sizes = np.array([len(w) for w in read])
    codes = np.unique(np.frombuffer("".join(read).encode("utf-32-le"), np.uint32), return_inverse=True)[1] + 1
    starts = np.cumsum(sizes) - sizes
    entries, queries = np.flatnonzero(listed), np.flatnonzero(asks)
    index = WordIndex(codes[np.repeat(listed, sizes)], sizes[entries])
    rank = np.empty(len(rows), np.int64)
    rank[pc.sort_indices(rows["word"]).to_numpy()] = np.arange(len(rows))
    for i in range(0, len(queries), at_once):
        some = queries[i:i + at_once]
        half = np.where(back[some], sizes[some] - sizes[some] // 2, sizes[some] // 2)
        query, entry = search_one_error(index, codes, starts[some], sizes[some], half)
        query, entry = some[query], entries[entry]
        same_part = part[query] == part[entry]  # words of other parts meet in a task of their own
        query, entry = query[same_part], entry[same_part]
        # What also keeps its first half was found from the front.
        new = [not back[q] or not words[e].startswith(words[q][:len(words[q]) // 2]) for q, e in zip(query, entry, strict=True)]
        query, entry = query[new], entry[new]
        order = np.lexsort((rank[entry], -n[entry], query))
        query, first, counts = np.unique(query[order], return_index=True, return_counts=True)
        best = entry[order][first]
        yield pa.RecordBatch.from_arrays(
            [rows["word"].take(query).combine_chunks(), pa.array(counts), rows["word"].take(best).combine_chunks(), pa.array(n[best])],
            ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, key_chars: int = 6, together: int = 100_000) -> DataFrame:
    """For each word with a word one edit away: how many there are, and the most common.

    ``words`` has distinct words and how often each occurs (n). Returns word, n_near, form and
    form_n; of equally common words the first in code-point order. A task takes about ``together``
    words. Where more share a key, they are dealt to several tasks and each of them is looked up in all.
    """
    ends = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("read")),
                             F.struct(F.lit(True).alias("back"), F.reverse("word").alias("read")))).alias("end")

    def key(longer: int) -> Column:
        """Where a word finds those that are ``longer`` by so many characters, and are looking for it."""
        size = F.length("read") + longer
        half = F.floor(size / 2).cast("int")
        return F.substring("read", F.lit(1), F.least(F.when(F.col("back"), size - half).otherwise(half), F.lit(key_chars)))

    sought = (words.where("word != ''").select("word", "n", ends).select("word", "n", "end.*")
              .withColumn("own", key(0)).withColumn("key", F.explode(F.array_distinct(F.array(key(-1), key(0), key(1))))))
    sizes = checkpointed(sought.groupBy("back", "key").agg(F.count("*").alias("size")))
    crowded = sizes.where(F.col("size") > together)  # one row for so many words at least, so it is small
    tasks = int((sizes.agg(F.sum("size")).first()[0] or 0) // together + 1)
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / together).cast("int")
    dealt = (sought.join(F.broadcast(crowded), ["back", "key"], "left")
             .withColumn("blocks", blocks).withColumn("asks", F.col("own") == F.col("key"))
             .withColumn("home", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("listed", F.col("block") == F.col("home")).where("asks OR listed")
             .withColumn("part", F.xxhash64("back", "key", "block"))
             .select(*DEALT))
    near = dealt.repartitionById(tasks, F.pmod("part", F.lit(tasks)).cast("int")).mapInArrow(
        _near_in_task, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Group the spellings of a vocabulary (word, n) around the common ones.

    The form of a word is the most common word one edit away, if that is at least ``times`` as
    common. Its root is where the forms lead to: the word itself if it has none. Returns word, form,
    root, n, n_near (words one edit away) and form_n; form and form_n are null without a form.
    """
    words = checkpointed(words)
    near = checkpointed(near_words(words))
    forms = checkpointed(words.join(near.where("form_n > 0"), "word").where(F.col("form_n") >= times * F.col("n"))
                         .select("word", "form", "form_n"))
    # Counts grow along the way to a root, so that a few rounds reach all; each doubles the steps taken.
    roots, going = forms.select("word", F.col("form").alias("root")), True
    while going:
        next_root = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = checkpointed(roots.join(next_root, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        going = not step.where("further IS NOT NULL").isEmpty()
        roots = step.drop("further")
    return (words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
