"""Small document tables made up for tests."""

from __future__ import annotations

#: Null, empty, blank, one-word, repeated and very long texts, and rows without an id or a source.
ODD_ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "word", "b"), (5, "same text here again", "b"),
    (5, "same text here again", "b"), (6, "same text here again", "c"), (None, "no id at all", "c"),
    (7, "Ünïcode 漢字 \U0001F9FF text", "c"), (8, "long " * 60_000, "a"), (9, "x" * 300_000, None),
]
SCHEMA = "doc_id long, text string, source string"


def documents(spark, rows=ODD_ROWS):
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'en' AS lang", "length(text) AS n_chars", "1 AS label", "2 AS score", "3 AS spans", "4 AS at", "5 AS size", "6 AS block", "7 AS fp")


def empty(spark):
    return documents(spark).where("false")
