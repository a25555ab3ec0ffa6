"""Decoding message bytes to text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8_text(col: str | Column) -> Column:
    """Bytes decoded as UTF-8, each invalid byte sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def byte_length(col: str | Column) -> Column:
    """Length of a binary column in bytes, 0 for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
