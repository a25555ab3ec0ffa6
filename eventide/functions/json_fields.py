"""Strict reading of flat JSON message bodies with Spark's VARIANT type.

A body is accepted only when, ignoring surrounding white space, it is exactly one JSON object
with no field given twice. Field types are taken from the parsed VARIANT, so the string ``"5"``,
the integer ``5``, the fraction ``5.0`` and ``true`` stay distinguishable; everything runs as
native Column expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# schema_of_variant names for JSON integers that fit a BIGINT.
_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_KINDS_PREFIX = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_DIGITS = r"^-?[0-9]+\z"


def json_object(text: Column) -> Column:
    """The body as a VARIANT object, or null when it is not exactly one JSON object.

    ``try_parse_json`` ignores what follows a value. Wrapping the text in brackets makes trailing
    content a syntax error, unless the text closes them itself; a text with a closing bracket must
    also parse inside braces, as none closes both. Repeated keys already make ``try_parse_json``
    return null.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.variant_get(wrapped, "$[1]", "variant").isNull() & (~text.contains("]") | braced.isNotNull())
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(is_object, F.when(single, F.variant_get(wrapped, "$[0]", "variant")))


def field(obj: Column, name: str) -> Column:
    """The VARIANT value of a top-level field; SQL null when the field is absent."""
    return F.variant_get(obj, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``VOID`` for JSON null, ...)."""
    return F.schema_of_variant(value)


def number_as_written(value: Column, k: Column, text: Column, name: str) -> Column:
    """The digits of a top-level number as the body ``text`` has them; null for other types.

    Quotes inside JSON strings are escaped, so the field's name in plain quotes before a number is a
    real field; one of equal value is the top-level one or reads the same.
    """
    numbers = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda x: x.try_cast("double") == F.variant_get(value, "$", "double"))
    return F.when(k.rlike(_NUMBER_KINDS_PREFIX), F.coalesce(F.get(same, F.lit(0)), F.variant_get(value, "$", "string")))


def is_absent_or_null(value: Column, k: Column) -> Column:
    return value.isNull() | (k == "VOID")


def integer_field(value: Column, k: Column, lo: int | None, hi: int | None) -> Column:
    """A JSON integer, or a string of an optional minus and digits, within [lo, hi]; else null.

    Fractions, exponents, other types, and numbers out of range give null.
    """
    as_int = F.when(k.isin(_INTEGER_KINDS), F.variant_get(value, "$", "bigint"))
    text = F.when(k == "STRING", F.variant_get(value, "$", "string"))
    as_text = F.when(text.rlike(_DIGITS), text.try_cast("bigint"))
    v = F.coalesce(as_int, as_text)
    if lo is not None:
        v = F.when((v >= lo) & (v <= hi), v)
    return v


def string_field(value: Column, k: Column, written: Column) -> Column:
    """A JSON string as decoded; a number as written; null when absent or JSON null."""
    return F.when(k == "STRING", F.variant_get(value, "$", "string")).otherwise(written)


def string_field_ok(value: Column, k: Column) -> Column:
    """True when a text field is absent, null, a string or a number (any other type is bad)."""
    return value.isNull() | (k == "VOID") | (k == "STRING") | k.rlike(_NUMBER_KINDS_PREFIX)


def key_field(value: Column, k: Column, written: Column) -> Column:
    """A configuration key: a string kept exactly, or a JSON integer as written."""
    return F.when(k == "STRING", F.variant_get(value, "$", "string")).when(written.rlike(_DIGITS), written)
