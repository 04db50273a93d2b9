"""Typed parsing of text fields, as a database does when it loads a text dump.

Each parser takes a string column and returns a column of the declared type
that is NULL when the text does not fit; ``conform`` turns "text present but
value NULL" into an error.  Everything is a built-in expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeep.spec import ColumnSpec

# Optional surrounding spaces, an optional sign and digits.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# A decimal or exponent number with optional surrounding spaces.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# The special float values NaN, Infinity and -Infinity (also written inf).
NAN_TEXT = r"(?i)^ *[+-]?nan *\z"
POS_INF_TEXT = r"(?i)^ *\+?inf(inity)? *\z"
NEG_INF_TEXT = r"(?i)^ *-inf(inity)? *\z"

# Boolean spellings accepted, case and surrounding white space ignored.
TRUE_WORDS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_WORDS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def parse_integer(text: Column, spark_type: T.DataType) -> Column:
    """Whole number within the range of ``spark_type``, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(spark_type))


def parse_real(text: Column) -> Column:
    """32-bit float; a finite number beyond the float range is NULL."""
    number = F.trim(text).try_cast(T.FloatType())
    finite = F.when(text.rlike(NUMBER_TEXT) & ~F.abs(number).eqNullSafe(F.lit(float("inf"))), number)
    return (
        F.when(text.rlike(NAN_TEXT), F.lit(float("nan")).cast(T.FloatType()))
        .when(text.rlike(POS_INF_TEXT), F.lit(float("inf")).cast(T.FloatType()))
        .when(text.rlike(NEG_INF_TEXT), F.lit(float("-inf")).cast(T.FloatType()))
        .otherwise(finite)
    )


def parse_numeric(text: Column, precision: int, scale: int) -> Column:
    """Decimal rounded half away from zero to ``scale`` places; overflow is NULL."""
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast(T.DecimalType(precision, scale)))


def parse_boolean(text: Column) -> Column:
    """Boolean from its accepted spellings, else NULL."""
    word = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def parse_char(text: Column, width: int) -> Column:
    """Blank-padded character(width): trailing blanks beyond the width are dropped,
    a longer value is NULL, a shorter one is padded with blanks."""
    trimmed = F.rtrim(text)
    return (
        F.when(F.char_length(text) <= width, F.rpad(text, width, " "))
        .when(F.char_length(trimmed) <= width, F.rpad(trimmed, width, " "))
    )


def parse_value(text: Column, column: ColumnSpec) -> Column:
    """Parse ``text`` as the declared type of ``column``; NULL when it does not fit."""
    kind = column.kind
    if kind == "text":
        return text
    if kind == "char":
        return parse_char(text, column.width or 1)
    if kind in ("smallint", "integer", "bigint"):
        return parse_integer(text, column.spark_type)
    if kind == "real":
        return parse_real(text)
    if kind == "numeric":
        return parse_numeric(text, column.precision or 10, column.scale or 0)
    if kind == "boolean":
        return parse_boolean(text)
    raise ValueError(f"unknown column kind {kind!r}")


__all__ = [
    "parse_boolean",
    "parse_char",
    "parse_integer",
    "parse_numeric",
    "parse_real",
    "parse_value",
]
