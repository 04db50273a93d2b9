"""Conform parsed text fields to a table's declared types and widths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.parse import parse_value
from tablekeep.spec import TableSpec


def _typed(spec: TableSpec, fields: str, columns: str):
    """(typed value, failure name) column pairs for every column of ``spec``."""
    out = []
    for col in spec.columns:
        pos = F.array_position(F.col(columns), col.name)
        text = F.get(F.col(fields), (pos - 1).cast("int"))
        value = parse_value(text, col).cast(col.spark_type)
        out.append((value.alias(col.name), F.when(text.isNotNull() & value.isNull(), F.lit(col.name))))
    return out


def conform_errors(spec: TableSpec, fields: str = "fields", columns: str = "columns") -> Column:
    """The names of the columns whose text does not fit, in spec order."""
    return F.array_compact(F.array(*[failed for _, failed in _typed(spec, fields, columns)]))


def conform_types(
    df: DataFrame,
    spec: TableSpec,
    keep: Sequence[str] = ("file_name", "line_no"),
    fields: str = "fields",
    columns: str = "columns",
) -> DataFrame:
    """Type each row's text ``fields`` (named by the ``columns`` array) to ``spec``.

    A column whose text does not fit is NULL and its name goes into
    ``errors``, in spec order.  NULL fields and columns the header lacks are
    NULL without error.  Output: ``keep``, the spec's columns, ``errors``.
    """
    pairs = _typed(spec, fields, columns)
    typed = [value for value, _ in pairs]
    errors = F.array_compact(F.array(*[failed for _, failed in pairs]))
    return df.select(*keep, *typed, errors.alias("errors"))


def conform_table(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """``conform_types`` over the clean parsed rows of ``spec``'s table."""
    rows = df.where((F.col("table_name") == spec.name) & F.col("error").isNull())
    return conform_types(rows, spec, keep=keep)
