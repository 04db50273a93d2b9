"""Repository reads: findAll, findById, findAllById, existsById and count.

Each is a plain projection, filter or join, so column pruning and predicate
pushdown reach the Parquet scan and only partial counts leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeep.functions.cards import card_columns, count_label


def find_all(df: DataFrame, entity: Sequence[str], widen: dict[str, T.DataType] | None = None) -> DataFrame:
    """The entity's columns of every row, in no order; ``widen`` casts some of them."""
    widen = widen or {}
    return df.select(*[F.col(c).cast(widen[c]).alias(c) if c in widen else F.col(c) for c in entity])


def find_by_id(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly; none for an unknown or NULL value."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(key) == F.lit(value))


def key_set(df: DataFrame, column: str, key: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column`` named ``key``; the distinct is a
    partial aggregate, so repeated keys collapse before the shuffle."""
    key = key or column
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(key)).distinct()


def find_all_by_id(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``ids``; repeated or unknown ids add nothing."""
    return df.join(ids.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def exists_by_id(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """One row per distinct non-NULL id of ``ids``: (key, found)."""
    present = key_set(df, key).withColumn("found", F.lit(True))
    return (
        key_set(ids, key)
        .join(present, key, "left")
        .select(key, F.coalesce(F.col("found"), F.lit(False)).alias("found"))
    )


def count_rows(df: DataFrame, label: bool = False) -> DataFrame:
    """One row: ``n`` (every row counts) and, with ``label``, '<n> pays'."""
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    if label:
        counted = counted.select("n", count_label(F.col("n")).alias("label"))
    return counted


def card_fields(
    df: DataFrame,
    keys: Sequence[str],
    code2: str | Column = "code2",
    name: str | Column = "name",
    continent: str | Column = "continent",
    population: str | Column = "population",
) -> DataFrame:
    """Per row: the ``keys`` and the card's flag_url, title, subtitle and label."""
    def col(c: str | Column) -> Column:
        return F.col(c) if isinstance(c, str) else c

    return df.select(*keys, *card_columns(col(code2), col(name), col(continent), col(population)))
