"""Declared constraints as queries that return their violations.

A Parquet table enforces none of NOT NULL, CHECK, PRIMARY KEY or FOREIGN KEY,
so each check scans the table once and returns the offending rows or keys;
``plans.load`` turns a non-empty result into a refused publish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.spec import TableSpec


def check_not_null(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per row and NOT NULL column that holds NULL: the ``keys`` and
    ``column_name``.  '' is a value and passes.  One scan; no shuffle."""
    offending = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(*keys, F.explode(offending).alias("column_name"))


def check_domain(df: DataFrame, predicate: Column, keys: Sequence[str]) -> DataFrame:
    """Rows where ``predicate`` is false; an unknown (NULL) result passes."""
    return df.where(~predicate).select(*keys)


def domain_predicate(column: str, values: Sequence[str]) -> Column:
    """``column`` IN ``values``; NULL when the column is NULL."""
    return F.col(column).isin(*values)


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key value held by more than one row, plus every key with a
    NULL part (NULLs grouped together), with ``n`` its number of rows.

    The count is a partial aggregate: each task combines its rows per key
    before the shuffle, so a key repeated everywhere costs one row per task."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null)
    )


def check_foreign_key(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key exactly.

    Only parent keys that the child names matter, so the parent is first
    reduced to them: a small child never makes a large parent's keys move."""
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & F.col(c).isNotNull()
    parent_keys = (
        parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)])
    )
    named = child.where(not_null).select(*columns).distinct()
    parent_keys = parent_keys.join(named, list(columns), "left_semi").distinct()
    missing = child.where(not_null).join(parent_keys, list(columns), "left_anti")
    return missing.select(*dict.fromkeys(keys or child.columns))


def orphan_key_counts(
    child: DataFrame, columns: Sequence[str], parent: DataFrame, parent_columns: Sequence[str]
) -> DataFrame:
    """Per missing foreign key value, the number of child rows that hold it.

    Child rows are counted per key before the join, so the join sees one row
    per distinct key, whatever the skew of the child."""
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & F.col(c).isNotNull()
    counts = child.where(not_null).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)]).distinct()
    return counts.join(parent_keys, list(columns), "left_anti")


def violations(tables: dict[str, DataFrame], spec: TableSpec, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Every declared rule of ``spec`` checked on ``tables[spec.name]``.

    Returns rule name -> violations DataFrame: 'not_null', each check's name,
    'primary_key' and each foreign key's name (against ``tables[parent]``)."""
    df = tables[spec.name]
    out: dict[str, DataFrame] = {"not_null": check_not_null(df, spec.not_null, keys)}
    for chk in spec.checks:
        out[chk.name] = check_domain(
            df, domain_predicate(chk.column, chk.values), list(dict.fromkeys([*keys, chk.column]))
        )
    out["primary_key"] = check_primary_key(df, spec.primary_key)
    for fk in spec.foreign_keys:
        out[fk.name] = check_foreign_key(
            df, fk.columns, tables[fk.parent], fk.parent_columns, keys=[*keys, *fk.columns]
        )
    return out
