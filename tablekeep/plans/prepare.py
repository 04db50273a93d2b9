"""Bring a store up to the declared tables before a load."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.operators.schema import evolve_schema
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import TableSpec


def prepare_schema(store: VersionStore, specs: Iterable[TableSpec]) -> DataFrame:
    """Create missing tables, add missing columns, drop nothing; one row per column of the store.

    ``action`` is 'created' with its table, 'added' or 'kept'.  All changes are
    published as one version; when nothing changes, none is written."""
    actions, changed, shaped = {}, {}, {}
    for spec in specs:
        try:
            have = store.read(spec.name)
        except FileNotFoundError:
            changed[spec.name] = store.spark.createDataFrame([], spec.schema)
            actions[spec.name] = dict.fromkeys(spec.column_names, "created")
            continue
        shaped[spec.name] = evolve_schema(have, spec)
        actions[spec.name] = {c: "kept" if c in have.columns else "added" for c in shaped[spec.name].columns}
        if sorted(have.dtypes) != sorted(shaped[spec.name].dtypes):
            changed[spec.name] = shaped[spec.name]
    if changed:
        store.write_version(changed)
    return reduce(DataFrame.unionByName, [_columns(store.read(name), name, own) for name, own in actions.items()])


def _columns(table: DataFrame, name: str, actions: dict[str, str]) -> DataFrame:
    counts = table.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in table.columns])
    described = [
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.lit(actions[c]).alias("action"), "rows", F.col(f"nulls_{c}").alias("nulls"))
        for c, kind in table.dtypes
    ]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*described)))
