"""Schema operators: evolve a table to a spec, attach and read column comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeep.spec import TableSpec

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_FRACTIONAL_RANK = {T.FloatType: 1, T.DoubleType: 2}


def wider_type(have: T.DataType, want: T.DataType) -> T.DataType:
    """The wider of two types when both are integral, both floating or both
    decimal (enough digits for either on both sides of the point); else ``want``."""
    if isinstance(have, T.DecimalType) and isinstance(want, T.DecimalType):
        scale = max(have.scale, want.scale)
        whole = max(have.precision - have.scale, want.precision - want.scale)
        if whole + scale > 38:
            raise ValueError(f"no decimal type holds both {have.simpleString()} and {want.simpleString()}")
        return T.DecimalType(whole + scale, scale)
    for ranks in (_INTEGRAL_RANK, _FRACTIONAL_RANK):
        if type(have) in ranks and type(want) in ranks:
            return have if ranks[type(have)] >= ranks[type(want)] else want
    return want


def evolve_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bring ``df`` up to ``spec``: add missing columns as typed NULLs, keep the
    wider type for shared columns and drop nothing.

    Columns only ``df`` has come first, in their order, then the spec's
    columns in spec order."""
    have = {f.name: f.dataType for f in df.schema.fields}
    extra = [F.col(c) for c in df.columns if c not in spec.column_names]
    shaped = []
    for col in spec.columns:
        if col.name in have:
            target = wider_type(have[col.name], col.spark_type)
            shaped.append(F.col(col.name).cast(target).alias(col.name))
        else:
            shaped.append(F.lit(None).cast(col.spark_type).alias(col.name))
    return df.select(*extra, *shaped)


def column_comment(df: DataFrame, column: str, text: str) -> DataFrame:
    """Attach ``text`` as the comment of ``column``; rows are unchanged.  The
    comment is column metadata and is kept in the Parquet footer."""
    meta = dict(df.schema[column].metadata)
    meta["comment"] = text
    return df.withMetadata(column, meta)


def with_spec_comments(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Attach every comment ``spec`` declares to ``df``'s columns."""
    for col in spec.columns:
        if col.comment and col.name in df.columns:
            df = column_comment(df, col.name, col.comment)
    return df


def column_comments(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: column_name and comment (NULL if none).

    Only the schema is read; no table rows reach the Spark driver."""
    rows = [(f.name, f.metadata.get("comment")) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, comment string")
