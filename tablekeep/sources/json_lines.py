"""JSON out and in: one object per row, null fields kept.

Objects are written as JSON lines rather than one array so that every task
writes its own file; ``read_json_objects`` reads lines or arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_json_object(columns: Sequence[str]) -> Column:
    """A JSON object with ``columns`` as keys in this order, NULL written as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_objects(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per row: the ``keys`` and ``json``, the object of ``columns``."""
    return df.select(*keys, to_json_object(columns).alias("json"))


def write_json_lines(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write a new folder of JSON lines, one object per row (an existing path is an error)."""
    df.select(to_json_object(columns).alias("value")).write.mode("errorifexists").text(path)


def read_json_objects(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read JSON objects (lines, or arrays with ``multi_line``) with ``schema``;
    absent fields are NULL."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)
