"""Edges: line breaks after a pattern, older table versions, repeated changes, wide decimals."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeep.functions.parse import parse_integer, parse_real
from tablekeep.operators.changes import refused_deletes
from tablekeep.operators.schema import wider_type
from tablekeep.sources.dump import markers, section_counts
from tablekeep.sources.versions import VersionStore


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_patterns_match_the_whole_text(spark, end):
    row = spark.range(1).select(
        parse_integer(F.lit("12" + end), T.IntegerType()).alias("i"), parse_real(F.lit("1.5" + end)).alias("r")
    ).first()
    assert row.i is None and row.r is None
    lines = [("f", 1, b"COPY city (id) FROM stdin;" + end.encode()), ("f", 2, b"SET client_encoding = 'UTF8';" + end.encode())]
    assert markers(spark.createDataFrame(lines, "file_name string, line_no long, line binary")).count() == 0


def test_section_counts_come_from_bounds(spark):
    texts = ["COPY a (x) FROM stdin;", "1", "2", "\\.", "COPY b (x) FROM stdin;", "\\.", "COPY c (x) FROM stdin;", "3"]
    lines = [("f", i, t.encode()) for i, t in enumerate(texts, 1)]
    found = section_counts(spark.createDataFrame(lines, "file_name string, line_no long, line binary")).collect()
    assert {r.table_name: (r.data_lines, r.terminated) for r in found} == {"a": (2, True), "b": (0, True), "c": (1, False)}


def test_version_store_reads_the_newest_version_that_holds_a_table(spark, scratch):
    store = VersionStore(spark, f"{scratch}/store")
    store.write_version({"a": spark.range(1), "b": spark.range(2)})
    store.write_version({"a": spark.range(3)})
    assert store.read("a").count() == 3
    assert store.read("b").count() == 2


def test_refused_delete_delivered_twice_counts_once(spark):
    changes = spark.createDataFrame([(1, "delete", 5), (1, "delete", 5)], "change_id long, op string, id long")
    references = spark.createDataFrame([(5, "AAA"), (5, "AAA")], "id long, code string")
    assert refused_deletes(changes, references, "id").count() == 1


def test_wider_decimal_keeps_digits(spark):
    kind = wider_type(T.DecimalType(12, 4), T.DecimalType(10, 2))
    assert kind == T.DecimalType(12, 4)
    assert spark.range(1).select(F.lit(Decimal("1.2345")).cast(kind).alias("d")).first().d == Decimal("1.2345")
    with pytest.raises(ValueError):
        wider_type(T.DecimalType(38, 0), T.DecimalType(38, 38))
