"""A table in key ranges: what lookups and changes read and write, and its state against a dictionary."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tablekeep.sources.keyed_files import KeyedFiles

SCHEMA = "id long, name string"


@pytest.fixture()
def table(spark, scratch):
    rows = [(2 * i, f"n{i}") for i in range(5000)]
    random.Random(1).shuffle(rows)
    files = KeyedFiles(spark, f"{scratch}/keyed", "id", file_rows=500)
    files.replace(spark.createDataFrame(rows, SCHEMA))
    return files


def local(df):
    return {f.removeprefix("file://") for f in df.inputFiles()}


def test_a_lookup_opens_one_file(table):
    found = table.find(4242)
    assert [r.name for r in found.collect()] == ["n2121"]
    opened, whole = local(found), local(table.read())
    assert len(opened) == 1 and len(whole) >= 8
    assert sum(pq.ParquetFile(f).metadata.num_row_groups for f in opened) == 1
    assert table.find(4243).isEmpty() and table.find(-1).isEmpty() and table.find(None).isEmpty()


def test_one_changed_key_rewrites_one_file(spark, table):
    before = local(table.read())
    assert table.merge(spark.createDataFrame([(10, "new")], SCHEMA)) == 1
    after = local(table.read())
    assert len(before - after) == len(after - before) == 1
    assert [r.name for r in table.find(10).collect()] == ["new"] and table.read().count() == 5000
    # A key that the table lacks rewrites nothing.
    assert table.merge(spark.createDataFrame([(20_001, "x")], SCHEMA)) == 0
    assert after < local(table.read()) and [r.name for r in table.find(20_001).collect()] == ["x"]


def test_batches_equal_a_dictionary(spark, table):
    rng = random.Random(2)
    state = {2 * i: f"n{i}" for i in range(5000)}
    for batch in range(3):
        keys = rng.sample(range(12_000), 300)
        saved, removed = {k: f"b{batch}" for k in keys[:200]}, keys[200:]
        table.merge(spark.createDataFrame(list(saved.items()), SCHEMA), spark.createDataFrame([(k,) for k in removed], "id long"))
        state = {k: v for k, v in (state | saved).items() if k not in removed}
        assert dict(table.read().collect()) == state and table.read().count() == len(state)
    table.merge(spark.createDataFrame([], SCHEMA), table.read().select("id"))
    assert table.read().columns == ["id", "name"] and table.read().isEmpty() and table.find(2).isEmpty()


def test_rows_without_a_key_and_repeated_keys_stay(spark, scratch):
    files = KeyedFiles(spark, f"{scratch}/odd", "id")
    files.replace(spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (2, "c")], SCHEMA))
    files.merge(spark.createDataFrame([(2, "d")], SCHEMA))
    assert sorted(r.name for r in files.read().collect()) == ["a", "b", "b", "d"]
