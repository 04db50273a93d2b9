"""Plan shapes that matter at scale: pushdown, pruning, partial aggregation, no
window over whole files, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from tablekeep.plans import dumps, world
from tablekeep.sources import dump


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_find_by_id_pushes_the_key_and_prunes_columns(spark, folder):
    p = plan(world.find_by_id(spark, folder, "QAA"))
    assert "EqualTo(code,QAA)" in p
    assert "ReadSchema: struct<code:string,name:string,continent:string,population:int,code2:string>" in p


def test_short_entity_reads_four_columns(spark, folder):
    p = plan(world.find_all_short(spark, folder))
    assert "ReadSchema: struct<code:string,name:string,continent:string,population:int>" in p


def test_counts_are_partial(spark, folder):
    p = plan(world.count_cities(spark, folder))
    assert "partial_count" in p and "ReadSchema: struct<>" in p


def test_primary_key_check_combines_before_the_shuffle(spark, folder):
    p = plan(world.check_pk_city(spark, folder))
    assert "partial_count" in p and "ReadSchema: struct<id:bigint>" in p


def test_change_winners_combine_before_the_shuffle(spark, folder):
    from tablekeep.operators import changes as ch

    changes = ch.valid_changes(spark.read.parquet(f"{folder}/city_changes.parquet"))
    best = ch.winners(changes, "id", ["op", "name"], ["changed_at", "change_id"])
    assert "partial_max_by" in plan(best)


def test_routing_windows_only_the_markers(spark, folder):
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet")
    logical = optimized(dump.route(lines))
    blocks = logical.split("Window [")[1:]
    assert blocks
    # every window reads the marker lines: the cached markers or the marker
    # filter sit between it and the raw scan of all lines
    for block in blocks:
        upto_scan = re.split(r"(?<!InMemory)Relation \[", block)[0]
        assert "IN (header,end)" in upto_scan or "kind#" in upto_scan.split("InMemoryRelation")[-1]


def test_no_python_in_the_jobs(spark, folder):
    for df in (
        dumps.copy_load(spark, folder),
        world.json_source(spark, folder),
        world.check_api_records(spark, folder),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
