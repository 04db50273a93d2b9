"""Operators on small hand-made rows: edge cases and laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablekeep.functions.parse import parse_value
from tablekeep.operators import changes as ch
from tablekeep.operators import constraints as cons
from tablekeep.operators import reads
from tablekeep.operators.schema import column_comment, column_comments, evolve_schema
from tablekeep.plans.load import load_atomic_tables
from tablekeep.sources import api
from tablekeep.sources import json_lines as jl
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import CITY, COUNTRY, ColumnSpec, ForeignKey, TableSpec

CITY_SCHEMA = "id bigint, name string, country_code string, district string, population int"
CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp, op string, id bigint, name string, "
    "country_code string, district string, population int"
)
T0 = dt.datetime(2026, 1, 1)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# ---- typed parsing -------------------------------------------------------------


@pytest.mark.parametrize(
    "kind,text,expected",
    [
        (ColumnSpec("v", "smallint"), "-937", -937),
        (ColumnSpec("v", "smallint"), "40000", None),
        (ColumnSpec("v", "smallint"), " +12 ", 12),
        (ColumnSpec("v", "integer"), "", None),
        (ColumnSpec("v", "integer"), "12e3", None),
        (ColumnSpec("v", "integer"), "1.5", None),
        (ColumnSpec("v", "integer"), "99999999999", None),
        (ColumnSpec("v", "bigint"), "99999999999", 99999999999),
        (ColumnSpec("v", "char", width=3), "AB", "AB "),
        (ColumnSpec("v", "char", width=3), "ABC   ", "ABC"),
        (ColumnSpec("v", "char", width=3), "ABCD", None),
        (ColumnSpec("v", "numeric", precision=10, scale=2), "1.005", Decimal("1.01")),
        (ColumnSpec("v", "numeric", precision=10, scale=2), "-1.005", Decimal("-1.01")),
        (ColumnSpec("v", "numeric", precision=10, scale=2), "12e3", Decimal("12000.00")),
        (ColumnSpec("v", "numeric", precision=10, scale=2), "99999999.995", None),
        (ColumnSpec("v", "numeric", precision=10, scale=2), "n/a", None),
        (ColumnSpec("v", "real"), "1e50", None),
        (ColumnSpec("v", "real"), "45.900002", 45.900002),
        (ColumnSpec("v", "real"), "-Infinity", float("-inf")),
        (ColumnSpec("v", "real"), "", None),
        (ColumnSpec("v", "boolean"), " Yes ", True),
        (ColumnSpec("v", "boolean"), "OFF", False),
        (ColumnSpec("v", "boolean"), "o", None),
        (ColumnSpec("v", "boolean"), "true1", None),
    ],
)
def test_parse_value(spark, kind, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_value(F.col("t"), kind).alias("v")).first().v
    if isinstance(expected, float):
        assert got == pytest.approx(expected, rel=1e-6)
    else:
        assert got == expected


# ---- constraints ------------------------------------------------------------------


def test_not_null_counts_each_column_and_keeps_empty_strings(spark):
    df = spark.createDataFrame([(1, None, "", None, 5), (1, None, "", None, 5), (2, "x", "QAA", "", 1)], CITY_SCHEMA)
    got = rows(cons.check_not_null(df, CITY.not_null, ["id"]))
    assert got == [(1, "district"), (1, "district"), (1, "name"), (1, "name")]


def test_primary_key_groups_null_parts(spark):
    df = spark.createDataFrame(
        [("QAA", "Norsk"), ("QAA", "norsk"), ("QAA", "Norsk "), ("QAA", None), ("QAA", None), (None, "x"), ("QAB", "a"), ("QAB", "a")],
        "country_code string, language string",
    )
    got = rows(cons.check_primary_key(df, ["country_code", "language"]))
    assert got == [("QAA", None, 2), ("QAB", "a", 2), (None, "x", 1)]


def test_foreign_key_null_passes_and_case_matters(spark):
    child = spark.createDataFrame([(1, "QAA"), (2, None), (3, "qaa"), (4, "QAA ")], "id bigint, country_code string")
    parent = spark.createDataFrame([("QAA",), ("QAA",)], "code string")
    got = rows(cons.check_foreign_key(child, ["country_code"], parent, ["code"], keys=["id", "country_code"]))
    assert got == [(3, "qaa"), (4, "QAA ")]
    counts = rows(cons.orphan_key_counts(child, ["country_code"], parent, ["code"]))
    assert counts == [("QAA ", 1), ("qaa", 1)]


def test_domain_unknown_passes(spark):
    df = spark.createDataFrame([("A", "Europe"), ("B", "Europe "), ("C", None), ("D", "europe")], "code string, continent string")
    got = rows(cons.check_domain(df, cons.domain_predicate("continent", ["Europe"]), ["code", "continent"]))
    assert got == [("B", "Europe "), ("D", "europe")]


# ---- keyed changes ---------------------------------------------------------------------


def _changes(spark, data):
    return spark.createDataFrame(data, CHANGE_SCHEMA)


def test_upsert_sets_nulls_inserts_and_is_idempotent(spark):
    city = spark.createDataFrame([(1, "a", "QAA", "d", 10), (1, "a", "QAA", "d", 10), (2, "b", "QAB", "", 20)], CITY_SCHEMA)
    changes = _changes(
        spark,
        [
            (10, T0, "save", 1, None, "QAA", None, 11),
            (11, T0 - dt.timedelta(hours=5), " SAVE", 1, "late", "QAA", "x", 99),  # arrives later, happened earlier
            (12, T0, "save", 3, "new", None, "", None),
            (12, T0, "save", 3, "new", None, "", None),  # redelivered copy
        ],
    )
    saves = ch.valid_changes(changes, ops=(ch.SAVE,))
    state = ch.upsert(city, saves, "id", ["name", "country_code", "district", "population"], ["changed_at", "change_id"])
    assert rows(state) == sorted([(1, None, "QAA", None, 11), (2, "b", "QAB", "", 20), (3, "new", None, "", None)], key=repr)
    again = ch.upsert(state, saves, "id", ["name", "country_code", "district", "population"], ["changed_at", "change_id"])
    assert rows(again) == rows(state)


def test_apply_changes_orders_by_time_and_refuses_capital_deletes(spark):
    city = spark.createDataFrame([(1, "a", "QAA", "d", 10), (2, "b", "QAB", "", 20), (2, "b", "QAB", "", 20), (5, "cap", "QAA", "", 1)], CITY_SCHEMA)
    changes = _changes(
        spark,
        [
            (1, T0, "delete", 1, None, None, None, None),
            (2, T0 - dt.timedelta(days=1), "save", 1, "old", "QAA", "d", 1),  # late; the delete still wins
            (3, T0, "save", 4, "n", "QAC", "", 3),
            (4, T0 + dt.timedelta(hours=1), "delete", 4, None, None, None, None),
            (5, T0, "delete", 5, None, None, None, None),  # capital: refused
            (6, T0, "merge", 2, None, None, None, None),  # unknown op
            (7, T0, "save", None, "x", None, None, None),  # no id
        ],
    )
    capitals = spark.createDataFrame([(5, "QAA")], "id bigint, referenced_by string")
    cols = ["name", "country_code", "district", "population"]
    state = ch.apply_changes(city, changes, "id", cols, ["changed_at", "change_id"], blocked=capitals)
    assert rows(state) == sorted([(2, "b", "QAB", "", 20), (2, "b", "QAB", "", 20), (5, "cap", "QAA", "", 1)], key=repr)
    assert rows(ch.apply_changes(state, changes, "id", cols, ["changed_at", "change_id"], blocked=capitals)) == rows(state)
    invalid = rows(ch.invalid_changes(changes), ["change_id", "reason"])
    assert invalid == [(6, "op"), (7, "id")]
    refused = rows(ch.refused_deletes(changes, capitals, "id"), ["change_id", "id", "referenced_by"])
    assert refused == [(5, 5, "QAA")]


def test_delete_by_id_law(spark):
    city = spark.createDataFrame([(1, "a", "QAA", "d", 10), (1, "a", "QAA", "d", 10), (2, "b", "QAB", "", 20)], CITY_SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "id bigint")
    state = ch.delete_by_id(city, ids, "id", blocked=spark.createDataFrame([(2,)], "id bigint"))
    assert reads.find_by_id(state, "id", 1).count() == 0
    assert rows(state) == [(2, "b", "QAB", "", 20)]
    assert ch.delete_all(state).schema == city.schema and ch.delete_all(state).count() == 0


# ---- reads --------------------------------------------------------------------------------


def test_exists_and_find_all_by_id(spark):
    city = spark.createDataFrame([(1, "a", "QAA", "d", 10), (1, "a", "QAA", "d", 10), (2, "b", "QAB", "", 20)], CITY_SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id bigint")
    assert rows(reads.exists_by_id(city, ids, "id")) == [(1, True), (3, False)]
    assert reads.find_all_by_id(city, ids, "id").count() == 2
    assert reads.find_by_id(city, "id", None).count() == 0


def test_count_and_cards_print_null_as_nothing(spark):
    df = spark.createDataFrame([("QAA", None, None, None, None)], "code string, code2 string, name string, continent string, population bigint")
    card = reads.card_fields(df, ["code"]).first()
    assert card.flag_url == "http://www.countryflags.io//flat/64.png"
    assert (card.title, card.subtitle, card.label) == ("", "", " habs")
    assert reads.count_rows(df.limit(0), label=True).first().asDict() == {"n": 0, "label": "0 pays"}


# ---- JSON in and out ----------------------------------------------------------------------------


def test_json_lines_round_trip_keeps_null_and_empty(spark, scratch):
    # made-up city rows with quotes, backslashes and control characters
    city = spark.createDataFrame(
        [(1, 'quo"te', "QAA", "", 5), (2, None, "QAB", "back\\slash\ttab\nline", None), (3, "Ωμέγα", None, "\u0001", 7)],
        CITY_SCHEMA,
    )
    jl.write_json_lines(city, f"{scratch}/out", CITY.column_names)
    back = jl.read_json_objects(spark, f"{scratch}/out", CITY.schema)
    assert rows(back, CITY.column_names) == rows(city)
    first = spark.read.text(f"{scratch}/out").first().value
    assert first.startswith('{"id":')


def test_json_source_types_and_skips(spark):
    # made-up API responses covering each kind of payload
    bodies = [
        (1, 200, '[{"code":"QAA","code2":"AA","name":"A","continent":"Asia","population":12},'
                 '{"code":"QAB","population":"12"},{"code":5,"population":1.0},7,null,'
                 '{"name":"\\u00e9t\\u00e9","population":18446744073709551615,"region":"x"}]'),
        (2, 200, "[]"),
        (3, 200, '{"code":"QAA"}'),
        (4, 200, '[{"code":"QAA"'),
        (5, 200, None),
        (6, 503, '{"error":"down"}'),
    ]
    df = spark.createDataFrame(
        [(i, T0, s, b) for i, s, b in bodies], "response_id bigint, received_at timestamp, status int, body string"
    )
    recs = {(r.response_id, r.pos): r for r in api.json_source(df).collect()}
    assert set(recs) == {(1, 0), (1, 1), (1, 2), (1, 5)}
    assert recs[(1, 0)].population == 12 and recs[(1, 0)].type_errors == []
    assert recs[(1, 1)].population is None and recs[(1, 1)].type_errors == ["population"]
    assert recs[(1, 2)].code is None and recs[(1, 2)].type_errors == ["code", "population"]
    assert recs[(1, 5)].name == "été" and recs[(1, 5)].type_errors == ["population"]
    problems = dict(rows(api.response_problems(df), ["response_id", "problem"]))
    assert problems == {3: "not_array", 4: "malformed", 5: "no_body", 6: "status"}


def test_only_whole_json_values_are_valid(spark):
    # made-up bodies, most of them damaged on purpose
    arrays = ["[]", " [1]\n", '[{"a":1,"a":2}]', '["\\t"]', "[[1],[2]]"]
    others = ["null", "1", '{"a":[1]}', '"[1]"']
    broken = ["", " ", "[1", "[1] junk", "[1]]", "[1]}", "[1],[2]", '[1],"b":[2]', '[1],"a":[2]', "[1]} junk", "[{'a':1}]", '["\t"]', '["\n"]', "[1,]", "[NaN]", "[01]", "]["]
    df = spark.createDataFrame(
        [(i, T0, 200, b) for i, b in enumerate([*arrays, *others, *broken])], "response_id bigint, received_at timestamp, status int, body string"
    )
    found = dict(rows(api.response_problems(df), ["response_id", "problem"]))
    assert [found.get(i) for i in range(df.count())] == [None] * len(arrays) + ["not_array"] * len(others) + ["malformed"] * len(broken)
    assert {r.response_id for r in api.json_source(df).collect()} == {2}


# ---- schema --------------------------------------------------------------------------------------


def test_evolve_schema_adds_typed_nulls_and_keeps_wider(spark):
    df = spark.createDataFrame([(7, "QAA", 3_000_000_000)], "pos int, code string, population bigint")
    out = evolve_schema(df, COUNTRY)
    assert out.columns == ["pos", *COUNTRY.column_names]
    assert dict(out.dtypes)["population"] == "bigint" and dict(out.dtypes)["gnp"] == "decimal(10,2)"
    row = out.first()
    assert row.population == 3_000_000_000 and row.capital is None


def test_comment_survives_parquet(spark, scratch):
    df = spark.createDataFrame([(Decimal("1.50"),)], "gnp decimal(10,2)")
    column_comment(df, "gnp", "GNP is Gross national product").write.parquet(f"{scratch}/c")
    back = spark.read.parquet(f"{scratch}/c")
    assert rows(column_comments(spark, back)) == [("gnp", "GNP is Gross national product")]
    assert back.first().gnp == Decimal("1.50")


# ---- versions and atomic loads -------------------------------------------------------------------------

PARENT = TableSpec(
    "parent",
    (ColumnSpec("pid", "bigint", nullable=False), ColumnSpec("head", "bigint")),
    primary_key=("pid",),
    foreign_keys=(ForeignKey("foreign_key_head", ("head",), "child", ("cid",)),),
)
CHILD = TableSpec(
    "child",
    (ColumnSpec("cid", "bigint", nullable=False), ColumnSpec("pid", "bigint", nullable=False)),
    primary_key=("cid",),
    foreign_keys=(ForeignKey("foreign_key_pid", ("pid",), "parent", ("pid",)),),
)


def test_cycle_publishes_then_a_bad_row_refuses(spark, scratch):
    root = f"{scratch}/store"
    parent = spark.createDataFrame([(1, 10), (2, None)], "pid bigint, head bigint")
    child = spark.createDataFrame([(10, 1), (11, 2)], "cid bigint, pid bigint")
    keys = {"parent": ["pid"], "child": ["cid"]}
    report = load_atomic_tables(spark, {"parent": parent, "child": child}, root, (PARENT, CHILD), keys)
    assert {r.published for r in report.collect()} == {True}
    store = VersionStore(spark, root)
    assert store.latest_version() == 1
    bad_child = child.unionByName(spark.createDataFrame([(12, 3)], "cid bigint, pid bigint"))
    report = load_atomic_tables(spark, {"parent": parent, "child": bad_child}, root, (PARENT, CHILD), keys)
    counts = {r.rule: r.violations for r in report.where(F.col("table_name") == "child").collect()}
    assert counts["foreign_key_pid"] == 1 and {r.published for r in report.collect()} == {False}
    assert store.latest_version() == 1 and store.read("child").count() == 2
    # the refused version number is reused by the next load
    assert store.next_version() == 2


def test_json_array_file_reads_with_missing_fields(spark, scratch):
    # a made-up listing response saved as one JSON array
    path = f"{scratch}/listing.json"
    with open(path, "w") as fh:
        fh.write('[{"code":"QAA","code2":"AA","name":"A","continent":"Asia","population":5},\n {"code":"QAB"}, {}]')
    schema = "code string, code2 string, name string, continent string, population bigint"
    got = rows(jl.read_json_objects(spark, path, spark.createDataFrame([], schema).schema, multi_line=True))
    assert got == sorted(
        [("QAA", "AA", "A", "Asia", 5), ("QAB", None, None, None, None), (None, None, None, None, None)], key=repr
    )


def test_change_outcomes(spark):
    changes = _changes(
        spark,
        [
            (1, T0, "save", 1, "a", None, None, None),
            (2, T0 - dt.timedelta(hours=2), "save", 1, "late", None, None, None),  # happened earlier
            (2, T0 - dt.timedelta(hours=2), "save", 1, "late", None, None, None),  # redelivered copy
            (3, T0, "delete", 5, None, None, None, None),  # capital
            (4, T0, "Delete ", 6, None, None, None, None),
            (5, T0, None, 6, None, None, None, None),
            (6, T0, "save", None, None, None, None, None),
        ],
    )
    capitals = spark.createDataFrame([(5,)], "id bigint")
    got = rows(ch.change_outcomes(changes, "id", ["changed_at", "change_id"], blocked=capitals))
    assert got == sorted(
        [(1, 1, "applied"), (2, 1, "superseded"), (3, 5, "refused"), (4, 6, "applied"), (5, 6, "invalid"), (6, None, "invalid")],
        key=repr,
    )


def test_json_source_reads_repeated_keys(spark):
    body = '[{"code":"AAA","code":"BBB"}, "AAA", {"name":"x"}]'
    df = spark.createDataFrame([(1, None, 200, body), (2, None, 200, '{"a":1,"a":2}')], "response_id long, received_at timestamp, status int, body string")
    assert [(r.pos, r.code, r.name) for r in api.json_source(df).orderBy("pos").collect()] == [(0, "BBB", None), (2, None, "x")]
    assert [(r.response_id, r.problem) for r in api.response_problems(df).collect()] == [(2, "not_array")]
