"""Dump routing, decoding, parsing and typing against a sequential reading."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekeep.plans import dumps
from tablekeep.sources import dump
from tablekeep.spec import WORLD
from tests import dump_reference as ref
from tests.compare import _norm, assert_same


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_counter(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


# Made-up dump text for the tests: two files, SQL between sections, an empty
# section, a header-shaped data line, a missing terminator, escapes and bad rows.
FILE_A = [
    b"-- export",
    b"BEGIN;",
    b"SET client_encoding = 'LATIN1';",
    b"COPY city (id, name, country_code, district, population) FROM stdin;",
    b"1\tS\xe3o Paulo\tQAA\t\tb\\\\c",
    b"2\t\\N\tQAB\tx\\ty\t7",
    b"3\tCOPY city (id) FROM stdin;\tQAC\td\t8",
    b"4\tbad\\qescape\tQAD\td\t9",
    b"5\ttoo few",
    b"\\.",
    b"ALTER TABLE city;",
    b"COPY country_language (country_code, language, is_official, percentage) FROM stdin;",
    b"\\.",
    b"COPY country_language (language, country_code, percentage, is_official) FROM stdin;",
    b"Norsk\tQAA\t12.5\tyes",
    b"norsk\tQAA\t1e50\tmaybe",
    b"",
]
FILE_B = [
    b"SET client_encoding = 'LATIN1';",
    b"COPY city (id, name, country_code, population) FROM stdin;",
    b"9\tMerw\xc3\xa0\tQA  \t 42 ",
    b"10\tZ\tQAAAA\t99999999999",
]


def sample(spark):
    rows = [("a.sql", i + 1, bytearray(l)) for i, l in enumerate(FILE_A)]
    rows += [("b.sql", i + 1, bytearray(l)) for i, l in enumerate(FILE_B)]
    return rows


def test_split_sample(spark):
    rows = sample(spark)
    got = spark_counter(dump.dump_split(lines_df(spark, rows)))
    want = counter(ref.split(rows)[0])
    assert_same(got, want, "dump_split")
    # header-shaped data is data; the last section runs to the end unterminated
    split = {(r.file_name, r.line_no): r for r in dump.dump_split(lines_df(spark, rows)).collect()}
    assert split[("a.sql", 7)].table_name == "city"
    assert split[("a.sql", 17)].terminated is False
    assert ("a.sql", 12) not in split and ("a.sql", 13) not in split


def test_copy_load_sample(spark):
    rows = sample(spark)
    df = dumps.parsed_lines(lines_df(spark, rows)).select(*dump.LOAD_COLUMNS)
    assert_same(spark_counter(df), counter(ref.copy_load(rows)), "copy_load")
    by_line = {(r.file_name, r.line_no): r for r in df.collect()}
    assert by_line[("a.sql", 5)].fields == ["1", "São Paulo", "QAA", "", "b\\c"]
    assert by_line[("a.sql", 6)].fields[1] is None and by_line[("a.sql", 6)].fields[3] == "x\ty"
    assert by_line[("a.sql", 8)].error == "escape"
    assert by_line[("a.sql", 9)].error == "field_count"


@pytest.mark.parametrize("table", sorted(WORLD))
def test_conform_sample(spark, table):
    rows = sample(spark)
    df = dumps.conformed(dumps.parsed_lines(lines_df(spark, rows)), WORLD[table]).drop("columns")
    assert_same(spark_counter(df), counter(ref.conform(rows, WORLD[table])), f"conform_{table}")


def test_conform_values(spark):
    rows = sample(spark)
    df = dumps.conformed(dumps.parsed_lines(lines_df(spark, rows)), WORLD["city"])
    got = {(r.file_name, r.line_no): r for r in df.collect()}
    assert got[("b.sql", 3)].country_code == "QA " and got[("b.sql", 3)].population == 42
    assert got[("b.sql", 3)].district is None and got[("b.sql", 3)].errors == []
    assert got[("b.sql", 4)].errors == ["country_code", "population"]
    assert got[("a.sql", 5)].errors == ["population"]


def test_split_does_not_depend_on_file_splits(spark, scratch):
    """Many small Parquet files in shuffled order route the same way."""
    rows = sample(spark)
    path = f"{scratch}/lines"
    lines_df(spark, rows).repartition(7, F.rand(3)).write.parquet(path)
    got = spark_counter(dump.dump_split(spark.read.parquet(path)))
    assert_same(got, counter(ref.split(rows)[0]), "dump_split over splits")


def test_bins_cover_long_sections(spark, monkeypatch):
    """Sections spanning several line-number bins route every line once."""
    monkeypatch.setattr(dump, "BIN_LINES", 3)
    rows = sample(spark)
    got = spark_counter(dump.dump_split(lines_df(spark, rows)))
    assert_same(got, counter(ref.split(rows)[0]), "dump_split with small bins")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def raw_lines(spark, folder):
    return [(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/dump_lines.parquet").collect()]


def test_split_tables(spark, folder, raw_lines):
    assert_same(spark_counter(dumps.dump_split(spark, folder)), counter(ref.split(raw_lines)[0]), "dump_split")


def test_section_counts_tables(spark, folder, raw_lines):
    got = spark_counter(dumps.dump_section_counts(spark, folder))
    assert_same(got, counter(ref.section_counts(raw_lines)), "dump_section_counts")


def test_copy_load_tables(spark, folder, raw_lines):
    assert_same(spark_counter(dumps.copy_load(spark, folder)), counter(ref.copy_load(raw_lines)), "copy_load")


@pytest.mark.parametrize("table", sorted(WORLD))
def test_conform_tables(spark, folder, raw_lines, table):
    job = {"city": dumps.conform_city, "country": dumps.conform_country, "country_language": dumps.conform_country_language}
    got = spark_counter(job[table](spark, folder))
    assert_same(got, counter(ref.conform(raw_lines, WORLD[table])), f"conform_{table}")


def test_decode_tables(spark, folder, raw_lines):
    enc = ref.encodings(ref.by_file(raw_lines))
    want = []
    for fn, ln, line in raw_lines:
        line = bytes(line)
        text = ref.decode(line, enc[fn])
        high = any(b >= 0x80 for b in line)
        try:
            line.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        want.append((fn, ln, enc[fn], text, "\ufffd" in text, enc[fn] == "LATIN1" and high and valid))
    assert_same(spark_counter(dumps.decode_text(spark, folder)), counter(want), "decode_text")


def test_damage_report_tables(spark, folder):
    decoded = dumps.decode_text(spark, folder).collect()
    report = {r.file_name: r for r in dumps.text_damage_report(spark, folder).collect()}
    for fn in {r.file_name for r in decoded}:
        rows = [r for r in decoded if r.file_name == fn]
        assert report[fn].lines == len(rows)
        assert report[fn].damaged_lines == sum(r.damaged for r in rows)
        assert report[fn].utf8_like_lines == sum(r.utf8_like for r in rows)
        assert report[fn].non_ascii_lines >= report[fn].utf8_like_lines


def test_dump_errors_tables(spark, folder, raw_lines):
    want = []
    for fn, ln, table, cols, fields, error in ref.copy_load(raw_lines):
        if error:
            want.append((fn, ln, table, (error,)))
        elif table not in WORLD:
            want.append((fn, ln, table, ("unknown_table",)))
    for spec in WORLD.values():
        for row in ref.conform(raw_lines, spec):
            if row[-1]:
                want.append((row[0], row[1], spec.name, row[-1]))
    assert_same(spark_counter(dumps.dump_errors(spark, folder)), counter(want), "dump_errors")
