"""Dump files read from a folder or a table, on small files made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablekeep.plans import insight, prepare
from tablekeep.sources.dump_files import content_lines, read_dump_files
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import WORLD
from tablekeep.streaming.files import parse_files, stream_dump_files

FILES = {
    "plain.sql": b"one\ntwo\r\n\n\xe9\xff\x00 three\n",
    "open.sql": b"\n\nlast",
    "empty.sql": b"",
    "break.sql": b"\n",
    "mark.sql": b"\xef\xbb\xbffirst\nsecond",
    "only_mark.sql": b"\xef\xbb\xbfx\n",
    "long.sql": b"".join(b"%d \xc3\xa9\n" % i * (1 + i % 3) for i in range(3000)),
}


def plain_lines():
    rows = set()
    for name, content in FILES.items():
        lines = content.split(b"\n")
        rows |= {(name, i, line) for i, line in enumerate(lines[: -1 if lines[-1] == b"" else None], 1)}
    return rows


def as_rows(lines):
    rows = [(r.file_name, r.line_no, bytes(r.line)) for r in lines.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("split_bytes", [None, 4096, 100])
def test_files_give_their_lines_however_they_are_split(spark, tmp_path, split_bytes):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    assert as_rows(read_dump_files(spark, str(tmp_path), split_bytes)) == plain_lines()


def test_content_gives_the_same_lines(spark):
    files = spark.createDataFrame([(n, bytearray(c)) for n, c in FILES.items()], "file_name string, content binary")
    assert as_rows(content_lines(files)) == plain_lines()


def test_late_encoding_and_quoted_columns(spark):
    content = b"COPY city (id, \"name\") FROM stdin;\n1\tOrl\xe9ans\n\\.\nSET client_encoding = 'latin1';\n"
    files = spark.createDataFrame([("a", bytearray(content))], "file_name string, content binary")
    (row,) = parse_files(files).collect()
    assert (row.columns, row.fields, row.error) == (["id", "name"], ["1", "Orléans"], None)


def test_streamed_files_equal_parsed_files(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = stream_dump_files(spark, folder)
    wanted = parse_files(spark.read.parquet(f"{folder}/dump_files.parquet"))
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).isEmpty()


@pytest.mark.parametrize(
    ("damaged", "fitting", "others"),
    [
        ("Orl\ufffdans", ["Orléans", "Orl😀ans"], ["Orleans", "Orl?ans", "Orl\ufffdans", "Orléans ", "orléans", "Orlééans"]),
        (r"a\E.(" + "\ufffd", [r"a\E.(é"], [r"a\Ex(é", "aé"]),
    ],
)
def test_damaged_text_is_matched_by_one_other_character(spark, damaged, fitting, others):
    rows = [(text, damaged) for text in (*fitting, *others)]
    table = spark.createDataFrame(rows, "text string, damaged string")
    found = table.where(insight.fits_damaged(F.col("text"), F.col("damaged"))).collect()
    assert [r.text for r in found] == fitting


def test_store_is_brought_up_to_the_declared_tables(spark, scratch):
    store = VersionStore(spark, scratch)
    store.write_version({"country": spark.createDataFrame([("FRA", "France", 2**40)], "code string, name string, population long")})
    rows = {(r.table_name, r.column_name): (r.data_type, r.action, r.rows, r.nulls) for r in prepare.prepare_schema(store, WORLD.values()).collect()}
    assert len(rows) == 24
    assert rows["country", "population"] == ("bigint", "kept", 1, 0)
    assert rows["country", "gnp"] == ("decimal(10,2)", "added", 1, 1)
    assert rows["city", "id"] == ("bigint", "created", 0, 0)
    version = store.latest_version()
    assert {r.action for r in prepare.prepare_schema(store, WORLD.values()).collect()} == {"kept"}
    assert store.latest_version() == version
