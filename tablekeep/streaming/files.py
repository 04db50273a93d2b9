"""Whole dump files as a stream: each row holds one file and is parsed when it lands.

A file arrives complete, so its encoding line counts wherever it stands, and no
state passes from one batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.session import materialize, run_folder
from tablekeep.sources import dump
from tablekeep.sources.dump_files import content_lines
from tablekeep.streaming.jobs import _run, read_batches, stream_table, write_batch

PARSED_SCHEMA = "file_name string, line_no bigint, table_name string, columns array<string>, fields array<string>, error string"


def parse_files(files: DataFrame) -> DataFrame:
    """The parsed data lines of ``file_name, content``; column names lose a pair of double quotes."""
    lines = materialize(content_lines(files), "dump_files", "lines")
    parsed = dump.copy_load(dump.route(lines)).select(*dump.LOAD_COLUMNS)
    bare = F.transform("columns", lambda c: F.regexp_replace(c, r'^"(.*)"$', "$1"))
    return parsed.withColumn("columns", bare)


def stream_dump_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Dump files parsed as they land; returns everything parsed so far."""
    root = root or run_folder(spark, "stream_dump_files")
    path = f"{root}/parsed"
    writer = stream_table(spark, folder, "dump_files").writeStream
    _run(writer.foreachBatch(lambda batch, number: write_batch(parse_files(batch), path, number)), f"{root}/_checkpoints/parsed")
    return read_batches(spark, path, PARSED_SCHEMA).select(*dump.LOAD_COLUMNS)
