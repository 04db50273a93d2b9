"""Jobs over the dump lines: routing, decoding, parsing, typing and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.operators.changes import winners
from tablekeep.operators.conform import conform_errors, conform_table
from tablekeep.session import job_folder, materialize, read_table
from tablekeep.sources import dump
from tablekeep.sources.versions import VersionStore
from tablekeep.spec import CITY, WORLD, TableSpec

LINE_KEY = ["file_name", "line_no"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def dump_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump data line with the table and columns of its COPY section."""
    return dump.dump_split(_lines(spark, folder))


def decode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line decoded in its file's declared charset, with damage flags."""
    return dump.decode_text(_lines(spark, folder)).drop("non_ascii")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``copy_load`` over every routed data line (with header_line and line kept)."""
    return dump.copy_load(dump.route(lines))


def copy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump data line split into text fields, escapes undone, with its parse error."""
    return parsed_lines(_lines(spark, folder)).select(*dump.LOAD_COLUMNS)


def conformed(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """The clean parsed rows of ``spec``'s table typed to it, with the header's
    ``columns`` kept."""
    return conform_table(parsed, spec, keep=[*LINE_KEY, "columns"])


def _conform(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return conformed(parsed_lines(_lines(spark, folder)), spec).drop("columns")


def conform_city(spark: SparkSession, folder: str) -> DataFrame:
    """Clean parsed city lines typed to the city spec, naming the columns that do not fit."""
    return _conform(spark, folder, WORLD["city"])


def conform_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clean parsed country lines typed to the country spec, naming the columns that do not fit."""
    return _conform(spark, folder, WORLD["country"])


def conform_country_language(spark: SparkSession, folder: str) -> DataFrame:
    """Clean parsed country_language lines typed to their spec, naming the columns that do not fit."""
    return _conform(spark, folder, WORLD["country_language"])


def line_errors(parsed: DataFrame) -> DataFrame:
    """Every data line that cannot be loaded as it stands, with its errors:
    the parse error, else the typing errors of its table, else
    'unknown_table' for a section of another table.  One pass."""
    errors = F.when(F.col("error").isNotNull(), F.array(F.col("error")))
    for spec in WORLD.values():
        errors = errors.when(F.col("table_name") == spec.name, conform_errors(spec))
    errors = errors.otherwise(F.array(F.lit("unknown_table")))
    return (
        parsed.select(*LINE_KEY, "table_name", errors.alias("errors"))
        .where(F.size("errors") > 0)
    )


def dump_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump data line that cannot be loaded as it stands, with its errors.

    The parsed fields are stored once: each is looked at many times."""
    parsed = parsed_lines(_lines(spark, folder)).select(*dump.LOAD_COLUMNS)
    return line_errors(materialize(parsed, "dump_errors", "parsed"))


def dump_section_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per COPY section: its table, columns, number of data lines and whether it ends with a terminator."""
    return dump.section_counts(_lines(spark, folder))


def text_damage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: declared encoding and counts of non-ASCII, damaged and UTF-8-looking lines."""
    return dump.damage_report(_lines(spark, folder))


def merge_dump_rows(city: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert well-formed dump city rows into ``city``.

    Per id the row greatest by (file_name, line_no) wins.  Columns its header
    lists take the dump's values, NULLs included; a column the header lacks
    keeps the city's value (any one of the id's rows), or NULL for a new id."""
    clean = rows.where((F.size("errors") == 0) & F.col("id").isNotNull())
    carried = [c for c in CITY.column_names if c != "id"]
    listed = {c: F.array_contains("columns", c).alias(f"has_{c}") for c in carried}
    wins = clean.select("id", *carried, *listed.values(), *LINE_KEY)
    merged = winners(wins, "id", [*carried, *[f"has_{c}" for c in carried]], LINE_KEY)
    current = (
        city.join(merged.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(*[F.any_value(c).alias(f"old_{c}") for c in carried])
    )
    resolved = merged.join(current, "id", "left").select(
        "id",
        *[F.when(F.col(f"has_{c}"), F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in carried],
    )
    kept = city.join(resolved.select("id"), "id", "left_anti")
    return kept.unionByName(resolved.select(*city.columns))


def merge_dump_into_city(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the well-formed city rows of the dumps into city and publish it."""
    city = read_table(spark, folder, "city")
    rows = materialize(conformed(parsed_lines(_lines(spark, folder)), CITY), "merge_dump_into_city", "typed")
    state = merge_dump_rows(city, rows)
    store = VersionStore(spark, root or job_folder(spark, "merge_dump_into_city"))
    store.write_version({"city": state})
    return store.read("city")
