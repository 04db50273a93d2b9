"""Tables written as one SQL script that a database loads at start-up.

The script is a folder of text parts; read in the order of their names they are
one file.  Every task writes its own part, and parts keep the order of the
tables, so that nothing is sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.functions.render import field_text
from tablekeep.sources.dump import TERMINATOR
from tablekeep.sources.dump_files import read_dump_files
from tablekeep.spec import ColumnSpec, TableSpec


def data_lines(table: DataFrame, spec: TableSpec) -> DataFrame:
    """``line``: every row as a data line, its fields in the order of ``spec``."""
    return table.select(F.concat_ws("\t", *[field_text(c) for c in spec.columns]).alias("line"))


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _declared(column: ColumnSpec) -> str:
    kinds = {"char": f"character({column.width or 1})", "numeric": f"numeric({column.precision or 10}, {column.scale or 0})"}
    return f"    {column.name} {kinds.get(column.kind, column.kind)}{'' if column.nullable else ' NOT NULL'}"


def declaration(spec: TableSpec) -> list[str]:
    """``CREATE TABLE`` with the NOT NULL and CHECK rules; keys come after the data."""
    parts = [_declared(c) for c in spec.columns]
    for check in spec.checks:
        parts.append(f"    CONSTRAINT {check.name} CHECK ({check.column} IN ({', '.join(map(_quoted, check.values))}))")
    return [f"CREATE TABLE {spec.name} (", *[f"{p}," for p in parts[:-1]], parts[-1], ");"]


def closing(specs: Sequence[TableSpec]) -> Iterator[str]:
    """Primary keys, then the foreign keys that need them, comments, the commit and the profile."""
    for spec in specs:
        yield f"ALTER TABLE {spec.name} ADD PRIMARY KEY ({', '.join(spec.primary_key)});"
    for spec in specs:
        for key in spec.foreign_keys:
            target = f"{key.parent} ({', '.join(key.parent_columns)})"
            yield f"ALTER TABLE {spec.name} ADD CONSTRAINT {key.name} FOREIGN KEY ({', '.join(key.columns)}) REFERENCES {target};"
    for spec in specs:
        for column in spec.columns:
            if column.comment:
                yield f"COMMENT ON COLUMN {spec.name}.{column.name} IS {_quoted(column.comment)};"
    yield "COMMIT;"
    for spec in specs:
        yield f"ANALYZE {spec.name};"


def write_seed_script(spark: SparkSession, tables: dict[str, DataFrame], specs: Sequence[TableSpec], path: str) -> None:
    """Write ``tables`` as a script in the new folder ``path`` (an existing one is an error).

    The script is UTF-8 and says so first.  It loads all tables or none: tables
    are declared, filled by one ``COPY`` section each and only then get their
    keys, all in one transaction."""
    statements = lambda lines: spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1)
    script = statements(["SET client_encoding = 'UTF8';", "BEGIN;", *[x for spec in specs for x in declaration(spec)]])
    for spec in specs:
        script = script.union(statements([f"COPY {spec.name} ({', '.join(spec.column_names)}) FROM stdin;"]))
        script = script.union(data_lines(tables[spec.name], spec)).union(statements([TERMINATOR]))
    # A union keeps the order of its parts, and part files are numbered in that order.
    script.union(statements(closing(specs))).write.mode("errorifexists").text(path)


def read_seed_script(spark: SparkSession, path: str, name: str = "seed.sql") -> DataFrame:
    """The parts of a script as the numbered raw lines of one file called ``name``."""
    lines = read_dump_files(spark, path)
    parts = lines.groupBy("file_name").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part file: small enough for one window.
    starts = parts.select("file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(starts, "file_name").select(F.lit(name).alias("file_name"), (F.col("before") + F.col("line_no")).alias("line_no"), "line")
