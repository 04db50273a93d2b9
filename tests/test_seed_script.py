"""The seed script: its lines against the tables, and the tables read back from it."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekeep.functions.render import float_text
from tablekeep.operators.conform import conform_table
from tablekeep.plans.dumps import parsed_lines
from tablekeep.plans.seed import export_seed_script
from tablekeep.session import read_table
from tablekeep.sources.seed_script import read_seed_script, write_seed_script
from tablekeep.spec import CITY, COUNTRY_LANGUAGE, WORLD


def test_floats_have_the_fewest_digits(spark):
    rng = np.random.default_rng(8)
    bits = rng.integers(0, 2**32, 20_000, dtype=np.uint64).astype(np.uint32)
    powers = np.array([s * 2.0**e for e in range(-149, 128) for s in (1, -1)], np.float32)
    tens = np.array([10.0**e for e in range(-45, 39)], np.float32)
    values = np.concatenate([bits.view(np.float32), powers, tens, np.nextafter(tens, np.float32(0)), np.float32([652090, 45.9, 0.3, 0, -0.0, 16777216])])
    values = values[np.isfinite(values)]
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, v float")
    found = dict(rows.select("i", float_text(F.col("v"))).collect())
    assert [found[i] for i in range(len(values))] == [np.format_float_positional(v, unique=True, trim="-") for v in values]
    odd = spark.createDataFrame([(math.nan,), (math.inf,), (-math.inf,)], "v float")
    assert [r[0] for r in odd.select(float_text(F.col("v"))).collect()] == ["NaN", "Infinity", "-Infinity"]


def values(row):
    """A row that equals another with the same values, NaN included."""
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_read_back_from_the_script(spark, data_dir, scratch, folder):
    path = f"{scratch}/script"
    lines = export_seed_script(spark, f"{data_dir}/{folder}", path)
    counts = {r.table_name: r["count"] for r in lines.groupBy("table_name").count().collect()}
    parsed = parsed_lines(read_seed_script(spark, path))
    for name, spec in WORLD.items():
        table = read_table(spark, f"{data_dir}/{folder}", name)
        back = conform_table(parsed, spec, keep=())
        assert counts.get(name, 0) == table.count() and back.where(F.size("errors") > 0).isEmpty()
        chars = [c.name for c in spec.columns if c.kind == "char"]
        same = lambda df: df.select(*[F.rtrim(c).alias(c) if c in chars else c for c in spec.column_names])
        assert Counter(map(values, same(back).collect())) == Counter(map(values, same(table).collect()))


def test_script_as_one_file(spark, scratch):
    cities = [(1, "a\tb\\N\n\r", "QMA", "", 5), (2**40, None, "QMA", "\\.", None)]
    tables = {
        "city": spark.createDataFrame(cities, CITY.schema).repartition(2),
        "country": spark.createDataFrame([], WORLD["country"].schema),
        "country_language": spark.createDataFrame([("QMA", "é ", True, 0.3), ("QMA", "x", False, 100.0)], COUNTRY_LANGUAGE.schema),
    }
    write_seed_script(spark, tables, tuple(WORLD.values()), f"{scratch}/script")
    lines = "".join(p.read_text() for p in sorted(Path(scratch, "script").glob("part-*"))).splitlines()
    assert lines[:3] == ["SET client_encoding = 'UTF8';", "BEGIN;", "CREATE TABLE city ("]
    start = lines.index("COPY city (id, name, country_code, district, population) FROM stdin;")
    assert sorted(lines[start + 1 : start + 3]) == ["1\ta\\tb\\\\N\\n\\r\tQMA\t\t5", "1099511627776\t\\N\tQMA\t\\\\.\t\\N"]
    assert lines[start + 3] == "\\." and lines[start + 5] == "\\."
    assert lines[start + 7 : start + 10] == ["QMA\té \tt\t0.3", "QMA\tx\tf\t100", "\\."]
    assert lines[start + 10] == "ALTER TABLE city ADD PRIMARY KEY (id);"
    assert lines[-5:] == ["COMMENT ON COLUMN country.gnp IS 'GNP is Gross national product';", "COMMIT;", "ANALYZE city;", "ANALYZE country;", "ANALYZE country_language;"]
    assert "    CONSTRAINT check_continent CHECK (continent IN ('Asia', 'Europe', 'North America', 'Africa', 'Oceania', 'Antarctica', 'South America'))" in lines
