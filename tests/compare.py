"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ("country", "country_language", "city", "dump_lines", "city_changes", "api_responses")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and json_cols:
        return json.dumps(json.loads(v, object_pairs_hook=list))
    return v


def rows_of_spark(df, json_columns=()):
    cols = df.columns
    return Counter(
        tuple(_norm(r[c], c in json_columns) for c in cols) for r in df.collect()
    ), cols


def rows_of_duck(con, sql: str, columns, json_columns=()):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], columns[k] in json_columns) for k, i in enumerate(idx)) for row in data)


def assert_same(spark_rows: Counter, duck_rows: Counter, name: str):
    if spark_rows != duck_rows:
        only_s = list((spark_rows - duck_rows).elements())[:5]
        only_d = list((duck_rows - spark_rows).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(spark_rows.values())} Spark rows vs {sum(duck_rows.values())} SQL rows\n"
            f"only in Spark: {only_s}\nonly in SQL: {only_d}"
        )
