"""Column statistics: the profile a database's ANALYZE keeps, over all rows.

* ``table_stats``: per column rows, NULLs, distinct values, numeric and text
  bounds, mean byte width and the most common values with their counts.
* ``approx_stats``: exact row and NULL counts with approximate distinct counts
  and quartiles, in one pass.
* ``column_sketches``, ``merge_sketches`` and ``sketch_stats``: the same numbers
  from small summaries that can be stored, so that after an append only the new
  rows are read.
* ``histogram``: equal-depth bucket bounds of a numeric column.

Scalar statistics of all columns come from one wide aggregate (one scan,
partial aggregation).  Distinct values and common values come from one
grouped count over (column, value) pairs; the top values are then taken in
two phases (a top list per hash bin of values, then a top list of those), so
no task ever holds all the distinct values of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TOP_BINS = 512
#: Size parameters of the stored summaries: distinct counts within about 1%, ranks within about 0.2%.
DISTINCT_BITS = 14
RANK_SIZE = 2000


def _value_text(c: str, dtype: T.DataType) -> Column:
    """The value as text: integers as digits, decimals with their scale,
    booleans 'true'/'false'; floats normalized so that -0.0 equals 0.0."""
    col = F.col(c)
    if isinstance(dtype, FLOATING):
        col = F.when(col == 0, F.lit(0.0).cast(dtype)).otherwise(col)
    return col.cast("string")


def _scalar_aggs(df: DataFrame) -> tuple[list[Column], list[tuple[str, list[Column]]]]:
    """Aggregates for one wide pass, and per column the names to unpivot."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    per_col = []
    for i, f in enumerate(df.schema.fields):
        c, dt = f.name, f.dataType
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if isinstance(dt, NUMERIC):
            clean = F.col(c)
            if isinstance(dt, FLOATING):
                clean = F.when(~F.isnan(c), F.col(c))
            aggs += [F.min(clean).cast("double").alias(f"lo{i}"), F.max(clean).cast("double").alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"lo{i}"), F.lit(None).cast("double").alias(f"hi{i}")]
        if isinstance(dt, T.StringType):
            aggs += [
                F.min(c).alias(f"lt{i}"),
                F.max(c).alias(f"ht{i}"),
                F.avg(F.octet_length(c)).cast("double").alias(f"ab{i}"),
            ]
        else:
            aggs += [
                F.lit(None).cast("string").alias(f"lt{i}"),
                F.lit(None).cast("string").alias(f"ht{i}"),
                F.lit(None).cast("double").alias(f"ab{i}"),
            ]
        per_col.append((c, i))
    return aggs, per_col


def value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, n, is_float) for every non-NULL value of every column.

    The unpivot emits one (column, value) pair per cell; the count combines
    pairs on the map side, so hot values cost one row per task."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), _value_text(f.name, f.dataType).alias("value"))
                for f in df.schema.fields
            ]
        )
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_values(counts: DataFrame, k: int = 5) -> DataFrame:
    """Per column the ``k`` most frequent values, ties by value ascending.

    Phase one keeps the top ``k`` within each hash bin of values, phase two
    the top ``k`` of those candidates, which is the exact answer."""
    order = [F.col("n").desc(), F.col("value").asc()]
    binned = counts.withColumn("bin", F.pmod(F.xxhash64("value"), F.lit(TOP_BINS)))
    local = binned.withColumn(
        "r", F.row_number().over(Window.partitionBy("column_name", "bin").orderBy(*order))
    ).where(F.col("r") <= k)
    final = local.withColumn("r", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).where(
        F.col("r") <= k
    )
    ranked = final.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("r", "value", "n"))).alias("top")
    )
    return ranked.select(
        "column_name",
        F.transform("top", lambda t: t["value"]).alias("top_values"),
        F.transform("top", lambda t: t["n"]).alias("top_counts"),
    )


def table_stats(df: DataFrame, table_name: str, top: int = 5) -> DataFrame:
    """Exact profile of every column of ``df`` (no sampling), one row per column."""
    aggs, per_col = _scalar_aggs(df)
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(pos).alias("position"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"lo{i}").alias("min_num"),
                    F.col(f"hi{i}").alias("max_num"),
                    F.col(f"lt{i}").alias("min_text"),
                    F.col(f"ht{i}").alias("max_text"),
                    F.col(f"ab{i}").alias("avg_bytes"),
                )
                for pos, (c, i) in enumerate(per_col)
            ]
        )
    )
    scalars = wide.select(F.col("__rows").alias("rows"), stacked.alias("s")).select("rows", "s.*")
    counts = value_counts(df)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING)]
    tops = top_values(counts.where(~F.col("column_name").isin(*floats)) if floats else counts, top)
    empty = F.array().cast("array<string>")
    empty_n = F.array().cast("array<bigint>")
    is_float = F.col("column_name").isin(*floats) if floats else F.lit(False)
    return (
        scalars.join(distinct, "column_name", "left")
        .join(tops, "column_name", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "rows",
            "nulls",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            "min_num",
            "max_num",
            "min_text",
            "max_text",
            "avg_bytes",
            F.when(is_float, F.lit(None).cast("array<string>"))
            .otherwise(F.coalesce("top_values", empty))
            .alias("top_values"),
            F.when(is_float, F.lit(None).cast("array<bigint>"))
            .otherwise(F.coalesce("top_counts", empty_n))
            .alias("top_counts"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def approx_stats(df: DataFrame, accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Exact rows and NULLs, HyperLogLog distinct counts and quartiles
    (integral and floating columns) from a quantile sketch; no sampling.

    Counts and quartiles come from one wide aggregate.  Distinct counts come
    from one HyperLogLog grouped by column over the unpivoted (column, value)
    pairs: a single sketch expression instead of one per column keeps the
    aggregation buffer small, and each task still combines its rows per
    column before the shuffle."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = f.name
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, INTEGRAL + FLOATING):
            q = F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy)
            aggs.append(q.cast("array<double>").alias(f"q{i}"))
        else:
            aggs.append(F.lit(None).cast("array<double>").alias(f"q{i}"))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i).alias("position"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"q{i}").alias("quartiles"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    scalars = df.agg(*aggs).select(F.col("__rows").alias("rows"), stacked.alias("s")).select("rows", "s.*")
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), _value_text(f.name, f.dataType).alias("value"))
                for f in df.schema.fields
            ]
        )
    )
    distinct = (
        df.select(pairs.alias("p"))
        .select("p.*")
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    )
    return (
        scalars.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "rows",
            "nulls",
            F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"),
            "quartiles",
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def column_sketches(df: DataFrame) -> DataFrame:
    """One row per column with summaries that ``merge_sketches`` can add up.

    ``position, column_name, rows, nulls, distinct`` (a HyperLogLog sketch) and
    ``ranks`` (a KLL sketch of a numeric column's values)."""
    columns = []
    for i, f in enumerate(df.schema.fields):
        number = F.col(f.name).cast("double") if isinstance(f.dataType, INTEGRAL + FLOATING) else F.lit(None).cast("double")
        text = _value_text(f.name, f.dataType)
        columns.append(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), text.alias("value"), number.alias("number")))
    values = df.select(F.explode(F.array(*columns)).alias("c")).select("c.*")
    return values.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.hll_sketch_agg("value", DISTINCT_BITS).alias("distinct"),
        F.kll_sketch_agg_double("number", RANK_SIZE).alias("ranks"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """The summaries of several sets of rows as one per column."""
    return sketches.groupBy("position", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double("ranks").alias("ranks"),
    )


def sketch_stats(sketches: DataFrame) -> DataFrame:
    """The columns of ``approx_stats`` from merged summaries."""
    ranked = F.kll_sketch_get_n_double("ranks") > 0
    quartiles = F.kll_sketch_get_quantile_double("ranks", F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    return sketches.orderBy("position").select(
        "column_name",
        "rows",
        "nulls",
        F.hll_sketch_estimate("distinct").alias("approx_distinct"),
        F.when(ranked, quartiles).alias("quartiles"),
    )


def histogram(df: DataFrame, column: str, buckets: int = 100, accuracy: int = 10_000) -> DataFrame:
    """Equal-depth bounds of ``column``: bound 0 is the exact minimum, bound
    ``buckets`` the exact maximum, the others values whose rank lies within
    1/accuracy of i/buckets.  Empty when the column has no values."""
    inner = [i / buckets for i in range(1, buckets)]
    bounds = df.where(F.col(column).isNotNull()).agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.percentile_approx(column, inner, accuracy).alias("mid"),
        F.count(F.lit(1)).alias("n"),
    )
    dtype = df.schema[column].dataType
    return (
        bounds.where(F.col("n") > 0)
        .select(F.posexplode(F.concat(F.array("lo"), F.col("mid"), F.array("hi"))).alias("bucket", "bound"))
        .select(F.col("bucket").cast("int").alias("bucket"), F.col("bound").cast(dtype).alias("bound"))
    )
