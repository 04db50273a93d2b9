"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than this share of all rows, so that at
#: most ``1 / HOT_SHARE`` keys are hot, whatever the size of the input.
HOT_SHARE = 1 / 2000


def lookup(rows: DataFrame, values: DataFrame, key: str, count: str, spread: str) -> DataFrame:
    """Left-join ``values`` (one row per ``key``) onto ``rows``.

    ``count`` is the column of ``values`` with the number of rows of its key.
    The few hot keys are broadcast: there are at most ``1 / HOT_SHARE`` of
    them.  Their rows are then dealt by the column ``spread`` instead of by the
    key, so that they meet no other row and no task gets them all."""
    total = values.agg(F.sum(count)).first()[0] or 0
    names = [c for c in values.columns if c not in (key, count)]
    hot = values.where(F.col(count) > max(1.0, total * HOT_SHARE)).select(
        F.col(key).alias("_hot_key"), F.struct(*names).alias("_hot")
    )
    cold = values.where(F.col(count) <= max(1.0, total * HOT_SHARE)).select(
        F.struct(F.lit(False).alias("hot"), F.xxhash64(key).alias("spread")).alias("_deal"),
        F.col(key).alias("_cold_key"),
        F.struct(*names).alias("_cold"),
    )
    rows = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    is_hot = F.col("_hot_key").isNotNull()
    dealt = rows.withColumn(
        "_own_deal",
        F.struct(is_hot.alias("hot"), F.when(is_hot, F.xxhash64(spread)).otherwise(F.xxhash64(key)).alias("spread")),
    )
    joined = dealt.join(cold, (F.col("_own_deal") == F.col("_deal")) & (F.col(key) == F.col("_cold_key")), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*[c for c in rows.columns if c not in ("_hot_key", "_hot")], *[found[n].alias(n) for n in names])
