"""Connected components by contraction, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.skew import lookup
from tablekeep.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the pairs ``a, b``.

    Each round, every node moves to the neighbour (or itself) with the most
    neighbours, ties by a random number, and the edges follow their ends.  All
    that surrounds a hub vanishes in one round; where no node stands out, a
    constant share does.  Maxima are combined before the shuffle, so a node
    with many neighbours costs one row per task."""
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "components", "edges")
    placed, turn = None, 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        degrees = materialize(both.groupBy("node").agg(F.count("*").alias("degree")), "components", "degrees")
        reach = degrees.select(F.col("node").alias("other"), F.col("degree").alias("reach"), "degree")
        ranked = F.struct("reach", F.xxhash64("other", F.lit(turn)).alias("r"), "other")
        own = F.struct(F.col("degree").alias("reach"), F.xxhash64("node", F.lit(turn)).alias("r"), F.col("node").alias("other"))
        moves = lookup(both, reach, "other", "degree", "node").groupBy("node")
        moves = moves.agg(F.max(ranked).alias("best"), F.count("*").alias("degree"))
        moves = materialize(moves.select("node", F.greatest("best", own)["other"].alias("to"), "degree"), "components", "moves")
        ends = edges
        for end, other in (("a", "b"), ("b", "a")):
            ends = lookup(ends, moves.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to"), "degree"), end, "degree", other)
        edges = ends.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        edges = materialize(edges.where("a <> b").distinct(), "components", "edges")
        first = moves.select("node", F.col("to").alias("component"))
        if placed is None:
            placed = first
        else:
            sizes = placed.groupBy("component").agg(F.count("*").alias("n"))
            onward = sizes.join(first.withColumnRenamed("component", "next"), F.col("component") == F.col("node"), "left")
            onward = materialize(onward.select("component", "n", F.coalesce("next", "component").alias("next")), "components", "onward")
            placed = lookup(placed, onward, "component", "n", "node").select("node", F.col("next").alias("component"))
        placed = materialize(placed, "components", "placed")
        turn += 1
    if placed is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = placed.groupBy("component").agg(F.min("node").alias("least"), F.count("*").alias("n"))
    return lookup(placed, materialize(names, "components", "names"), "component", "n", "node").select(
        "node", F.col("least").alias("component")
    )
