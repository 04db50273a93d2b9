"""Nearest neighbours by a block matrix join on 8-bit vectors.

Vectors are cut into blocks of bounded size.  Every block of queries meets
every block of candidates once, as one matrix product of 8-bit numbers.  The
rounding error of each vector is known, so each product gives a lower and an
upper bound of the true distance.  Only pairs whose lower bound does not exceed
the k-th smallest upper bound are computed again in double precision; heaps of
the best of each tile are then merged in a tree.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.session import materialize

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
FAN_IN = 64
#: Blocks stored in one file: a reader holds them all at once.
FILE_BLOCKS = 4
#: Sums of this many products of 8-bit numbers are exact in single precision.
EXACT_TERMS = 1024
BLOCK = "ids binary, vectors binary, rounded binary, steps binary, errors binary"


def _blocks(vectors: DataFrame, rows: int, count: int, name: str) -> DataFrame:
    """One row per block: ids, exact vectors, 8-bit vectors, their steps and errors, as bytes."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        exact = np.array(table["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
        largest = np.abs(exact).max(axis=1)
        # Scaling by the largest component first keeps tiny and huge vectors finite.
        unit = exact / largest[:, None]
        rounded = np.rint(unit * 127).astype(np.int8)
        errors = np.linalg.norm(unit - rounded / 127.0, axis=1) * largest
        parts = [ids.astype("<i8"), exact, rounded, largest / 127.0, errors]
        columns = [pa.array([x.tobytes()], pa.binary()) for x in parts]
        return pa.table([table["part"][:1], *columns], names=["part", "ids", "vectors", "rounded", "steps", "errors"])

    parts = max(1, -(-count // rows))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    return materialize(dealt.groupBy("part").applyInArrow(run, f"part long, {BLOCK}"), "neighbours", name, FILE_BLOCKS)


def _unpack(row: dict, side: str) -> tuple[np.ndarray, ...]:
    ids, steps, errors = (np.frombuffer(row[f"{side}_{x}"], t) for x, t in (("ids", "<i8"), ("steps", "f8"), ("errors", "f8")))
    exact = np.frombuffer(row[f"{side}_vectors"], "f8").reshape(len(ids), -1)
    rounded = np.frombuffer(row[f"{side}_rounded"], np.int8).reshape(len(ids), -1)
    return ids, exact, rounded, steps, errors


def search_tile(queries: tuple, rows: tuple, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """``(query id, its k nearest rows of the tile as (distance, id))``."""
    query_ids, query_exact, query_rounded, query_steps, query_errors = queries
    ids, exact, rounded, steps, errors = rows
    products = np.zeros((len(query_ids), len(ids)))
    for at in range(0, rounded.shape[1], EXACT_TERMS):
        cut = slice(at, at + EXACT_TERMS)
        products += query_rounded[:, cut].astype(np.float32) @ rounded[:, cut].astype(np.float32).T
    norms = (rounded.astype(np.float64) ** 2).sum(axis=1) * steps**2
    query_norms = (query_rounded.astype(np.float64) ** 2).sum(axis=1) * query_steps**2
    for q, own in enumerate(query_ids.tolist()):
        scale = query_norms[q] + norms
        about = np.sqrt(np.maximum(scale - 2 * query_steps[q] * steps * products[q], 0))
        # The last term covers the rounding of this double-precision arithmetic.
        slack = query_errors[q] + errors + 1e-7 * np.sqrt(scale)
        other = ids != own
        upper = np.where(other, about + slack, np.inf)
        limit = np.partition(upper, k - 1)[k - 1] if len(ids) >= k else np.inf
        near = np.flatnonzero(other & (about - slack <= limit))
        distances = np.sqrt(((exact[near] - query_exact[q]) ** 2).sum(axis=1))
        first = np.lexsort((ids[near], distances))[:k]
        yield own, list(zip(distances[first].tolist(), ids[near][first].tolist(), strict=True))


def _best(found: DataFrame, k: int, fan_in: int, groups: int) -> DataFrame:
    """Merge the sorted lists of each query, ``fan_in`` tiles at a time."""

    def run(table: pa.Table) -> pa.Table:
        lists: dict[int, list] = {}
        for query, near in zip(table["query_id"].to_pylist(), table["near"].to_pylist(), strict=True):
            lists.setdefault(query, []).append([(n["score"], n["id"]) for n in near])
        best = [[{"score": s, "id": i} for s, i in heapq.nsmallest(k, heapq.merge(*x))] for x in lists.values()]
        n = len(lists)
        part = pa.array([table["part"][0].as_py() // fan_in] * n, pa.int64())
        block = pa.array([table["query_part"][0].as_py()] * n, pa.int64())
        return pa.table([block, part, pa.array(list(lists), pa.int64()), pa.array(best, table["near"].type)], names=table.column_names)

    while True:
        found = found.withColumn("part", F.floor(F.col("part") / fan_in)).groupBy("query_part", "part").applyInArrow(run, found.schema)
        if groups <= fan_in:
            return found
        groups = -(-groups // fan_in)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``k`` nearest rows to each query: ``query_id, rank, vec_id, score``.

    Nearness is the Euclidean distance in double precision, ties going to the
    smaller id.  Queries are the rows for which ``is_query`` holds; every other
    row is a candidate.  Rows without id, and vectors that are null, zero or
    hold null or non-finite components take no part; nor do vectors of another
    length than the most common.  Of rows that repeat an id one vector counts."""
    numbers = F.col(vector).cast("array<double>")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(key).isNotNull() & ~bad & F.exists(numbers, lambda x: x != 0)
    chosen = vectors.where(usable).select(F.col(key).cast("long").alias("id"), numbers.alias("vector"), is_query.alias("query"))
    chosen = materialize(chosen.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")), "neighbours", "vectors")
    sizes = chosen.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, count, n_queries = (most["size"], most["n"], most["queries"]) if most else (0, 0, 0)
    chosen = chosen.where(F.size("vector") == size)
    rows = _blocks(chosen.select("id", "vector"), block_rows, count, "rows")
    queries = _blocks(chosen.where("query").select("id", "vector"), query_rows, n_queries, "queries")
    # Every block of queries is sent to every block of rows, by its number.  The
    # join is by shuffle: a broadcast would gather all these copies at the driver.
    parts = max(1, -(-count // block_rows))
    sent = queries.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    named = lambda blocks, side: blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns])
    tiles = named(sent, "q").hint("merge").join(named(rows, "r"), F.col("q_to") == F.col("r_part")).drop("q_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = list(search_tile(_unpack(row, "q"), _unpack(row, "r"), k))
                near = [[{"score": s, "id": i} for s, i in best] for _, best in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["q_part"]] * len(found), pa.int64()),
                        pa.array([row["r_part"]] * len(found), pa.int64()),
                        pa.array([q for q, _ in found], pa.int64()),
                        pa.array(near, pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())]))),
                    ],
                    names=["query_part", "part", "query_id", "near"],
                )

    found = tiles.mapInArrow(run, "query_part long, part long, query_id long, near array<struct<score:double,id:long>>")
    best = _best(found, k, FAN_IN, parts)
    ranked = best.select("query_id", F.posexplode("near").alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), F.col("found.score").alias("score"))
