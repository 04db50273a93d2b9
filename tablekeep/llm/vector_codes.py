"""Vectors compressed to four one-byte codes, with codebooks fitted on all rows.

Vectors are cut into equal parts.  Each part position has a codebook of up to
256 entries; a part's code is the index of the nearest entry.  The entries of a
codebook lie in a geometric near-neighbour tree: every node holds a few split
entries and, for each pair of a split and a child, the range of distances from
the one to the entries of the other.  A part's distance to the splits then rules
out whole children.

All numbers are integers, so that results do not depend on the order of sums.
Square roots serve only to rule out children, with room for their rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.skew import lookup
from tablekeep.session import materialize

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SPLITS = 8
#: Larger scaled components are refused, so that every squared distance is exact in double precision.
LARGEST = 2**20
#: Relative room for the rounding of a square root and a sum.
ROOM = 1e-12
#: Vectors that are coded together.
BATCH_ROWS = 8192


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every part to every entry; exact, as all sums stay below 2**53."""
    products = parts @ entries.T
    return (parts**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1)[None, :] - 2 * products


class Tree:
    """A geometric near-neighbour access tree over the rows ``at`` of ``entries`` (integers as doubles)."""

    def __init__(self, entries: np.ndarray, at: np.ndarray | None = None) -> None:
        at = np.arange(len(entries)) if at is None else at
        chosen = [0]
        nearest = squared(entries[at], entries[at[:1]])[:, 0]
        # Splits lie far from each other; equal entries never split a node.
        while len(chosen) < SPLITS and nearest.max(initial=0) > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared(entries[at], entries[at[chosen[-1:]]])[:, 0])
        self.at = at[np.sort(chosen)]
        self.splits = entries[self.at]
        rest = np.delete(at, chosen)
        self.children: list[Tree | None] = [None] * len(chosen)
        self.low, self.high = np.full((len(chosen), len(chosen)), np.inf), np.full((len(chosen), len(chosen)), -np.inf)
        if not len(rest):
            return
        distances = squared(entries[rest], self.splits)
        owner = distances.argmin(axis=1)
        for child in np.unique(owner).tolist():
            own = np.sqrt(distances[owner == child])
            self.low[:, child], self.high[:, child] = own.min(axis=0) * (1 - ROOM), own.max(axis=0) * (1 + ROOM)
            self.children[child] = Tree(entries, rest[owner == child])

    def search(self, parts: np.ndarray, rows: np.ndarray, best: np.ndarray, code: np.ndarray) -> None:
        """Lower ``best`` (squared distances) and set ``code`` for the ``rows`` of ``parts`` where an entry is nearer.

        Of equally near entries the one of the lowest index wins.  A child is
        left out only where all its entries are strictly farther than ``best``."""
        distances = squared(parts[rows], self.splits)
        first = distances.argmin(axis=1)
        found = distances[np.arange(len(rows)), first]
        better = (found < best[rows]) | ((found == best[rows]) & (self.at[first] < code[rows]))
        best[rows[better]], code[rows[better]] = found[better], self.at[first[better]]
        roots = np.sqrt(distances)
        # The child of the nearest split comes first: it lowers the bound for the others.
        for own in (True, False):
            for k, child in enumerate(self.children):
                if child is None:
                    continue
                there = np.flatnonzero((first == k) == own)
                reach = np.sqrt(best[rows[there]])[:, None] * (1 + ROOM)
                near = roots[there]
                meets = (near * (1 - ROOM) - reach <= self.high[:, k]) & (near * (1 + ROOM) + reach >= self.low[:, k])
                there = there[meets.all(axis=1)]
                if len(there):
                    child.search(parts, rows[there], best, code)


def assign(parts: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The code and the squared distance of every part."""
    best, code = np.full(len(parts), np.inf), np.full(len(parts), ENTRIES)
    tree.search(parts, np.arange(len(parts)), best, code)
    return code, best.astype(np.int64)


def _stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as an array of (part position, row, component)."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            cut = batch.slice(at, BATCH_ROWS)
            numbers = cut.column("vector").flatten().to_numpy().astype(np.float64)
            yield cut, numbers.reshape(cut.num_rows, PARTS, -1).transpose(1, 0, 2)


def _first_books(vectors: DataFrame) -> list[np.ndarray]:
    """The codebooks of the smallest ids: at most ``ENTRIES`` rows."""
    first = vectors.groupBy("key").agg(F.min("vector").alias("vector")).orderBy("key").limit(ENTRIES).collect()
    numbers = np.array([r.vector for r in first], np.int64)
    return list(numbers.reshape(len(first), PARTS, -1).transpose(1, 0, 2))


def _next_books(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the floor of the mean of its parts.

    Every task adds up its own parts, so that at most one row per entry and
    task is shuffled, and one per entry reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book.astype(np.float64)) for book in books]
        sums, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
        for _, stack in _stacks(batches):
            for parts, tree, total, count in zip(stack, trees, sums, counts, strict=True):
                code, _ = assign(parts, tree)
                np.add.at(total, code, parts.astype(np.int64))
                count += np.bincount(code, minlength=len(count))
        for part, (total, count) in enumerate(zip(sums, counts, strict=True)):
            used = np.flatnonzero(count)
            arrays = [pa.array(np.full(len(used), part)), pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["part", "entry", "n", "sums"])

    found = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    found = found.select("part", "entry", "n", F.posexplode("sums").alias("at", "sum")).groupBy("part", "entry", "at")
    found = found.agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).collect()
    books = [book.copy() for book in books]
    for r in found:
        books[r["part"]][r["entry"], r["at"]] = r["sum"] // r["n"]
    return books


def whole_numbers(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``key, label, vector``: the components scaled and rounded down to integers.

    Rows whose vector is null or holds null or non-finite components are left
    out.  The others must have one length, a multiple of ``PARTS``, and scaled
    components of ``LARGEST`` at most: anything else is an error, since no code
    could be right."""
    numbers = F.col(vector).cast("array<double>")
    usable = F.col(vector).isNotNull() & ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(usable).select(F.col(key).alias("key"), F.col(label).alias("label"), numbers.alias("vector"))
    scaled = lambda x: F.when(F.abs(x) * SCALE <= LARGEST, F.floor(x * SCALE)).otherwise(F.raise_error(F.lit("a component is too large to be coded")))
    return kept.withColumn("vector", F.transform("vector", lambda x: scaled(x).cast("int")))


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Every usable vector with its codes, and the codebooks as one integer array per part position.

    The rows are ``key, code`` (two hex digits per part), ``error`` (squared
    distances to the entries, summed over the parts) and ``label_error`` (that
    of all rows with an equal label; null labels are equal).

    A codebook starts as the parts of the ``ENTRIES`` smallest ids, or of all if
    there are fewer; of rows that repeat an id, the smallest vector counts
    there.  ``rounds`` times, every entry becomes the floor of the mean of its
    nearest parts; ties go to the lower index, and unused entries stay.  An
    empty table gives no rows and no codebooks.  Rows that are left out or
    refused: see ``whole_numbers``.  Other columns are not read."""
    spark = vectors.sparkSession
    rows = materialize(whole_numbers(vectors, key, vector, label), "vector_codes", "vectors")
    shapes = [r["size"] for r in rows.select(F.size("vector").alias("size")).distinct().limit(2).collect()]
    if len(shapes) > 1 or any(size % PARTS or not size for size in shapes):
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    books = _first_books(rows) if shapes else []
    for _ in range(rounds if shapes else 0):
        books = _next_books(rows, books)
    return _coded(spark, rows, books, key), books


def _coded(spark: SparkSession, rows: DataFrame, books: list[np.ndarray], key: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book.astype(np.float64)) for book in books]
        for batch, stack in _stacks(batches):
            codes, errors = zip(*[assign(parts, tree) for parts, tree in zip(stack, trees, strict=True)], strict=True)
            digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
            code = [digits[at : at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(code, pa.string()), pa.array(sum(errors))], names=["key", "label", "code", "error"])

    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("key", "label")}
    coded = rows.mapInArrow(run, f"key {kinds['key']}, label {kinds['label']}, code string, error long")
    # A struct makes null labels equal to each other.
    coded = materialize(coded.withColumn("label", F.struct("label")), "vector_codes", "codes")
    sums = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "vector_codes", "labels")
    return lookup(coded, sums, "label", "n", "key").select(F.col("key").alias(key), "code", "error", "label_error")
