"""Mixing sources to target weights by repeating or leaving out whole documents.

Each source gets a target share of all words.  A document of a source with
target ``t`` and ``s`` words should be taken ``t / s`` times: the whole part is
certain, the fraction is a probability.  Pivotal rounding settles the
fractions in pairs.  Each pair moves probability from one side to the other
until one side is certain, which keeps the expected number of copies of each
document and the words taken from the source.  What is left of each group is one
unsettled document; those meet again in the next, smaller level of a tree.
"""

from __future__ import annotations

import random
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekeep.llm.quality import n_words
from tablekeep.llm.skew import lookup
from tablekeep.session import materialize

GROUP_ROWS = 10_000
MAX_COPIES = 3
SURE = 1e-9


def source_targets(units: DataFrame, weights: tuple[int, ...], max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source its ``source_size``, ``n_docs`` and ``target``.

    ``weights`` repeat over the sources by name, null last.  A target stops at
    ``max_copies`` times its source's size; the excess is shared again by
    weight.  This level ``L`` with targets ``min(max_copies * size, L * weight)``
    is found by marking the sources that reach their limit until none is new."""
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_docs")
    )
    # One row per source, so this unpartitioned window is small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))
    sources = materialize(sources.select("*", weight.cast("double").alias("weight")), "mixing", "sources")
    limit = F.col("source_size") * max_copies
    level, full = 0.0, -1
    while True:
        capped = limit < F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)
        ).first()
        if row[3] == full or not row[2]:
            break
        full, level = row[3], ((row[0] or 0) - (row[1] or 0)) / row[2]
    target = F.least(limit.cast("double"), F.lit(level) * F.col("weight"))
    return sources.select("source", "source_size", "n_docs", target.alias("target"))


def settle(sizes: list[int], p: list[float], draw, last: bool) -> list[float]:
    """Settle the probabilities ``p``: all but at most one become 0 or 1.

    Two documents at a time, the largest first, exchange words until one of the
    two is certain; the other one meets the next.  Either may gain, with chances
    that keep the expected copies of both, and the words taken from the two
    together never change.  Only the document left over at the end of the whole
    tree is drawn by itself."""
    p, held = list(p), None
    for i in sorted((i for i, x in enumerate(p) if SURE < x < 1 - SURE), key=lambda i: -sizes[i]):
        if held is None:
            held = i
            continue
        gain = min((1 - p[held]) * sizes[held], p[i] * sizes[i])
        loss = min(p[held] * sizes[held], (1 - p[i]) * sizes[i])
        moved = gain if draw() * (gain + loss) < loss else -loss
        p[held] += moved / sizes[held]
        p[i] -= moved / sizes[i]
        held = next((k for k in (held, i) if SURE < p[k] < 1 - SURE), None)
    if last and held is not None:
        p[held] = float(draw() < p[held])
    return [float(round(x)) if x <= SURE or x >= 1 - SURE else x for x in p]


def _level(units: DataFrame, fan_in: int, seed: int, last: bool) -> DataFrame:
    """Settle every group ``(source_key, part)``; then number the parts of the next level."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key_hash", "ascending")])
        draw = random.Random(f"{seed}/{table['part'][0]}/{table['key_hash'][0]}").random
        p = settle(table["size"].to_pylist(), table["p"].to_pylist(), draw, last)
        table = table.set_column(table.schema.get_field_index("p"), "p", pa.array(p, pa.float64()))
        part = pc.divide(table["part"], fan_in)
        return table.set_column(table.schema.get_field_index("part"), "part", part)

    return units.groupBy("source_key", "part").applyInArrow(run, units.schema)


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = (1, 2, 3),
    seed: int = 0,
    group_rows: int = GROUP_ROWS,
    fan_in: int = 100,
) -> DataFrame:
    """Per document: ``key``, ``source``, ``size`` in words, ``source_size``, ``target``, ``n_rows`` and ``copies``.

    ``copies`` is how often the mix takes the whole document.  Rows equal in
    ``key``, ``source`` and size are one document with ``n_rows`` rows, and
    ``copies`` counts for all of them together: at most 3 for each.  Reruns over
    the same rows agree, however they are partitioned.  Null texts have size 0
    and are never taken, a null source is a source of its own, and an empty
    table gives an empty result."""
    size = F.coalesce(n_words(F.col(text)), F.lit(0).cast("long"))
    units = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"))
    units = materialize(units.groupBy("key", "source", "size").agg(F.count("*").alias("n_rows")), "mixing", "units")
    named = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    targets = source_targets(units, weights).select(
        named.alias("source_key"), "source_size", "target", "n_docs", (F.col("n_docs") / group_rows).cast("long").alias("parts")
    )
    expected = F.when(F.col("size") > 0, F.col("n_rows") * F.least(F.lit(MAX_COPIES), F.col("target") / F.col("source_size")))
    placed = (
        lookup(units.withColumn("source_key", named), targets, "source_key", "n_docs", "key")
        .withColumn("expected", F.coalesce(expected, F.lit(0.0)))
        .withColumn("whole", F.floor(F.col("expected") + SURE))
        .withColumn("p", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole")))
        .withColumn("key_hash", F.xxhash64("key", "size", F.lit(seed)))
        .withColumn("part", F.pmod("key_hash", F.col("parts") + 1))
        .drop("expected", "parts")
    )
    parts = (targets.agg(F.max("parts")).first()[0] or 0) + 1
    done = []
    while True:
        level = materialize(_level(placed, fan_in, seed, parts == 1), "mixing", "level")
        settled = F.col("p").isin(0.0, 1.0)
        done.append(level.where(settled))
        if parts == 1:
            break
        placed, parts = level.where(~settled), -(-parts // fan_in)
    mixed = reduce(DataFrame.unionByName, done)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return mixed.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "n_rows", copies.alias("copies")
    )


def take(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged, whatever their names.

    The copies of a document with several equal rows are dealt over them by chance."""
    own = "mix"
    while own in map(str.lower, docs.columns):
        own += "_"
    mixed = mix(docs, key, source, text, **options).where("copies > 0")
    parts = F.struct(F.col(key).alias("key"), F.col(source).alias("source"), "size", "n_rows", "copies")
    mixed, found = mixed.select(parts.alias(own)), F.col(own)
    size = F.coalesce(n_words(docs[text]), F.lit(0).cast("long"))
    same = docs[key].eqNullSafe(found["key"]) & docs[source].eqNullSafe(found["source"]) & (size == found["size"])
    chance = F.pmod(F.xxhash64(F.monotonically_increasing_id()), found["n_rows"])
    times = F.floor(found["copies"] / found["n_rows"]) + (chance < F.pmod(found["copies"], found["n_rows"])).cast("long")
    repeated = docs.join(mixed, same).withColumn(own, times.cast("int")).where(found > 0)
    return repeated.withColumn(own, F.explode(F.sequence(F.lit(1), found))).select(*[docs[c] for c in docs.columns])
