"""URL rules looked up in a cascade of Bloom filters, exact over the whole corpus.

The first filter holds the listed keys.  It also lets some other keys of the
corpus through; the second filter holds those, the third the listed keys that
the second lets through, and so on until no key is judged wrongly.  The corpus's
complete set of keys is known when the cascade is built, so its answers are
exact for every URL of it, and a lookup needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.session import materialize

#: Keys per cascade.  A longer list is split by hash into several, applied one
#: after another, so that no task holds more than some megabytes of filters.
MAX_KEYS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Level:
    """One Bloom filter: its bits, packed, and how many of them a key sets."""

    bits: np.ndarray
    hashes: int
    seed: int

    def places(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The bits of each key, one row per hash function."""
        size = np.uint64(8 * len(self.bits))
        mixed = (one.view(np.uint64) ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        step = (two.view(np.uint64) + mixed) * np.uint64(0x94D049BB133111EB) | np.uint64(1)
        turns = np.arange(self.hashes, dtype=np.uint64)[:, None]
        drawn = mixed + turns * step
        return ((drawn ^ (drawn >> np.uint64(32))) % size).astype(np.int64)

    def passes(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        places = self.places(one, two)
        return ((self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)


def is_listed(levels: list[Level], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each key, given by two hashes, is on the list of the cascade."""
    listed, open_rows = np.zeros(len(one), bool), np.arange(len(one))
    for turn, level in enumerate(levels):
        passed = level.passes(one[open_rows], two[open_rows])
        listed[open_rows[~passed]] = turn % 2 == 1
        open_rows = open_rows[passed]
    listed[open_rows] = len(levels) % 2 == 1
    return listed


def hashed(key: Column) -> list[Column]:
    """Two independent 64-bit hashes, which stand for the key."""
    return [F.xxhash64(key).alias("one"), F.xxhash64(F.lit(1), key).alias("two")]


def _fill(keys: DataFrame, count: int, hashes: int, seed: int) -> Level:
    """The filter of ``keys``; its bits are set in the tasks and combined by word."""
    level = Level(np.zeros(8 * max(8, math.ceil(count * hashes / math.log(2) / 64)), np.uint8), hashes, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(level.places(batch["one"].to_numpy(), batch["two"].to_numpy()))
            words, first = np.unique(places >> 6, return_index=True)
            bits = np.uint64(1) << (places & 63).astype(np.uint64)
            joined = np.bitwise_or.reduceat(bits, first) if len(bits) else bits
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(joined.view(np.int64))], names=["word", "bits"])

    words = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    level.bits.view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return level


def _let_through(keys: DataFrame, level: Level) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.passes(batch["one"].to_numpy(), batch["two"].to_numpy())))

    return keys.mapInArrow(run, keys.schema)


def build(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """The cascade of the ``listed`` keys, exact for all keys of ``universe``; both hold hashes ``one, two``."""
    inside, count, total = listed, listed.count(), universe.count()
    if not count:
        return []
    others = max(1, total - count)
    levels = [_fill(inside, count, max(1, min(20, round(math.log2(others / count + 1)))), 0)]
    # The listed keys pass too; only here must they be told apart by a join.
    outside = _let_through(universe, levels[0]).join(listed, ["one", "two"], "left_anti")
    outside = materialize(outside, "url_filter", "passed")
    while count := outside.count():
        levels.append(_fill(outside, count, 1, len(levels)))
        inside, outside = outside, materialize(_let_through(inside, levels[-1]), "url_filter", "passed")
    return levels


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_rest(url), "^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _key(host: Column, path: Column, labels: int, length: int) -> Column:
    """The rule of that shape that would fit: the last ``labels`` of the host and the path's start."""
    fits = (host != "") & (_labels(host) >= labels) & (F.length(path) >= length)
    return F.when(fits, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))


def _tester(levels: list[Level]):
    """The cascade as a column function of a key's two hashes."""

    def run(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(is_listed(levels, one.to_numpy(), two.to_numpy()), pa.bool_())

    return F.arrow_udf(run, "boolean")


def _mark(pages: DataFrame, keys: list[str], listed: DataFrame, universe: DataFrame, name: str, max_keys: int) -> DataFrame:
    """Add ``<name>_<key>`` for each column of ``keys``: whether its value is listed."""
    listed = listed.select(*hashed(F.col("key"))).distinct()
    parts = max(1, -(-listed.count() // max_keys))
    part = F.pmod(F.col("two"), F.lit(parts))
    for turn in range(parts):
        member = _tester(build(listed.where(part == turn), universe.where(part == turn)))
        found = {}
        for key in keys:
            one, two = hashed(F.col(key))
            hit = F.col(key).isNotNull() & (F.pmod(two, F.lit(parts)) == turn) & member(one, two)
            found[f"{name}_{key}"] = F.col(f"{name}_{key}") | hit if turn else hit
        pages = pages.withColumns(found)
        if parts > 1:
            pages = materialize(pages, "url_filter", name)
    return pages


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame,
    key: str = "page_id",
    url: str = "url",
    max_keys: int = MAX_KEYS,
) -> DataFrame:
    """Per row of ``pages``: ``key, host, path, rule, verdict``.

    ``rules`` holds ``host, path, verdict`` (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the path starts with the rule's; the
    longest wins, and of equal ones a block.  A URL without a rule is blocked
    when its host is in ``blocked_hosts`` (column ``host``), else allowed.  Null
    and malformed URLs have an empty host and path and are allowed.  Equal rows
    are judged alike."""
    pages = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    names = [f"key{n}" for n in range(len(shapes))]
    pages = pages.select("*", *[_key(F.col("host"), F.col("path"), *s).alias(n) for s, n in zip(shapes, names, strict=True)])
    pages = materialize(pages, "url_filter", "pages")
    universe = pages.select(F.explode(F.array("host", *names)).alias("key")).where("key is not null").distinct()
    universe = materialize(universe.select(*hashed(F.col("key"))), "url_filter", "universe")
    written = rules.select(F.concat("host", "path").alias("key"), "verdict")
    for verdict in ("allow", "block"):
        pages = _mark(pages, names, written.where(F.col("verdict") == verdict), universe, verdict, max_keys)
    pages = _mark(pages, ["host"], blocked_hosts.select(F.col("host").alias("key")), universe, "listed", max_keys)
    fitting = [
        F.when(F.col(f"allow_{n}") | F.col(f"block_{n}"), F.struct(F.length(n).alias("length"), F.col(f"block_{n}").alias("block"), F.col(n).alias("rule")))
        for n in names
    ]
    best = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,block:boolean,rule:string>")
    pages = pages.withColumn("best", best)
    blocked = F.coalesce(F.col("best.block"), F.col("listed_host"))
    return pages.select(key, "host", "path", F.col("best.rule").alias("rule"), F.when(blocked, "block").otherwise("allow").alias("verdict"))
