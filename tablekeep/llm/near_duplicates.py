"""Near-duplicate documents by Order MinHash and banded alignment.

A text's five-word shingles are labelled with their occurrence number.  Each of
several hash functions picks the two smallest of them, and their hashes *in
text order* form one key: two texts share it with a probability that grows with
their edit similarity.  Texts that share keys are candidates; an alignment of
their words decides, so that one changed word counts as one.

Every text is first compared with one that shares many keys.  Of the other
pairs, only those that are still in different classes matter; outlines of
the texts rule out most of these, and the rest are aligned too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.llm.components import components
from tablekeep.llm.skew import lookup
from tablekeep.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
KEYS = 20
PICKED = 2
#: Texts of a bucket that one task compares with as many others.
BLOCK = 512
#: Pairs of the same two classes that a block aligns in the first round; later rounds take more.
PORTION = 2
#: Texts up to so many words are aligned without cutting them.
WHOLE = 20_000
PAIRS_PER_COPY = 500

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SEEDS = np.array([int.from_bytes(hashlib.blake2b(b"key %d" % k, digest_size=8).digest(), "little") | 1 for k in range(KEYS)], np.uint64)
_SPACES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def normalize(text: str) -> bytes:
    """Lower-case words, one space after each."""
    return b"".join(w + b" " for w in text.lower().encode("utf-8", "replace").translate(_SPACES).split())


def word_hashes(words: bytes, together: int = 1) -> np.ndarray:
    """A hash per run of ``together`` words of normalized text, in order.

    Hashes of byte ranges come from running sums.  A text of fewer words is one
    run, an empty one has none."""
    letters = np.frombuffer(words, np.uint8)
    if not len(letters):
        return np.empty(0, np.uint64)
    sums = np.cumsum((letters + np.uint64(7)) * _powers(_BASE, len(letters)), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    ends = np.flatnonzero(letters == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    length = min(together, len(ends))
    first, last = starts[: len(starts) - length + 1], ends[length - 1 :]
    return _mix((sums[last] - sums[first]) * _powers(_INVERSE, len(letters))[first])


def told_apart(hashes: np.ndarray) -> np.ndarray:
    """The hashes with each repeat changed by its occurrence number, so that all differ."""
    if not len(hashes):
        return hashes
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return hashes
    at = np.arange(len(ranked))
    nth = np.empty(len(ranked), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(nth == 0, hashes, _mix(hashes + nth * _BASE))


def shingles(words: bytes) -> np.ndarray:
    """A hash per five-word shingle of normalized text, in order, occurrences told apart."""
    return told_apart(word_hashes(words, SHINGLE_WORDS))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The ``KEYS`` Order MinHash keys of a text's shingles."""
    picked = min(PICKED, len(hashes))
    keys = np.arange(KEYS, dtype=np.uint64)
    step = max(1, 2_000_000 // len(hashes))
    for at in range(0, KEYS, step):
        drawn = _mix(hashes[None, :] * _SEEDS[at : at + step, None])
        chosen = np.sort(np.argpartition(drawn, picked - 1, axis=1)[:, :picked], axis=1)
        for k in range(picked):
            keys[at : at + step] = _mix(keys[at : at + step] * _BASE + hashes[chosen[:, k]])
    return keys


def outline(hashes: np.ndarray) -> np.ndarray:
    """Bits that tell for each part of the hash range whether it holds an odd number of words.

    Two outlines differ in at most as many bits as there are words in only one
    of the texts.  There are two to four bits a word, at least 64."""
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def possible(outlines: list[bytes], sizes: np.ndarray, first: np.ndarray, second: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a text in ``first`` and one in ``second`` that may reach ``least``, and the bits they differ in.

    A longer outline is folded to the length of the shorter.  No pair that
    reaches ``least`` is left out."""
    widths = np.array([len(x) for x in outlines])
    found = []
    for wide in np.unique(widths[first]).tolist():
        rows = first[widths[first] == wide]
        for other in np.unique(widths[second]).tolist():
            columns, width = second[widths[second] == other], min(wide, other)
            folded = []
            for side in (rows, columns):
                bits = np.frombuffer(b"".join(outlines[i] for i in side), np.uint64).reshape(len(side), -1, width // 8)
                folded.append(np.bitwise_xor.reduce(bits, axis=1))
            for row, own in zip(rows.tolist(), folded[0], strict=True):
                apart = np.bitwise_count(folded[1] ^ own).sum(axis=1, dtype=np.int64)
                apart = np.maximum(apart, np.abs(sizes[columns] - sizes[row]))
                near = apart <= (sizes[columns] + sizes[row]) * (1 - least) / (1 + least) + 1e-6
                found.append((np.full(near.sum(), row), columns[near], apart[near]))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest sequence of words that both texts hold in this order.

    Each number holds a column of the usual table, one bit a row, so that one
    word of ``b`` takes a few operations on long numbers.  Beyond ``WHOLE``
    words, texts are first cut at places where both hold five equal words that
    occur once in each; there the result may be a few words short."""
    shortest = min(len(a), len(b))
    head = int(np.append(np.flatnonzero(a[:shortest] != b[:shortest]), shortest)[0])
    a, b, shortest = a[head:], b[head:], shortest - head
    tail = int(np.append(np.flatnonzero(a[::-1][:shortest] != b[::-1][:shortest]), shortest)[0])
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not len(a) or not len(b):
        return head + tail
    cuts = [(0, 0), *_anchors(a, b), (len(a), len(b))] if max(len(a), len(b)) > WHOLE else [(0, 0), (len(a), len(b))]
    found = 0
    for (a_start, b_start), (a_end, b_end) in zip(cuts, cuts[1:]):
        places: dict[int, int] = {}
        for i, word in enumerate(a[a_start:a_end].tolist()):
            places[word] = places.get(word, 0) | 1 << i
        full = (1 << (a_end - a_start)) - 1
        free = full
        for word in b[b_start:b_end].tolist():
            if word in places:
                taken = free & places[word]
                free = ((free + taken) | (free - taken)) & full
        found += a_end - a_start - free.bit_count()
    return head + found + tail


def _anchors(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Places about ``WHOLE`` / 2 words apart, rising in both texts, where five equal words start."""
    runs = []
    for words in (a, b):
        windows = np.lib.stride_tricks.sliding_window_view(words, min(SHINGLE_WORDS, len(words)))
        hashes = (windows * _powers(_BASE, windows.shape[1])).sum(axis=1, dtype=np.uint64)
        values, at, times = np.unique(hashes, return_index=True, return_counts=True)
        runs.append((values[times == 1], at[times == 1]))
    _, first, second = np.intersect1d(runs[0][0], runs[1][0], assume_unique=True, return_indices=True)
    at_a, at_b = runs[0][1][first], runs[1][1][second]
    at_b = at_b[np.argsort(at_a)].tolist()
    at_a = np.sort(at_a).tolist()
    # The longest rising chain: tails holds, for each length, the place that ends it lowest.
    tails, ends, before = [], [], []
    for k, y in enumerate(at_b):
        length = bisect_left(tails, y)
        tails[length : length + 1], ends[length : length + 1] = [y], [k]
        before.append(ends[length - 1] if length else -1)
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append((at_a[k], at_b[k]))
        k = before[k]
    kept = [(0, 0)]
    for place in reversed(chain):
        if place[0] - kept[-1][0] > WHOLE // 2:
            kept.append(place)
    return kept[1:]


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """The share of words that an alignment of two texts matches, of all in either.

    Below ``least`` the value may be an upper bound: that of the words which
    both texts hold, in any order."""
    share = lambda matched: matched / (len(a) + len(b) - matched)
    if share(min(len(a), len(b))) < least:
        return share(min(len(a), len(b)))
    held = len(np.intersect1d(told_apart(a), told_apart(b), assume_unique=True))
    return share(held) if share(held) < least else share(common_words(a, b))


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, copy`` (a digest of the normalized text), ``keys, outline, size`` (in words) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, keys, outlines, sizes = [], [], [], []
            for value in batch.column(1):
                whole = value.as_py()
                words = normalize(whole or "")
                own = words or (whole or "").encode("utf-8", "replace")
                copies.append(None if whole is None else hashlib.blake2b(own, digest_size=16).digest())
                single = told_apart(word_hashes(words))
                keys.append(sketch(shingles(words)).view(np.int64) if words else [])
                outlines.append(outline(single).tobytes() if words else None)
                sizes.append(len(single))
            arrays = [batch.column(0), pa.array(copies, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            arrays += [pa.array(outlines, pa.binary()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "copy", "keys", "outline", "size"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, copy binary, keys array<long>, outline binary, size long")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different texts ``key, keys`` to compare first, at most one per text.

    The centre of a bucket is the text that meets most others over all its
    buckets.  The original of many edited copies is such a text, though its
    copies may be too far from each other to be linked directly.  Every text is
    compared with the foremost centre of its buckets.  What this leaves apart
    is for ``_join_classes``."""
    members = materialize(texts.select("key", F.explode("keys").alias("bucket")), "near_duplicates", "members")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("size", F.col("n"))
    shared = lookup(members, materialize(sizes, "near_duplicates", "sizes"), "bucket", "n", "key").where("size is not null")
    met = F.sum("size").over(Window.partitionBy("key"))
    shared = materialize(shared.withColumn("met", met), "near_duplicates", "shared")
    first = F.min(F.struct((-F.col("met")).alias("place"), "key"))
    centres = shared.groupBy("bucket").agg(first.alias("centre"), F.count("*").alias("n"))
    found = lookup(shared.select("key", "bucket"), materialize(centres, "near_duplicates", "centres"), "bucket", "n", "key")
    found = found.where(F.col("key") != F.col("centre.key")).groupBy("key").agg(F.min("centre")["key"].alias("other"))
    return found.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()


def _links(docs: DataFrame, pairs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """The ``pairs`` whose texts are similar enough, by alignment."""
    pairs = materialize(pairs, "near_duplicates", "pairs")
    # A centre takes part in many pairs: its text is copied once per
    # PAIRS_PER_COPY of them, and its pairs are dealt over the copies.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    ends = materialize(ends.withColumn("copies", F.ceil(F.col("n") / PAIRS_PER_COPY).cast("int")), "near_duplicates", "ends")
    for end, other in (("a", "b"), ("b", "a")):
        copies = ends.select(F.col("key").alias(end), "n", F.col("copies").alias(f"{end}_copies"))
        pairs = lookup(pairs, copies, end, "n", other)
        pairs = pairs.withColumn(f"{end}_copy", F.pmod(F.xxhash64(other), F.col(f"{end}_copies")).cast("int")).drop(f"{end}_copies")
    whole = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    whole = materialize(whole.join(ends.select("key", "copies"), "key").dropDuplicates(["key"]), "near_duplicates", "texts")
    whole = whole.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    for end in ("a", "b"):
        pairs = pairs.join(
            whole.select(F.col("key").alias(end), F.col("copy").alias(f"{end}_copy"), F.col("text").alias(f"{end}_text")),
            [end, f"{end}_copy"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {"a": (None, None), "b": (None, None)}
        for batch in batches:
            kept = []
            for row in range(batch.num_rows):
                sides = []
                for end in ("a", "b"):
                    own = batch.column(end)[row].as_py()
                    if last[end][0] != own:
                        last[end] = (own, word_hashes(normalize(batch.column(f"{end}_text")[row].as_py())))
                    sides.append(last[end][1])
                kept.append(similarity(*sides, least) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(run, f"a {kind}, b {kind}")


def _mixed(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``key, bucket, n`` of the texts in buckets that hold several classes."""
    members = texts.select("key", "keys").join(named, "key").select("key", "class", F.explode("keys").alias("bucket"))
    members = materialize(members, "near_duplicates", "buckets")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    sizes = materialize(sizes.where(F.col("low") != F.col("high")).select("bucket", "n", F.col("n").alias("size")), "near_duplicates", "mixed")
    found = lookup(members, sizes, "bucket", "n", "key").where("size is not null")
    return materialize(found.select("key", "bucket", F.col("size").alias("n")), "near_duplicates", "crowded")


def _apart(members: DataFrame, least: float, start: int, portion: int) -> DataFrame:
    """Pairs ``a < b`` of one bucket, but of different classes, that may reach ``least``; ``full`` if there may be more.

    ``members`` has ``key, bucket, n, outline, size``, the class ``first`` that
    orders the pairs and the present ``class``.  Of the pairs of two first
    classes in two blocks, nearest outlines first, those from ``start`` on are
    given, ``portion`` at most."""
    members = members.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with", "n")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        block = table["block"].to_numpy()
        low, high = (np.flatnonzero(block == table[end][0].as_py()) for end in ("low", "high"))
        a, b, apart = possible(table["outline"].to_pylist(), table["size"].to_numpy(), low, high, least)
        first, now = (table[c].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("first", "class"))
        # A block that meets itself gives each pair twice.
        wanted = (now[a] != now[b]) & ((a < b) | (block[a] != block[b]))
        a, b, apart = np.minimum(a, b)[wanted], np.maximum(a, b)[wanted], apart[wanted]
        classes = np.minimum(first[a], first[b]) * len(table) + np.maximum(first[a], first[b])
        order = np.lexsort((b, a, apart, classes))
        place = np.arange(len(order)) - np.searchsorted(classes[order], classes[order])
        taken = (place >= start) & (place < start + portion)
        ends = [table["key"].take(pa.array(x[order][taken])) for x in (a, b)]
        return pa.table([*ends, pa.array(place[taken] == start + portion - 1)], names=["a", "b", "full"])

    kind = members.schema["key"].dataType.simpleString()
    return members.groupBy("bucket", "low", "high").applyInArrow(run, f"a {kind}, b {kind}, full boolean")


def _join_classes(docs: DataFrame, texts: DataFrame, classes: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``key, class`` of all texts, after the links within buckets that ``classes`` lacks.

    One link joins two classes, so each round aligns only some pairs of every
    two; the next goes on where that was not enough.  At the end every pair is
    in one class, aligned, or ruled out by its outlines."""
    named = texts.join(classes, F.col("key") == F.col("node"), "left").select("key", F.coalesce("component", "key").alias("class"))
    named = materialize(named, "near_duplicates", "classes")
    members = _mixed(texts, named)
    if members.isEmpty():
        return named
    members = members.join(texts.select("key", "outline", "size"), "key").join(named.withColumnRenamed("class", "first"), "key")
    members = materialize(members, "near_duplicates", "members")
    start, portion, full = 0, PORTION, True
    while full:
        pairs = _apart(members.join(named, "key"), least, start, portion).groupBy("a", "b").agg(F.max("full").alias("full"))
        pairs = materialize(pairs, "near_duplicates", "apart")
        full = not pairs.where("full").isEmpty()
        start, portion = start + portion, 8 * portion
        if pairs.isEmpty():
            break
        links = _links(docs, pairs.select("a", "b"), key, text, least)
        for end in ("a", "b"):
            links = links.join(named.select(F.col("key").alias(end), F.col("class").alias(f"{end}_class")), end)
        links = materialize(links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")), "near_duplicates", "joins")
        if links.isEmpty():
            continue
        sizes = named.groupBy("class").agg(F.count("*").alias("n"))
        onward = sizes.join(components(links), F.col("class") == F.col("node")).select("class", "n", F.col("component").alias("next"))
        named = lookup(named, materialize(onward, "near_duplicates", "onward"), "class", "n", "key")
        named = materialize(named.select("key", F.coalesce("next", "class").alias("class")), "near_duplicates", "classes")
    return named


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``key``, ``copy_of`` and ``class_id``.

    ``copy_of`` is the smallest key with the same words; ``class_id`` is the
    smallest key of all texts connected by links of similarity ``least`` or
    more.  Texts without words are copies of equal texts only.  A null text is
    in a class of its own.  Rows that repeat a key must repeat its text."""
    rows = materialize(_sketches(docs, key, text), "near_duplicates", "rows")
    texts = rows.where("copy is not null").groupBy("copy").agg(
        F.count("*").alias("n"), F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("keys", "outline", "size")]
    )
    texts = materialize(texts, "near_duplicates", "distinct")
    links = materialize(_links(docs, _candidates(texts), key, text, least), "near_duplicates", "links")
    classes = _join_classes(docs, texts, components(links), key, text, least)
    named = texts.join(classes, "key", "left").select("copy", "n", F.col("key").alias("copy_of"), F.col("class").alias("class_id"))
    named = materialize(named, "near_duplicates", "named")
    found = lookup(rows.select("key", "copy"), named, "copy", "n", "key")
    return found.select(F.col("key").alias(key), F.coalesce("copy_of", "key").alias("copy_of"), F.coalesce("class_id", "key").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` per class, that with the smallest key; all columns unchanged.

    Of several rows with that key, one stays.  Rows without a key are in no
    class: all stay, but of equal ones only one."""
    named = docs.where(F.col(key).isNotNull())
    kept = near_duplicates(named, key, text, least).where(F.col(key) == F.col("class_id")).select(F.col(key).alias("_kept")).distinct()
    kept = named.join(kept, F.col(key) == F.col("_kept"), "left_semi").dropDuplicates([key])
    return kept.union(docs.where(F.col(key).isNull()).dropDuplicates())
