"""Packing tokenized documents into sequences of fixed length by bin completion.

Texts are tokenized once, in their whole length.  Only the lengths of the
pieces take part in the packing: groups of pieces are packed independently,
each by a branch-and-bound search that completes one sequence after another
around the longest piece still open.  Every sequence gets the fullest filling
that the open pieces allow; a completed sequence is not opened again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.session import materialize

SEQUENCE = 2048
GROUP_ROWS = 20_000
#: Branches looked at before the exact waste bounds, which cost more than a short search, are built.
PATIENCE = 200
#: Words remembered per worker process, about 200 bytes each; those not met for longest are forgotten, which costs only time.
MEMORY_WORDS = 300_000
#: How a tokenizer may split lower-cased words into parts, and the end of each part's last token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: What such a tokenizer does to a text before it splits it.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
#: Words of printable ASCII and Latin letters, without the "<" that special tokens start with, and ``SPLIT`` for them.
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]*").fullmatch
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall


def make_encoder(vocabulary: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as little-endian unsigned 32-bit numbers.

    The tokenizer of ``vocabulary`` (a tokenizer file's content) drops white
    space and encodes words on their own, so each distinct word is encoded
    once and remembered.  A tokenizer that splits words by ``SPLIT`` also encodes
    their parts on their own.  Plain words, which differ mostly in case and
    punctuation, are then put together from remembered parts.

    A part is encoded like a word of the same spelling, so both share one
    memory.  Its younger half holds what was met lately; when that is full, it
    becomes the older half, and what only the old one held is forgotten."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    tokenizer = Tokenizer.from_str(vocabulary)
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}
    ids_of = tokenizer.get_vocab()
    closing = np.zeros(max(ids_of.values(), default=0) + 1, bool)
    closing[[i for token, i in ids_of.items() if token.endswith(WORD_END)]] = True
    normalizer = json.loads(vocabulary).get("normalizer") or {}
    by_parts = json.dumps(SPLIT) in vocabulary and normalizer.get("normalizers") == NORMALIZERS
    by_parts = by_parts and getattr(tokenizer.model, "end_of_word_suffix", None) == WORD_END
    if by_parts:
        # Parts are lower-cased and split already, so only their bytes are mapped.
        part_tokenizer = Tokenizer.from_str(vocabulary)
        part_tokenizer.normalizer = normalizers.Sequence([])
        part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )

    def unknown(words: set[str]) -> set[str]:
        """Those of ``words`` that are not remembered; all others are in the younger half afterwards."""
        missing = words.difference(known)
        again = {word: older[word] for word in missing if word in older}
        known.update(again)
        return missing.difference(again)

    def remember(new: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """``ids`` holds the ids of all of ``new``, each up to its entry of ``ends``."""
        encoded, start = ids.tobytes(), 0
        for text, end in zip(new, (4 * ends).tolist(), strict=True):
            known[text] = encoded[start:end]
            start = end

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal known, older
        if len(known) > MEMORY_WORDS // 2:
            known, older = {}, known
        if by_parts:
            # Fewer spellings are left to remember.  Special tokens, which start with "<", keep their case.
            texts = [t.lower() if t.isascii() and "<" not in t else t for t in texts]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = unknown(set().union(*split))
        if by_parts:
            plain = {word: PARTS(word.lower()) for word in new if PLAIN(word)}
            if unseen := list(unknown(set().union(*plain.values()))):
                found = part_tokenizer.encode_batch_fast([" ".join(unseen)], add_special_tokens=False)[0]
                ids = np.array(found.ids, "<u4")
                remember(unseen, ids, np.flatnonzero(closing[ids]) + 1)
            for word, own in plain.items():
                known[word] = b"".join(map(known.__getitem__, own))
            new.difference_update(plain)
        if new:
            new = list(new)
            found = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            remember(new, np.array(found.ids, "<u4"), np.cumsum(counts))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Callable[[list[str]], list[bytes]]:
    """``make_encoder``, kept for the next tasks of a worker process, which then know most words."""
    return make_encoder(vocabulary)


def cut(docs: DataFrame, tokenizer_file: str, key: str, text: str, length: int = SEQUENCE) -> DataFrame:
    """The pieces of every document: ``key, piece, start, length, ids_crc32``.

    A document is its text's ids and a closing id 0.  Only documents longer
    than ``length`` are cut."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces = [], []
                for row, ids in enumerate(encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += b"\0\0\0\0"
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[start : start + 4 * length]
                        rows.append(row)
                        pieces.append((piece, start // 4, len(own) // 4, zlib.crc32(own)))
                keys = part.column(0).take(pa.array(rows, pa.int64()))
                numbers = [pa.array(x, t) for x, t in zip(zip(*pieces, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([keys, *numbers], names=["key", "piece", "start", "length", "ids_crc32"])

    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def reachable(space: int, counts: list[int], lengths: list[int]) -> list[int]:
    """Per length, all totals up to ``space`` of open pieces no longer than it, as the bits of a number."""
    sums, all_bits, table = 1, (2 << space) - 1, []
    for length in lengths:
        left, many = min(counts[length], space // length), 1
        while left > 0:
            many = min(many, left)
            sums |= (sums << length * many) & all_bits
            left, many = left - many, 2 * many
        table.append(sums)
    return table


def complete(space: int, counts: list[int], lengths: list[int], patience: int = PATIENCE) -> tuple[list[int], int]:
    """The lengths that fill ``space`` best, out of ``counts[length]`` open pieces, and the branches looked at.

    ``lengths`` are the open lengths in ascending order.  The best fit (always
    the longest piece that still fits) is the first incumbent.  From there the
    search tries shorter pieces, so of two equally full fillings it meets the one
    with the longer pieces first, which dominates: it leaves the pieces that are
    easier to place.  A branch is cut when the least waste it can reach is no
    better than the incumbent's.  Until ``patience`` branches are spent, that
    bound is zero; then it is exact, and the search goes straight to the optimum."""
    best, waste, looked, table = [], space, 0, None
    stack = [(space, len(lengths), ())]
    while stack and waste:
        left, end, chosen = stack.pop()
        looked += 1
        if looked > patience and table is None:
            table = reachable(space, counts, lengths)
        end = bisect_right(lengths, left, 0, end)
        if not end or (table and left + 1 - (table[end - 1] & ((2 << left) - 1)).bit_length() >= waste):
            continue
        length = lengths[end - 1]
        stack.append((left, end - 1, chosen))
        for _ in range(min(counts[length], left // length)):
            left, chosen = left - length, (*chosen, length)
            stack.append((left, end - 1, chosen))
        if left < waste:
            best, waste = list(chosen), left
    return best, looked


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE) -> list[tuple[int, int]]:
    """``(sequence, offset)`` for each of ``lengths``, all at most ``capacity``."""
    open_pieces: dict[int, list[int]] = {}
    for row, length in enumerate(lengths):
        open_pieces.setdefault(length, []).append(row)
    counts = [0] * (capacity + 1)
    for length, rows in open_pieces.items():
        counts[length] = len(rows)
    there = sorted(open_pieces)
    places, sequence = [(0, 0)] * len(lengths), 0
    while there:
        longest = there[-1]
        counts[longest] -= 1
        offset = 0
        filling = complete(capacity - longest, counts, there)[0] if longest < capacity else []
        for length in [longest, *filling]:
            places[open_pieces[length].pop()] = (sequence, offset)
            offset += length
        for length in filling:
            counts[length] -= 1
        for length in {longest, *filling}:
            if not counts[length]:
                del there[bisect_left(there, length)]
        sequence += 1
    return places


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Pieces are dealt evenly into groups of about ``group_rows``; each group
    leaves at most its last sequences short.  Null texts are empty texts, which
    are one id long.  Equal rows are packed one by one, and an empty table gives
    an empty result.  Columns other than ``key`` and ``text`` are not read."""
    pieces = materialize(cut(docs, tokenizer_file, key, text, length), "packing", "pieces")
    groups = max(1, pieces.count() // group_rows)

    def run(table: pa.Table) -> pa.Table:
        places = pack_lengths(table["length"].to_pylist(), length)
        first = table["part"][0].as_py() << 32
        table = table.append_column("sequence_id", pa.array([first + s for s, _ in places], pa.int64()))
        return table.append_column("offset", pa.array([o for _, o in places], pa.int64())).drop_columns("part")

    kind = pieces.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(run, schema).withColumnRenamed("key", key)
