"""Tokens of two tokenizers aligned by the bytes they cover.

Two tokens are linked where their byte ranges end together.  How strongly two
ids belong together is the number of their links in the whole corpus.  These
numbers come from inverted lists: for every pair of ids and every block of
documents, a compressed bitmap of the documents that link it, and further
bitmaps for the binary digits of how often they do.  Population counts give the
numbers of documents and links of a pair, and the same bitmaps carry the pair's
numbers back to its documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.session import materialize

#: Documents of a block at most, and links after which a block ends early.
BLOCK_DOCUMENTS = 65_536
BLOCK_LINKS = 2_000_000
#: Bytes of a bitmap with one bit per document; shorter ones list 16-bit document numbers.
FULL_BITMAP = BLOCK_DOCUMENTS // 8
#: Stretches of text remembered per task; a full memory is emptied, which costs only time.
MEMORY_STRETCHES = 500_000
#: Texts that are encoded together.
BATCH_TEXTS = 256

#: Places where both tokenizers start anew: before a single space between visible characters.
_BETWEEN = re.compile(r"(?<=[\w!-~])(?= [\w!-~])")
_OVER_SPACE = re.compile(r"[\w!-~] ")


#: Columns of the index besides the key.
_INDEX = {
    "block": pa.int64(),
    "document": pa.int32(),
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_links": pa.int64(),
    "groups_sha256": pa.string(),
    "pair": pa.int64(),
    "plane": pa.int32(),
    "bitmap": pa.binary(),
}


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer, by id.

    Such vocabularies write each byte as one character: printable Latin-1
    characters stand for themselves, and all other bytes, in order, for the
    characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, at in vocabulary.items():
        tokens[at] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


def make_aligner(tokenizer_json: str, piece_model: bytes) -> Callable[[list[str]], list[tuple | None]]:
    """A function from texts to ``(A tokens, B tokens, links, groups)``, or ``None`` where bytes differ.

    ``links`` has a 64-bit number per link (A's id, then B's id in the low half);
    ``groups`` lists the ids between places where both end, as text.  No token
    reaches over a single space between visible characters, so each distinct
    stretch between such places is encoded once and remembered."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(tokenizer_json)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=piece_model)
    a_tokens = byte_level_tokens(tokenizer_json)
    pieces = [second.id_to_piece(i) for i in range(len(second))]
    b_tokens = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    if any(_OVER_SPACE.search(token.decode(errors="ignore")) for token in [*a_tokens, *b_tokens]):
        raise ValueError("a token reaches over a space between words")
    known: dict[str, tuple | None] = {}

    def align(stretch: str, a: list[int], b: list[int]) -> tuple | None:
        whole = stretch.encode()
        if b"".join([a_tokens[i] for i in a]) != whole or b"".join([b_tokens[i] for i in b]) != whole:
            return None
        ends, links, groups, end, at, since = {}, [], [], 0, 0, 0
        for k, token in enumerate(a, 1):
            end += len(a_tokens[token])
            ends[end] = k
        end = 0
        for k, token in enumerate(b, 1):
            end += len(b_tokens[token])
            if end in ends:
                links.append(a[ends[end] - 1] << 32 | token)
                groups.append(f"{','.join(map(str, a[at : ends[end]]))}|{','.join(map(str, b[since:k]))};")
                at, since = ends[end], k
        return len(a), len(b), np.array(links, "<i8").tobytes(), "".join(groups).encode()

    def run(texts: list[str]) -> list[tuple | None]:
        if len(known) > MEMORY_STRETCHES:
            known.clear()
        split = [_BETWEEN.split(f" {t}") if t else [] for t in texts]
        new = list(set().union(*split).difference(known))
        a_ids = [e.ids for e in first.encode_batch_fast(new, add_special_tokens=False)]
        b_ids = second.encode([s[1:] for s in new], num_threads=1)
        known.update({s: align(s, a, b) for s, a, b in zip(new, a_ids, b_ids, strict=True)})
        found = []
        for stretches in split:
            own = [known[s] for s in stretches]
            if not own or None in own:
                found.append(None)
                continue
            a, b, links, groups = zip(*own, strict=True)
            found.append((sum(a), sum(b), b"".join(links), b"".join(groups)[:-1]))
        return found

    return run


def bitmaps(links: np.ndarray, documents: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """``(pair, plane, bitmap)`` of a block; ``documents`` are the documents of ``links``, in order.

    Plane 0 holds the documents with the pair, and plane k the k-th binary digit
    of their further links of it."""
    order = np.argsort(links, kind="stable")
    links, documents = links[order], documents[order].astype("<u2")
    new = np.flatnonzero(np.concatenate([[True], (links[1:] != links[:-1]) | (documents[1:] != documents[:-1])]))
    further = np.diff(np.append(new, len(links))) - 1
    links, documents = links[new], documents[new]
    for plane in range(1 + int(further.max()).bit_length()):
        held = (further >> (plane - 1)) & 1 == 1 if plane else slice(None)
        pairs, own = links[held], documents[held]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        for pair, start, end in zip(pairs[starts].tolist(), starts.tolist(), np.append(starts, len(own))[1:].tolist(), strict=True):
            listed = own[start:end].tobytes()
            if len(listed) >= FULL_BITMAP:
                bits = np.zeros(BLOCK_DOCUMENTS, bool)
                bits[own[start:end]] = True
                listed = np.packbits(bits).tobytes()
            yield pair, plane, listed


def members(bitmap: bytes) -> np.ndarray:
    """The documents of a compressed bitmap."""
    if len(bitmap) == FULL_BITMAP:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, "<u2")


def population(bitmap: Column) -> Column:
    """The number of documents in a compressed bitmap."""
    size = F.octet_length(bitmap)
    return F.when(size == FULL_BITMAP, F.bitmap_count(bitmap)).otherwise((size / 2).cast("long"))


def _index(docs: DataFrame, tokenizer_json: str, piece_model: bytes, key: str, text: str) -> DataFrame:
    """A row per document, and a row per bitmap (those with a ``pair``), both with their ``block``.

    Both come from one pass, so that texts are encoded only once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = make_aligner(tokenizer_json, piece_model)
        block, count, links, n_links = TaskContext.get().partitionId() << 32, 0, [], 0
        key_type = pa.null()

        def filled(names: tuple[str, ...], rows: list[tuple], **columns: pa.Array) -> pa.RecordBatch:
            """Rows of the columns ``names`` and ``columns``; all others are null."""
            columns |= {n: pa.array(x, _INDEX[n]) for n, x in zip(names, zip(*rows, strict=True), strict=True)}
            kinds = {"key": key_type, **_INDEX}
            return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(len(rows), kinds[n])) for n in kinds], names=list(kinds))

        def close() -> Iterator[pa.RecordBatch]:
            if n_links:
                owners = np.repeat(np.arange(count), [len(own) for own in links])
                found = bitmaps(np.concatenate(links), owners)
                while part := [(block, *x) for x in islice(found, 20_000)]:
                    yield filled(("block", "pair", "plane", "bitmap"), part)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part, rows = batch.slice(at, BATCH_TEXTS), []
                for found in align(part.column(1).to_pylist()):
                    if count == BLOCK_DOCUMENTS or n_links >= BLOCK_LINKS:
                        yield from close()
                        block, count, links, n_links = block + 1, 0, [], 0
                    n_a, n_b, own, groups = found or (0, 0, b"", b"")
                    links.append(np.frombuffer(own, "<i8"))
                    rows.append((block, count, n_a, n_b, len(links[-1]), hashlib.sha256(groups).hexdigest() if groups else ""))
                    count, n_links = count + 1, n_links + len(links[-1])
                yield filled(("block", "document", "n_a", "n_b", "n_links", "groups_sha256"), rows, key=part.column(0))
        yield from close()

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    fields = "block long, document int, n_a long, n_b long, n_links long, groups_sha256 string, pair long, plane int, bitmap binary"
    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, {fields}")


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every document with its aligned tokens, and every pair of linked ids.

    Tokenizer A is the byte-level tokenizer of ``tokenizer_file`` and encodes
    each text after a space; B is the model of ``piece_file``, which adds that
    space itself.  Strings of special tokens in a text are plain text.

    Documents: ``key, n_a, n_b`` (tokens), ``n_links`` (places where tokens of
    both end; each closes a group), ``groups_sha256`` (digest of the groups'
    ids), ``n_best`` (links whose pair has the most links of all with its B id,
    ties included) and ``count_sum`` (the links of each link's pair, summed up).
    Texts that are null, empty or that a tokenizer alters have no tokens: their
    numbers are 0 and the digest is empty.

    Pairs: ``a_id, b_id, documents, links, best``.

    Repeated rows count as often as they occur; other columns are not read."""
    with open(tokenizer_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        index = materialize(_index(docs, first.read(), second.read(), key, text), "token_alignment", "index")
    postings = index.where("pair is not null").select("block", "pair", "plane", "bitmap")
    # Blocks hold different documents, so the counts of a pair's bitmaps add up.
    size, first_plane = population(F.col("bitmap")), F.col("plane") == 0
    counts = postings.groupBy("pair").agg(
        F.sum(F.when(first_plane, size).otherwise(0)).alias("documents"),
        F.sum(F.when(first_plane, size).otherwise(size * F.expr("shiftleft(1L, plane - 1)"))).alias("links"),
    )
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # A window holds at most as many pairs as A has ids.
    most = F.max("links").over(Window.partitionBy(b_id))
    pairs = materialize(counts.withColumn("best", F.col("links") == most), "token_alignment", "pairs")

    def total(documents: pa.Table, found: pa.Table) -> pa.Table:
        counts, best = np.zeros(documents.num_rows, np.int64), np.zeros(documents.num_rows, np.int64)
        own = [members(x) for x in found["bitmap"].to_pylist()]
        if own:
            plane = found["plane"].to_numpy()
            times = np.left_shift(1, np.maximum(plane - 1, 0), dtype=np.int64)
            sizes, at = [len(x) for x in own], np.concatenate(own)
            np.add.at(counts, at, np.repeat(times * found["links"].to_numpy(), sizes))
            np.add.at(best, at, np.repeat(times * found["best"].to_numpy(), sizes))
        at = documents["document"].to_numpy()
        kept = documents.select(["key", "n_a", "n_b", "n_links", "groups_sha256"])
        return kept.append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(counts[at]))

    documents = index.where("pair is null").drop("pair", "plane", "bitmap")
    scored = postings.join(pairs.select("pair", "links", "best"), "pair")
    scored = scored.select(F.col("block").alias("part"), "plane", "bitmap", "links", "best")
    kind = index.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = documents.groupBy("block").cogroup(scored.groupBy("part")).applyInArrow(total, schema)
    named = pairs.select(F.shiftright("pair", 32).cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "documents", "links", "best")
    return found.withColumnRenamed("key", key), named
