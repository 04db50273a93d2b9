"""Aligned tokens against a direct alignment of whole texts.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablekeep.llm import token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
WORDS = ["the", "Tokens", " ", "  ", "\n", "\t", " ", " ", "don't", "'s", "!?", "1234", "é", "naïve", "日本語", "🙂", "<|endoftext|>", "<s>", "_x", "a-b", "́", "ﬁ", "مرحبا", ",", ". "]


def texts() -> list[str | None]:
    rng = random.Random(4)
    made = ["".join(rng.choice(WORDS) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    return [*made, None, "", " ", "   ", "▁", "a▁b", "x " * 3000, "y" * 5000, made[0], made[0]]


def aligned(text: str | None, a_model: Tokenizer, a_tokens: list[bytes], b_model: SentencePieceProcessor) -> tuple | None:
    """``(A ids, B ids, links, groups)`` of a whole text, token by token."""
    if not text:
        return None
    a, b = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
    a_bytes = [a_tokens[i] for i in a]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return None
    a_ends, b_ends = (np.cumsum([len(x) for x in own]).tolist() for own in (a_bytes, b_bytes))
    links, groups, start = [], [], [0, 0]
    for end in sorted({*a_ends} & {*b_ends}):
        i, k = a_ends.index(end), b_ends.index(end)
        links.append((a[i], b[k]))
        groups.append("|".join(",".join(map(str, x)) for x in (a[start[0] : i + 1], b[start[1] : k + 1])))
        start = [i + 1, k + 1]
    return a, b, links, ";".join(groups)


@pytest.mark.parametrize("block_links", [2_000_000, 700])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        a_tokens = token_alignment.byte_level_tokens(file.read())
    expected = {i: aligned(t, a_model, a_tokens, b_model) for i, t in enumerate(texts())}
    counts, holders = Counter(), defaultdict(set)
    for i, found in expected.items():
        for link in found[2] if found else ():
            counts[link] += 1
            holders[link].add(i)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    rows = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").selectExpr("*", "1 AS block", "'' AS pair")
    documents, pairs = token_alignment.align_tokens(rows.repartition(3), *FILES)
    found = {r.doc_id: r for r in documents.collect()}
    assert found.keys() == expected.keys()
    for i, r in found.items():
        a, b, links, groups = expected[i] or ([], [], [], None)
        own = [(counts[link], most[link[1]]) for link in links]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_links, r.groups_sha256) == (len(a), len(b), len(links), digest)
        assert (r.n_best, r.count_sum) == (sum(n == m for n, m in own), sum(n for n, _ in own))
    assert {((r.a_id, r.b_id), r.documents, r.links) for r in pairs.collect()} == {(p, len(holders[p]), n) for p, n in counts.items()}


def test_full_bitmaps_and_planes():
    links = np.concatenate([np.full(60_000, 7), np.full(5, 9)])
    documents = np.concatenate([np.arange(60_000), [3, 3, 3, 3, 8]])
    found = {(pair, plane): bitmap for pair, plane, bitmap in token_alignment.bitmaps(links, documents)}
    assert len(found[7, 0]) == token_alignment.FULL_BITMAP
    assert (token_alignment.members(found.pop((7, 0))) == np.arange(60_000)).all()
    assert {k: token_alignment.members(x).tolist() for k, x in found.items()} == {(9, 0): [3, 8], (9, 1): [3], (9, 2): [3]}


def test_no_documents(spark):
    documents, pairs = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert documents.count() == pairs.count() == 0
