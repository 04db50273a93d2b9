"""Licence notices against a plain search, and expressions against their meaning.

All texts are made up for these tests."""

import random
import re

import pytest

from tablekeep.llm import licences

PHRASES = {"a b": "first", "b a b": "second", "é a": "third"}


def plain(text: str) -> tuple[int, list[tuple[int, str]]]:
    """The number of words and the places of PHRASES, by comparing every window."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    found = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    return len(words), sorted(found)


def test_notices_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "B", "é", "É", " ", ", ", "\n", "[", "\x7f", "9"]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "a b", "a b", "a b " * 50_000, " a b", "a" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS key", "'x' AS labels", "2 AS notices")
    found = licences.find_licences(rows, PHRASES).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, places = plain(texts[r.doc_id] or "")
        assert (r.n_words, sorted((n.word, n.label) for n in r.notices if n.base)) == (n_words, places)
    assert licences.find_licences(rows.limit(0), PHRASES).count() == 0


@pytest.mark.parametrize(
    ("text", "labels", "freedom", "read"),
    [
        ("MIT", {"mit"}, 1.0, "MIT"),
        ("MIT and GPL-3.0-only", {"mit", "gpl-3"}, 0.5, "MIT and GPL-3.0-only"),
        ("GPL-2.0+ OR MIT AND CC-BY-NC-4.0", {"gpl-2", "mit", "cc-by-nc"}, 0.5, "GPL-2.0+ OR MIT AND CC-BY-NC-4.0"),
        ("(GPL-2.0-only OR MIT) AND CC-BY-NC-4.0 */", {"gpl-2", "mit", "cc-by-nc"}, 0.25, "(GPL-2.0-only OR MIT) AND CC-BY-NC-4.0"),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl-2", "mit"}, 0.75, "GPL-2.0-only WITH Classpath-exception-2.0 AND MIT"),
        ("MIT This file is free", {"mit"}, 1.0, "MIT"),
        ("MIT OR", {"mit"}, 1.0, "MIT"),
        ("MIT AND (ISC OR (", {"mit", "isc"}, 1.0, "MIT AND (ISC"),
        ("MIT ) OR ISC", {"mit"}, 1.0, "MIT"),
        ("Own-1.0", set(), 0.0, "Own-1.0"),
    ],
)
def test_expressions(text, labels, freedom, read):
    terms, end = licences.read_expression(text)
    assert (terms.labels, terms.freedom, text[:end]) == (labels, freedom, read)


def test_deep_and_missing_expressions():
    assert licences.read_expression("") is licences.read_expression("OR MIT") is licences.read_expression("((") is None
    deep = "(" * 100_000 + "MIT" + " OR ISC)" * 100_000
    assert licences.read_expression(deep) == (licences.Terms(frozenset({"mit", "isc"}), 1.0), len(deep))


def test_tags_are_followed_by_expressions(spark):
    texts = ["# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport x", 'é "license-expression": "GPL-3.0-or-later"', "All rights reserved.", "nothing"]
    rows = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {}).collect()}
    assert [(rows[i].labels, rows[i].freedom) for i in range(4)] == [(["apache-2", "mit"], 1.0), (["gpl-3"], 0.5), (["all-rights-reserved"], 0.0), ([], 0.0)]
    assert rows[0].expressions[0].expression == "Apache-2.0 OR MIT" and rows[0].expressions[0].word == 3
