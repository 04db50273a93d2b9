"""Licence notices and licence expressions in texts.

One automaton finds all notice phrases and identifier tags in a single pass over
a text's words.  The expression after a tag (``MIT OR GPL-2.0-only WITH
Classpath-exception-2.0``) is read and evaluated with two stacks, so that no
depth of brackets is too deep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How freely a text under a licence may be used.
PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, UNKNOWN = 1.0, 0.75, 0.5, 0.25, 0.0

#: Licence identifiers without version suffixes such as ``-only``: label and freedom.
LICENCES = {
    "0bsd": ("0bsd", PERMISSIVE),
    "agpl-3.0": ("agpl-3", COPYLEFT),
    "apache-2.0": ("apache-2", PERMISSIVE),
    "bsd-2-clause": ("bsd-2", PERMISSIVE),
    "bsd-3-clause": ("bsd-3", PERMISSIVE),
    "bsl-1.0": ("bsl-1", PERMISSIVE),
    "cc-by-4.0": ("cc-by", PERMISSIVE),
    "cc-by-nc-4.0": ("cc-by-nc", RESTRICTED),
    "cc-by-nd-4.0": ("cc-by-nd", RESTRICTED),
    "cc-by-sa-4.0": ("cc-by-sa", COPYLEFT),
    "cc0-1.0": ("cc0", PERMISSIVE),
    "epl-2.0": ("epl-2", WEAK_COPYLEFT),
    "gpl-2.0": ("gpl-2", COPYLEFT),
    "gpl-3.0": ("gpl-3", COPYLEFT),
    "isc": ("isc", PERMISSIVE),
    "lgpl-2.1": ("lgpl-2.1", WEAK_COPYLEFT),
    "lgpl-3.0": ("lgpl-3", WEAK_COPYLEFT),
    "mit": ("mit", PERMISSIVE),
    "mpl-2.0": ("mpl-2", WEAK_COPYLEFT),
    "unlicense": ("unlicense", PERMISSIVE),
    "zlib": ("zlib", PERMISSIVE),
}
FREEDOM = dict(LICENCES.values())

#: Notice phrases, as the words of a text are written here: lower case, no punctuation.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "boost software license version 1 0": "bsl-1",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "cc0",
    "gnu affero general public license version 3": "agpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 3": "lgpl-3",
    "mozilla public license version 2": "mpl-2",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
}
#: Words that announce a licence expression.
TAGS = ("spdx license identifier", "license expression")

_SPACES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_BEFORE = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_SUFFIX = re.compile(r"(-only|-or-later|\+)$")
_RANK = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """The licences that an expression names and the freedom that it leaves."""

    labels: frozenset[str]
    freedom: float


def licence(name: str) -> Terms:
    """The terms of one licence identifier; an unknown one gives no freedom and no label."""
    label, freedom = LICENCES.get(_SUFFIX.sub("", name.lower()), (None, UNKNOWN))
    return Terms(frozenset([label] if label else []), freedom)


def combine(operator: str, a: Terms, b: Terms) -> Terms:
    """With ``or`` the reader may choose the freer side; with ``and`` both sides bind.

    An exception (``with``) loosens a copyleft licence by one step."""
    if operator == "with":
        return Terms(a.labels, WEAK_COPYLEFT if a.freedom == COPYLEFT else a.freedom)
    return Terms(a.labels | b.labels, (max if operator == "or" else min)(a.freedom, b.freedom))


def read_expression(text: str, at: int = 0) -> tuple[Terms, int] | None:
    """The terms of the licence expression that starts at ``at``, and its end.

    ``with`` binds closest, then ``and``, then ``or``.  The expression ends
    before the first word that cannot continue it; an operator without a right
    side and brackets that stay open are ignored.  ``None`` if there is none."""
    values: list[Terms] = []
    waiting: list[str] = []
    complete = end = 0  # operators that have their right side, and where the last operand ended

    def settle(rank: int) -> None:
        while waiting and _RANK.get(waiting[-1], 0) >= rank:
            right = values.pop()
            values.append(combine(waiting.pop(), values.pop(), right))

    operand = True  # whether one comes next
    while found := _TOKEN.match(text, at):
        word = found[1].lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in _RANK and word != ")":
            values.append(licence(word))
            operand, complete, end = False, len(waiting), found.end()
        elif not operand and word in _RANK:
            settle(_RANK[word])
            complete = len(waiting)
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            settle(1)
            waiting.pop()
            complete, end = len(waiting), found.end()
        else:
            break
        at = found.end()
    if not values:
        return None
    del waiting[complete:]
    while waiting:
        settle(1)
        if waiting:
            waiting.pop()  # a bracket that stays open
    return values[0], end


def make_scanner(phrases: dict[str, str]) -> ahocorasick.Automaton:
    """An automaton of ``phrases``, notices and tags over UTF-8 bytes, with a space on either side of each word."""
    found = ahocorasick.Automaton()
    for phrase in {*phrases, *NOTICES, *TAGS}:
        label = phrases.get(phrase) or NOTICES.get(phrase)
        found.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase.count(" ") + 1, label, phrase in phrases, phrase in TAGS))
    found.make_automaton()
    return found


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict], list[dict]]:
    """The number of words, the notices and the licence expressions of a UTF-8 text."""
    spaced = text.lower().translate(_SPACES)
    words = spaced.split()
    line = b" %b " % b" ".join(words)
    notices, expressions = [], []
    seen = count = 0
    plain, ends = "", None
    for at, (length, label, base, tag) in automaton.iter(line.decode("latin-1")):
        count += line.count(b" ", seen, at)
        seen = at
        if label:
            notices.append({"label": label, "word": count - length, "words": length, "base": base})
        if tag:
            if ends is None:
                letters = np.frombuffer(spaced + b" ", np.uint8) != 32
                ends = np.flatnonzero(letters[:-1] & ~letters[1:]) + 1
                plain = text.decode("latin-1")
            start = _BEFORE.match(plain, int(ends[count - 1])).end()
            if found := read_expression(plain, start):
                terms, end = found
                expressions.append({"expression": plain[start:end], "word": count, "labels": sorted(terms.labels), "freedom": terms.freedom})
    return len(words), notices, expressions


_NOTICE = pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int32()), ("base", pa.bool_())])
_EXPRESSION = pa.struct([("expression", pa.string()), ("word", pa.int64()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())])


def find_licences(docs: DataFrame, phrases: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key, n_words, notices, expressions, labels, freedom``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII;
    case counts only beyond A-Z.  ``phrases`` maps phrases of such words, joined
    by single spaces, to labels; places of these are marked ``base``, and every
    place counts, overlapping ones too.  ``word`` is the number of a notice's
    first word, or of the first after a tag.  ``labels`` has the distinct labels
    in order.  ``freedom`` is that of the strictest notice or expression, 0
    where none is found.

    A null text is an empty one, with no words and no notices.  Repeated rows
    give repeated results; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = make_scanner(phrases)
        for batch in batches:
            found = [scan(t.as_py() or b"", automaton) for t in batch.column(1)]
            counts, notices, expressions = zip(*found, strict=True) if found else ((), (), ())
            arrays = [pa.array(counts, pa.int64()), pa.array(notices, pa.list_(_NOTICE)), pa.array(expressions, pa.list_(_EXPRESSION))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["key", "n_words", "notices", "expressions"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    found = source.mapInArrow(
        run,
        f"key {kind}, n_words long, notices array<struct<label:string,word:long,words:int,base:boolean>>, "
        "expressions array<struct<expression:string,word:long,labels:array<string>,freedom:double>>",
    )
    freedom = F.create_map(*[F.lit(x) for pair in FREEDOM.items() for x in pair])
    strictest = F.array_min(
        F.concat(
            F.transform("notices", lambda n: F.coalesce(F.try_element_at(freedom, n["label"]), F.lit(UNKNOWN))),
            F.transform("expressions", lambda e: e["freedom"]),
        )
    )
    labels = F.concat(F.transform("notices", lambda n: n["label"]), F.flatten(F.transform("expressions", lambda e: e["labels"])))
    return found.select(
        F.col("key").alias(key),
        "n_words",
        "notices",
        "expressions",
        F.array_sort(F.array_distinct(labels)).alias("labels"),
        F.coalesce(strictest, F.lit(UNKNOWN)).alias("freedom"),
    )
