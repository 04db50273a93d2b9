"""Quality rules as a short-circuit cascade of column expressions.

A document is kept when it fails no rule.  Which rule is tried first changes
nothing in the result but much in the cost: the rules are ordered by how many
documents they reject per second, both measured on a sample, and a ``CASE``
expression stops at the first rule that rejects.  What several rules look at
is measured once per document, before the first rule.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.sampling import bounded_sample

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 1000


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points outside white space."""
    return F.char_length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long")


def n_symbols(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return _let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def n_repeat_words(text: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated hash
    go on to sort their windows by hash; neighbours in that order with equal
    hashes are the repeats, and their start positions give the words covered."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), s - F.get(starts, k - 1)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(pairs: Column) -> Column:
        twins = F.filter(
            pairs,
            lambda p, k: F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False)),
        )
        return _let(F.sort_array(F.transform(twins, lambda p: p["at"])), covered)

    def over(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _let(pairs, repeated)
        )

    def windows(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(found) - (WINDOW - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, F.lit(WINDOW))))
        return F.when(F.size(found) <= WINDOW, F.lit(0).cast("long")).otherwise(_let(hashes, over))

    return _let(words(text), windows)


#: What the rules look at; each is a function of the text.
MEASURES = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}

#: Base rules, then the further ones; each is true for a text to reject.
BASE_RULES = {
    "short": lambda m: m("n_words") < 20,
    "repeats": lambda m: 100 * m("n_repeat_words") > 30 * m("n_words"),
}
FURTHER_RULES = {
    "symbols": lambda m: 10 * m("n_symbols") > m("word_chars"),
    "word_length": lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words")),
    "same_lines": lambda m: 2 * m("n_dup_lines") > m("n_words"),
}
RULES = BASE_RULES | FURTHER_RULES


#: Measures that several rules look at.
SHARED = ("n_words", "word_chars")


def _seconds(work) -> float:
    """The shorter of two runs, so that compiling counts for little."""
    taken = []
    for _ in range(2):
        began = time.perf_counter()
        work()
        taken.append(time.perf_counter() - began)
    return min(taken)


def rule_order(docs: DataFrame, text: str = "text", rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, most rejections per second first.

    Cost and selectivity come from at most ``sample_rows`` texts, drawn from all.
    The cost of starting a job and of the shared measures, which every document
    pays, is left out.  Both only decide the order in which rules are tried,
    never the result."""
    spark = docs.sparkSession
    texts = bounded_sample(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")), sample_rows)
    if not texts:
        return list(rules)
    measured = spark.createDataFrame(texts, "text string").select("text", *[MEASURES[m](F.col("text")).alias(m) for m in SHARED])
    sample = spark.createDataFrame(measured.collect(), measured.schema).coalesce(1)
    start = _seconds(sample.agg(F.count_if(F.col("n_words") < 0)).collect)
    worth = {}
    for name, rule in rules.items():
        fails = rule(lambda measure: F.col(measure) if measure in SHARED else MEASURES[measure](F.col("text")))
        found = sample.agg(F.count_if(fails))
        worth[name] = (found.first()[0] + 0.5) / max(_seconds(found.collect) - start, 0.001)
    return sorted(rules, key=worth.get, reverse=True)


def rejected_by(order: list[str], measure, rules=RULES) -> Column:
    """True for rows that fail a rule, trying them in ``order``."""
    verdict = F.when(rules[order[0]](measure), True)
    for name in order[1:]:
        verdict = verdict.when(rules[name](measure), True)
    return verdict.otherwise(False)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, every measure, ``base_failed`` and ``kept``.

    A null text counts as a text without words, which the base rules reject.
    Equal rows are judged alike, an empty table gives an empty result, and
    columns other than ``key`` and ``text`` are not read."""
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(F.col(key), *[f(whole).alias(name) for name, f in MEASURES.items()])
    base = rejected_by(list(BASE_RULES), F.col, BASE_RULES)
    order = rule_order(docs, text, FURTHER_RULES)
    judged = measured.withColumn("base_failed", base)
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected_by(order, F.col, FURTHER_RULES)))


def keep(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that fail no rule, all columns unchanged.

    A null text counts as a text without words, so it goes.  Equal rows stay or
    go together, and an empty table stays empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    order = rule_order(docs, text)

    def fails(known: Column) -> Column:
        return rejected_by(order, lambda measure: known[measure] if measure in SHARED else MEASURES[measure](whole))

    return docs.where(~_let(F.struct(*[MEASURES[m](whole).alias(m) for m in SHARED]), fails))
