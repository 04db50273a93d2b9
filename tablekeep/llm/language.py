"""Languages of web pages, from text, markup, address and host together.

Four sources of evidence are combined by Bayes' rule: the likelihood of the
text under a model of letter sequences, the language that the markup declares,
the address's suffix, and what the other pages of the host are written in.
How far declarations can be trusted is estimated from all pages; priors of hosts
are smoothed by those of their domain, suffix and the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.sampling import bounded_sample
from tablekeep.llm.skew import lookup
from tablekeep.llm.url_filter import host_of
from tablekeep.session import materialize

#: Where markup starts; what a script, a style or a comment holds is no text either.
MARKUP = re.compile(r"(<script\b|<style\b|<!--)|<[^<>]*>|&#?\w+;", re.I)
TAG = re.compile(r"<[^<>]*>")
ENDS = {"<script": re.compile(r"</script\s*>", re.I), "<style": re.compile(r"</style\s*>", re.I), "<!--": re.compile("-->")}
TABLE_BITS = 16
#: A text counts as this many independent letter sequences at most: neighbours overlap.
TEXT_WEIGHT = 30.0
#: A prior counts as this many pages of the level below it.
PRIOR_PAGES = 5.0
TRAINING_ROWS = 4000


def visible(html: str) -> str:
    """The text of a page, with a space for each piece of markup.

    A script, style or comment that is never closed is an ordinary tag.  Its end
    is looked for only once in a page."""
    parts, start, at, open_ended = [], 0, 0, set()
    while found := MARKUP.search(html, at):
        end = found.end()
        if kind := (found[1] or "").lower():
            closed = None if kind in open_ended else ENDS[kind].search(html, end)
            if not closed:
                open_ended.add(kind)
                closed = TAG.match(html, found.start())
            if not closed:
                at = found.start() + 1
                continue
            end = closed.end()
        parts.append(html[start : found.start()])
        start = at = end
    return " ".join([*parts, html[start:]])


def sequences(text: str) -> np.ndarray:
    """Table places of all sequences of three bytes in the lower-case words of ``text``."""
    words = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    letters = np.frombuffer(f" {words} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    mixed = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - TABLE_BITS)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each letter sequence in each of them.

    At most ``rows`` labelled rows, drawn from all of them, are used.  Without
    any, the only language is ``und``, undetermined."""
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts: dict[str, np.ndarray] = {}
    for row in bounded_sample(known, rows):
        found = np.bincount(sequences(row["text"]), minlength=1 << TABLE_BITS)
        counts[row["lang"]] = counts.get(row["lang"], 0.5) + found
    if not counts:
        return ["und"], np.zeros((1 << TABLE_BITS, 1), np.float32)
    names = sorted(counts)
    table = np.stack([counts[x] for x in names], axis=1)
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _declared(html: Column) -> Column:
    """The language that the ``html`` element declares, without its region; else empty."""
    found = F.regexp_extract(html, r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def _score(pages: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Replace ``html`` by ``text``: the log-likelihood of the text in each language, 0 without text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for html in batch["html"].to_pylist():
                places = sequences(visible(html or ""))
                mean = table[places].mean(axis=0, dtype=np.float64) if len(places) > 1 else np.zeros(len(names))
                scores.append((mean * min(len(places), TEXT_WEIGHT)).tolist())
            rest = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(scores, pa.list_(pa.float64()))], names=[*rest.schema.names, "text"])

    kept = [f for f in pages.schema if f.name != "html"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return pages.mapInArrow(run, f"{schema}, text array<double>")


def _normal(logs: Column) -> Column:
    """Probabilities from log-likelihoods."""

    def shifted(values: Column) -> Column:
        top = F.array_max(values)
        return F.transform(values, lambda x: F.exp(x - top))

    def divided(values: Column) -> Column:
        return F.transform(values, lambda x: x / F.aggregate(values, F.lit(0.0), lambda a, b: a + b))

    return F.transform(F.array(F.transform(F.array(logs), shifted)[0]), divided)[0]


def detect(
    pages: DataFrame,
    names: list[str],
    table: np.ndarray,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Per row of ``pages``: ``key, lang, probability, text_lang, declared``.

    ``names`` and ``table`` come from ``train``.  ``text_lang`` is what the text alone
    suggests, null without any text.  A page without text, declaration or known
    host gets the corpus's most common language.  Null markup and addresses count as empty.
    Equal rows are judged alike."""
    every = range(len(names))
    pages = pages.select(
        F.col(key).alias("key"), host_of(F.col(url)).alias("host"), _declared(F.col(html)).alias("declared"), F.col(html).cast("string").alias("html")
    )
    pages = _score(pages, names, table).withColumn("p", _normal(F.col("text")))
    known = F.when(F.col("declared").isin(names), F.col("declared")).otherwise("")
    pages = pages.withColumn("known", known).withColumn("suffix", F.substring_index("host", ".", -1))
    pages = materialize(pages.withColumn("domain", F.substring_index("host", ".", -2)), "language", "pages")
    sums = [F.sum(F.col("p")[k]).alias(f"s{k}") for k in every]

    # Declarations: how often each is seen with each language of the text.
    # One row per known language, and one for all others.
    seen = pages.groupBy("known").agg(*sums).collect()
    counts = np.array([[r[f"s{k}"] for k in every] for r in seen] or np.zeros((1, len(names)))) + 0.5
    trust = np.log(counts / counts.sum(axis=0))
    whole = counts.sum(axis=0) / counts.sum()
    logs = F.array(*[F.lit(0.0)] * len(names))
    for row, values in zip(seen, trust.tolist(), strict=False):
        logs = F.when(F.col("known") == row["known"], F.array(*map(F.lit, values))).otherwise(logs)

    # Priors, from the whole corpus down to the host.  Each level adds its own
    # pages to its parent's shares, so a host with few pages follows its domain.
    hosts = pages.groupBy("host", "domain", "suffix").agg(*sums, F.count("*").alias("n"))
    levels = materialize(hosts, "language", "hosts")
    parent = F.array(*map(F.lit, whole.tolist()))
    for level in ("suffix", "domain"):
        shares = levels.groupBy(level).agg(*[F.sum(f"s{k}").alias(f"t{k}") for k in every], F.sum("n").alias("m"))
        if level == "domain":
            shares = shares.withColumn("suffix", F.substring_index("domain", ".", -1)).join(above, "suffix").drop("suffix")
            parent = F.col("suffix_prior")
        prior = F.array(*[(F.col(f"t{k}") + PRIOR_PAGES * parent[k]) / (F.col("m") + PRIOR_PAGES) for k in every])
        above = shares.select(level, prior.alias(f"{level}_prior"))
    levels = materialize(levels.join(above, "domain").drop("domain", "suffix").withColumn("count", F.col("n")), "language", "priors")
    pages = lookup(pages, levels, "host", "n", "key")

    # A page does not vote on itself.
    others = [F.col(f"s{k}") - F.col("p")[k] + PRIOR_PAGES * F.col("domain_prior")[k] for k in every]
    host = F.array(*[F.log(F.greatest(x, F.lit(1e-9)) / (F.col("count") - 1 + PRIOR_PAGES)) for x in others])
    fused = _normal(F.zip_with(F.zip_with("text", host, lambda a, b: a + b), logs, lambda a, b: a + b))
    best = lambda p: F.get(F.array(*map(F.lit, names)), F.array_position(p, F.array_max(p)).cast("int") - 1)
    has_text = F.array_max("text") < 0
    return pages.withColumn("fused", fused).select(
        F.col("key").alias(key), best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"), F.when(has_text, best(F.col("p"))).alias("text_lang"), "declared"
    )
