"""Nearest vectors, mixing, languages, URL rules and archives, on rows built here.

All texts, hosts and pages are made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekeep.llm import language, mixing, neighbours, url_filter, warc


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)} | {330: [1e-30] * 8, 331: [1e30] * 8}
    odd = [(400, None), (401, [0.0] * 8), (402, [math.nan] * 8), (403, [None] + [1.0] * 7), (404, [math.inf] * 8), (405, [1.0]), (0, vectors[0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 50 == 0, k=5, block_rows=40, query_rows=2).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    for query in (q for q in vectors if q % 50 == 0):
        ranked = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:5]
        for rank, (score, i) in enumerate(ranked, 1):
            assert got.pop((query, rank)) == (i, pytest.approx(score, rel=1e-12))
    assert not got
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_nearest_broadcasts_no_blocks(spark):
    rows = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") + 1.0, F.lit(1.0)).alias("embedding"))
    found = neighbours.nearest(rows, F.col("vec_id") % 2 == 0, k=3, block_rows=20, query_rows=10)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 300


def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), f"s{i % 4}" if i % 5 else None) for i in range(800)]
    return spark.createDataFrame([*rows, (900, None, "s1"), (901, "", "s1"), (902, "a b c", "zz")], "doc_id long, text string, source string")


def test_mix_reaches_its_targets_and_agrees_with_a_rerun(spark):
    rows = mixing.mix(docs(spark), group_rows=20, fan_in=3).collect()
    again = mixing.mix(docs(spark).repartition(7), group_rows=20, fan_in=3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert len(rows) == 803 and all(0 <= r.copies <= 3 for r in rows)
    sizes = {r.source: r.source_size for r in rows}
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["zz"] == 9.0 and all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    for source in sizes:
        taken = sum(r.size * r.copies for r in rows if r.source == source)
        assert abs(taken - targets[source]) <= 60
    assert mixing.take(docs(spark), group_rows=20, fan_in=3).count() == sum(r.copies for r in rows)
    assert mixing.mix(docs(spark).limit(0)).count() == 0


def test_pairs_keep_expected_copies_and_words():
    rng = random.Random(5)
    sizes, p = [900, 40, 300, 300, 7, 120], [0.1, 0.3, 0.6, 0.9, 0.5, 0.25]
    total, runs = [0.0] * len(p), 20_000
    for _ in range(runs):
        open_ones = mixing.settle(sizes, p, rng.random, False)
        assert sum(0 < x < 1 for x in open_ones) <= 1
        assert sum(map(math.prod, zip(sizes, open_ones))) == pytest.approx(sum(map(math.prod, zip(sizes, p))))
        total = [t + x for t, x in zip(total, mixing.settle(sizes, p, rng.random, True))]
    assert [t / runs for t in total] == pytest.approx(p, abs=0.02)


def test_language_follows_text_markup_and_host(spark):
    spoken = {"aa": "kala mano tika sulo", "bb": "brext zwond flirsk gluntz"}
    known = spark.createDataFrame([(t, lang) for lang, t in spoken.items()] * 20, "text string, lang string")
    names, table = language.train(known)
    pages = [(i, "http://a.x.org/1", f"<html lang='aa'><p>{spoken['aa']}</p>") for i in range(20)]
    pages += [(i, "http://b.x.com/1", f"<html lang=bb-XX><p>{spoken['bb']}</p>") for i in range(20, 40)]
    pages += [(40, "http://b.x.com/2", ""), (41, None, spoken["aa"]), (42, None, None), (43, "http://a.x.org/", "<html lang='bb'><script>brext zwond</script>" + spoken["aa"] * 3)]
    rows = {r.page_id: r for r in language.detect(spark.createDataFrame(pages, "page_id long, url string, html string"), names, table).collect()}
    assert {rows[i].lang for i in range(20)} == {"aa"} and {rows[i].lang for i in range(20, 40)} == {"bb"}
    assert rows[40].lang == "bb" and rows[40].text_lang is None
    assert rows[41].lang == "aa" and rows[43].lang == "aa" and rows[42].lang in names


@pytest.mark.parametrize("max_keys", [1_000_000, 40])
def test_url_rules_are_exact(spark, max_keys):
    hosts = [f"h{i}.site{i % 7}.org" for i in range(300)]
    pages = [(i, f"https://{h.upper()}/x/{i}?q#f") for i, h in enumerate(hosts)] + [(900, None), (901, "no address"), (902, "http://h1.site1.org")]
    rules = [("org", "/x/1", "block"), ("site3.org", "/x/", "allow"), ("h5.site5.org", "/", "allow")]
    listed = spark.createDataFrame([(h,) for h in hosts[::3]], "host string")
    found = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"), listed, max_keys=max_keys
    )
    for r in found.collect():
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "block" if r.host in hosts[::3] else "allow")
        assert (r.rule, r.verdict) == (rule, verdict)


def test_archives_give_every_page_back(spark):
    long = "é" * 700
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (9, None, long), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (5, "x\r\ny", None)]
    pages += [(i, f"http://b/{i}", f"<p>{i}</p>" * (i % 90)) for i in range(10, 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.round_trip(table, shard_bytes=9000, file_bytes=2000).collect()}
    assert len(rows) == len(pages)
    for key, _, html in pages:
        payload = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[key].record_type, rows[key].refers_to) == (("revisit", 9) if key in (1, 2) else ("response", None))
        assert rows[key].payload == (None if key in (1, 2) else payload)
    assert warc.round_trip(table.limit(0)).count() == 0


def test_shards_are_even_however_keys_are_spread(spark, tmp_path):
    keys = [*range(500), *(10**6 + i * i for i in range(499)), 10**17]
    pages = spark.createDataFrame([(k, f"http://a/{k}", f"{k} " * 300) for k in keys], "page_id long, url string, html string")
    written = warc.write_archives(pages, f"file://{tmp_path}", shard_bytes=100_000)
    shards = written.groupBy(F.regexp_extract("file", "pages-([0-9]+)", 1)).agg(F.sum("records").alias("records")).collect()
    assert sum(r.records for r in shards) == len(keys)
    assert 10 <= len(shards) and max(r.records for r in shards) <= 2 * len(keys) / len(shards)
