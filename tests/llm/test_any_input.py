"""Odd inputs that once were slow, failed or were left out.  All of them are made up."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tablekeep.llm import language, mixing, personal_data
from tablekeep.llm.sampling import bounded_sample


@pytest.mark.parametrize(
    ("work", "text"),
    [
        (personal_data.find_patterns, "1" * 1_000_000 + "..."),
        (language.visible, "<script>" * 100_000),
        (language.visible, "<!-- <style>" * 100_000),
        (language.visible, "<" * 1_000_000),
    ],
)
def test_long_texts_take_no_time(work, text):
    began = time.process_time()
    work(text)
    assert time.process_time() - began < 5


def test_visible_text_equals_one_expression():
    markup = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>|&#?\w+;", re.S | re.I)
    pieces = ["<script>", "</SCRIPT >", "<style a=b>", "</style>", "<!--", "-->", "<p>", "a", "<", ">", "&amp;", "&", "\n", "<scripts>"]
    for n in range(3000):
        html = "".join(pieces[(n * 7919 + k * k * 31 + n // (k + 1)) % len(pieces)] for k in range(n % 12))
        assert language.visible(html) == markup.sub(" ", html)


def test_languages_without_labelled_texts(spark):
    names, table = language.train(spark.createDataFrame([], "text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.x/", "<p>some words</p>"), (2, None, None)], "page_id long, url string, html string")
    assert [(r.lang, r.text_lang) for r in language.detect(pages, names, table).collect()] == [("und", None)] * 2


def test_samples_reach_the_last_rows(spark):
    drawn = [r.id for r in bounded_sample(spark.range(20_000), 2000)]
    assert len(set(drawn)) == len(drawn) > 1900 and min(drawn) < 200 and max(drawn) > 19_800


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, f"s{i % 3}", "a b c", i, -i, 2, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies long, n_rows long, _key int, Mix string")
    taken = mixing.take(docs)
    assert taken.columns == docs.columns and taken.where(F.col("copies") != F.col("doc_id")).isEmpty()
    assert taken.count() == mixing.mix(docs).agg(F.sum("copies")).first()[0]
