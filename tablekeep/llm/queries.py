"""The operators applied to whole tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm import (
    language,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    secret_scan,
    token_alignment,
    url_filter,
    vector_codes,
    warc,
)
from tablekeep.llm.spans import count_of, digest, listed
from tablekeep.session import read_table


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures and whether the quality rules keep it."""
    return quality.judge(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes.

    The copies of a document with several equal rows are dealt over these rows."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    rows = mixed.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    rows = rows.withColumn("copies", F.floor((F.col("copies") + F.col("n_rows") - F.col("row")) / F.col("n_rows")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file())


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and places of the secrets in it."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    counts = [count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, digest(F.col("spans")).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector, by id."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


#: Rules as (host, path, verdict), and parts of host names that mark advertising and spam.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SPAM_NAMES = r"(^|[.-])(ads|bets|casino|pills|spam)([.-]|$)"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address with the rule that fits it and the verdict.

    Hosts of the corpus with a telling name make up the list of blocked hosts."""
    pages = read_table(spark, folder, "pages")
    hosts = pages.select(url_filter.host_of(F.col("url")).alias("host")).where(F.col("host").rlike(SPAM_NAMES)).distinct()
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, hosts)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives written for it."""
    return warc.round_trip(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its language; the text model is trained on labelled ``documents``."""
    names, table = language.train(read_table(spark, folder, "documents"))
    return language.detect(read_table(spark, folder, "pages"), names, table)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and places of the personal data in it."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    counts = [count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, digest(F.col("spans")).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


#: Phrases that name a licence on their own, as plain words.
LICENCE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its licence notices and how freely it may be used."""
    found = licences.find_licences(read_table(spark, folder, "documents"), LICENCE_PHRASES)
    base = F.filter("notices", lambda n: n["base"])
    places = F.transform(base, lambda n: n["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda n: n["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its codes, their errors and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings"))
    entries = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.withColumn("codebooks_sha256", F.lit(hashlib.sha256(entries.encode()).hexdigest()))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its tokens aligned between a byte-level and a piece tokenizer."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    documents, _ = token_alignment.align_tokens(read_table(spark, folder, "documents"), *files)
    return documents.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
