"""Ready-to-run corpus jobs: each takes a session and the folder that holds the
tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import archive, decontamination, extraction, language, mixing, near_duplicates, nearest, packing, surrogates, url_rules, vector_codes
from tickframe.llm.tables import written

#: Which sites a crawl takes; the longest rule that fits decides.
CRAWL_RULES = [
    url_rules.UrlRule("org/", "allow"),
    url_rules.UrlRule("example.org/es/", "block"),
    url_rules.UrlRule("example.org/en/1", "block"),
    url_rules.UrlRule("com/fr/", "allow"),
    url_rules.UrlRule("com/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    found = archive.archived_pages(_table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def private_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its private data replaced, and how much of it there was."""
    replaced, count = surrogates.replace_private_data(_table(spark, folder, "documents"), key="corpus")
    return replaced.select("doc_id", "text", F.col(count).alias("n_replaced"))


def crawl_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a crawl under ``CRAWL_RULES`` takes each page, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), CRAWL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix weighted 3, 1, 2 by source takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, percent=80)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extraction.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, by ten-word phrases."""
    return decontamination.leak_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learns from three
    quarters of them; the other quarter is marked as held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", nearest.whole_components(F.col("embedding")).alias("embedding"))
    return nearest.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all vectors and what they lose, also summed by label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    coded = written(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens.
    ``tokenizer`` defaults to the 49k word vocabulary in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer, end_id=1)
    measured = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack_pieces(measured)
