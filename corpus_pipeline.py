"""Prepare a table of documents for language-model training.

Documents in no language go, one of each near-duplicate group stays, benchmark
passages are cut out, private data is replaced, and the rest is mixed to target
weights by source. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.decontamination import cut_leaks
from tickframe.llm.language import keep_identified, learn_languages
from tickframe.llm.mixing import mixed_documents
from tickframe.llm.near_duplicates import drop_near_duplicates
from tickframe.llm.surrogates import private_data_replaced
from tickframe.llm.tables import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_identified(docs, learn_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return cut_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return private_data_replaced(docs, key="corpus")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2.0)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("private_data", replace_private_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
