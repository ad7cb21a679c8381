"""Prepare the ``documents`` table for training, one saved stage after the other.

Each stage takes all rows that the one before it kept and returns the columns of
``documents``.  Its result is written to the shared checkpoint folder as Parquet and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.common import read_corpus
from cardwatch.llm.contamination import without_benchmark
from cardwatch.llm.exact_dedup import without_copies
from cardwatch.llm.language_id import with_known_language
from cardwatch.llm.mixing import mixed
from cardwatch.llm.shingle_join import first_of_groups
from cardwatch.session import fresh_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language."""
    return with_known_language(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% of their five-word shingles."""
    return first_of_groups(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_benchmark(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources reach their target weights."""
    return mixed(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from ``documents`` by all stages."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus-stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
