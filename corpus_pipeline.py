"""The corpus pipeline: from raw documents to a clean, mixed and tokenized training corpus.

Each stage takes the documents that the stage before it returned, as a Parquet table, and
returns those it keeps or changes. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm import bpe, near_copies, quality_outliers, secret_scan, source_mix
from gaugeworks.llm.corpus import corpus_table
from gaugeworks.session import new_warehouse


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_outliers.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets within the texts; every document stays."""
    return secret_scan.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources meet their target weights."""
    return source_mix.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids and the text they decode to."""
    return bpe.tokenized_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``; each stage's table is written to the shared warehouse."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = new_warehouse(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
