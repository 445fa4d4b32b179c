"""Prepare a document corpus for training: reject bad documents, drop near copies, pack the rest.

Each stage works on all that the one before it kept, and its result is written to
the shared checkpoint folder and read again. A stage that gets no rows gives none.
Without any labelled good document, the classifier has nothing to learn from and
keeps everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import jaccard_join, packing, quality_classifier, quality_rules
from stratus.llm.staging import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    return quality_rules.passing(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, learned from labelled documents among them, takes for good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_classifier.passing(docs, quality_classifier.fitted(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The `documents` table after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
