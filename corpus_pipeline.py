"""From raw documents to packed training sequences.

The stages drop documents of low quality, then those that fail the quality rules, then all but
one of each group of near copies, and pack what is left. Each stage's result is written as
Parquet, and the next one reads it.

    from corpus_pipeline import run
    run(spark, "/data/corpus")     # a folder with documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsentiment.llm.near_duplicates import without_near_duplicates
from textsentiment.llm.packing import pack_documents
from textsentiment.llm.quality_model import good_documents
from textsentiment.llm.quality_rules import kept_by_rules
from textsentiment.llm.storage import read_corpus, stored


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality trees, fitted on the labelled ones, score as good."""
    return good_documents(docs, read_corpus(spark, sf_dir, "labels", "doc_id", "quality"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the text rules and the rules for their host."""
    return kept_by_rules(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return without_near_duplicates(docs, from_files=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
