"""A training corpus from raw documents, stage by stage.

Poor documents go, then exact copies, then near copies; the rest is mixed to target weights
and encoded. Each stage is written as Parquet before the next one reads it, so a lost executor
or a stopped run never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import bpe, exact_copies, mixing, near_copies, quality
from shelfwise.llm.storage import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, quality.training_labels(spark, tables))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of texts linked by at least 80 % common shingles."""
    return near_copies.drop_near_copies(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated so that their sources meet the target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document of the mix."""
    encoded = bpe.encode_documents(docs, bpe.vocabulary_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
