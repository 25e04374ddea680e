"""Preparation of a training corpus, stage by stage.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; its result
is written as Parquet before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamwise.llm.bpe import encode_documents
from streamwise.llm.exact_dedup import drop_copies
from streamwise.llm.mixing import mix_sources, repeating_weights
from streamwise.llm.near_dedup import drop_near_duplicates
from streamwise.llm.quality import THRESHOLD, labels_to_learn, score_quality, train_quality_model
from streamwise.llm.tables import documents, keep


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, train_quality_model(docs, labels_to_learn(spark, base_dir)))
    return scored.where(scored["score"] >= THRESHOLD).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mix_sources(docs, repeating_weights(3, 1, 2))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_version),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents below ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
