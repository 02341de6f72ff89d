"""From raw documents to training shards, in five stages.

Each stage works on all documents that the stage before it kept, and its result
is written before the next one starts, so a lost executor costs one stage at
most. All stages but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm import curriculum, decontamination, near_duplicates, repetition, sharding
from sensorflow.llm.store import stored
from sensorflow.session import configure


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return repetition.passing(documents)


def near_duplicate_removal(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    configure(spark)
    return near_duplicates.one_of_each_group(documents)


def benchmark_decontamination(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    configure(spark)
    return decontamination.without_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mixing(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights, in training order."""
    return curriculum.mixed(documents)


def sharding_by_mixture(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the shard and the slot in it; every shard has the same mixture."""
    return sharding.interleaved(documents).select("row.*", "shard", "slot")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicate_removal),
    ("decontamination", benchmark_decontamination),
    ("source_mix", source_mixing),
    ("sharding", sharding_by_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    documents = configure(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), f"stage-{name}")
    return documents
