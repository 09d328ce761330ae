"""From raw documents to a sharded training mix, one stage after another.

Each stage is a function (spark, documents, folder of tables) -> DataFrame. Its
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.llm import decontamination, language_id, mixing, sharding, simhash_dedup
from careflow.llm.storage import stored


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose language is not clear."""
    return language_id.with_known_language(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.without_benchmark_items(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mixing.mixed_documents(documents)


def deal_to_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Shuffle the mix into shards; adds the columns shard and slot."""
    return sharding.sharded(documents, ["doc_id", "text"])


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.lower().replace(" ", "-"))
    return documents
