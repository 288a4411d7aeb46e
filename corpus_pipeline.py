"""From raw documents to training shards: drop toxic texts, near copies and benchmark leaks, mix, and shard.

``run(spark, data_dir)`` reads ``documents`` from a data folder and applies the
stages in turn. Each stage gets the rows that its predecessor kept, written as
Parquet in the shared work folder, so a lost executor never repeats a stage.
All stages but the last return the columns of ``documents``; the last adds the
shard and each document's place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontamination, mixing, sharding, simhash, toxicity
from quarry.llm.batches import staged
from quarry.llm.queries import NEAR_BITS, NEAR_WORDS, SOURCE_WEIGHTS, held_out
from quarry.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below 0.5 for toxicity; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, NEAR_WORDS, NEAR_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without a benchmark passage."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to reach its share of the mix."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` (eight of near-equal bytes) and ``slot``, the place within the shard."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
