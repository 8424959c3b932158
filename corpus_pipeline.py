"""From raw documents to a sharded training mix.

The stages run one after the other, each on everything that the one before it
kept. Every stage takes ``(spark, docs, tables_dir)``; its result is stored and
read again, so a lost executor never repeats an earlier stage. All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import decontamination, language, mixing, sharding, simhash
from tidings.llm.queries import MAX_COPIES, MIX_SHARE, SHARDS, SOURCE_WEIGHTS
from tidings.llm.storage import stored
from tidings.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    found = language.predicted(language.fit(docs))
    return (docs.select(F.struct("*").alias("doc"), found("text").alias("found"))
            .where(F.col("found.lang") != language.UNDETERMINED).select("doc.*"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.first_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take(docs, SOURCE_WEIGHTS, MIX_SHARE, MAX_COPIES)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the slot and shard they belong to."""
    return sharding.place(docs, SHARDS)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of stored tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
