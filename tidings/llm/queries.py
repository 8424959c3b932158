"""Jobs over a folder of stored tables, with production settings.

Each takes ``(spark, tables_dir)`` and returns one row per document unless its
description says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import decontamination, markov, mixing, quality, sharding, simhash, substrings, warc, whitening
from tidings.llm import language as languages
from tidings.llm import toxicity as severity
from tidings.llm.storage import stored
from tidings.session import work_dir
from tidings.sources.tables import read_table

#: Weights of the sources, in turn, and the share of all words the mix has.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
MAX_COPIES = 2.0
SHARDS = [f"shard-{k:03d}" for k in range(64)]


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rule verdicts and host verdicts of all documents."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot and shard of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return sharding.place(docs, SHARDS).select("doc_id", "slot", "shard")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_COPIES)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def _fold(modulus: int) -> Column:
    """The remainder by which documents are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents")
    model = languages.fit(docs.where(_fold(5) != 0))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"), languages.predicted(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain: one row for each document and item."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and grade of every document, learned from the labelled ones.

    Grade 0 is a text that isn't toxic. A toxic text has grade 1, and grade 2
    if it was also marked as being of low quality, with nothing to redeem it.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", (F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))).alias("grade"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    model = severity.fit(texts.join(labels, "doc_id"), text_hash="text_hash")
    return (docs.select("doc_id", severity.graded(model)("text").alias("found"))
            .select("doc_id", (F.col("found.grade") > 0).alias("is_toxic"), "found.grade", "found.severity"))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents, learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = markov.train(docs.where(_fold(7) != 2))
    return markov.score_texts(docs.withColumn("held_out", _fold(7) == 2), model, ["doc_id", "held_out"])


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that occur earlier in the corpus."""
    return substrings.without_repeats(read_table(spark, tables_dir, "documents"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captures of all pages, written to WARC archives and assembled from them again: one row for each page."""
    archives = f"{work_dir(spark, 'web_archive')}/archives"
    warc.write_archives(read_table(spark, tables_dir, "pages"), archives)
    return warc.captured_pages(warc.captures(stored(warc.read_archives(spark, archives), "records")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of all embeddings: one row for each vector and component."""
    return whitening.whitened(read_table(spark, tables_dir, "embeddings"))
