"""Helpers for micro-batch sinks.

Each micro-batch writes its output into its own folder ``batch_id=<n>``. A
batch that is replayed after a failure (``foreachBatch`` is at-least-once)
finds its folder already committed and writes nothing, so output is never
doubled and nothing is deleted. Readers see the batch id as a partition
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tidings.sinks.tables import committed


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<batch_id>``, unless
    an earlier attempt of the same batch already committed there."""
    target = f"{path}/batch_id={batch_id}"
    if committed(df.sparkSession, target):
        return
    df.write.mode("append").parquet(target)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written under ``path`` with a ``batch_id`` column; empty
    (with ``schema`` plus ``batch_id``) when no batch ran."""
    full = StructType([StructField("batch_id", LongType(), True)] + list(schema.fields))
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], full)
        raise
    return df.select(F.col("batch_id").cast("bigint"),
                     *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str,
                        trigger: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream; by default run it over everything available now and
    stop.

    The checkpoint records the processed input, so running again later
    processes only what arrived since (and a restart after a failure resumes
    where the last committed batch ended). With ``trigger`` (an interval such
    as ``"20 seconds"``) the stream keeps running, one micro-batch per
    interval, and the running query is returned.

    ``state_partitions`` sets the shuffle partitions the query starts with;
    for a new checkpoint that fixes the number of state-store partitions of
    its stateful operators (size it to the state, not to the input).
    """
    writer = writer.option("checkpointLocation", checkpoint)
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if spark and state_partitions else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        if trigger:
            return writer.trigger(processingTime=trigger).start()
        query = writer.trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    query.awaitTermination()
    return query


def run_to_folder(stream: DataFrame, out: str, checkpoint: str,
                  trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write a stream of rows (any stateless rule applied to a stream, such
    as the tone watch, keyword tracking or routing) into per-batch folders
    under ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_until_caught_up(stream.writeStream.foreachBatch(handle), checkpoint, trigger,
                               state_partitions)


def compact(spark: SparkSession, path: str, out: str, schema: StructType,
            files: int | None = None) -> DataFrame:
    """Merge the small per-batch outputs under ``path`` into one table at the
    new folder ``out`` (with ``batch_id``), in ``files`` files or as many as
    the data needs; the batch folders are left as they are."""
    batches = read_batches(spark, path, schema)
    if files:
        batches = batches.repartition(files)
    batches.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
