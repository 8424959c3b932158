"""Ingesting feed files as they land in a folder.

The folder is watched with the ``binaryFile`` stream source; every
micro-batch lands the new files' events or mentions (typed rows, rejected
lines, quarantined archives) with the same keyed appends as the batch job,
and the checkpoint remembers which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidings.schemas import EVENT_LAYOUT, MENTION_LAYOUT
from tidings.sources import feeds
from tidings.streaming.batches import run_until_caught_up

#: The schema the binaryFile source produces; a stream must state it exactly.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])

KINDS = {"events": (feeds.EVENT_FILES, EVENT_LAYOUT),
         "mentions": (feeds.MENTION_FILES, MENTION_LAYOUT)}


def stream_landed_files(spark: SparkSession, folder: str, glob: str = "*.zip",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` (recursively) as a stream of
    ``(path, modification_time, length, content)``."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def run_feed_ingest(files: DataFrame, kind: str, out: str, checkpoint: str,
                    trigger: str | None = None,
                    state_partitions: int | None = None):
    """Land each micro-batch of new ``kind`` files (``events`` or
    ``mentions``) into ``out``."""
    from tidings.plans.feeds import land_feed

    ending, layout = KINDS[kind]

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_feed(batch, ending, layout, out, kind)

    return run_until_caught_up(files.writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)
