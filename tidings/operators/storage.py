"""Sizes and counts of the landed feed files and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.columns import feed_kind

MIB = 1048576


def topic_message_count(log: DataFrame) -> DataFrame:
    """Messages ever written per topic: ``max(offset) + 1`` per partition,
    summed over the topic's partitions.

    Expired messages count, since they lie below the retained offsets. A
    partition with no retained message is invisible.
    """
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    return ends.groupBy("topic").agg(F.sum("end").cast("bigint").alias("n"))


def storage_by_schema(files: DataFrame) -> DataFrame:
    """Storage per feed kind, in MiB rounded half up to one decimal.

    Summed as exact integers and divided as decimals, so the rounding does
    not depend on binary floating point.
    """
    total = F.sum("length").cast("decimal(38,0)")
    return (files.groupBy(feed_kind("path").alias("table_schema"))
            .agg(F.round(total / F.lit(MIB).cast("decimal(38,0)"), 1).cast("double")
                 .alias("size_mb")))
