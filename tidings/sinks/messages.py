"""Publishing messages: to Kafka, or to a folder that acts as a topic log.

Folder sinks are idempotent: a message whose id columns are already stored is
not written again, so a rerun (or a replayed micro-batch) sends nothing
twice. Kafka is at-least-once; messages carry a key so consumers can drop
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sinks.tables import append_new


#: Event ids per block of a message folder. Ids are assigned in
#: increasing order, so a block covers a stretch of time.
EVENT_BLOCK = 1_000_000


def event_block(eventid: str | F.Column = "eventid") -> F.Column:
    """The id block of an event id (``eventid div EVENT_BLOCK``)."""
    c = F.col(eventid) if isinstance(eventid, str) else eventid
    return F.floor(c / F.lit(EVENT_BLOCK)).cast("bigint")


def blocks_of(df: DataFrame, eventid: str = "eventid") -> list[int]:
    """The distinct id blocks of a small frame of alerts."""
    return [r[0] for r in df.select(event_block(eventid).alias("b")).distinct().collect()]


def publish(messages: DataFrame, target: str, ids: list[str], fmt: str = "parquet",
            options: dict[str, str] | None = None, blocks: list[int] | None = None) -> None:
    """Send ``(topic, key, value, ...)`` rows to ``target``.

    For ``fmt="kafka"`` only ``topic``, ``key`` and ``value`` are sent, with
    the broker options given. For a folder, rows whose ``ids`` are already
    stored are skipped and the rest appended in one atomic job. With
    ``blocks`` (the event-id blocks of the messages), the folder is
    partitioned by block and the check reads only those blocks.
    """
    if fmt == "kafka":
        key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
        writer = messages.select("topic", key.alias("key"), F.col("value").cast("binary")) \
            .write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if blocks is None:
        append_new(messages, target, ids, fmt=fmt)
        return
    append_new(messages.withColumn("event_block", event_block()), target, ids, fmt=fmt,
               partition_by="event_block", partition_values=blocks)


def read_messages(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)


def alert_message(alerts: DataFrame, topic: str = "notify", extra: tuple[str, ...] = ()) -> DataFrame:
    """Alerts as messages: a JSON object of ``eventid`` (decimal text),
    ``country``, ``url`` (NULL as JSON null) and ``extra`` columns, keyed by event id."""
    value = F.to_json(F.struct(F.col("eventid").cast("string").alias("eventid"),
                               F.col("country"), F.col("url"), *extra),
                      {"ignoreNullFields": "false"})
    return alerts.select(F.lit(topic).alias("topic"), F.col("eventid").cast("string").alias("key"),
                         value.alias("value"), "eventid", "country", "url")


ALERT_FIELDS = "eventid string, country string, url string"


def decode_alert_messages(messages: DataFrame) -> DataFrame:
    """The fields of alert messages, all as strings."""
    return messages.select(F.from_json("value", ALERT_FIELDS).alias("m")).select("m.*")


def write_routed(messages: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write ``(topic, value)`` messages into one sub-folder per topic.

    Rows are sorted by topic within each task rather than shuffled by topic,
    so a topic holding a large share of all messages is still written by
    every task in parallel.
    """
    (messages.sortWithinPartitions("topic").write.format(fmt).mode("append")
     .partitionBy("topic").save(folder))
