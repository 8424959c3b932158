"""The partitioned message log: reading it and decoding its messages.

Event and mention messages are JSON objects from wire field names (exact
case) to strings; knowledge-graph messages are raw lines. Decoding uses
``from_json`` with the wire schema and a corrupt-record column, so torn JSON
and values that are not JSON objects of strings are set aside as rejects
instead of failing the job, and then types the fields like the feed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidings.functions.columns import typed_record, with_column_once
from tidings.schemas import (EVENT_LAYOUT, EVENT_WIRE_SCHEMA, LOG_SCHEMA, MENTION_LAYOUT,
                             MENTION_WIRE_SCHEMA)

EVENTS_TOPIC = "feed.events"
MENTIONS_TOPIC = "feed.mentions"
GKG_TOPIC = "feed.gkg"
CORRUPT = "_corrupt_record"

_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_PAIR = rf"\s*+{_STRING}\s*+:\s*+{_STRING}\s*+"
#: A JSON object whose values are all strings, with nothing around it.
FLAT_OBJECT = rf"^\s*+\{{(?:\s*+|{_PAIR}(?:,{_PAIR})*+)\}}\s*+$"


def read_log_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """The log as a stream from the earliest retained offset.

    ``fmt="kafka"`` subscribes with the given options; any file format reads
    a folder of ``(topic, partition, offset, key, value, timestamp)`` rows.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in LOG_SCHEMA])
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def _parse(log: DataFrame, topic: str, wire: StructType) -> DataFrame:
    schema = StructType(list(wire.fields) + [StructField(CORRUPT, StringType(), True)])
    parsed = F.from_json(F.col("value").cast("string"), schema,
                         {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    messages = log.filter(F.col("topic") == topic).select(
        "topic", "partition", "offset", "value", "timestamp")
    return (with_column_once(messages, "m", parsed)
            .withColumn("_ok", F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull()
                        & F.col("value").cast("string").rlike(FLAT_OBJECT)))


def decode_messages(log: DataFrame, topic: str, layout, wire: StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows (with ``partition`` and ``offset``) and rejected messages
    (``topic, partition, offset, value, reason``) of one topic."""
    parsed = _parse(log, topic, wire)
    accepted = parsed.filter("_ok").select(
        "partition", "offset", *typed_record(lambda i, w: F.col("m").getField(w), layout))
    rejected = parsed.filter(~F.col("_ok")).select(
        "topic", "partition", "offset", "value", F.lit("not a JSON object").alias("reason"))
    return accepted, rejected


def decode_once(log: DataFrame, topics: dict, raw_topic: str | None = None) -> DataFrame:
    """All topics of a log decoded in one pass, one row per message.

    ``topics`` maps a name to ``(topic, layout, wire schema)``. ``outcome`` is
    that name for an accepted message, whose typed fields are in the struct
    column of the same name; it is ``raw`` for messages of ``raw_topic`` and
    ``rejects``, with a ``reason``, for torn ones. Both keep their ``value``.
    """
    text, outcome = F.col("value").cast("string"), F.lit("rejects")
    rows = (log.select("topic", "partition", "offset", "value")
            .filter(F.col("topic").isin([topic for topic, *_ in topics.values()] + [raw_topic] * bool(raw_topic))))
    for name, (topic, _, wire) in topics.items():
        schema = StructType([*wire.fields, StructField(CORRUPT, StringType(), True)])
        parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
        rows = with_column_once(rows, f"_{name}", F.when((F.col("topic") == topic) & text.rlike(FLAT_OBJECT), parsed))
        accepted = F.col(f"_{name}").isNotNull() & F.col(f"_{name}.{CORRUPT}").isNull()
        outcome = F.when(accepted, name).otherwise(outcome)
    outcome = F.when(F.col("topic") == raw_topic, "raw").otherwise(outcome) if raw_topic else outcome
    kept = F.col("outcome").isin("raw", "rejects")
    return rows.withColumn("outcome", outcome).select(
        "topic", "partition", "offset", "outcome", F.when(kept, F.col("value")).alias("value"),
        F.when(F.col("outcome") == "rejects", F.lit("not a JSON object")).alias("reason"),
        *(F.when(F.col("outcome") == name, F.struct(*typed_record(lambda i, w: F.col(f"_{name}").getField(w), layout)))
          .alias(name) for name, (_, layout, _) in topics.items()))


def event_records(log: DataFrame) -> DataFrame:
    """Typed event rows of the event topic; repeats kept."""
    return decode_messages(log, EVENTS_TOPIC, EVENT_LAYOUT, EVENT_WIRE_SCHEMA)[0]


def mention_records(log: DataFrame) -> DataFrame:
    """Typed mention rows of the mention topic; repeats kept."""
    return decode_messages(log, MENTIONS_TOPIC, MENTION_LAYOUT, MENTION_WIRE_SCHEMA)[0]


def raw_records(log: DataFrame, topic: str = GKG_TOPIC) -> DataFrame:
    """``(partition, offset, value)`` of a raw-line topic, bytes unchanged."""
    return log.filter(F.col("topic") == topic).select("partition", "offset", "value")
