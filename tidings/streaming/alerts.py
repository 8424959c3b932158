"""Alert streams.

Two modes:

* **Per batch** (``run_alert_stream``): events and mentions arrive on two
  streams that are tagged and unioned into one query, so both sides of a
  micro-batch are seen together (``run_log_alert_stream`` does the same from
  one subscription to the message log that carries both topics). In each batch, critical events are
  confirmed by the batch's qualified mentions; a batch with no mentions at
  all sends every critical event unconfirmed. Events and mentions meet only
  within one batch. Per-batch counts of events, mentions, critical events and
  alerts are recorded next to the alerts.
* **Event time** (``run_event_time_alerts``): both streams are watermarked
  and joined on event id within a time bound (a left-semi stream-stream
  join). Alerts are appended by event id, so each event is alerted once
  however the rows fall into batches and however late an id comes again, and
  the checkpoint makes restarts safe. There is no no-mention fallback in this mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidings.functions.columns import at_or_beyond
from tidings.functions.joins import bounded_broadcast
from tidings.operators import alerts as ops
from tidings.session import work_dir
from tidings.sinks.messages import alert_message, blocks_of, event_block
from tidings.sinks.tables import append_new, write_snapshot
from tidings.sources import log as logsrc
from tidings.streaming.batches import run_until_caught_up, write_batch
from tidings.streaming.log import TOPICS

EVENT_COLUMNS = ["globaleventid", "isrootevent", "eventcode", "avgtone",
                 "actiongeo_countrycode", "sourceurl", "dateadded"]
MENTION_COLUMNS = ["globaleventid", "eventtimedate", "mentiontimedate", "mentiontype",
                   "confidence", "mentiondoctone"]

ALERT_SCHEMA = StructType([StructField("eventid", LongType()), StructField("country", StringType()),
                           StructField("url", StringType())])
COUNT_SCHEMA = StructType([StructField("kind", StringType()), StructField("n", LongType())])


def tag_and_union(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """One stream of both inputs with a ``kind`` column (``event`` or
    ``mention``), keeping only the columns the alert rule reads."""
    e = events.select(F.lit("event").alias("kind"), *EVENT_COLUMNS)
    m = mentions.select(F.lit("mention").alias("kind"), *MENTION_COLUMNS)
    return e.unionByName(m, allowMissingColumns=True)


def write_alert_batch(batch: DataFrame, dim: DataFrame, out: str, batch_id: int) -> None:
    """Write one batch's alerts to ``out/alerts``, send them as messages to
    ``out/messages``, and write its counts of events, mentions, critical rows
    and alerts to ``out/counts``.

    A batch can be a whole backlog, so it is read once: the few rows that can
    make an alert are stored, and events and mentions are counted in passing.
    A single mention of any kind switches the fallback off.
    """
    seen = Observation()
    event = F.col("kind") == "event"
    telling = F.when(event, F.col("isrootevent") & at_or_beyond("avgtone", 9)).otherwise(ops.is_qualified())
    rows = batch.observe(seen, F.count_if(event).alias("events"), F.count_if(~event).alias("mentions")).where(telling)
    path = f"{work_dir(batch.sparkSession, 'alert_batch')}/rows"
    rows.write.parquet(path)
    rows = batch.sparkSession.read.schema(batch.schema).parquet(path)
    critical = ops.critical_events(rows.where(event), dim)
    alerts = (ops.confirmed_alerts(critical, ops.qualified_mentions(rows.where(~event))) if seen.get["mentions"]
              else ops.unconfirmed_alerts(critical))
    write_batch(alerts, f"{out}/alerts", batch_id)
    alerts = batch.sparkSession.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts/batch_id={batch_id}")
    write_batch(alert_message(alerts), f"{out}/messages", batch_id)
    counts = {**seen.get, "critical": critical.count(), "alerts": alerts.count()}
    write_batch(batch.sparkSession.createDataFrame(list(counts.items()), COUNT_SCHEMA).coalesce(1), f"{out}/counts", batch_id)


def run_alert_stream(events: DataFrame, mentions: DataFrame, dim: DataFrame, out: str,
                     checkpoint: str, trigger: str | None = None,
                     state_partitions: int | None = None):
    """Per-batch alerts to ``out/alerts`` and per-batch counts (events,
    mentions, critical, alerts) to ``out/counts``."""
    dim = bounded_broadcast(dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_alert_batch(batch, dim, out, batch_id)

    return run_until_caught_up(tag_and_union(events, mentions).writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)


def run_log_alert_stream(log: DataFrame, dim: DataFrame, out: str, checkpoint: str,
                         trigger: str | None = None,
                         state_partitions: int | None = None):
    """Per-batch alerts from one stream of the message log carrying both the
    event and the mention topic (a single subscription, so a micro-batch
    holds whatever both topics delivered since the last one). Messages are
    decoded per batch, once and only as far as the rule needs them; torn
    messages are left out. Writes ``out/alerts`` and ``out/counts`` as
    ``run_alert_stream`` does.
    """
    dim = bounded_broadcast(dim)
    topics = {name: (topic, [field for field in layout if field[1] in EVENT_COLUMNS + MENTION_COLUMNS], wire)
              for name, (topic, layout, wire) in TOPICS.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = logsrc.decode_once(batch, topics).where("outcome <> 'rejects'")
        kind = F.when(F.col("outcome") == "events", "event").otherwise("mention").alias("kind")
        events = [F.col(f"events.{name}") for name in EVENT_COLUMNS if name not in MENTION_COLUMNS]
        mentions = [F.col(f"mentions.{name}") for name in MENTION_COLUMNS if name not in EVENT_COLUMNS]
        eventid = F.coalesce("events.globaleventid", "mentions.globaleventid").alias("globaleventid")
        write_alert_batch(decoded.select(kind, eventid, *events, *mentions), dim, out, batch_id)

    return run_until_caught_up(log.writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)


def run_event_time_alerts(events: DataFrame, mentions: DataFrame, dim: DataFrame, out: str,
                          checkpoint: str, watermark: str = "30 minutes",
                          match_within: str = "15 minutes", trigger: str | None = None,
                          state_partitions: int | None = None):
    """Alerts matched by event time across batches, each event id once.

    A qualified mention confirms an event when its event time lies within
    ``match_within`` of the event's publication slot. State on both sides is
    dropped once the watermark passes, so it stays bounded on an endless
    stream.
    """
    critical = (ops.critical_events(events.withWatermark("dateadded", watermark), dim,
                                    keep=("dateadded",)))
    qualified = (ops.qualified_mentions(mentions)
                 .select(F.col("globaleventid").alias("m_id"), F.col("eventtimedate").alias("m_time"))
                 .withWatermark("m_time", watermark))
    cond = F.expr(f"eventid = m_id AND m_time >= dateadded - INTERVAL {match_within} "
                  f"AND m_time <= dateadded + INTERVAL {match_within}")
    confirmed = critical.join(qualified, cond, "left_semi").select("eventid", "country", "url")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # An id can be published again long after: what was alerted is looked up in the sink.
        first = F.min(F.struct("country", "url")).alias("alert")
        fresh = write_snapshot(batch.groupBy("eventid").agg(first).select("eventid", "alert.*"),
                               f"{work_dir(batch.sparkSession, 'event_time_batch')}/alerts")
        append_new(fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                   .withColumn("event_block", event_block()), f"{out}/alerts", ["eventid"],
                   partition_by="event_block", partition_values=blocks_of(fresh))

    return run_until_caught_up(confirmed.writeStream.outputMode("append").foreachBatch(handle),
                               checkpoint, trigger, state_partitions)

