"""Streaming jobs over stored tables read as streams.

Each job reads its tables as streams of landed files, runs the stream until
it has caught up (``availableNow``), and returns the result from the sink it
wrote under a fresh run folder of the shared work area (with its checkpoint
beside it). The same functions in ``tidings.streaming`` run unchanged against
a live source.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import alerts as alert_ops
from tidings.operators.dimensions import cache_lookup, release_lookup
from tidings.plans.alerts import CONFIRMED_ALERTS_SQL, CRITICAL_EVENTS_SQL
from tidings.plans.alerts import confirmed_alerts as confirmed_alerts_job
from tidings.plans.feeds import stored_table
from tidings.schemas import EVENT_LAYOUT, MENTION_LAYOUT
from tidings.session import work_dir
from tidings.sinks.messages import alert_message, blocks_of, decode_alert_messages, publish
from tidings.sinks.tables import write_snapshot
from tidings.sources import feeds
from tidings.sources.tables import read_table, stream_table
from tidings.streaming import alerts as alert_streams
from tidings.streaming import counts as count_streams
from tidings.streaming import log as log_streams
from tidings.streaming.batches import read_batches
from tidings.streaming.fallback import ALERTS, run_fallback_alerts
from tidings.streaming.feeds import run_feed_ingest

# Running counts per first-actor place country, blank and NULL as "".
STREAM_COUNTRY_COUNTS_SQL = """
SELECT coalesce(actor1geo_countrycode, '') AS country, count(*) AS n FROM news_events GROUP BY 1
"""

# The same over root events only.
STREAM_ROOT_COUNTRY_COUNTS_SQL = """
SELECT coalesce(actor1geo_countrycode, '') AS country, count(*) AS n FROM news_events
WHERE isrootevent GROUP BY 1
"""

# Events per 15-minute window of publication time and country.
WINDOWED_COUNTRY_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(dateadded) / 900) * 900) AS window_start,
       coalesce(actor1geo_countrycode, '') AS country, count(*) AS n
FROM news_events GROUP BY 1, 2
"""

# Events, mentions and critical event rows seen by the alert stream.
BATCH_COUNTS_SQL = f"""
SELECT 'events' AS kind, count(*) AS n FROM news_events
UNION ALL SELECT 'mentions', count(*) FROM event_mentions
UNION ALL SELECT 'critical', count(*) FROM ({CRITICAL_EVENTS_SQL}) c
"""

# Confirmed alerts as the decoded fields of the messages sent.
PUBLISH_ALERTS_SQL = f"""
SELECT CAST(eventid AS VARCHAR) AS eventid, country, url FROM ({CONFIRMED_ALERTS_SQL}) a
"""


# Alerts confirmed in time, and those of events that no article mentions in time.
ALERT_FALLBACK_STREAM_SQL = f"""
WITH d AS (SELECT globaleventid AS id, min(dateadded) + INTERVAL 15 MINUTE AS deadline FROM news_events GROUP BY 1),
m AS (SELECT d.id, count(*) AS n, bool_or(coalesce(confidence >= 80 AND mentiontype = 1 AND mentiontimedate = eventtimedate
                                                   AND abs(mentiondoctone) >= 9, false)) AS confirmed
      FROM event_mentions e JOIN d ON e.globaleventid = d.id AND e.mentiontimedate <= d.deadline GROUP BY 1)
SELECT DISTINCT c.eventid, c.country, c.url, m.n IS NOT NULL AS confirmed
FROM ({CRITICAL_EVENTS_SQL}) c JOIN d ON c.eventid = d.id LEFT JOIN m ON c.eventid = m.id
WHERE m.confirmed OR m.n IS NULL AND d.deadline < greatest((SELECT max(dateadded) FROM news_events),
                                                           (SELECT max(mentiontimedate) FROM event_mentions))
"""


def _typed_sql(json_key: str, dtype: str) -> str:
    text = f"NULLIF(json_extract_string(j, '$.{json_key}'), '')"
    if dtype == "timestamp":
        return f"try_strptime({text}, '%Y%m%d%H%M%S')"
    if dtype == "date":
        return f"CAST(try_strptime({text}, '%Y%m%d') AS DATE)"
    if dtype == "boolean":
        return f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END"
    if dtype == "string":
        return text
    return f"TRY_CAST({text} AS {'INTEGER' if dtype == 'int' else dtype.upper()})"


def _records_sql(topic: str, layout) -> str:
    cols = ", ".join(f"{_typed_sql(w, t)} AS {n}" for w, n, t in layout)
    return (f'SELECT "partition", "offset", {cols} FROM (SELECT "partition", "offset", '
            f"decode(value) AS j FROM topic_log WHERE topic = '{topic}') "
            f"WHERE json_valid(j) AND json_type(j) = 'OBJECT'")


# Typed mention rows decoded from the mention messages of the log.
STREAM_MENTION_RECORDS_SQL = _records_sql("feed.mentions", MENTION_LAYOUT)

# Typed event rows decoded from the event messages of the log.
STREAM_RECORDS_SQL = _records_sql("feed.events", EVENT_LAYOUT)


def _state_partitions(spark: SparkSession) -> int:
    """Shuffle (and state-store) partitions for the stream jobs: their state
    is small and bounded (countries, or join state under a watermark), so
    one partition per core is enough whatever the session default."""
    return spark.sparkContext.defaultParallelism


def _streams(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """The tables as streams. A batch takes all files that have landed: alerts
    depend on which events and mentions share a batch, so a limit on files
    would change them."""
    return [stream_table(spark, tables_dir, n) for n in names]


@contextmanager
def _dim(spark: SparkSession, tables_dir: str) -> Iterator[DataFrame]:
    """The scale-and-name lookup, kept in memory while a stream runs."""
    dim = alert_ops.event_scale_dim(read_table(spark, tables_dir, "event_scale"),
                                    read_table(spark, tables_dir, "event_codes"))
    name = f"event_scale_dim_{uuid4().hex[:12]}"
    try:
        yield cache_lookup(dim, name)
    finally:
        release_lookup(spark, name)


def _run_alert_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> str:
    run = work or work_dir(spark, "alert_stream")
    events, mentions = _streams(spark, tables_dir, "news_events", "event_mentions")
    with _dim(spark, tables_dir) as dim:
        alert_streams.run_alert_stream(events, mentions, dim, run, f"{run}/_checkpoint",
                                       state_partitions=_state_partitions(spark))
    return run


def stream_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per-batch alerts of the event and mention streams:
    ``(batch_id, eventid, country, url)``."""
    run = _run_alert_stream(spark, tables_dir, work)
    return read_batches(spark, f"{run}/alerts", alert_streams.ALERT_SCHEMA)


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, mentions and critical event rows seen by the alert stream,
    summed over its batches (recorded per batch in the run's counts table)."""
    run = _run_alert_stream(spark, tables_dir)
    counts = read_batches(spark, f"{run}/counts", alert_streams.COUNT_SCHEMA)
    kinds = spark.createDataFrame([("events",), ("mentions",), ("critical",)], "kind string")
    return (kinds.join(counts.groupBy("kind").agg(F.sum("n").alias("n")), "kind", "left")
            .select("kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def log_alert_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Alerts from one subscription to the message log, decided batch by batch
    and sent to the notification topic: ``(eventid, country, url)``."""
    run = work or work_dir(spark, "log_alert_stream")
    (log,) = _streams(spark, tables_dir, "topic_log")
    with _dim(spark, tables_dir) as dim:
        alert_streams.run_log_alert_stream(log, dim, run, f"{run}/_checkpoint",
                                           state_partitions=_state_partitions(spark))
    return (read_batches(spark, f"{run}/alerts", alert_streams.ALERT_SCHEMA)
            .select("eventid", "country", "url").distinct())


def stream_feed_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Typed mention rows landed as the stored feed files arrive, each file once."""
    run = work or work_dir(spark, "arrivals")
    (files,) = _streams(spark, tables_dir, "feed_archives")
    run_feed_ingest(files, "mentions", run, f"{run}/_checkpoint",
                    state_partitions=_state_partitions(spark))
    return stored_table(spark, f"{run}/mentions", feeds.ingested_schema(MENTION_LAYOUT))


def event_time_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Alerts matched by event time across batches, each event id once."""
    run = work or work_dir(spark, "event_time_alerts")
    events, mentions = _streams(spark, tables_dir, "news_events", "event_mentions")
    with _dim(spark, tables_dir) as dim:
        alert_streams.run_event_time_alerts(events, mentions, dim, run, f"{run}/_checkpoint",
                                            state_partitions=_state_partitions(spark))
    return read_batches(spark, f"{run}/alerts", alert_streams.ALERT_SCHEMA).drop("batch_id")


def alert_fallback_stream(spark: SparkSession, tables_dir: str, wait: str = "15 minutes",
                          work: str | None = None) -> DataFrame:
    """Alerts that wait for confirmation: ``(eventid, country, url, confirmed)``,
    unconfirmed where no article mentions the event in time."""
    run = work or work_dir(spark, "alert_fallback")
    events, mentions = _streams(spark, tables_dir, "news_events", "event_mentions")
    with _dim(spark, tables_dir) as dim:
        run_fallback_alerts(events, mentions, dim, run, f"{run}/_checkpoint", wait,
                            state_partitions=_state_partitions(spark))
    return spark.read.schema(ALERTS).parquet(f"{run}/alerts").select("eventid", "country", "url", "confirmed")


def stream_country_counts(spark: SparkSession, tables_dir: str, root_only: bool = False) -> DataFrame:
    """Running event counts per first-actor place country over the stream."""
    run = work_dir(spark, "country_counts")
    (events,) = _streams(spark, tables_dir, "news_events")
    count_streams.run_country_counts(events, f"{run}/counts", f"{run}/_checkpoint",
                                     root_only=root_only,
                                     state_partitions=_state_partitions(spark))
    return count_streams.latest_counts(spark, f"{run}/counts")


def stream_root_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of root events per first-actor place country."""
    return stream_country_counts(spark, tables_dir, root_only=True)


def windowed_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per 15-minute publication window and country, late rows included."""
    run = work_dir(spark, "window_counts")
    (events,) = _streams(spark, tables_dir, "news_events")
    count_streams.run_window_counts(events, f"{run}/counts", f"{run}/_checkpoint",
    state_partitions=_state_partitions(spark))
    return count_streams.summed_window_counts(spark, f"{run}/counts")


def publish_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch country counts published as discovery messages:
    ``(batch_id, topic, value)``."""
    run = work_dir(spark, "discover")
    (events,) = _streams(spark, tables_dir, "news_events")
    count_streams.run_country_messages(events, f"{run}/messages", f"{run}/_checkpoint",
    state_partitions=_state_partitions(spark))
    return read_batches(spark, f"{run}/messages", count_streams.MESSAGE_SCHEMA)


def _log_records(spark: SparkSession, tables_dir: str, kind: str, work: str | None) -> DataFrame:
    run = work or work_dir(spark, f"log_{kind}")
    (log,) = _streams(spark, tables_dir, "topic_log")
    log_streams.run_topic_records(log, kind, run, f"{run}/_checkpoint",
    state_partitions=_state_partitions(spark))
    return spark.read.parquet(f"{run}/{kind}").drop("batch_id")


def stream_mention_records(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Typed mention rows decoded from the log read as a stream."""
    return _log_records(spark, tables_dir, "mentions", work)


def stream_records(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Typed event rows decoded from the log read as a stream."""
    return _log_records(spark, tables_dir, "events", work)


def log_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole log as typed events, mentions, raw knowledge-graph
    lines and rejects; returns the rows landed per table."""
    run = work_dir(spark, "log_tables")
    (log,) = _streams(spark, tables_dir, "topic_log")
    log_streams.run_log_to_tables(log, run, f"{run}/_checkpoint",
    state_partitions=_state_partitions(spark))
    parts = [spark.read.parquet(f"{run}/{t}").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(t).alias("table"), "n") for t in ("events", "mentions", "gkg", "rejects")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_alerts(spark: SparkSession, tables_dir: str, topic: str = "notify",
                   work: str | None = None) -> DataFrame:
    """Confirmed alerts sent as JSON messages to a notification folder
    (a rerun with the same ``work`` folder sends nothing twice); returns the
    decoded fields of the messages sent."""
    target = f"{work or work_dir(spark, 'notify')}/messages"
    alerts = write_snapshot(confirmed_alerts_job(spark, tables_dir), f"{work_dir(spark, 'notify')}/alerts")
    messages = alert_message(alerts, topic)
    publish(messages, target, ["eventid", "country", "url"], blocks=blocks_of(alerts))
    return decode_alert_messages(spark.read.schema(messages.schema).parquet(target))


