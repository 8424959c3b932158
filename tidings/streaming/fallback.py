"""Alerts that wait for confirmation, and go out unconfirmed if no article comes in time.

What a micro-batch says about each event id (when it was first published,
first mentioned and first mentioned by a qualified article) is appended to a
table, one row per id however many mentions it has. An alert that isn't
decided yet waits in the snapshot of its batch, so a batch reads what waits
and, of the history, only the blocks of event ids it concerns. Nothing is kept
in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.joins import bounded_broadcast
from tidings.operators import alerts as ops
from tidings.session import work_dir
from tidings.sinks.messages import alert_message, blocks_of, event_block
from tidings.sinks.tables import append_new, write_snapshot
from tidings.streaming.alerts import tag_and_union
from tidings.streaming.batches import run_until_caught_up, write_batch

FACTS = ("eventid long, added timestamp, mentioned timestamp, qualified timestamp, latest timestamp, "
         "batch_id long, event_block long")
ALERTS = "eventid long, country string, url string, confirmed boolean"
KEY = ["eventid", "country", "url"]


def facts_of(batch: DataFrame) -> DataFrame:
    """First publication, first mention and first qualified mention of each event id, and its latest time."""
    mentioned = F.col("mentiontimedate")
    return batch.groupBy(F.col("globaleventid").alias("eventid")).agg(
        F.min("dateadded").alias("added"), F.min(mentioned).alias("mentioned"),
        F.min(F.when(ops.is_qualified(), mentioned)).alias("qualified"),
        F.max(F.greatest("dateadded", mentioned)).alias("latest"))


def verdicts(waiting: DataFrame, facts: DataFrame, now: F.Column, wait: str) -> DataFrame:
    """``waiting`` alerts with ``confirmed`` (null if not to be sent now) and ``open`` (whether to wait on).

    ``facts`` may have several rows for an id. ``now`` is the latest time seen.
    """
    known = facts.groupBy("eventid").agg(*(F.min(name).alias(name) for name in ("added", "mentioned", "qualified")))
    deadline = F.col("added") + F.expr(f"INTERVAL {wait}")
    silent = F.col("mentioned").isNull() | (F.col("mentioned") > deadline)
    confirmed = F.when(F.col("qualified") <= deadline, True).when(silent & (now > deadline), False)
    return (waiting.join(known, "eventid").withColumn("confirmed", confirmed)
            .select(*KEY, "confirmed", (F.col("confirmed").isNull() & (now <= deadline)).alias("open")))


def run_fallback_alerts(events: DataFrame, mentions: DataFrame, dim: DataFrame, out: str, checkpoint: str,
                        wait: str = "15 minutes", trigger: str | None = None, state_partitions: int | None = None):
    """Alerts to ``out/alerts`` with ``confirmed``, and as messages to ``out/messages``, each once.

    An event may be mentioned until ``wait`` after its first publication. If a
    qualified mention is among those, its alerts are sent as confirmed. If
    there is no mention at all, they are sent unconfirmed once a later event or
    mention shows that the time has passed. Mentions that aren't qualified
    keep an alert from being sent, unless a qualified one arrives late.
    """
    dim = bounded_broadcast(dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = work_dir(spark, "fallback_batch")

        def add(rows: DataFrame, name: str, key: list[str]) -> None:
            append_new(rows.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("event_block", event_block()),
                       f"{out}/{name}", key, partition_by="event_block", partition_values=blocks_of(rows))

        def history(name: str, schema: str, blocks: list[int]) -> DataFrame:
            return (spark.read.schema(schema).parquet(f"{out}/{name}")
                    .where(F.col("event_block").isin(blocks) & (F.col("batch_id") <= batch_id)))

        facts = write_snapshot(facts_of(batch), f"{run}/facts")
        add(facts, "facts", ["batch_id", "eventid"])
        critical = write_snapshot(ops.critical_events(batch.where("kind = 'event'"), dim).distinct(), f"{run}/critical")
        add(critical, "critical", ["batch_id", *KEY])

        earlier = spark.createDataFrame([], "latest timestamp")
        waiting = critical
        if batch_id:
            earlier = spark.read.schema("latest timestamp").parquet(f"{out}/clock/batch_id={batch_id - 1}")
            waiting = waiting.union(spark.read.schema(critical.schema).parquet(f"{out}/waiting/batch_id={batch_id - 1}"))
        clock = facts.select("latest").union(earlier).agg(F.max("latest").alias("latest"))
        write_batch(clock, f"{out}/clock", batch_id)
        now = clock.select(F.unix_micros("latest")).first()[0]

        # A qualified mention may arrive when its event no longer waits.
        confirmed = facts.where("qualified is not null").select("eventid")
        known = history("critical", f"{ALERTS}, batch_id long, event_block long", blocks_of(confirmed))
        waiting = waiting.union(known.join(confirmed, "eventid", "left_semi").select(KEY)).distinct()
        waiting = write_snapshot(waiting, f"{run}/waiting")
        about = history("facts", FACTS, blocks_of(waiting)).join(waiting.select("eventid").distinct(), "eventid", "left_semi")
        decided = write_snapshot(verdicts(waiting, about, F.timestamp_micros(F.lit(now)), wait), f"{run}/decided")

        add(decided.where("confirmed is not null").drop("open"), "alerts", KEY)
        sent = history("alerts", f"{ALERTS}, batch_id long, event_block long", blocks_of(decided))
        write_batch(alert_message(sent.where(F.col("batch_id") == batch_id), extra=("confirmed",)), f"{out}/messages", batch_id)
        write_batch(decided.where("open").select(KEY), f"{out}/waiting", batch_id)

    return run_until_caught_up(tag_and_union(events, mentions).writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)
