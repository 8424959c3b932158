"""Landing the message log as typed tables, as a restartable stream.

Each micro-batch is decoded once, into a stored table split by what became of
the messages. Accepted rows, raw lines and rejects are written from there into
batch folders of their own, so nothing is kept on the executors however large
a batch is. The checkpoint records the offsets processed: a restart resumes
after the last committed batch and never lands a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.schemas import (EVENT_LAYOUT, EVENT_WIRE_SCHEMA, MENTION_LAYOUT,
                             MENTION_WIRE_SCHEMA)
from tidings.session import work_dir
from tidings.sources import log as logsrc
from tidings.streaming.batches import run_until_caught_up, write_batch

TOPICS = {
    "events": (logsrc.EVENTS_TOPIC, EVENT_LAYOUT, EVENT_WIRE_SCHEMA),
    "mentions": (logsrc.MENTIONS_TOPIC, MENTION_LAYOUT, MENTION_WIRE_SCHEMA),
}


def _land(batch: DataFrame, batch_id: int, topics: dict, rejects: str, out: str, raw_topic: str | None = None) -> None:
    """Write one batch to ``out``: a table per topic, raw lines to ``gkg`` and torn messages to ``rejects``."""
    decoded = logsrc.decode_once(batch, topics, raw_topic)
    path = f"{work_dir(batch.sparkSession, 'decoded')}/messages"
    decoded.write.partitionBy("outcome").parquet(path)
    stored = batch.sparkSession.read.schema(decoded.schema).parquet(path)
    for name in topics:
        write_batch(stored.where(f"outcome = '{name}'").select("partition", "offset", f"{name}.*"), f"{out}/{name}", batch_id)
    write_batch(stored.where("outcome = 'rejects'").select("topic", "partition", "offset", "value", "reason"),
                f"{out}/{rejects}", batch_id)
    if raw_topic:
        write_batch(stored.where("outcome = 'raw'").select("partition", "offset", "value"), f"{out}/gkg", batch_id)


def run_topic_records(log: DataFrame, kind: str, out: str, checkpoint: str,
                      trigger: str | None = None,
                      state_partitions: int | None = None):
    """Decode one topic (``events`` or ``mentions``) of a log stream into
    ``out/<kind>`` with rejected messages in ``out/<kind>_rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _land(batch, batch_id, {kind: TOPICS[kind]}, f"{kind}_rejects", out)

    return run_until_caught_up(log.writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)


def run_log_to_tables(log: DataFrame, out: str, checkpoint: str,
                      raw_topic: str = logsrc.GKG_TOPIC, trigger: str | None = None,
                      state_partitions: int | None = None):
    """Land every topic of the log: typed events and mentions, raw
    knowledge-graph lines, and rejected messages."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _land(batch, batch_id, TOPICS, "rejects", out, raw_topic)

    return run_until_caught_up(log.writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)
