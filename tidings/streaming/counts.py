"""Country counts over the event stream.

* Running counts per country (``run_country_counts``) use Spark's stateful
  streaming aggregation in update mode: the state holds one count per
  country (a bounded key space), is checkpointed, and each micro-batch
  writes the counts it changed. The latest count per country is the result.
* Counts per 15-minute window (``run_window_counts``) must count every row
  however late it arrives, which a watermark would not allow. Each
  micro-batch therefore writes its own partial counts per (window, country)
  with no state kept between batches, and readers add the partials up. With
  ``allowed_lateness`` set, the stream instead keeps windowed state under a
  watermark and drops rows later than that.
* Discovery messages (``run_country_messages``) publish each batch's counts
  as ``{"country", "n"}`` JSON messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidings.functions.columns import missing_as_empty
from tidings.streaming.batches import read_batches, run_until_caught_up, write_batch

COUNTRY = "actor1geo_countrycode"
WINDOW = "15 minutes"

COUNTRY_COUNT_SCHEMA = StructType([StructField("country", StringType()),
                                   StructField("n", LongType())])
WINDOW_COUNT_SCHEMA = StructType([StructField("window_start", TimestampType()),
                                  StructField("country", StringType()),
                                  StructField("n", LongType())])
MESSAGE_SCHEMA = StructType([StructField("topic", StringType()), StructField("value", StringType())])


def _keyed(events: DataFrame, root_only: bool) -> DataFrame:
    if root_only:
        events = events.filter(F.col("isrootevent") == F.lit(True))
    return events.select(missing_as_empty(COUNTRY).alias("country"), "dateadded")


def run_country_counts(events: DataFrame, out: str, checkpoint: str, root_only: bool = False,
                       trigger: str | None = None,
                       state_partitions: int | None = None):
    """Running counts per first-actor place country (blank and NULL form
    the group ``""``), written per batch in update mode."""
    counts = _keyed(events, root_only).groupBy("country").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(handle),
                               checkpoint, trigger, state_partitions)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current running count per country: its value in the last batch
    that updated it."""
    batches = read_batches(spark, out, COUNTRY_COUNT_SCHEMA)
    return batches.groupBy("country").agg(F.max_by("n", "batch_id").alias("n"))


def run_window_counts(events: DataFrame, out: str, checkpoint: str,
                      allowed_lateness: str | None = None, trigger: str | None = None,
                      state_partitions: int | None = None):
    """Events per (15-minute window of ``dateadded``, country)."""
    keyed = _keyed(events, False)
    if allowed_lateness:
        windowed = (keyed.withWatermark("dateadded", allowed_lateness)
                    .groupBy(F.window("dateadded", WINDOW).alias("w"), "country")
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select(F.col("w.start").alias("window_start"), "country", "n"))

        def handle_final(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, out, batch_id)

        return run_until_caught_up(windowed.writeStream.outputMode("append")
                                   .foreachBatch(handle_final), checkpoint, trigger, state_partitions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(F.window("dateadded", WINDOW).start.alias("window_start"),
                                 "country").agg(F.count(F.lit(1)).alias("n")))
        write_batch(partial, out, batch_id)

    return run_until_caught_up(keyed.writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)


def summed_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Window counts summed over all batches written so far."""
    batches = read_batches(spark, out, WINDOW_COUNT_SCHEMA)
    return (batches.groupBy("window_start", "country")
            .agg(F.sum("n").cast("bigint").alias("n")))


def run_country_messages(events: DataFrame, out: str, checkpoint: str,
                         topic: str = "discover", root_only: bool = False,
                         trigger: str | None = None,
                         state_partitions: int | None = None):
    """Each batch's per-country counts as JSON messages to ``topic``."""
    keyed = _keyed(events, root_only)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
        messages = counts.select(F.lit(topic).alias("topic"),
                                 F.to_json(F.struct("country", "n")).alias("value"))
        write_batch(messages, out, batch_id)

    return run_until_caught_up(keyed.writeStream.foreachBatch(handle),
                               checkpoint, trigger, state_partitions)
