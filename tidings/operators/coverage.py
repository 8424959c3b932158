"""Figures on events and their press coverage, each event and mention once.

The feed repeats rows, publishes events again and has single events that draw
a large share of all mentions. So everything is counted in steps: repeats are
merged before the first shuffle, and what is left of a busy event is spread
over its articles and sources until only their totals meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.columns import missing_as_empty, row_digest, utc_day
from tidings.operators import alerts

def country_day_metrics(events: DataFrame, mentions: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily figures of each country: ``day, country, n_events, mean_tone, n_critical, n_alerts``.

    The country is that of the action, empty if there is none. An event counts
    once in each day and country it is published in, and each tone it was
    given there counts once. Critical events and those of them that a
    qualified mention confirms, whenever it was made, follow the alert rule.
    """
    group = [utc_day("dateadded").alias("day"), missing_as_empty("actiongeo_countrycode").alias("country")]
    tone = F.col("avgtone") + F.lit(0.0)  # -0.0 and 0.0 are one tone
    published = (events.groupBy(*group, "globaleventid").agg(F.collect_set(tone).alias("tones"))
                 .select("day", "country", F.size("tones").alias("n"),
                         F.aggregate("tones", F.lit(0.0), lambda total, tone: total + tone).alias("total")))
    figures = published.groupBy("day", "country").agg(
        F.count("*").alias("n_events"), F.when(F.sum("n") > 0, F.sum("total") / F.sum("n")).alias("mean_tone"))
    critical = (alerts.critical_events(events, dim, keep=("dateadded",))
                .select(utc_day("dateadded").alias("day"), "country", "eventid").distinct())
    confirmed = alerts.confirmed_ids(alerts.qualified_mentions(mentions)).withColumn("confirmed", F.lit(True))
    raised = (critical.join(confirmed, "eventid", "left").groupBy("day", "country")
              .agg(F.count("*").alias("n_critical"), F.count("confirmed").alias("n_alerts")))
    return (figures.join(raised, ["day", "country"], "left")
            .select("day", "country", "n_events", "mean_tone", F.coalesce("n_critical", F.lit(0)).alias("n_critical"),
                    F.coalesce("n_alerts", F.lit(0)).alias("n_alerts")))


def _totals(*counts: Column) -> list[Column]:
    """Sums and extremes that add up in any number of steps."""
    return [*counts, F.min("first_mention").alias("first_mention"), F.max("last_mention").alias("last_mention"),
            F.sum("tone").alias("tone"), F.sum("n_tones").alias("n_tones"), F.sum("n_mentions").alias("n_mentions")]


def article_coverage(mentions: DataFrame) -> DataFrame:
    """Totals of each event, source and article, rows equal in every column once.

    Copies are told by a digest of the whole row, so the wide columns stay out
    of the shuffle.
    """
    key = ["globaleventid", "mentionsourcename", "mentionidentifier"]
    distinct = mentions.groupBy(*key, *row_digest(mentions.columns)).agg(
        F.min("mentiontimedate").alias("time"), F.min("mentiondoctone").alias("tone"))
    return distinct.groupBy(*key).agg(
        F.min("time").alias("first_mention"), F.max("time").alias("last_mention"), F.sum("tone").alias("tone"),
        F.count("tone").alias("n_tones"), F.count("*").alias("n_mentions"))


def event_coverage(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """How widely, how long and in what tone the press covered each event.

    One row for each event id of ``events``: ``globaleventid, n_mentions,
    n_sources, n_articles, first_mention, last_mention, mean_tone``. Events
    without mentions have counts of 0; mentions of unknown ids are left out.
    """
    by_source = article_coverage(mentions).groupBy("globaleventid", "mentionsourcename").agg(
        *_totals(F.count("*").alias("n_articles")))
    by_event = by_source.groupBy("globaleventid").agg(
        *_totals(F.count("*").alias("n_sources"), F.sum("n_articles").alias("n_articles")))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_mentions", "n_sources", "n_articles")]
    return (events.select("globaleventid").distinct().join(by_event, "globaleventid", "left")
            .select("globaleventid", *counts, "first_mention", "last_mention",
                    F.when(F.col("n_tones") > 0, F.col("tone") / F.col("n_tones")).alias("mean_tone")))


def source_timeliness(mentions: DataFrame) -> DataFrame:
    """How many events each news source reports, and how soon: ``source, n_events, n_first, median_lag_minutes``.

    A source's lag on an event runs from the first report by any source to its
    own first one. Lags are counted before the median is taken, so a source
    with very many events brings only its distinct lags together.
    """
    first = F.min("time").over(Window.partitionBy("globaleventid"))
    lags = (mentions.groupBy("globaleventid", F.col("mentionsourcename").alias("source"))
            .agg(F.min(F.unix_micros("mentiontimedate")).alias("time"))
            .select("source", (F.col("time") - first).alias("lag"))
            .groupBy("source", "lag").agg(F.count("*").alias("n")))
    return lags.groupBy("source").agg(
        F.sum("n").alias("n_events"), F.sum(F.when(F.col("lag") == 0, F.col("n")).otherwise(0)).alias("n_first"),
        (F.percentile("lag", 0.5, F.col("n")) / 60_000_000).alias("median_lag_minutes"))
