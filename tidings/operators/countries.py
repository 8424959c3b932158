"""Country views of the event feed: distinct codes, counts, a tone watch and
routing of events to per-country topics.

These use the first actor's place country (``actor1geo_countrycode``); alerts
use the action place instead. Codes compare exactly: ``NA`` is a code, and
case counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.columns import blank_to_null

COUNTRY = "actor1geo_countrycode"


def distinct_countries(events: DataFrame) -> DataFrame:
    """Distinct first-actor place countries; NULL and blank fold into one
    NULL row."""
    return events.select(blank_to_null(COUNTRY).alias("country")).distinct()


def events_per_country(events: DataFrame) -> DataFrame:
    """Rows per non-missing country, most frequent first (ties by code)."""
    return (events.filter(F.col(COUNTRY).isNotNull() & (F.col(COUNTRY) != ""))
            .groupBy(F.col(COUNTRY).alias("country")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("country")))


def country_tone_watch(events: DataFrame, code: str = "MX", tone: float = 10) -> DataFrame:
    """One country's events whose tone, truncated toward zero, is at or
    beyond ``tone`` either way.

    Truncation toward zero reaches ``t`` exactly when the tone itself reaches
    ``ceil(t)`` (9.99 -> 9 is out, -10.9 -> -10 is in), so the filter is two
    plain comparisons that push down to the scan. Works on a batch or a
    stream.
    """
    bound = math.ceil(tone)
    return (events.filter((F.col(COUNTRY) == code)
                          & ((F.col("avgtone") >= bound) | (F.col("avgtone") <= -bound)))
            .select(F.col(COUNTRY).alias("country"), "dateadded",
                    F.col("avgtone").try_cast("int").alias("tone"),
                    F.col("sourceurl").alias("url")))


def route_by_country(events: DataFrame) -> DataFrame:
    """Each event as a message for the topic named by its country.

    ``value`` is the event as a JSON object; a missing (NULL or blank)
    country goes to the topic ``nan``. Every input row yields one message.
    """
    topic = F.coalesce(blank_to_null(COUNTRY), F.lit("nan"))
    return events.select(topic.alias("topic"),
                         F.to_json(F.struct(*events.columns)).alias("value"))


def route_one_country(events: DataFrame, code: str = "US") -> DataFrame:
    """The messages of one country's topic, with a ``routed`` count metric
    observed (under the name ``routed_<code>``) as the messages are produced;
    query listeners receive it when the messages are written."""
    routed = route_by_country(events.filter(F.col(COUNTRY) == code))
    return routed.observe(f"routed_{code}", F.count(F.lit(1)).alias("routed"))


def postal_codes_per_country(geocodes: DataFrame) -> DataFrame:
    """Rows (not distinct codes) per non-missing country, most first."""
    c = F.col("countrycode")
    return (geocodes.filter(c.isNotNull() & (c != ""))
            .groupBy("countrycode").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("countrycode")))
