"""Alert rules: which events are extreme enough to tell subscribers about.

An event is *critical* when it is a root event with an action place, its
category's impact score is at or beyond +-8 and its article tone at or beyond
+-9. A mention *qualifies* when it is a confident (>= 80), first (mention time
equals event time) web mention (type 1) with a tone at or beyond +-9. An
*alert* is a distinct critical event that has at least one qualified mention.

Signs need not agree: a strongly negative event confirmed by a strongly
positive article still alerts. Category codes compare as exact text, so
``030`` is not ``30`` and ``180 `` is not ``180``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.columns import at_or_beyond
from tidings.functions.joins import bounded_broadcast

def event_scale_dim(scale: DataFrame, codes: DataFrame) -> DataFrame:
    """Impact score and name per category: inner join on the exact code.

    Neither lookup has a key, so a code listed twice on either side yields a
    row per pairing; a code on one side only yields nothing.
    """
    return (scale.select(F.col("event_code").alias("eventcode"),
                         F.col("event_scale").cast("double").alias("eventscale"))
            .join(codes.select(F.col("event_code").alias("eventcode"),
                               F.col("event_name").alias("eventname")), "eventcode"))


def is_qualified(confidence: int = 80, kind: int = 1, tone: float = 9) -> Column:
    """Whether a mention confirms its event; null or false if not."""
    return ((F.col("confidence") >= confidence)
            & (F.col("mentiontype") == kind)
            & (F.col("mentiontimedate") == F.col("eventtimedate"))
            & at_or_beyond("mentiondoctone", tone))


def qualified_mentions(mentions: DataFrame, confidence: int = 80, kind: int = 1,
                       tone: float = 9) -> DataFrame:
    """Mentions that confirm an event: confident, first, web, strongly toned.

    Every column is kept and repeats stay repeated. The comparisons push down
    to the Parquet reader.
    """
    return mentions.filter(is_qualified(confidence, kind, tone))


def root_events(events: DataFrame, require_country: bool = False) -> DataFrame:
    """Root events with an action place: ``actiongeo_countrycode`` is not
    NULL (a blank code passes unless ``require_country``)."""
    rows = events.filter((F.col("isrootevent") == F.lit(True))
                         & F.col("actiongeo_countrycode").isNotNull())
    if require_country:
        rows = rows.filter(F.col("actiongeo_countrycode") != "")
    return rows


def extreme_values(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose ``column`` is at or beyond ``threshold`` either way
    (both ends inclusive); NULL fails. The two comparisons push down."""
    return df.filter(at_or_beyond(column, threshold))


def critical_events(events: DataFrame, dim: DataFrame, scale: float = 8, tone: float = 9,
                    require_country: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Critical event rows as ``(eventid, country, url)``, not de-duplicated.

    ``country`` is the action place's country code. A blank code passes,
    as only NULL means "no place"; ``require_country=True`` also drops blanks.
    One row per (event row, matching lookup row): repeated lookup codes
    repeat rows. The extreme-score lookup is a small fixed table and is
    broadcast when its size check passes, so the event side never shuffles.
    ``keep`` names event columns to carry along (such as ``dateadded``).
    """
    lookup = extreme_values(dim, "eventscale", scale).select("eventcode")
    rows = extreme_values(root_events(events, require_country), "avgtone", tone)
    return (rows.join(bounded_broadcast(lookup), "eventcode")
            .select(F.col("globaleventid").alias("eventid"),
                    F.col("actiongeo_countrycode").alias("country"),
                    F.col("sourceurl").alias("url"), *keep))


def confirmed_ids(qualified: DataFrame) -> DataFrame:
    """Distinct event ids with a qualified mention.

    The distinct runs a partial aggregation in every map task before the
    shuffle, so an event id that draws a large share of all mentions reaches
    the shuffle once per task, not once per mention.
    """
    return qualified.select(F.col("globaleventid").alias("eventid")).distinct()


def confirmed_alerts(critical: DataFrame, qualified: DataFrame) -> DataFrame:
    """Distinct critical events with at least one qualified mention."""
    return critical.join(confirmed_ids(qualified), "eventid", "left_semi").distinct()


def unconfirmed_alerts(critical: DataFrame) -> DataFrame:
    """Distinct critical events: the alerts sent when no mention arrived."""
    return critical.distinct()


def alerts_from(events: DataFrame, mentions: DataFrame, scale_table: DataFrame,
                codes_table: DataFrame, scale: float = 8, tone: float = 9,
                confidence: int = 80, kind: int = 1) -> DataFrame:
    """The whole alert rule from the four input tables."""
    dim = event_scale_dim(scale_table, codes_table)
    critical = critical_events(events, dim, scale=scale, tone=tone)
    qualified = qualified_mentions(mentions, confidence=confidence, kind=kind, tone=tone)
    return confirmed_alerts(critical, qualified)
