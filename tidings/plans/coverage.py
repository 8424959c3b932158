"""Jobs for subscribers' dashboards: daily figures per country, press coverage per event.

The SQL constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import alerts as alert_ops
from tidings.operators import coverage as ops
from tidings.plans.alerts import EVENT_SCALE_DIM_SQL, QUALIFIED_MENTIONS_SQL
from tidings.sources.tables import read_table

# Events, tone, critical events and confirmed alerts per day and action country.
COUNTRY_DAY_METRICS_SQL = f"""
WITH e AS (
    SELECT CAST(dateadded AS DATE) AS day, coalesce(actiongeo_countrycode, '') AS country, globaleventid AS id, avgtone,
           coalesce(isrootevent AND actiongeo_countrycode IS NOT NULL AND abs(avgtone) >= 9 AND eventcode IN (
               SELECT eventcode FROM ({EVENT_SCALE_DIM_SQL}) s WHERE abs(eventscale) >= 8), false) AS critical
    FROM news_events),
t AS (SELECT day, country, avg(avgtone) AS mean_tone
      FROM (SELECT DISTINCT day, country, id, avgtone FROM e WHERE avgtone IS NOT NULL) GROUP BY ALL)
SELECT day, country, count(DISTINCT id) AS n_events, any_value(t.mean_tone) AS mean_tone,
       count(DISTINCT id) FILTER (critical) AS n_critical,
       count(DISTINCT id) FILTER (critical AND id IN (SELECT globaleventid FROM ({QUALIFIED_MENTIONS_SQL}) q)) AS n_alerts
FROM e LEFT JOIN t USING (day, country) GROUP BY day, country
"""

# Mentions, sources, articles, span and tone of the coverage of each event.
EVENT_COVERAGE_SQL = """
SELECT e.globaleventid, count(m.globaleventid) AS n_mentions, count(DISTINCT mentionsourcename) AS n_sources,
       count(DISTINCT (mentionsourcename, mentionidentifier)) FILTER (m.globaleventid IS NOT NULL) AS n_articles,
       min(mentiontimedate) AS first_mention, max(mentiontimedate) AS last_mention, avg(mentiondoctone) AS mean_tone
FROM (SELECT DISTINCT globaleventid FROM news_events) e
LEFT JOIN (SELECT DISTINCT * FROM event_mentions) m ON e.globaleventid = m.globaleventid
GROUP BY e.globaleventid
"""

# Events, first reports and the median lag behind the first report of each source.
SOURCE_TIMELINESS_SQL = """
SELECT source, count(*) AS n_events, count(*) FILTER (lag = 0) AS n_first, median(lag) / 60000000 AS median_lag_minutes
FROM (SELECT mentionsourcename AS source, epoch_us(min(mentiontimedate))
             - min(epoch_us(min(mentiontimedate))) OVER (PARTITION BY globaleventid) AS lag
      FROM event_mentions GROUP BY globaleventid, mentionsourcename)
GROUP BY source
"""


def country_day_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, their tone, critical events and confirmed alerts per day and country."""
    dim = alert_ops.event_scale_dim(read_table(spark, tables_dir, "event_scale"),
                                    read_table(spark, tables_dir, "event_codes"))
    return ops.country_day_metrics(read_table(spark, tables_dir, "news_events"),
                                   read_table(spark, tables_dir, "event_mentions"), dim)


def event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely, how long and in what tone the press has covered each event so far."""
    return ops.event_coverage(read_table(spark, tables_dir, "news_events"),
                              read_table(spark, tables_dir, "event_mentions"))


def source_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events each news source reports, how often it is first, and its usual lag."""
    return ops.source_timeliness(read_table(spark, tables_dir, "event_mentions"))
