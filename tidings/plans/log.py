"""Batch jobs over the whole message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import alerts as alert_ops
from tidings.sources import log as logsrc
from tidings.sources.tables import read_table


def _typed(json_path: str, dtype: str) -> str:
    text = f"NULLIF(json_extract_string(j, '$.{json_path}'), '')"
    if dtype == "timestamp":
        return f"try_strptime({text}, '%Y%m%d%H%M%S')"
    if dtype == "boolean":
        return f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END"
    if dtype == "string":
        return text
    return f"TRY_CAST({text} AS {dtype.upper()})"


def _decoded(topic: str, fields: list[tuple[str, str, str]]) -> str:
    cols = ", ".join(f"{_typed(w, t)} AS {n}" for w, n, t in fields)
    return (f"SELECT {cols} FROM (SELECT decode(value) AS j FROM topic_log WHERE topic = '{topic}') "
            f"WHERE json_valid(j) AND json_type(j) = 'OBJECT'")


_EVENT_FIELDS = [("GLOBALEVENTID", "globaleventid", "bigint"), ("IsRootEvent", "isrootevent", "boolean"),
                 ("EventCode", "eventcode", "string"), ("AvgTone", "avgtone", "double"),
                 ("ActionGeo_CountryCode", "actiongeo_countrycode", "string"),
                 ("SOURCEURL", "sourceurl", "string")]
_MENTION_FIELDS = [("GlobalEventID", "globaleventid", "bigint"),
                   ("EventTimeDate", "eventtimedate", "timestamp"),
                   ("MentionTimeDate", "mentiontimedate", "timestamp"),
                   ("MentionType", "mentiontype", "integer"), ("Confidence", "confidence", "integer"),
                   ("MentionDocTone", "mentiondoctone", "double")]

# Confirmed alerts over the decoded event and mention messages of the log.
ALERTS_FROM_LOG_SQL = f"""
WITH ev AS ({_decoded('feed.events', _EVENT_FIELDS)}),
mn AS ({_decoded('feed.mentions', _MENTION_FIELDS)}),
d AS (SELECT s.event_code AS eventcode, s.event_scale AS eventscale
      FROM event_scale s JOIN event_codes c ON s.event_code = c.event_code),
crit AS (SELECT e.globaleventid AS eventid, e.actiongeo_countrycode AS country, e.sourceurl AS url
         FROM ev e JOIN d ON e.eventcode = d.eventcode
         WHERE e.isrootevent AND e.actiongeo_countrycode IS NOT NULL
           AND (d.eventscale <= -8 OR d.eventscale >= 8) AND (e.avgtone <= -9 OR e.avgtone >= 9)),
q AS (SELECT globaleventid FROM mn WHERE confidence >= 80 AND mentiontype = 1
        AND mentiontimedate = eventtimedate AND (mentiondoctone <= -9 OR mentiondoctone >= 9))
SELECT DISTINCT eventid, country, url FROM crit WHERE eventid IN (SELECT globaleventid FROM q)
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_log")


def alerts_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed alerts over the whole log's event and mention messages.

    Repeated messages change nothing: the rule de-duplicates its output."""
    log = _log(spark, tables_dir)
    return alert_ops.alerts_from(logsrc.event_records(log), logsrc.mention_records(log),
                                 read_table(spark, tables_dir, "event_scale"),
                                 read_table(spark, tables_dir, "event_codes"))


def event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event rows decoded from the whole log, with partition and offset."""
    return logsrc.event_records(_log(spark, tables_dir))


def mention_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed mention rows decoded from the whole log, with partition and offset."""
    return logsrc.mention_records(_log(spark, tables_dir))
