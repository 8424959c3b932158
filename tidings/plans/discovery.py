"""Jobs that find what stands out: surges, central actors, interests to suggest.

The SQL constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import discovery as ops
from tidings.operators.subscribers import user_interests
from tidings.plans.subscribers import USER_INTERESTS_SQL
from tidings.session import work_dir
from tidings.sinks.messages import publish
from tidings.sinks.tables import write_snapshot
from tidings.sources.tables import read_table

# The ten largest rises over the week before, for each day with a full week before it.
DISCOVER_SURGES_SQL = """
WITH g AS (SELECT CAST(dateadded AS DATE) AS day, actor1geo_countrycode AS country, eventrootcode,
                  count(DISTINCT globaleventid) AS n_events
           FROM news_events WHERE actor1geo_countrycode <> '' GROUP BY ALL),
w AS (SELECT g.*, CAST(coalesce((SELECT sum(b.n_events) FROM g b WHERE b.country = g.country
                                 AND b.eventrootcode = g.eventrootcode AND b.day BETWEEN g.day - 7 AND g.day - 1), 0)
                       AS BIGINT) AS n_week_before FROM g)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * n_events - n_week_before DESC, country, eventrootcode)
                 AS INTEGER) AS rank, country, eventrootcode, n_events, n_week_before
FROM w WHERE 7 * n_events > n_week_before AND day >= (SELECT min(CAST(dateadded AS DATE)) + 7 FROM news_events)
QUALIFY rank <= 10
"""

# The five best further interests of each subscriber, from all pairs of interests.
SUGGEST_INTERESTS_SQL = f"""
WITH i AS (SELECT DISTINCT usersid, kind, CASE WHEN kind = 'CountryCode' THEN value ELSE lower(value) END AS value
           FROM ({USER_INTERESTS_SQL}) u WHERE value <> ''),
n AS (SELECT kind, value, count(*) AS n FROM i GROUP BY ALL),
s AS (SELECT a.kind AS of_kind, a.value AS of_value, b.kind, b.value, count(*) / any_value(n.n) AS share
      FROM i a JOIN i b USING (usersid) JOIN n ON n.kind = a.kind AND n.value = a.value GROUP BY ALL),
c AS (SELECT i.usersid, s.kind, s.value, max(share) AS score
      FROM i JOIN s ON s.of_kind = i.kind AND s.of_value = i.value GROUP BY ALL)
SELECT usersid, CAST(row_number() OVER (PARTITION BY usersid ORDER BY score DESC, kind, value) AS INTEGER) AS rank,
       kind, value, score
FROM c ANTI JOIN i USING (usersid, kind, value) QUALIFY rank <= 5
"""


def discover_surges(spark: SparkSession, tables_dir: str, topic: str = "discover", work: str | None = None) -> DataFrame:
    """Kinds of events that surge in a country against the week before, sent to the discovery topic.

    With the same ``work`` folder a place in a day's ranking is sent once, so run the job on finished days.
    """
    run = work_dir(spark, "surges")
    target = f"{work or run}/messages"
    found = write_snapshot(ops.surges(read_table(spark, tables_dir, "news_events")), f"{run}/surges")
    messages = ops.surge_messages(found, topic)
    publish(messages, target, ["day", "rank"])
    return spark.read.schema(messages.schema).parquet(target).select(*found.columns)


def actor_prominence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each actor is in the network of who acts on whom."""
    return ops.prominence(ops.actor_links(read_table(spark, tables_dir, "news_events")), work_dir(spark, "prominence"))


def suggest_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further countries and topics for each subscriber, from what others with the same interests follow."""
    return ops.suggest_interests(user_interests(read_table(spark, tables_dir, "prefs")))
