"""Archive report jobs over a folder of stored tables, with DuckDB SQL that
states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import checks, countries, posts, reports, storage
from tidings.schemas import ARCHIVE_COLUMNS
from tidings.sources.tables import read_table

# All rows of the archive.
TOTAL_EVENTS_SQL = "SELECT count(*) AS nb_events FROM news_events"

# Rows with an id per year, ascending, NULL year first.
EVENTS_PER_YEAR_SQL = """
SELECT year, count(globaleventid) AS nb_events FROM news_events
GROUP BY year ORDER BY year ASC NULLS FIRST
"""

# Rows with an id per exact category code, labelled by name.
LABEL_CATEGORIES_SQL = """
SELECT c.eventcode, n.event_name AS description, c.nb_events
FROM (SELECT eventcode, count(globaleventid) AS nb_events FROM news_events GROUP BY eventcode) c
JOIN event_codes n ON c.eventcode = n.event_code
"""

# The ten most frequent codes (ties by code), then labelled.
TOP_CATEGORIES_SQL = """
SELECT t.eventcode, n.event_name AS description, t.nb_events
FROM (SELECT eventcode, count(globaleventid) AS nb_events FROM news_events
      GROUP BY eventcode ORDER BY nb_events DESC, eventcode ASC LIMIT 10) t
JOIN event_codes n ON t.eventcode = n.event_code
ORDER BY t.nb_events DESC, t.eventcode ASC, description ASC
"""

# Labelled category counts in reading order, numbered.
SORTED_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nb_events DESC, eventcode ASC, description ASC) AS INTEGER)
         AS rank, eventcode, description, nb_events
FROM ({LABEL_CATEGORIES_SQL}) l ORDER BY rank
"""

# The most frequent named first actor (ties by name).
TOP_ACTOR_SQL = """
SELECT actor1name FROM news_events WHERE actor1name IS NOT NULL
GROUP BY actor1name ORDER BY count(*) DESC, actor1name ASC LIMIT 1
"""

# The most frequent directed pair of named actors (ties by names).
TOP_ACTOR_PAIR_SQL = """
SELECT actor1name, actor2name FROM news_events
WHERE actor1name IS NOT NULL AND actor2name IS NOT NULL
GROUP BY actor1name, actor2name ORDER BY count(*) DESC, actor1name ASC, actor2name ASC LIMIT 1
"""

# Per year, the events of the most frequent first actor.
ACTOR_EVENTS_PER_YEAR_SQL = f"""
SELECT year, count(globaleventid) AS nb_events FROM news_events
WHERE actor1name = ({TOP_ACTOR_SQL})
GROUP BY year ORDER BY year ASC NULLS FIRST
"""

# Categories with at least 50 events of the most frequent directed pair.
ACTOR_PAIR_CATEGORIES_SQL = f"""
SELECT c.eventcode, n.event_name AS description, c.nb_events
FROM (SELECT e.eventcode, count(e.globaleventid) AS nb_events
      FROM news_events e JOIN ({TOP_ACTOR_PAIR_SQL}) p
        ON e.actor1name = p.actor1name AND e.actor2name = p.actor2name
      GROUP BY e.eventcode HAVING count(e.globaleventid) >= 50) c
JOIN event_codes n ON c.eventcode = n.event_code
ORDER BY c.nb_events DESC, c.eventcode ASC, description ASC
"""

# The archive layout of every event row.
SCAN_ARCHIVE_TABLE_SQL = ("SELECT " + ", ".join(f"{src} AS {dst}" for dst, src in ARCHIVE_COLUMNS)
                          + " FROM news_events")

# Distinct first-actor place countries, blank folded into NULL.
DISTINCT_COUNTRIES_SQL = """
SELECT DISTINCT CASE WHEN actor1geo_countrycode <> '' THEN actor1geo_countrycode END AS country
FROM news_events
"""

# Rows per non-missing first-actor place country.
EVENTS_PER_COUNTRY_SQL = """
SELECT actor1geo_countrycode AS country, count(*) AS n FROM news_events
WHERE actor1geo_countrycode IS NOT NULL AND actor1geo_countrycode <> ''
GROUP BY 1 ORDER BY n DESC, country ASC
"""

# Mexican events whose truncated tone is at or beyond ten either way.
COUNTRY_TONE_WATCH_SQL = """
SELECT actor1geo_countrycode AS country, dateadded, CAST(trunc(avgtone) AS INTEGER) AS tone,
       sourceurl AS url
FROM news_events
WHERE actor1geo_countrycode = 'MX' AND (trunc(avgtone) >= 10 OR trunc(avgtone) <= -10)
"""

# Postal-code rows per non-missing country.
POSTAL_CODES_PER_COUNTRY_SQL = """
SELECT countrycode, count(*) AS n FROM geocodes
WHERE countrycode IS NOT NULL AND countrycode <> ''
GROUP BY 1 ORDER BY n DESC, countrycode ASC
"""

# Messages ever written per topic.
TOPIC_MESSAGE_COUNT_SQL = """
SELECT topic, CAST(sum(e) AS BIGINT) AS n
FROM (SELECT topic, "partition", max("offset") + 1 AS e FROM topic_log GROUP BY 1, 2)
GROUP BY topic
"""

# Landed bytes per feed kind in MiB.
STORAGE_BY_SCHEMA_SQL = """
SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 2) AS table_schema,
       CAST(round(CAST(sum(length) AS DECIMAL(38,0)) / CAST(1048576 AS DECIMAL(38,0)), 1) AS DOUBLE)
         AS size_mb
FROM feed_archives GROUP BY 1
"""

# Documents that contain a tracked keyword as a whole word.
TRACK_KEYWORDS_SQL = r"""
SELECT doc_id AS post_id, text FROM documents
WHERE regexp_matches(text, '(?i)(^|[^\p{L}\p{N}])(python|javascript|ruby)([^\p{L}\p{N}]|$)')
"""

# User ids with more than one preference row.
DUPLICATE_KEYS_SQL = """
SELECT usersid, count(*) AS n FROM prefs WHERE usersid IS NOT NULL
GROUP BY usersid HAVING count(*) > 1
"""

# Subscribers without the password column.
PROJECT_COLUMNS_SQL = "SELECT * EXCLUDE (pass) FROM users"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _top_actor(events: DataFrame) -> str | None:
    row = (events.filter(F.col("actor1name").isNotNull()).groupBy("actor1name").count()
           .orderBy(F.desc("count"), F.asc("actor1name")).first())
    return row["actor1name"] if row else None


def _top_pair(events: DataFrame) -> tuple[str, str] | None:
    row = (events.filter(F.col("actor1name").isNotNull() & F.col("actor2name").isNotNull())
           .groupBy("actor1name", "actor2name").count()
           .orderBy(F.desc("count"), F.asc("actor1name"), F.asc("actor2name")).first())
    return (row["actor1name"], row["actor2name"]) if row else None


def total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of all event rows."""
    return reports.total_events(_t(spark, tables_dir, "news_events"))


def events_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per year, ascending."""
    return reports.events_per_year(_t(spark, tables_dir, "news_events"))


def label_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts per category with the category names."""
    return reports.label_categories(reports.category_counts(_t(spark, tables_dir, "news_events")),
                                    _t(spark, tables_dir, "event_codes"))


def top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent categories, labelled."""
    return reports.top_categories(_t(spark, tables_dir, "news_events"),
                                  _t(spark, tables_dir, "event_codes"), k=k)


def sorted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled category counts in reading order with their rank."""
    return reports.sorted_report(label_categories(spark, tables_dir))


def actor_events_per_year(spark: SparkSession, tables_dir: str,
                          actor1: str | None = None) -> DataFrame:
    """Per year, events of one first actor (by default the most frequent)."""
    events = _t(spark, tables_dir, "news_events")
    actor1 = actor1 if actor1 is not None else _top_actor(events)
    return reports.actor_events_per_year(events, actor1)


def actor_pair_categories(spark: SparkSession, tables_dir: str, actor1: str | None = None,
                          actor2: str | None = None, min_events: int = 50) -> DataFrame:
    """Frequent categories of a directed actor pair (by default the most
    frequent pair)."""
    events = _t(spark, tables_dir, "news_events")
    if actor1 is None or actor2 is None:
        actor1, actor2 = _top_pair(events) or ("", "")
    return reports.actor_pair_categories(events, _t(spark, tables_dir, "event_codes"),
                                         actor1, actor2, min_events=min_events)


def scan_archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in the 58-column archive layout."""
    return reports.scan_archive_table(_t(spark, tables_dir, "news_events"))


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first-actor place countries, missing as one NULL row."""
    return countries.distinct_countries(_t(spark, tables_dir, "news_events"))


def events_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per first-actor place country, most first."""
    return countries.events_per_country(_t(spark, tables_dir, "news_events"))


def country_tone_watch(spark: SparkSession, tables_dir: str, code: str = "MX",
                       tone: float = 10) -> DataFrame:
    """One country's events with a tone at or beyond ten either way."""
    return countries.country_tone_watch(_t(spark, tables_dir, "news_events"), code, tone)


def route_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event as a JSON message for its country's topic."""
    return countries.route_by_country(_t(spark, tables_dir, "news_events"))


def route_one_country(spark: SparkSession, tables_dir: str, code: str = "US") -> DataFrame:
    """The messages of one country's topic."""
    return countries.route_one_country(_t(spark, tables_dir, "news_events"), code)


def postal_codes_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal-code rows per country, most first."""
    return countries.postal_codes_per_country(_t(spark, tables_dir, "geocodes"))


def topic_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages ever written per topic of the log."""
    return storage.topic_message_count(_t(spark, tables_dir, "topic_log"))


def storage_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MiB of landed files per feed kind."""
    return storage.storage_by_schema(_t(spark, tables_dir, "feed_archives"))


def track_keywords(spark: SparkSession, tables_dir: str,
                   keywords=posts.DEFAULT_KEYWORDS) -> DataFrame:
    """Documents, as posts, that mention a tracked keyword."""
    docs = _t(spark, tables_dir, "documents").select(F.col("doc_id").alias("post_id"), "text")
    return posts.track_keywords(docs, keywords)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers with more than one preference row."""
    return checks.duplicate_keys(_t(spark, tables_dir, "prefs"), ["usersid"])


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers without the password column."""
    return checks.project_columns(_t(spark, tables_dir, "users"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive report job: total, events per year, top categories, the
    most frequent actor per year and the most frequent actor pair per
    category, each written as a result table under one run folder.

    Returns ``(report, n_rows)`` read back from the written tables.
    """
    from tidings.session import work_dir

    run = work_dir(spark, "archive_report")
    results = {
        "total_events": total_events(spark, tables_dir),
        "events_per_year": events_per_year(spark, tables_dir),
        "top_categories": top_categories(spark, tables_dir),
        "actor_events_per_year": actor_events_per_year(spark, tables_dir),
        "actor_pair_categories": actor_pair_categories(spark, tables_dir),
    }
    parts = []
    for name, df in results.items():
        df.coalesce(1).write.parquet(f"{run}/{name}")
        parts.append(spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("report"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
