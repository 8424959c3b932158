"""Subscriber-base and lookup jobs over a folder of stored tables.

Jobs that change a table write a new snapshot under the shared work folder
and return it read back. The SQL constants state the same results for
DuckDB over the original tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import alerts as alert_ops
from tidings.operators import checks, dimensions, subscribers
from tidings.plans.alerts import CONFIRMED_ALERTS_SQL, EVENT_SCALE_DIM_SQL
from tidings.plans.alerts import confirmed_alerts as confirmed_alerts_job
from tidings.schemas import TABLE_SCHEMAS
from tidings.session import work_dir
from tidings.sinks.commits import append_in_batches
from tidings.sinks.tables import append_new
from tidings.sinks.tables import stored_or_none, write_snapshot
from tidings.sources.lookups import id_ranges, scan_ranges, scan_stored
from tidings.sources.lookups import scan_postal_codes as read_postal
from tidings.sources.tables import read_table, table_path

SEED = 42
ALL_IDS = (0, 2**63 - 1)
NEW_COLUMNS = {"continent_code": "string", "gdp": "bigint"}

# One row per (preference row, slot) with an interest.
USER_INTERESTS_SQL = """
WITH s AS (
  SELECT id, usersid, 1 AS slot, pref1 AS raw FROM prefs UNION ALL
  SELECT id, usersid, 2, pref2 FROM prefs UNION ALL
  SELECT id, usersid, 3, pref3 FROM prefs UNION ALL
  SELECT id, usersid, 4, pref4 FROM prefs UNION ALL
  SELECT id, usersid, 5, pref5 FROM prefs),
t AS (SELECT id, usersid, slot, trim(raw) AS r FROM s WHERE raw IS NOT NULL AND trim(raw) <> ''),
k AS (
  SELECT id, usersid, slot,
         CASE WHEN strpos(r, ':') = 0 THEN 'CountryCode'
              WHEN lower(trim(split_part(r, ':', 1))) = 'countrycode' THEN 'CountryCode'
              WHEN lower(trim(split_part(r, ':', 1))) = 'topic' THEN 'Topic'
              ELSE trim(split_part(r, ':', 1)) END AS kind,
         CASE WHEN strpos(r, ':') = 0 THEN r ELSE trim(substr(r, strpos(r, ':') + 1)) END AS value
  FROM t)
SELECT id, usersid, CAST(slot AS INTEGER) AS slot, kind,
       CASE WHEN kind = 'CountryCode' THEN upper(value) ELSE value END AS value
FROM k WHERE lower(value) <> 'none'
"""

# One notification per confirmed alert per user following its country.
NOTIFY_USERS_SQL = f"""
WITH f AS (SELECT DISTINCT usersid, value AS country FROM ({USER_INTERESTS_SQL}) i
           WHERE kind = 'CountryCode' AND value <> ''),
a AS ({CONFIRMED_ALERTS_SQL})
SELECT DISTINCT f.usersid, a.eventid, a.country, a.url FROM f JOIN a ON f.country = a.country
"""

# Per alert country: alerts, users notified, notifications.
ALERT_FANOUT_COUNTS_SQL = f"""
WITH a AS ({CONFIRMED_ALERTS_SQL}), n AS ({NOTIFY_USERS_SQL})
SELECT c.country, c.n_alerts, coalesce(u.n_users, 0) AS n_users,
       coalesce(u.n_notifications, 0) AS n_notifications
FROM (SELECT country, count(*) AS n_alerts FROM a GROUP BY country) c
LEFT JOIN (SELECT country, count(DISTINCT usersid) AS n_users, count(*) AS n_notifications
           FROM n GROUP BY country) u ON c.country = u.country
"""

# Subscribers joined to their preference rows.
USER_PREFS_SQL = """
SELECT p.usersid, u.fname, u.lname, u.countrycode, p.pref1, p.pref2, p.pref3, p.pref4, p.pref5
FROM prefs p JOIN users u ON p.usersid = u.id
"""

# Default preference rows for every user without one.
DEFAULT_PREFS_SQL = """
SELECT u.id AS usersid, u.countrycode AS pref1, CAST(NULL AS VARCHAR) AS pref2,
       CAST(NULL AS VARCHAR) AS pref3, CAST(NULL AS VARCHAR) AS pref4, CAST(NULL AS VARCHAR) AS pref5
FROM users u WHERE u.id NOT IN (SELECT usersid FROM prefs WHERE usersid IS NOT NULL)
"""

# Countries with internet figures merged from the last stats line per code.
UPDATE_COUNTRY_STATS_SQL = """
WITH l AS (SELECT country_code, arg_max(struct_pack(u := users, r := rank), row_no) AS s
           FROM inet_stats GROUP BY country_code)
SELECT c.id, c.country_code, c.country_name,
       CAST(CASE WHEN l.country_code IS NOT NULL THEN l.s.u ELSE c.inet_users END AS BIGINT) AS inet_users,
       CAST(CASE WHEN l.country_code IS NOT NULL THEN l.s.r ELSE c.inet_rank END AS INTEGER) AS inet_rank,
       c.population, c.alpha3code
FROM country_codes c LEFT JOIN l ON c.country_code = l.country_code
"""

# Countries with the alpha-3 code backfilled from the ISO table.
BACKFILL_ALPHA3_SQL = """
WITH m AS (SELECT alpha2code, count(DISTINCT alpha3code) AS n, min(alpha3code) AS a3
           FROM iso_countrycodes WHERE alpha3code IS NOT NULL GROUP BY alpha2code)
SELECT c.id, c.country_code, c.country_name, c.inet_users, c.inet_rank, c.population,
       CASE WHEN m.n > 1 THEN error('conflicting alpha-3 codes') ELSE m.a3 END AS alpha3code
FROM country_codes c LEFT JOIN m ON c.country_code = m.alpha2code
"""

# Each country's share of all internet users.
COUNTRY_WEIGHTS_SQL = """
SELECT id, country_code,
       CAST(inet_users AS DOUBLE) / (SELECT CAST(sum(inet_users) AS DOUBLE) FROM country_codes) AS weight
FROM country_codes
"""

# Country intervals laid end to end, and each user's draw in them (seed 42).
WEIGHTED_ASSIGN_SQL = """
WITH w AS (SELECT id, country_code, inet_users,
                  sum(inet_users) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING) AS hi
           FROM country_codes WHERE inet_users > 0),
t AS (SELECT sum(inet_users) AS total FROM w),
d AS (SELECT u.id, CAST(('0x' || substr(md5('42:' || CAST(u.id AS VARCHAR)), 1, 15)) AS BIGINT)
                 % (SELECT total FROM t) AS pos FROM users u)
SELECT d.id, w.country_code AS countrycode
FROM d LEFT JOIN w ON d.pos >= w.hi - w.inet_users AND d.pos < w.hi
"""

# The country table widened by two NULL columns.
ADD_COLUMNS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS continent_code, CAST(NULL AS BIGINT) AS gdp FROM country_codes
"""

# The impact-score lookup as stored.
SCAN_JDBC_SQL = "SELECT * FROM event_scale"

# Subscribers without the password column.
SCAN_JDBC_PARTITIONED_SQL = "SELECT * EXCLUDE (pass) FROM users"

# The scale-and-name lookup kept for the alert stream.
CACHED_DIMENSION_SQL = EVENT_SCALE_DIM_SQL

# Every postal-code row with its twelve columns.
SCAN_POSTAL_CODES_SQL = "SELECT * FROM geocodes"


#: A group's notifications repeat its users for every alert. Long pages hold many repeats, which compress to almost nothing.
REPETITIVE_ROWS = {"compression": "zstd", "parquet.page.row.count.limit": "1000000"}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def user_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference slots as one row per interest."""
    return subscribers.user_interests(_t(spark, tables_dir, "prefs"))


def notify_users(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Notifications: confirmed alerts fanned out to country followers.

    The alerts are stored first, so the size check before broadcasting them
    reads the stored table instead of recomputing the alert rule. The
    notifications are published to a folder sink, keyed so that a rerun with
    the same ``work`` folder sends nothing twice (checking only notifications
    in the range of these alerts' ids), and returned as sent. They are written
    where and in the order they are made, without a shuffle or sort: there are
    as many as alerts times followers.
    """
    target = f"{work or work_dir(spark, 'notify_users')}/sent_notifications"
    alerts = write_snapshot(confirmed_alerts_job(spark, tables_dir), f"{work_dir(spark, 'notify_users')}/alerts")
    notes = subscribers.notify_users(alerts, user_interests(spark, tables_dir))
    append_new(notes, target, ["eventid", "usersid", "country", "url"],
               key_range=tuple(alerts.agg(F.min("eventid"), F.max("eventid")).first()), options=REPETITIVE_ROWS)
    return spark.read.schema(notes.schema).parquet(target)


def alert_fanout_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert country: alerts, users notified and notifications."""
    return subscribers.alert_fanout_counts(confirmed_alerts_job(spark, tables_dir),
                                           user_interests(spark, tables_dir))


def user_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers with their preference rows."""
    return subscribers.user_prefs(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "prefs"))


def default_prefs(spark: SparkSession, tables_dir: str, lo: int = ALL_IDS[0],
                  hi: int = ALL_IDS[1], work: str | None = None) -> DataFrame:
    """Default preference rows for users without one, appended with fresh ids
    to the preference table in ``work``; returns the new rows."""
    users, prefs = _t(spark, tables_dir, "users"), _t(spark, tables_dir, "prefs")
    new = write_snapshot(subscribers.default_prefs(users, prefs, lo, hi), f"{work_dir(spark, 'default_prefs')}/new")
    append_new(subscribers.with_fresh_ids(new, prefs), f"{work or work_dir(spark, 'default_prefs')}/prefs", ["usersid"])
    return new


def update_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with merged internet-user figures, as a new snapshot."""
    out = dimensions.update_country_stats(_t(spark, tables_dir, "country_codes"),
                                          _t(spark, tables_dir, "inet_stats"))
    return write_snapshot(out, f"{work_dir(spark, 'country_codes')}/snapshot")


def backfill_alpha3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with alpha-3 codes from the ISO table, as a new snapshot."""
    out = dimensions.backfill_alpha3(_t(spark, tables_dir, "country_codes"),
                                     _t(spark, tables_dir, "iso_countrycodes"))
    return write_snapshot(out, f"{work_dir(spark, 'country_codes')}/snapshot")


def country_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of internet users."""
    return dimensions.country_weights(_t(spark, tables_dir, "country_codes"))


def weighted_assign(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A repeatable weighted country draw for every subscriber id."""
    ids = _t(spark, tables_dir, "users").select("id")
    return subscribers.weighted_assign(ids, _t(spark, tables_dir, "country_codes"), seed=seed)


def generate_users(spark: SparkSession, tables_dir: str, n: int = 100_000_000,
                   seed: int = SEED, work: str | None = None) -> DataFrame:
    """``n`` synthetic subscribers, appended to the user table in ``work`` in
    files of at most a million rows; returned without the password."""
    users = subscribers.generate_users(spark, _t(spark, tables_dir, "country_codes"), n, seed=seed)
    path = f"{work or work_dir(spark, 'generated_users')}/users"
    append_new(users, path, ["id"], batch_rows=1_000_000, key_range=(1, n))
    return checks.project_columns(spark.read.parquet(path))


def append_rows(spark: SparkSession, tables_dir: str, seed: int = SEED, batch_rows: int = 50_000,
                work: str | None = None) -> DataFrame:
    """Append generated subscribers, with ids past the stored maximum, in
    commits of at most ``batch_rows`` rows; returns the whole table after the
    append. A rerun with the same ``work`` folder adds what a failed one left out."""
    users = _t(spark, tables_dir, "users")
    top, count = users.agg(F.max("id"), F.count(F.lit(1))).first()
    first, n = (top or 0) + 1, max(1, count // 10)
    new = subscribers.generate_users(spark, _t(spark, tables_dir, "country_codes"), n,
                                     seed=seed, first_id=first)
    return users.unionByName(append_in_batches(new.select(*users.columns), f"{work or work_dir(spark, 'append_rows')}/users",
                                               batch_rows=batch_rows))


def add_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country table stored in a catalog and widened in place by
    ``continent_code`` and ``gdp``."""
    run = work_dir(spark, "add_columns")
    countries = _t(spark, tables_dir, "country_codes")
    countries.write.parquet(f"{run}/country_codes")
    name = "country_codes_" + run.rsplit("/", 1)[1][:12]
    spark.catalog.createTable(name, path=f"{run}/country_codes", source="parquet",
                              schema=countries.schema)
    return dimensions.add_columns(spark, name, NEW_COLUMNS)


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the subscriber, lookup and gazetteer tables in a fresh
    catalog database, load those the folder holds, and describe each table
    and the ``userprefs`` view: ``(table_name, n_columns, n_rows)``."""
    run = work_dir(spark, "catalog")
    database = "tidings_" + run.rsplit("/", 1)[1][:12]
    names = dimensions.create_tables(spark, database, run)
    parts = []
    for qualified in names:
        name = qualified.split(".", 1)[1]
        target = spark.table(qualified)
        source = stored_or_none(spark, table_path(tables_dir, name))
        if source is not None:
            source.select(*[F.col(f.name).cast(f.dataType) if f.name in source.columns
                            else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in target.schema]).write.insertInto(qualified)
        parts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(len(target.columns)).alias("n_columns"), "n_rows"))
    view = spark.table(f"{database}.userprefs")
    parts.append(view.agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit("userprefs").alias("table_name"),
                         F.lit(len(view.columns)).alias("n_columns"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_dimension(spark: SparkSession, tables_dir: str, table: str = "continents") -> DataFrame:
    """A typed lookup from its stored literal rows: ``(id, code, name,
    geonameid)``, numbered in the order listed, each code and name once."""
    return dimensions.from_seed_rows(_t(spark, tables_dir, "seed_rows"), table)


def scan_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The impact-score lookup as stored (from its stored copy; a database
    is read with ``sources.lookups.scan_jdbc``)."""
    return scan_stored(spark, table_path(tables_dir, "event_scale"))


def scan_jdbc_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscriber table without passwords, read in id ranges of about
    equal size (from its stored copy; a database is read in the same ranges
    with ``sources.lookups.scan_jdbc_partitioned``)."""
    users = scan_stored(spark, table_path(tables_dir, "users"))
    return checks.project_columns(scan_ranges(users, id_ranges(users, "id", spark.sparkContext.defaultParallelism)))


def cached_dimension(spark: SparkSession, tables_dir: str, name: str = "event_scale_dim") -> DataFrame:
    """The scale-and-name lookup, registered under ``name`` and cached."""
    dim = alert_ops.event_scale_dim(_t(spark, tables_dir, "event_scale"),
                                    _t(spark, tables_dir, "event_codes"))
    return dimensions.cache_lookup(dim, name)


def scan_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every postal-code row, read with the explicit twelve-column schema."""
    return read_postal(spark, table_path(tables_dir, "geocodes"), fmt="parquet")


def build_subscriber_base(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The subscriber job end to end.

    Widen the countries by any missing figure columns, merge internet
    figures into them, backfill alpha-3 codes,
    derive weights, generate as many subscribers as the stored table holds,
    give each a default preference row, and expose subscribers joined to
    their preferences. Each step writes a snapshot under one run folder.
    """
    run = work_dir(spark, "subscriber_base")
    countries = dimensions.widen(_t(spark, tables_dir, "country_codes"),
                                 TABLE_SCHEMAS["country_codes"])
    countries = dimensions.update_country_stats(countries, _t(spark, tables_dir, "inet_stats"))
    countries = write_snapshot(
        dimensions.backfill_alpha3(countries, _t(spark, tables_dir, "iso_countrycodes")),
        f"{run}/country_codes")
    write_snapshot(dimensions.country_weights(countries), f"{run}/country_weights")
    n = _t(spark, tables_dir, "users").count()
    users = write_snapshot(subscribers.generate_users(spark, countries, n, seed=seed),
                           f"{run}/users")
    empty = spark.createDataFrame([], "id bigint, usersid bigint")
    prefs = subscribers.with_fresh_ids(
        subscribers.default_prefs(users, empty, *ALL_IDS), empty)
    prefs = write_snapshot(prefs, f"{run}/prefs")
    return subscribers.user_prefs(users, prefs)
