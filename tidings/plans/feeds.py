"""Jobs over the landed feed files: expansion, typed ingestion with rejects
and quarantine, line counts, manifests, publishing and alerts end to end.

Ingestion jobs write under one run folder in the shared work area:
``<table>`` (typed rows), ``<table>_rejects`` (rejected lines with their
reason) and ``quarantine`` (unreadable files). Every write is keyed, so a
rerun over the same files adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.operators import alerts as alert_ops
from tidings.schemas import EVENT_LAYOUT, EVENT_WIRE_NAMES, MENTION_LAYOUT
from tidings.session import work_dir
from tidings.sinks.archive import append_archive, read_archive
from tidings.sinks.messages import publish, read_messages
from tidings.sinks.tables import append_new, stored_or_none
from tidings.functions.columns import file_name
from tidings.sources import feeds, manifest
from tidings.sources.tables import read_table

#: Download address prefix used in manifests.
FEED_BASE = "https://feeds.example/v2/"
#: The first day that the stored feed covers, and the days the manifest job lists.
MANIFEST_START = "2019-03-01"
MANIFEST_DAYS = 1

# Quarter-hour export files of the covered period, and whether each landed.
FEED_MANIFEST_SQL = f"""
WITH s AS (SELECT TIMESTAMP '{MANIFEST_START} 00:00:00' + to_minutes(i * 15) AS slot
           FROM range({MANIFEST_DAYS} * 96) t(i)),
u AS (SELECT slot, '{FEED_BASE}' || strftime(slot, '%Y%m%d%H%M%S') || '.export.CSV.zip' AS url FROM s),
n AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM feed_archives WHERE path LIKE '%/%')
SELECT u.slot, u.url, n.name IS NOT NULL AS landed
FROM u LEFT JOIN n ON regexp_extract(u.url, '[^/]*$') = n.name
"""

# Knowledge-graph files for every real time in a grid of date parts.
FEED_MANIFEST_GRID_SQL = f"""
WITH g AS (SELECT try_strptime(printf('%04d%02d%02d%02d%02d00', y, m, d, h, mi), '%Y%m%d%H%M%S') AS slot,
                  printf('%04d%02d%02d%02d%02d00', y, m, d, h, mi) AS txt
           FROM (SELECT 2019 AS y) a, (SELECT unnest([2, 3]) AS m) b,
                (SELECT unnest(range(1, 32)) AS d) c, (SELECT unnest(range(0, 24)) AS h) e,
                (SELECT unnest([0, 15, 30, 45]) AS mi) f),
u AS (SELECT slot, '{FEED_BASE}' || txt || '.gkg.csv.zip' AS url FROM g
      WHERE slot IS NOT NULL AND strftime(slot, '%Y%m%d%H%M%S') = txt),
n AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM feed_archives WHERE path LIKE '%/%')
SELECT u.slot, u.url, n.name IS NOT NULL AS landed
FROM u LEFT JOIN n ON regexp_extract(u.url, '[^/]*$') = n.name
"""

# Storage per feed kind is in the report plans; line-level results need ZIP
# decoding and are checked against a Python reading of the archives instead.


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_archives")


def slot_day(path: F.Column) -> F.Column:
    """The day (``yyyyMMdd``) of a feed file's slot, from its file name."""
    day = F.substr(file_name(path), F.lit(1), F.lit(8))
    return F.when(day.rlike("^[0-9]{8}$"), day).otherwise(F.lit("unknown"))


def land_feeds(files: DataFrame, kinds: dict, out: str) -> dict[str, DataFrame]:
    """Ingest archives of one or more feeds into ``out``: typed rows, rejected
    lines and quarantined (unreadable) files; returns the typed tables.

    ``kinds`` maps each table to the file ending and field layout of its feed.
    Every archive is opened once: its lines go to shared storage, split by
    feed, which all further writes read. The typed and rejected tables are
    partitioned by the slot day of the file name, and a rerun's key check
    reads only the days being landed.
    """
    spark = files.sparkSession
    table = F.lit(None)
    for name, (ending, _) in kinds.items():
        table = F.when(file_name("path").endswith(ending), name).otherwise(table)
    chosen = files.where(table.isNotNull())
    listed = chosen.select("path", "modification_time", "length")
    days = [r[0] for r in listed.select(slot_day(F.col("path"))).distinct().collect()]
    lines = f"{work_dir(spark, 'expanded')}/lines"
    feeds.expand_archives(chosen).withColumn("feed", table).write.partitionBy("feed").parquet(lines)
    expanded = spark.read.schema(f"{feeds.EXPANDED_SCHEMA}, feed string").parquet(lines)
    landed = {}
    for name, (_, layout) in kinds.items():
        records, rejects = feeds.ingest_lines(expanded.where(F.col("feed") == name), layout)
        for df, target in ((records, name), (rejects, f"{name}_rejects")):
            append_new(df.withColumn("slot_day", slot_day(F.col("path"))), f"{out}/{target}",
                       ["path", "line_no"], partition_by="slot_day", partition_values=days)
        landed[name] = stored_table(spark, f"{out}/{name}", records.schema)
    # Quarantine records which files are unreadable and why; the files
    # stay where they landed. Only file metadata is joined, so the scan
    # skips the file contents.
    append_new(listed.join(feeds.unreadable_files(expanded), "path"), f"{out}/quarantine", ["path"])
    return landed


def land_feed(files: DataFrame, ending: str, layout, out: str, table: str) -> DataFrame:
    """``land_feeds`` for the archives of a single feed; returns its typed table."""
    return land_feeds(files, {table: (ending, layout)}, out)[table]


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A landed table read back without its partition column; empty if
    nothing has landed yet."""
    stored = stored_or_none(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(schema.names)


def zip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every member of every readable landed archive.

    One expansion pass is stored under a run folder, partitioned by outcome:
    ``outcome=line`` holds the lines and ``outcome=unreadable`` reports the
    archives that could not be read (with the reason). The lines are
    returned read back from storage, so the archives are opened once.
    """
    path = f"{work_dir(spark, 'zip_lines')}/expanded"
    expanded = feeds.expand_archives(_files(spark, tables_dir))
    outcome = F.when(F.col("error").isNull(), F.lit("line")).otherwise(F.lit("unreadable"))
    expanded.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(f"{feeds.EXPANDED_SCHEMA}, outcome string").parquet(path)
    return (stored.filter(F.col("outcome") == "line")
            .select("path", "member", "line_no", "line"))


def ingest_mention_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Typed mention rows of the landed mention files. A rerun with the same
    ``work`` folder adds no rows."""
    return land_feed(_files(spark, tables_dir), feeds.MENTION_FILES, MENTION_LAYOUT,
                     work or work_dir(spark, "feeds"), "mentions")


def ingest_event_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Typed event rows of the landed event files. A rerun with the same
    ``work`` folder adds no rows."""
    return land_feed(_files(spark, tables_dir), feeds.EVENT_FILES, EVENT_LAYOUT,
                     work or work_dir(spark, "feeds"), "events")


def daily_archive(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The daily event archive built from the landed event files, each record
    once. A rerun with the same ``work`` folder adds no rows, and neither do
    files delivered again."""
    work = work or work_dir(spark, "daily_archive")
    append_archive(ingest_event_files(spark, tables_dir, work), f"{work}/archive")
    return read_archive(spark, f"{work}/archive")


def ingest_raw_lines(spark: SparkSession, tables_dir: str, table: str = "gkg_lines") -> DataFrame:
    """Knowledge-graph lines forwarded unparsed to the table ``table``, with a
    per-file line count written beside it; returns the forwarded lines."""
    run = work_dir(spark, "raw_lines")
    append_new(feeds.ingest_raw_lines(_files(spark, tables_dir)), f"{run}/{table}",
               ["path", "line_no"])
    stored = spark.read.parquet(f"{run}/{table}")
    feeds.raw_line_counts(stored).write.parquet(f"{run}/{table}_counts")
    return stored


def feed_file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: kind, readability and lines read/accepted/rejected."""
    return feeds.feed_file_line_counts(_files(spark, tables_dir))


def feed_manifest(spark: SparkSession, tables_dir: str, start: str = MANIFEST_START,
                  days: int = MANIFEST_DAYS, base: str = FEED_BASE,
                  suffix: str = feeds.EVENT_FILES) -> DataFrame:
    """Expected export files of the covered days and whether each landed."""
    return manifest.feed_manifest(spark, start, days, base, suffix, _files(spark, tables_dir))


def feed_manifest_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knowledge-graph files for every real time of February and March 2019
    at quarter-hour steps, and whether each landed."""
    return manifest.feed_manifest_grid(spark, [2019], [2, 3], range(1, 32), range(24),
                                       [0, 15, 30, 45], FEED_BASE, feeds.GKG_FILES,
                                       _files(spark, tables_dir))


def publish_records(spark: SparkSession, tables_dir: str, topic: str = "feed.events") -> DataFrame:
    """Each accepted event line of the landed files as one JSON message,
    written to a folder log; returns the messages sent."""
    files = feeds.files_of_kind(_files(spark, tables_dir), feeds.EVENT_FILES)
    classified = feeds.classify_lines(
        feeds.expand_archives(files).filter(F.col("error").isNull()), len(EVENT_LAYOUT))
    messages = classified.filter(F.col("reason").isNull()).select(
        "path", "line_no", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
        feeds.wire_message(F.col("fields"), EVENT_WIRE_NAMES).alias("value"))
    target = f"{work_dir(spark, 'published')}/log"
    publish(messages, target, ["path", "line_no"])
    return read_messages(spark, target).select("path", "line_no", "topic", "value")


def feed_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed event and mention files to confirmed alerts, writing the typed
    tables, rejects, quarantine and the alerts table on the way."""
    run = work_dir(spark, "feed_to_alerts")
    files = _files(spark, tables_dir)
    landed = land_feeds(files, {"events": (feeds.EVENT_FILES, EVENT_LAYOUT),
                                "mentions": (feeds.MENTION_FILES, MENTION_LAYOUT)}, run)
    alerts = alert_ops.alerts_from(landed["events"], landed["mentions"], read_table(spark, tables_dir, "event_scale"),
                                   read_table(spark, tables_dir, "event_codes"))
    alerts.write.parquet(f"{run}/alerts")
    return spark.read.schema(alerts.schema).parquet(f"{run}/alerts")
