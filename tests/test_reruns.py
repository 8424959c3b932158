"""Jobs that run again in the same folder, find nothing to return, or meet odd input."""

import lzma
import shutil

import pytest
from pyspark.sql import functions as F

from tidings.functions.columns import slot_text, typed_field
from tidings.plans import feeds, log, reports, streams, subscribers
from tidings.sources import feeds as feed_source
from tidings.sources.log import mention_records
from tidings.sources.manifest import feed_manifest

TABLES = ["news_events", "event_mentions", "event_scale", "event_codes", "feed_archives", "topic_log", "prefs"]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The tables with events stored in 6 files and mentions in 3."""
    folder = tmp_path_factory.mktemp("split")
    for name in TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table = table.repartition({"news_events": 6, "event_mentions": 3}.get(name, 1))
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_matches(spark, sf001, tmp_path_factory):
    """Tables of which only the lookups have rows."""
    folder = tmp_path_factory.mktemp("none")
    for name in TABLES:
        if name in ("event_scale", "event_codes", "prefs"):
            shutil.copy(f"{sf001}/{name}.parquet", folder)
        else:
            spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [streams.publish_alerts, subscribers.notify_users, feeds.ingest_mention_files,
                                 feeds.ingest_event_files, feeds.feed_to_alerts, streams.stream_feed_ingest])
def test_nothing_to_return(spark, no_matches, job):
    assert job(spark, no_matches).count() == 0


@pytest.mark.parametrize("job", [streams.publish_alerts, subscribers.notify_users, feeds.ingest_mention_files,
                                 streams.stream_mention_records, streams.event_time_alerts,
                                 streams.stream_feed_ingest])
def test_rerun_adds_nothing(spark, sf001, scratch, job):
    first = rows(job(spark, sf001, work=f"{scratch}/run"))
    assert first and rows(job(spark, sf001, work=f"{scratch}/run")) == first


def test_arrivals_equal_batch_ingestion(spark, sf001):
    assert rows(streams.stream_feed_ingest(spark, sf001)) == rows(feeds.ingest_mention_files(spark, sf001))


def test_log_stream_equals_batch(spark, sf001):
    assert rows(streams.log_alert_stream(spark, sf001)) == rows(log.alerts_from_log(spark, sf001))


def test_lookup_is_released_after_the_stream(spark, sf001):
    streams.stream_alerts(spark, sf001)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("event_scale_dim_")]


def test_only_decimal_text_is_a_number(spark):
    values = [("1d", None), ("NaN", None), ("Infinity", None), ("1.5", 1.5), ("-.5", -0.5), ("2e1", 20.0), ("", None)]
    found = spark.createDataFrame([v for v, _ in values], "string").select(typed_field(F.col("value"), "double"))
    assert [row[0] for row in found.collect()] == [wanted for _, wanted in values]


def test_messages_are_flat_objects_of_strings(spark):
    # Made-up messages; only the first two are well formed.
    texts = ['{"GlobalEventID": "1"}', ' {"GlobalEventID" : "2", "x": "a\\"b\\u00e9"} ', '{"GlobalEventID": "3"} x',
             '{"GlobalEventID": 4}', "{'GlobalEventID': '5'}", '{"GlobalEventID": "6", "x": {"y": "z"}}', "[]"]
    table = spark.createDataFrame([("feed.mentions", 0, k, None, bytearray(t.encode()), None)
                                   for k, t in enumerate(texts)],
                                  "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    assert sorted(row["globaleventid"] for row in mention_records(table).collect()) == [1, 2]


def test_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        slots = feed_manifest(spark, "2019-03-10", 1, "", ".x").select(F.unix_seconds("slot"), "url").collect()
        text = spark.createDataFrame([("20190310023000",)], "t string")
        time = typed_field(F.col("t"), "timestamp")
        back = text.select(F.unix_seconds(time), slot_text(time)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (min(slots)[0], min(slots)[1], len(slots)) == (1552176000, "20190310000000.x", 96)
    assert tuple(back) == (1552185000, "20190310023000")


def test_corrupt_lzma_member_is_unreadable(spark, monkeypatch):
    def broken(content):
        raise lzma.LZMAError("corrupt")

    monkeypatch.setattr(feed_source, "_read_members", broken)
    import pyarrow as pa
    batch = pa.record_batch([pa.array(["a.zip"]), pa.array([b"x"])], ["path", "content"])
    assert [b.column("error").to_pylist() for b in feed_source._expand([batch])] == [["unreadable: corrupt"]]


def test_route_one_country_and_counts(spark, sf001):
    events = spark.read.parquet(f"{sf001}/news_events.parquet")
    every = reports.route_by_country(spark, sf001)
    assert every.count() == events.count()
    one = reports.route_one_country(spark, sf001)
    topic = one.first()["topic"]
    assert one.count() == every.where(F.col("topic") == topic).count()
    sent = streams.publish_counts(spark, sf001)
    assert sent.count() == events.select(F.coalesce("actor1geo_countrycode", F.lit(""))).distinct().count()
