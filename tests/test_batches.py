"""Appends in commits, reads in ranges, split countries, and jobs from end to end."""

import io
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidings.plans import feeds, reports
from tidings.plans import subscribers as plans
from tidings.schemas import EVENT_WIRE_NAMES, MENTION_WIRE_NAMES
from tidings.sinks import commits
from tidings.sources.lookups import id_ranges, scan_ranges


def test_failed_batch_leaves_whole_ones_and_a_rerun_adds_the_rest(spark, scratch, monkeypatch):
    rows = spark.range(1, 241).select("id", F.concat(F.lit("u"), "id").alias("login")).coalesce(1)
    write, seen = commits.commit, []

    def failing(batch, path):
        seen.append(batch.count())
        if len(seen) == 3:
            batch.limit(10).write.parquet(f"{path}/rows/batch=half")
            raise OSError("disk full")
        write(batch, path)

    monkeypatch.setattr(commits, "commit", failing)
    with pytest.raises(OSError):
        commits.append_in_batches(rows, f"{scratch}/users", batch_rows=50)
    stored = commits.read_committed(spark, f"{scratch}/users", rows.schema)
    assert stored.count() == sum(seen[:2]) and max(seen) <= 50
    monkeypatch.setattr(commits, "commit", write)
    for _ in range(2):
        assert Counter(commits.append_in_batches(rows, f"{scratch}/users", batch_rows=50).collect()) == Counter(rows.collect())


def test_appended_users_are_committed(spark, sf001, scratch):
    users = spark.read.parquet(f"{sf001}/users.parquet")
    for _ in range(2):
        found = plans.append_rows(spark, sf001, batch_rows=100, work=scratch)
        assert found.count() == found.select("id").distinct().count() == users.count() + users.count() // 10
    assert spark.read.parquet(f"{scratch}/users/commits").count() >= users.count() // 1000


def test_ranges_have_every_row_once_and_similar_sizes(spark):
    ids = [*range(100), *range(10**9, 10**9 + 3000), -5, 2**62, None, None]
    table = spark.createDataFrame([(i,) for i in ids], "id long")
    ranges = id_ranges(table, "id", 10)
    sizes = [table.where(condition).count() for condition in ranges]
    assert len(sizes) == 10 and max(sizes) < 1.2 * min(sizes)
    assert Counter(row[0] for row in scan_ranges(table, ranges).collect()) == Counter(ids)
    for few in ([], [None], [7] * 5):
        few = spark.createDataFrame([(i,) for i in few], "id long")
        assert scan_ranges(few, id_ranges(few, "id", 10)).count() == few.count()


def test_notifications_are_stored_as_they_are_made(spark, sf001):
    sent = plans.notify_users(spark, sf001)
    ids = [pq.read_table(file.removeprefix("file:"))["eventid"].to_pylist() for file in sent.inputFiles()]
    rows, changes = sum(map(len, ids)), sum(a != b for file in ids for a, b in zip(file, file[1:]))
    assert rows == sent.distinct().count() > 1000 and changes < rows / 20


def archive(name, rows, names):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr(name, "\n".join("\t".join(row.get(field, "") for field in names) for row in rows))
    return (f"landed/{name}.zip", datetime(2019, 3, 1), 1, bytearray(data.getvalue()))


def test_landed_files_give_alerts(spark, scratch):
    # Made-up feed lines: events 1 and 2 are extreme, and a qualified mention confirms event 1.
    slot = "20190301120000"
    events = [{"GLOBALEVENTID": str(k), "IsRootEvent": "1", "EventCode": "200", "AvgTone": tone, "ActionGeo_CountryCode": "MX",
               "DATEADDED": slot, "SOURCEURL": f"u{k}"} for k, tone in ((1, "-9.5"), (2, "-9.5"), (3, "1"))]
    mentions = [{"GlobalEventID": k, "EventTimeDate": slot, "MentionTimeDate": slot, "MentionType": "1",
                 "Confidence": sure, "MentionDocTone": "-10"} for k, sure in (("1", "90"), ("2", "70"), ("3", "90"))]
    files = [archive(f"{slot}.export.CSV", events, EVENT_WIRE_NAMES), archive(f"{slot}.mentions.CSV", mentions, MENTION_WIRE_NAMES)]
    tables = {"feed_archives": (files, "path string, modification_time timestamp, length long, content binary"),
              "event_scale": ([("200", -10.0)], "event_code string, event_scale double"),
              "event_codes": ([("200", "x")], "event_code string, event_name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert [tuple(row) for row in feeds.feed_to_alerts(spark, scratch).collect()] == [(1, "MX", "u1")]


def test_archive_report_has_the_rows_of_each_report(spark, sf001):
    found = dict(reports.archive_report(spark, sf001).collect())
    assert found == {name: getattr(reports, name)(spark, sf001).count() for name in found} and len(found) == 5


def test_subscriber_base_follows_its_countries(spark, sf001):
    base = plans.build_subscriber_base(spark, sf001).collect()
    countries = plans.backfill_alpha3(spark, sf001)
    codes = {row["country_code"] for row in plans.update_country_stats(spark, sf001).collect() if row["inet_users"]}
    assert countries.count() and {row["countrycode"] for row in base} <= codes
    assert all(row["pref1"] == row["countrycode"] and row["pref2"] is None for row in base)
    assert len({row["usersid"] for row in base}) == len(base) == spark.read.parquet(f"{sf001}/users.parquet").count()
