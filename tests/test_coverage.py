"""Dashboard figures and the daily archive against SQL and plain Python."""

import io
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidings.operators import coverage as ops
from tidings.operators.alerts import event_scale_dim
from tidings.plans import coverage, feeds
from tidings.schemas import ARCHIVE_COLUMNS, EVENT_SCHEMA, MENTION_SCHEMA
from tests.oracle import assert_same, duck

START = datetime(2019, 3, 1, 12)


def table(spark, schema, rows, **common):
    names = schema.names
    return spark.createDataFrame([tuple({**common, **row}.get(name) for name in names) for row in rows], schema)


@pytest.mark.parametrize("job", ["country_day_metrics", "event_coverage"])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, job, where):
    tables = request.getfixturevalue(where)
    assert_same(getattr(coverage, job)(spark, tables), duck(tables), getattr(coverage, f"{job.upper()}_SQL"))


def test_country_days_in_plain_python(spark):
    events = [{"globaleventid": k % 40, "avgtone": [-12.0, 0.0, -0.0, 9.0, None][k % 5], "isrootevent": k % 3 > 0,
               "actiongeo_countrycode": [None, "", "NA", "US"][k % 4], "eventcode": ["200", "010"][k % 2],
               "dateadded": START + timedelta(hours=7 * (k % 9))} for k in range(160)]
    mentions = [{"globaleventid": k, "confidence": 80 + k % 2 * -1} for k in range(0, 40, 3)]
    common = {"mentiontype": 1, "mentiontimedate": START, "eventtimedate": START, "mentiondoctone": 10.0}
    dim = event_scale_dim(spark.createDataFrame([("200", -10.0)], "event_code string, event_scale double"),
                          spark.createDataFrame([("200", "x"), ("200", "y")], "event_code string, event_name string"))
    ids, tones, critical = defaultdict(set), defaultdict(set), defaultdict(set)
    for e in events:
        group = e["dateadded"].date(), e["actiongeo_countrycode"] or ""
        ids[group].add(e["globaleventid"])
        if e["avgtone"] is not None:
            tones[group].add((e["globaleventid"], e["avgtone"]))
            if (abs(e["avgtone"]) >= 9 and e["isrootevent"] and e["eventcode"] == "200"
                    and e["actiongeo_countrycode"] is not None):
                critical[group].add(e["globaleventid"])
    sure = {m["globaleventid"] for m in mentions if m["confidence"] >= 80}
    wanted = {(*g, len(ids[g]), sum(t for _, t in tones[g]) / len(tones[g]) if tones[g] else None,
               len(critical[g]), len(critical[g] & sure)) for g in ids}
    assert any(row[-1] for row in wanted)
    found = ops.country_day_metrics(table(spark, EVENT_SCHEMA, events * 3), table(spark, MENTION_SCHEMA, mentions * 2, **common), dim)
    assert {tuple(row) for row in found.collect()} == wanted and found.count() == len(wanted)


def test_busy_event_is_spread_over_tasks(spark, sf001):
    mentions = spark.read.parquet(f"{sf001}/event_mentions.parquet")
    busy = mentions.groupBy("globaleventid").count().orderBy(F.desc("count")).first()["globaleventid"]
    for partitions in ("8", "32"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            tasks = (ops.article_coverage(mentions).where(F.col("globaleventid") == busy)
                     .groupBy(F.spark_partition_id()).count().collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert len(tasks) == int(partitions) and max(n for _, n in tasks) < 3 * sum(n for _, n in tasks) / len(tasks)


def test_mentions_that_differ_in_which_value_is_missing(spark):
    rows = [{"actor1charoffset": 5}, {"actor2charoffset": 5}, {"actor2charoffset": 5}, {"mentionsourcename": "A"}]
    mentions = table(spark, MENTION_SCHEMA, rows, globaleventid=1, mentiontimedate=START, mentionsourcename="a", mentionidentifier="u")
    events = table(spark, EVENT_SCHEMA, [{"globaleventid": 1}, {"globaleventid": 1}, {"globaleventid": 2}])
    found = sorted(tuple(row) for row in ops.event_coverage(events, mentions).collect())
    assert found == [(1, 3, 2, 2, START, START, None), (2, 0, 0, 0, None, None, None)]


def archived(path, *lines):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("member", "\n".join(lines))
    return (path, START, 1, bytearray(data.getvalue()))


def test_archive_holds_each_record_once(spark, sf001, scratch):
    typed = feeds.ingest_event_files(spark, sf001)
    wanted = Counter()
    for row in set(typed.drop("path", "line_no").collect()):
        wanted[(row["dateadded"] and row["dateadded"].date(), *(row[name] for _, name in ARCHIVE_COLUMNS))] += 1
    found = feeds.daily_archive(spark, sf001, work=scratch)
    assert Counter(map(tuple, found.collect())) == wanted
    assert feeds.daily_archive(spark, sf001, work=scratch).count() == sum(wanted.values())


def test_archive_over_several_deliveries(spark, scratch):
    # Made-up event lines: id first, slot of publication last but one; one has no slot, two differ in a column not archived.
    def line(number, slot, adm2=""):
        fields = [""] * 61
        fields[0], fields[39], fields[59] = str(number), adm2, slot
        return "\t".join(fields)

    first = archived("20190301120000.export.CSV.zip", line(1, "20190301120000"), line(2, ""), line(2, ""))
    later = archived("20190302120000.export.CSV.zip", line(1, "20190301120000"), line(2, ""), line(1, "20190301120000", "x"),
                     line(1, "20190302120000"))
    for files, rows in (([first], 2), ([first, later], 4), ([(f"retry/{later[0]}", *later[1:])], 4)):
        folder = f"{scratch}/{len(files)}-{rows}-{files[0][0][:5]}"
        spark.createDataFrame(files, "path string, modification_time timestamp, length long, content binary") \
            .write.parquet(f"{folder}/feed_archives.parquet")
        found = feeds.daily_archive(spark, folder, work=f"{scratch}/work")
        assert found.count() == rows
    assert Counter(row[0] and row[0].day for row in found.collect()) == {None: 1, 1: 2, 2: 1}
