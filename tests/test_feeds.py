import datetime as dt
import io
import json
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidings.plans import feeds as plans
from tidings.plans import log as log_plans
from tidings.schemas import EVENT_WIRE_NAMES, FEED_FILE_SCHEMA, MENTION_WIRE_NAMES
from tidings.sources import feeds, manifest
from tests.oracle import assert_same, duck, rows_of


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _python_lines(content: bytes):
    """The expansion written directly with zipfile, for comparison."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for m in z.infolist():
            data = z.read(m)
            parts = data.split(b"\n")
            if parts and parts[-1] == b"":
                parts = parts[:-1]
            for i, p in enumerate(parts, 1):
                out.append((m.filename, i, p[:-1] if p.endswith(b"\r") else p))
    return out


def _files(spark, rows):
    now = dt.datetime(2019, 3, 1)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in rows], FEED_FILE_SCHEMA)


def _mention_line(eid, n_fields=16, tone="-9.5"):
    vals = [str(eid), "20190301120000", "20190301120000", "1", "src", "id", "1", "2", "3", "4",
            "1", "100", "50", tone, "", ""]
    vals = (vals + ["x"] * n_fields)[:n_fields]
    return "\t".join(vals).encode()


@pytest.fixture()
def landed(spark):
    # Made-up feed archives for the test, with deliberately broken lines.
    good = b"\r\n".join([_mention_line(1), _mention_line(2, 15), _mention_line(3, 17),
                         b"\xff\xfe bad", _mention_line(4, tone="")]) + b"\r\n"
    gkg = b"a\tb\n\n\xffraw\n"
    two_members = _zip({"a.gkg.csv": b"1\n2\n", "b.gkg.csv": b"3"})
    rows = [
        ("file:/land/m/20190301120000.mentions.CSV.zip", _zip({"20190301120000.mentions.CSV": good})),
        ("file:/land/retry/20190301120000.mentions.CSV.zip", _zip({"20190301120000.mentions.CSV": good})),
        ("file:/land/m/20190301121500.mentions.CSV.zip", _zip({"x.mentions.CSV": good})[:40]),
        ("file:/land/g/20190301120000.gkg.csv.zip", _zip({"20190301120000.gkg.csv": gkg})),
        ("file:/land/e/20190301120000.export.CSV.zip", _zip({"e.export.CSV": b""})),
        ("file:/land/g/20190301121500.gkg.csv.zip", two_members),
    ]
    return _files(spark, rows), rows


def test_zip_lines_match_python_reading(spark, landed):
    files, rows = landed
    got = sorted(rows_of(feeds.zip_lines(files)))
    want = []
    for path, content in rows:
        try:
            want += [(path,) + r for r in _python_lines(content)]
        except zipfile.BadZipFile:
            pass
    assert got == sorted(want)
    bad = rows_of(feeds.unreadable_files(feeds.expand_archives(files)).select("path"))
    assert bad == [("file:/land/m/20190301121500.mentions.CSV.zip",)]


def test_zip_lines_on_stored_archives(spark, sf001):
    got = sorted(rows_of(plans.zip_lines(spark, sf001)))
    want = []
    for r in pq.read_table(os.path.join(sf001, "feed_archives.parquet")).to_pylist():
        try:
            want += [(r["path"],) + x for x in _python_lines(r["content"])]
        except zipfile.BadZipFile:
            pass
    assert got == sorted(want)


def test_mention_ingest_rejects_and_rerun(spark, landed, scratch):
    files, _ = landed
    from tidings.schemas import MENTION_LAYOUT
    out = plans.land_feed(files, feeds.MENTION_FILES, MENTION_LAYOUT, scratch, "mentions")
    got = sorted(rows_of(out.select("path", "line_no", "globaleventid", "mentiondoctone")))
    assert got == [("file:/land/m/20190301120000.mentions.CSV.zip", 1, 1, -9.5),
                   ("file:/land/m/20190301120000.mentions.CSV.zip", 5, 4, None),
                   ("file:/land/retry/20190301120000.mentions.CSV.zip", 1, 1, -9.5),
                   ("file:/land/retry/20190301120000.mentions.CSV.zip", 5, 4, None)]
    first = out.select("eventtimedate", "inrawtext", "extras").first()
    assert first == (dt.datetime(2019, 3, 1, 12, 0), True, None)
    rejects = spark.read.parquet(f"{scratch}/mentions_rejects")
    assert sorted(r[0] for r in rows_of(rejects.select("line_no"))) == [2, 2, 3, 3, 4, 4]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
    again = plans.land_feed(files, feeds.MENTION_FILES, MENTION_LAYOUT, scratch, "mentions")
    assert again.count() == 4
    assert spark.read.parquet(f"{scratch}/mentions_rejects").count() == 6
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_raw_lines_and_counts(spark, landed):
    files, _ = landed
    raw = sorted(rows_of(feeds.ingest_raw_lines(files)
                         .filter(F.col("path").endswith("120000.gkg.csv.zip"))
                         .select("line_no", "value")))
    assert raw == [(1, b"a\tb"), (2, b""), (3, b"\xffraw")]
    members = sorted(rows_of(feeds.zip_lines(files).filter(F.col("path").endswith("121500.gkg.csv.zip"))
                             .select("member", "line_no", "line")))
    assert members == [("a.gkg.csv", 1, b"1"), ("a.gkg.csv", 2, b"2"), ("b.gkg.csv", 1, b"3")]
    counts = {r[0]: r[1:] for r in rows_of(feeds.feed_file_line_counts(files))}
    assert counts["file:/land/m/20190301120000.mentions.CSV.zip"] == ("mentions", True, 5, 2, 3)
    assert counts["file:/land/m/20190301121500.mentions.CSV.zip"] == ("mentions", False, 0, 0, 0)
    assert counts["file:/land/g/20190301120000.gkg.csv.zip"] == ("gkg", True, 3, 3, 0)
    assert counts["file:/land/e/20190301120000.export.CSV.zip"] == ("export", True, 0, 0, 0)


def test_line_counts_add_up(spark, sf001):
    df = plans.feed_file_line_counts(spark, sf001)
    assert df.filter(F.col("n_accepted") + F.col("n_rejected") != F.col("n_lines")).count() == 0
    assert df.count() == spark.read.parquet(os.path.join(sf001, "feed_archives.parquet")).count()


def test_event_ingest_and_publish_round_trip(spark, sf001):
    events = plans.ingest_event_files(spark, sf001)
    messages = plans.publish_records(spark, sf001)
    assert events.count() == messages.count()
    one = json.loads(messages.orderBy("path", "line_no").first()["value"])
    assert list(one) == EVENT_WIRE_NAMES
    typed = events.orderBy("path", "line_no").first()
    assert str(typed["globaleventid"]) == one["GLOBALEVENTID"]


def test_manifests(spark, sf001):
    con = duck(sf001)
    assert_same(plans.feed_manifest(spark, sf001), con, plans.FEED_MANIFEST_SQL)
    assert_same(plans.feed_manifest_grid(spark, sf001), con, plans.FEED_MANIFEST_GRID_SQL)
    day = rows_of(manifest.feed_manifest(spark, "2018-08-08", 1, "http://h/", ".x").orderBy("slot"))
    assert len(day) == 96 and day[0][1] == "http://h/20180808000000.x"
    assert day[-1][1] == "http://h/20180808234500.x"
    grid = manifest.feed_manifest_grid(spark, ["2017"], ["01"], ["01"], ["01", "02"],
                                       ["00", "15", "30", "45", "45"], "u/", ".gkg.csv.zip")
    assert grid.count() == 8
    feb = manifest.feed_manifest_grid(spark, [2019], [2], [28, 29, 30], [0], [0])
    assert feb.count() == 1


def test_log_alerts_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(log_plans.alerts_from_log(spark, tables), duck(tables),
                    log_plans.ALERTS_FROM_LOG_SQL)


def test_log_decoding_rejects_torn_json(spark):
    from tidings.schemas import LOG_SCHEMA
    from tidings.sources import log
    # Made-up log messages for the test, one torn and one not an object.
    good = json.dumps({w: "" for w in MENTION_WIRE_NAMES} | {"GlobalEventID": "7", "Confidence": "x"})
    rows = [("feed.mentions", 0, 1, None, good.encode(), dt.datetime(2019, 3, 1)),
            ("feed.mentions", 0, 2, None, good[:30].encode(), dt.datetime(2019, 3, 1)),
            ("feed.mentions", 0, 3, None, b"[1, 2]", dt.datetime(2019, 3, 1)),
            ("feed.mentions", 1, 4, None, json.dumps({"globaleventid": "8"}).encode(),
             dt.datetime(2019, 3, 1))]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    from tidings.schemas import MENTION_LAYOUT, MENTION_WIRE_SCHEMA
    ok, bad = log.decode_messages(df, log.MENTIONS_TOPIC, MENTION_LAYOUT, MENTION_WIRE_SCHEMA)
    got = sorted(rows_of(ok.select("offset", "globaleventid", "confidence", "extras")))
    # Field names are case-sensitive: the lower-case key is not the id.
    assert got == [(1, 7, None, None), (4, None, None, None)]
    assert sorted(r[0] for r in rows_of(bad.select("offset"))) == [2, 3]


def test_feed_stream_lands_new_files_once(spark, scratch):
    from tidings.streaming.feeds import run_feed_ingest, stream_landed_files
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    lines = b"\n".join([_mention_line(1), _mention_line(2)]) + b"\n"
    with open(os.path.join(folder, "20190301120000.mentions.CSV.zip"), "wb") as f:
        f.write(_zip({"20190301120000.mentions.CSV": lines}))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_feed_ingest(stream_landed_files(spark, folder), "mentions", out, ck)
    assert spark.read.parquet(f"{out}/mentions").count() == 2
    with open(os.path.join(folder, "20190301121500.mentions.CSV.zip"), "wb") as f:
        f.write(_zip({"20190301121500.mentions.CSV": _mention_line(3) + b"\n"}))
    run_feed_ingest(stream_landed_files(spark, folder), "mentions", out, ck)
    got = sorted(r[0] for r in rows_of(spark.read.parquet(f"{out}/mentions").select("globaleventid")))
    assert got == [1, 2, 3]


def test_archive_and_postal_files_keep_every_line(spark, scratch):
    from tidings.schemas import ARCHIVE_COLUMNS
    from tidings.sources import lookups
    # Made-up archive and postal lines for the test.
    fields = [""] * len(ARCHIVE_COLUMNS)
    fields[0], fields[1], fields[25], fields[26] = "42", "20190301", "1", "\"030"
    fields[-2], fields[-1] = "20190301", "https://x.example/a "
    path = os.path.join(scratch, "archive.tsv")
    with open(path, "w") as f:
        f.write("\t".join(fields) + "\n")
    row = lookups.scan_archive_table(spark, path).first()
    assert row["globaleventid"] == 42 and row["day"] == dt.date(2019, 3, 1)
    assert row["isrootevent"] is True and row["eventcode"] == "\"030"
    assert row["dateadded"] == dt.datetime(2019, 3, 1) and row["sourceurl"] == "https://x.example/a "
    postal = os.path.join(scratch, "postal.txt")
    with open(postal, "w") as f:
        f.write("NA\t01234\t\"Quoted\tPlace\n")
        f.write("NA\t01234\tx\ty\t\t\t\t\t\t1.5\t2.5\t4\n")
    got = rows_of(lookups.scan_postal_codes(spark, postal))
    assert len(got) == 2 and got[0][:3] == ("NA", "01234", "\"Quoted")
    assert got[1][1] == "01234" and got[1][9:] == (1.5, 2.5, 4)


def _python_typed(text, dtype):
    """Direct Python conversion of one wire field, for comparison."""
    if text == "":
        return None
    try:
        if dtype == "string":
            return text
        if dtype in ("int", "bigint"):
            value = int(text.strip())
            limit = 2**31 if dtype == "int" else 2**63
            return value if -limit <= value < limit else None
        if dtype == "double":
            return float(text)
        if dtype == "boolean":
            return {"1": True, "0": False}.get(text)
        if dtype == "date":
            return dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 else None
        if dtype == "timestamp":
            return dt.datetime.strptime(text, "%Y%m%d%H%M%S") if len(text) == 14 else None
    except ValueError:
        return None


def _python_ingest(tables, ending, layout):
    out = []
    for r in pq.read_table(os.path.join(tables, "feed_archives.parquet")).to_pylist():
        if not r["path"].rsplit("/", 1)[-1].endswith(ending):
            continue
        try:
            lines = _python_lines(r["content"])
        except zipfile.BadZipFile:
            continue
        for _, line_no, raw in lines:
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                continue
            fields = text.split("\t")
            if len(fields) != len(layout):
                continue
            out.append((r["path"], line_no) + tuple(
                _python_typed(f, t) for f, (_, _, t) in zip(fields, layout)))
    return out


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_typed_ingest_matches_python_parsing(spark, request, where):
    from tidings.schemas import EVENT_LAYOUT, MENTION_LAYOUT
    from tests.oracle import _key, _norm
    tables = request.getfixturevalue(where)
    for job, ending, layout in ((plans.ingest_mention_files, feeds.MENTION_FILES, MENTION_LAYOUT),
                                (plans.ingest_event_files, feeds.EVENT_FILES, EVENT_LAYOUT)):
        got = sorted(rows_of(job(spark, tables)), key=_key)
        want = sorted([tuple(_norm(v) for v in r) for r in _python_ingest(tables, ending, layout)],
                      key=_key)
        assert len(got) == len(want)
        assert got == want


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_messages_and_line_counts_match_python(spark, request, where):
    tables = request.getfixturevalue(where)
    want_msgs, want_counts = {}, {}
    for r in pq.read_table(os.path.join(tables, "feed_archives.parquet")).to_pylist():
        name = r["path"].rsplit("/", 1)[-1]
        kind = name.split(".")[1] if name.count(".") >= 1 else ""
        try:
            lines = _python_lines(r["content"])
        except zipfile.BadZipFile:
            want_counts[r["path"]] = (kind, False, 0, 0, 0)
            continue
        accepted = 0
        for _, line_no, raw in lines:
            n = {"export": 61, "mentions": 16}.get(kind)
            try:
                fields = raw.decode("utf-8").split("\t")
            except UnicodeDecodeError:
                fields = None
            ok = n is None or (fields is not None and len(fields) == n)
            accepted += ok
            if ok and name.endswith(feeds.EVENT_FILES):
                want_msgs[(r["path"], line_no)] = dict(zip(EVENT_WIRE_NAMES, fields))
        want_counts[r["path"]] = (kind, True, len(lines), accepted, len(lines) - accepted)
    got_msgs = {(r[0], r[1]): json.loads(r[3]) for r in rows_of(plans.publish_records(spark, tables))}
    assert got_msgs == want_msgs
    got_counts = {r[0]: r[1:] for r in rows_of(plans.feed_file_line_counts(spark, tables))}
    assert got_counts == want_counts


def test_landed_folder_reader(spark, scratch):
    folder = os.path.join(scratch, "landing", "2019", "03")
    os.makedirs(folder)
    with open(os.path.join(folder, "20190301120000.gkg.csv.zip"), "wb") as f:
        f.write(_zip({"20190301120000.gkg.csv": b"x\ny\n"}))
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"not a feed file")
    files = feeds.read_landed_files(spark, os.path.join(scratch, "landing"))
    assert files.columns == ["path", "modification_time", "length", "content"]
    assert sorted(r[0] for r in rows_of(feeds.ingest_raw_lines(files).select("value"))) == [b"x", b"y"]
