"""Properties checked against direct Python versions of the rules."""

import datetime as dt

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidings.operators import alerts as ops
from tidings.operators import countries, posts
from tests.oracle import rows_of

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

_slot = st.one_of(st.none(), st.text(alphabet=" :nNoOeEuUsSmMxXtTpPiIcC", max_size=12),
                  st.sampled_from(["CountryCode:MX", " countrycode : nz ", "Topic:None", "topic:Stocks",
                                   "US", "none", "Other:Thing", "CountryCode:", "  ", ""]))


def _interests(rows):
    """The interest rule written directly in Python."""
    out = []
    for pid, uid, *slots in rows:
        for i, raw in enumerate(slots, 1):
            if raw is None or raw.strip(" ") == "":
                continue
            r = raw.strip(" ")
            if ":" in r:
                k, v = r.split(":", 1)
                k, v = k.strip(" "), v.strip(" ")
                kind = {"countrycode": "CountryCode", "topic": "Topic"}.get(k.lower(), k)
            else:
                kind, v = "CountryCode", r
            if v.lower() == "none":
                continue
            out.append((pid, uid, i, kind, v.upper() if kind == "CountryCode" else v))
    return sorted(out)


_words = st.sampled_from(["python", "Python", "PYTHON", "pythonic", "ruby", "rubyé", "éruby",
                          "JavaScript", "javascriİpt", "x_ruby", "ruby2", "2ruby", "ß",
                          "Kotlin", "snáke", "ruby-on", "RÜBY"])
_seps = st.sampled_from([" ", ".", "-", "_", "\n", ", ", " ", ""])


@SETTINGS
@given(st.lists(st.lists(st.tuples(_words, _seps), max_size=8), min_size=1, max_size=30))
def test_keywords_match_python(spark, docs):
    # Made-up posts for the test.
    texts = ["".join(w + s for w, s in d) for d in docs]
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None)]
    df = spark.createDataFrame(rows, "post_id bigint, text string")
    want = sorted(i for i, t in rows if t is not None and any(
        w.lower() in posts.DEFAULT_KEYWORDS for w in regex.findall(r"[\p{L}\p{N}]+", t)))
    assert sorted(r[0] for r in rows_of(posts.track_keywords(df))) == want


T0 = dt.datetime(2019, 3, 1, 12, 0)


def test_repeated_mentions_change_nothing_and_routing_keeps_rows(spark, sf001):
    from tidings.sources.tables import read_table
    events = read_table(spark, sf001, "news_events")
    mentions = read_table(spark, sf001, "event_mentions")
    dim = ops.event_scale_dim(read_table(spark, sf001, "event_scale"),
                              read_table(spark, sf001, "event_codes"))
    critical = ops.critical_events(events, dim)
    once = ops.confirmed_alerts(critical, ops.qualified_mentions(mentions))
    twice = ops.confirmed_alerts(critical, ops.qualified_mentions(mentions.unionByName(mentions)))
    assert sorted(rows_of(once), key=str) == sorted(rows_of(twice), key=str)
    assert countries.route_by_country(events).count() == events.count()


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas")


@SETTINGS
@given(st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2030, 12, 31)),
       st.integers(min_value=0, max_value=3))
def test_manifest_matches_python_calendar(spark, start, days):
    from tidings.sources.manifest import feed_manifest
    got = [(r[0], r[1]) for r in rows_of(feed_manifest(spark, start, days, "b/", ".s").orderBy("slot"))]
    origin = dt.datetime(start.year, start.month, start.day)
    want = [(origin + dt.timedelta(minutes=15 * i),
             "b/" + (origin + dt.timedelta(minutes=15 * i)).strftime("%Y%m%d%H%M%S") + ".s")
            for i in range(96 * days)]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(1999, 2001), min_size=1, max_size=2),
       st.lists(st.integers(0, 13), min_size=1, max_size=3),
       st.lists(st.integers(0, 32), min_size=1, max_size=4),
       st.lists(st.integers(0, 25), min_size=1, max_size=2),
       st.lists(st.sampled_from([0, 15, 30, 45, 60]), min_size=1, max_size=2))
def test_manifest_grid_matches_python_calendar(spark, years, months, days, hours, minutes):
    import itertools
    from tidings.sources.manifest import feed_manifest_grid
    got = sorted(r[0] for r in rows_of(feed_manifest_grid(spark, years, months, days, hours, minutes)))
    want = set()
    for y, mo, d, h, mi in itertools.product(years, months, days, hours, minutes):
        try:
            want.add(dt.datetime(y, mo, d, h, mi))
        except ValueError:
            pass
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a.export.CSV.zip", "b.mentions.CSV.zip", "c.gkg.csv.zip"]),
                          st.integers(0, 5 * 1048576)), min_size=1, max_size=30))
def test_storage_rounding_matches_python(spark, files):
    from decimal import ROUND_HALF_UP, Decimal
    from tidings.operators.storage import storage_by_schema
    rows = [(f"file:/land/{i}/{name}", dt.datetime(2019, 3, 1), size, b"")
            for i, (name, size) in enumerate(files)]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    totals = {}
    for _, name, size in [(r[0], r[0].rsplit("/", 1)[1].split(".")[1], r[2]) for r in rows]:
        totals[name] = totals.get(name, 0) + size
    want = {k: float((Decimal(v) / Decimal(1048576)).quantize(Decimal("0.1"), ROUND_HALF_UP))
            for k, v in totals.items()}
    assert dict(rows_of(storage_by_schema(df))) == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["t1", "t2"]), st.integers(0, 3), st.integers(0, 500)),
                min_size=1, max_size=40))
def test_message_counts_match_python(spark, messages):
    from tidings.operators.storage import topic_message_count
    df = spark.createDataFrame(messages, "topic string, partition int, offset bigint")
    ends = {}
    for t, p, o in messages:
        ends[(t, p)] = max(ends.get((t, p), -1), o + 1)
    want = {}
    for (t, _), e in ends.items():
        want[t] = want.get(t, 0) + e
    assert dict(rows_of(topic_message_count(df))) == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["MX", "US", None, ""]),
                          st.one_of(st.none(), st.floats(-25, 15, allow_nan=False))),
                min_size=1, max_size=40))
def test_tone_watch_matches_python(spark, rows):
    import math
    df = spark.createDataFrame([(c, t, f"u{i}") for i, (c, t) in enumerate(rows)],
                               "actor1geo_countrycode string, avgtone double, sourceurl string")
    df = df.withColumn("dateadded", F.lit(None).cast("timestamp"))
    got = sorted((r[2], r[3]) for r in rows_of(countries.country_tone_watch(df)))
    want = sorted((int(math.trunc(t)), f"u{i}") for i, (c, t) in enumerate(rows)
                  if c == "MX" and t is not None and abs(math.trunc(t)) >= 10)
    assert got == want


_codes = st.sampled_from(["US", "FR", "MX", "QQ"])


@SETTINGS
@given(st.lists(st.tuples(_codes, st.one_of(st.none(), st.integers(0, 10**9)),
                          st.one_of(st.none(), st.integers(1, 200))), max_size=12))
def test_stats_merge_matches_python(spark, stats):
    from tidings.operators.dimensions import update_country_stats
    # Made-up country figures for the test.
    countries = [(1, "US", "a", 5, 1, None, None), (2, "FR", "b", None, 2, None, None),
                 (3, "MX", "c", 7, None, None, None), (4, "ZZ", "d", 9, 9, None, None)]
    cdf = spark.createDataFrame(countries, "id int, country_code string, country_name string, "
                                           "inet_users bigint, inet_rank int, population bigint, "
                                           "alpha3code string")
    rows = [(i, code, "x", rank, users) for i, (code, users, rank) in enumerate(stats)]
    sdf = spark.createDataFrame(rows, "row_no int, country_code string, country_name string, "
                                      "rank int, users bigint")
    last = {}
    for row_no, code, _, rank, users in rows:
        last[code] = (users, rank)
    want = sorted((i, code, name) + (last[code] if code in last else (u, r)) + (p, a)
                  for i, code, name, u, r, p, a in countries)
    assert sorted(rows_of(update_country_stats(cdf, sdf))) == want
