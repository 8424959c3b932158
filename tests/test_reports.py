import pytest
from pyspark.sql import functions as F

from tidings.operators import countries, posts
from tidings.plans import reports as plans
from tests.oracle import assert_same, duck, rows_of

# (query, result order is part of the answer)
QUERIES = [
    ("total_events", False), ("events_per_year", True), ("label_categories", False),
    ("top_categories", False), ("sorted_report", True), ("actor_events_per_year", True),
    ("actor_pair_categories", False), ("scan_archive_table", False),
    ("distinct_countries", False), ("events_per_country", True), ("country_tone_watch", False),
    ("postal_codes_per_country", True), ("topic_message_count", False),
    ("storage_by_schema", False), ("track_keywords", False), ("duplicate_keys", False),
    ("project_columns", False),
]


@pytest.mark.parametrize("name,ordered", QUERIES)
def test_report_matches_sql(spark, sf001, name, ordered):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, duck(sf001), getattr(plans, name.upper() + "_SQL"), ordered=ordered)


@pytest.mark.parametrize("name,ordered", QUERIES)
def test_report_on_odd_tables(spark, odd, name, ordered):
    df = getattr(plans, name)(spark, odd)
    assert_same(df, duck(odd), getattr(plans, name.upper() + "_SQL"), ordered=ordered)


def test_country_folding_and_tone_truncation(spark):
    ev = spark.createDataFrame(
        [("US", 9.99), ("US", 10.0), ("NA", -9.99), (None, -10.9), ("", 1.0), ("MX", -10.9),
         ("MX", 9.99), ("MX", 10.0), ("MX", -9.99), ("MX", None)],
        "actor1geo_countrycode string, avgtone double")
    ev = ev.withColumn("dateadded", F.current_timestamp()).withColumn("sourceurl", F.lit("u"))
    assert sorted(rows_of(countries.distinct_countries(ev)), key=str) == sorted(
        [("US",), ("NA",), (None,), ("MX",)], key=str)
    assert rows_of(countries.events_per_country(ev)) == [("MX", 5), ("US", 2), ("NA", 1)]
    tones = sorted(r[2] for r in rows_of(countries.country_tone_watch(ev)))
    assert tones == [-10, 10]
    topics = sorted(r[0] for r in rows_of(countries.route_by_country(ev)))
    assert topics == sorted(["US", "US", "NA", "nan", "nan", "MX", "MX", "MX", "MX", "MX"])


def test_keywords_whole_words_only(spark):
    # Made-up posts for the test.
    df = spark.createDataFrame(
        [(1, "I like Python."), (2, "pythonic code"), (3, "RUBY-on-rails"), (4, None),
         (5, "javascript2 is not it"), (6, "Über ruby"), (7, "éruby"), (8, "x_python_y")],
        "post_id bigint, text string")
    got = sorted(r[0] for r in rows_of(posts.track_keywords(df)))
    assert got == [1, 3, 6, 8]


def test_filters_reach_the_scan(spark, sf001):
    plan = plans.country_tone_watch(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "avgtone" in plan
    scan = plans.events_per_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<globaleventid:bigint,year:int>" in scan


def test_routed_write_and_preview(spark, sf001, scratch):
    from tidings.operators.checks import preview
    from tidings.sinks.messages import write_routed
    from tidings.sources.tables import read_table
    events = read_table(spark, sf001, "news_events")
    routed = countries.route_by_country(events)
    write_routed(routed, f"{scratch}/topics")
    stored = spark.read.parquet(f"{scratch}/topics")
    assert stored.count() == events.count()
    assert stored.filter(F.col("topic") == "nan").count() == events.filter(
        F.col("actor1geo_countrycode").isNull() | (F.col("actor1geo_countrycode") == "")).count()
    first = rows_of(preview(events.select("globaleventid"), 5, ["globaleventid"]))
    assert first == sorted(rows_of(events.select("globaleventid")))[:5]


def test_scale_conf_sizes_partitions():
    from tidings.session import scale_conf
    conf = scale_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 40960
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"


def test_keywords_that_occur_match_sql(spark, sf001):
    from tidings.sources.tables import read_table
    docs = read_table(spark, sf001, "documents").select(F.col("doc_id").alias("post_id"), "text")
    got = posts.track_keywords(docs, ["thing", "ering", "and"])
    sql = r"""
    SELECT doc_id AS post_id, text FROM documents
    WHERE regexp_matches(text, '(?i)(^|[^\p{L}\p{N}])(thing|ering|and)([^\p{L}\p{N}]|$)')
    """
    rows = assert_same(got, duck(sf001), sql)
    assert len(rows) > 0
