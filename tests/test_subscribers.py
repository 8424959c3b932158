import math
import os

import pytest

from tidings.operators import dimensions
from tidings.plans import subscribers as plans
from tests.oracle import assert_same, duck, rows_of

QUERIES = ["user_interests", "notify_users", "alert_fanout_counts", "user_prefs",
           "default_prefs", "update_country_stats", "backfill_alpha3", "country_weights",
           "weighted_assign", "add_columns", "scan_jdbc", "scan_jdbc_partitioned",
           "cached_dimension", "scan_postal_codes"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_subscriber_job_matches_sql(spark, request, name, where):
    tables = request.getfixturevalue(where)
    df = getattr(plans, name)(spark, tables)
    assert_same(df, duck(tables), getattr(plans, name.upper() + "_SQL"))


def test_update_stats_last_line_wins_and_alpha3_conflict(spark):
    # Made-up country figures for the test.
    countries = spark.createDataFrame(
        [(1, "US", "United States", 5, 1, 300, None), (2, "FR", "France", 7, 2, 60, "fra"),
         (3, "ZZ", "Nowhere", None, None, None, "old")],
        "id int, country_code string, country_name string, inet_users bigint, inet_rank int, population bigint, alpha3code string")
    stats = spark.createDataFrame([(1, "US", "x", 3, 10), (2, "US", "x", None, 11), (3, "QQ", "q", 1, 1)],
                                  "row_no int, country_code string, country_name string, rank int, users bigint")
    got = sorted(rows_of(dimensions.update_country_stats(countries, stats)))
    assert got[0][3:5] == (11, None) and got[1][3:5] == (7, 2) and got[2][3:5] == (None, None)
    iso = spark.createDataFrame([("a", "US", "USA"), ("a", "US", "USA"), ("b", "FR", None)],
                                "country string, alpha2code string, alpha3code string")
    got = sorted(rows_of(dimensions.backfill_alpha3(countries, iso)))
    assert [r[6] for r in got] == ["USA", None, None]
    bad = iso.union(spark.createDataFrame([("c", "US", "UMI")], iso.schema))
    with pytest.raises(Exception, match="conflicting alpha-3"):
        dimensions.backfill_alpha3(countries, bad).collect()


def test_append_rows_is_idempotent(spark, sf0001):
    out = plans.append_rows(spark, sf0001)
    users = spark.read.parquet(f"{sf0001}/users.parquet")
    assert out.count() == users.count() + max(1, users.count() // 10)
    assert out.select("id").distinct().count() == out.count()
    assert users.exceptAll(out.select(*users.columns)).count() == 0


def test_create_tables_and_build_base(spark, sf0001):
    desc = dict((r[0], r[2]) for r in rows_of(plans.create_tables(spark, sf0001)))
    assert desc["users"] == spark.read.parquet(f"{sf0001}/users.parquet").count()
    assert desc["geonames"] == 0
    assert desc["userprefs"] == plans.user_prefs(spark, sf0001).count()
    base = plans.build_subscriber_base(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/users.parquet").count()
    assert base.count() == n
    gen = plans.generate_users(spark, sf0001, n=spark.read.parquet(f"{sf0001}/users.parquet").count())
    assert gen.count() == n and "pass" not in gen.columns


def test_append_rerun_with_key_range(spark, scratch):
    from tidings.sinks.tables import append_rows
    old = spark.createDataFrame([(i, f"u{i}") for i in range(1, 6)], "id bigint, login string")
    old.write.parquet(f"{scratch}/users")
    new = spark.createDataFrame([(i, f"u{i}") for i in range(6, 9)], "id bigint, login string")
    append_rows(spark, new, f"{scratch}/users", key_range=(6, 8))
    out = append_rows(spark, new, f"{scratch}/users", key_range=(6, 8))
    assert sorted(r[0] for r in rows_of(out.select("id"))) == list(range(1, 9))


def test_seeded_continents(spark):
    got = rows_of(dimensions.continents(spark).orderBy("id"))
    assert len(got) == 7 and got[0] == (1, "AF", "Africa", 6255146)
    assert [r[1] for r in got] == ["AF", "AS", "EU", "NA", "OC", "SA", "AN"]


def test_widen_adds_missing_columns(spark):
    from tidings.schemas import TABLE_SCHEMAS
    old = spark.createDataFrame([(1, "US", "United States")], "id int, country_code string, country_name string")
    wide = dimensions.widen(old, TABLE_SCHEMAS["country_codes"])
    assert wide.columns == TABLE_SCHEMAS["country_codes"].names
    assert rows_of(wide) == [(1, "US", "United States", None, None, None, None)]


def test_lookup_from_seed_rows(spark, sf001):
    seeded = plans.seed_dimension(spark, sf001)
    assert [row["id"] for row in seeded.orderBy("id").collect()] == list(range(1, seeded.count() + 1))
    assert seeded.select("code", "name").distinct().count() == seeded.count() >= 7
    assert "NA" in {row["code"] for row in seeded.collect()}
