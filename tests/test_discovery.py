"""Surges, central actors, suggested interests and source timeliness against SQL and plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tidings.operators import coverage as coverage_ops
from tidings.operators import discovery as ops
from tidings.plans import coverage, discovery
from tests.oracle import assert_same, duck

EVENTS = "globaleventid long, dateadded timestamp, actor1geo_countrycode string, eventrootcode string"
LINKS = "actor string, target string, weight long"


@pytest.mark.parametrize("module, job", [(coverage, "source_timeliness"), (discovery, "discover_surges"),
                                         (discovery, "suggest_interests")])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, module, job, where):
    tables = request.getfixturevalue(where)
    found = assert_same(getattr(module, job)(spark, tables), duck(tables), getattr(module, f"{job.upper()}_SQL"))
    assert found


def test_surges_by_hand(spark):
    start = datetime(2019, 3, 1, 23, 45)
    rows = [(1, start, None, "01")]  # opens the archive, though it has no country
    rows += [(10 + day, start + timedelta(days=day), "US", "01") for day in range(1, 9)]  # one a day: no surge once the week is full
    rows += [(100 + n, start + timedelta(days=8), country, "02") for n, country in enumerate(["FR", "FR", "DE", "DE", "", "NA"])]
    rows += [(200, start + timedelta(days=6), "ZA", "03"), (201, start + timedelta(days=7), "ZA", "03")]
    found = ops.surges(spark.createDataFrame(rows * 2, EVENTS), k=3).collect()
    days = defaultdict(list)
    for row in sorted(found):
        days[row["day"].day].append(tuple(row)[1:])
    assert days == {8: [(1, "ZA", "03", 1, 1), (2, "US", "01", 1, 6)],
                    9: [(1, "DE", "02", 2, 0), (2, "FR", "02", 2, 0), (3, "NA", "02", 1, 0)]}


def test_surges_are_sent_once(spark, sf001, scratch):
    first = discovery.discover_surges(spark, sf001, work=scratch).count()
    assert discovery.discover_surges(spark, sf001, work=scratch).count() == first > 0
    message = spark.read.parquet(f"{scratch}/messages").where("rank = 1").first()
    assert message["topic"] == "discover" and message["key"] == f"{message['day']}/1" and '"country"' in message["value"]


def pagerank(links, damping=0.85):
    """The exact solution of the linear equations."""
    names = sorted({name for a, b, _ in links for name in (a, b)})
    flow = np.zeros((len(names), len(names)))
    for a, b, weight in links:
        flow[names.index(b), names.index(a)] += weight
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(names))
    found = np.linalg.solve(np.eye(len(names)) - damping * flow, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, found))


@pytest.mark.parametrize("links", [
    [("a", "b", 1)],
    [("a", "b", 3), ("b", "a", 1), ("c", "d", 1), ("d", "c", 9)],
    [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "sink", 5), ("x", "a", 1)],
    [(f"n{k}", "hub", k + 1) for k in range(30)] + [("hub", "n0", 1), ("hub", "n7", 3)],
], ids=["one link", "two islands", "with a sink", "hub"])
def test_prominence_solves_the_equations(spark, scratch, links):
    found = {row[0]: row[1] for row in ops.prominence(spark.createDataFrame(links, LINKS), scratch).collect()}
    assert found == pytest.approx(pagerank(links), rel=1e-9)


def test_prominence_of_the_archive(spark, sf001):
    links = ops.actor_links(spark.read.parquet(f"{sf001}/news_events.parquet")).collect()
    found = {row[0]: row[1] for row in discovery.actor_prominence(spark, sf001).collect()}
    assert found == pytest.approx(pagerank(links), rel=1e-9) and sum(found.values()) == pytest.approx(1)


def test_prominence_without_broadcasts(spark, scratch):
    links = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2)]
    found = ops.prominence(spark.createDataFrame(links, LINKS), scratch, broadcast_rows=0, precision=1e-6, steps=5)
    assert {row[0]: row[1] for row in found.collect()} == pytest.approx(pagerank(links), rel=1e-5)


def test_no_links_no_actors(spark, scratch):
    assert ops.prominence(spark.createDataFrame([], LINKS), scratch).count() == 0


def test_lag_behind_the_first_report(spark):
    start = datetime(2019, 3, 1)
    rows = [(1, "a", 0), (1, "b", 15), (1, "b", 0), (2, "a", 30), (2, "b", 45), (3, "b", 60), (2, "A ", 30), (1, "a", 90)]
    mentions = spark.createDataFrame([(event, source, start + timedelta(minutes=m)) for event, source, m in rows * 2],
                                     "globaleventid long, mentionsourcename string, mentiontimedate timestamp")
    found = {tuple(row) for row in coverage_ops.source_timeliness(mentions).collect()}
    assert found == {("a", 2, 2, 0.0), ("b", 3, 2, 0.0), ("A ", 1, 1, 0.0)}
    late = mentions.where("not (globaleventid = 3 or mentionsourcename = 'b' and minute(mentiontimedate) = 0)")
    assert ("b", 2, 0, 15.0) in {tuple(row) for row in coverage_ops.source_timeliness(late).collect()}
