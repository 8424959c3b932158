"""Alerts that wait for confirmation, over all at once and as events and mentions arrive."""

from datetime import datetime, timedelta

import pytest

from tidings.operators.alerts import event_scale_dim
from tidings.plans import streams
from tidings.schemas import EVENT_SCHEMA, MENTION_SCHEMA
from tidings.streaming.fallback import ALERTS, run_fallback_alerts
from tests.oracle import assert_same, duck, rows_of

START = datetime(2019, 3, 1, 12)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_alerts_match_sql_and_are_sent_once(spark, request, where, scratch):
    tables = request.getfixturevalue(where)
    found = streams.alert_fallback_stream(spark, tables, work=scratch)
    rows = assert_same(found, duck(tables), streams.ALERT_FALLBACK_STREAM_SQL)
    assert {row[-1] for row in rows} == {True, False}
    assert sorted(map(str, rows_of(streams.alert_fallback_stream(spark, tables, work=scratch)))) == sorted(map(str, rows))
    assert spark.read.parquet(f"{scratch}/messages").count() == len(rows)


def test_alerts_as_rows_arrive(spark, scratch):
    dim = event_scale_dim(spark.createDataFrame([("200", -10.0)], "event_code string, event_scale double"),
                          spark.createDataFrame([("200", "x")], "event_code string, event_name string"))

    def minutes(n):
        return START + timedelta(minutes=n)

    def land(table, schema, rows, common):
        rows = [tuple({**common, **row}.get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")

    def step(events=(), mentions=()):
        """Rows land, the stream starts again where it stopped; returns all alerts sent so far."""
        land("events", EVENT_SCHEMA, [{"globaleventid": i, "dateadded": minutes(t), "sourceurl": url} for i, t, url in events],
             {"isrootevent": True, "eventcode": "200", "avgtone": -9.5, "actiongeo_countrycode": "US"})
        land("mentions", MENTION_SCHEMA, [{"globaleventid": i, "mentiontimedate": minutes(t), "eventtimedate": minutes(t),
                                           "confidence": sure} for i, t, sure in mentions],
             {"mentiontype": 1, "mentiondoctone": -10.0})
        run_fallback_alerts(spark.readStream.schema(EVENT_SCHEMA).parquet(f"{scratch}/events"),
                            spark.readStream.schema(MENTION_SCHEMA).parquet(f"{scratch}/mentions"),
                            dim, f"{scratch}/out", f"{scratch}/check", state_partitions=2)
        assert spark.read.parquet(f"{scratch}/out/messages").count() == spark.read.parquet(f"{scratch}/out/alerts").count()
        return {(r["eventid"], r["url"], r["confirmed"]) for r in spark.read.schema(ALERTS).parquet(f"{scratch}/out/alerts").collect()}

    first = {(1, "a", True)}
    assert step([(1, 0, "a"), (2, 0, "b"), (3, 0, "c"), (4, 0, None), (4_000_000_000, 0, "far")],
                [(1, 15, 100), (3, 5, 50), (4, 16, 100)]) == first | {(2, "b", False), (4, None, False), (4_000_000_000, "far", False)}
    # Event 5 waits until a later time is seen; 3 was mentioned by an article that isn't qualified.
    sent = step([(5, 20, "e"), (1, 25, "a"), (1, 25, "again")], [(2, 10, 100)])
    assert sent == first | {(2, "b", False), (4, None, False), (4_000_000_000, "far", False), (1, "again", True)}
    assert step([(6, 35, "f")]) == sent
    sent |= {(5, "e", False), (3, "c", True)}
    assert step([], [(999, 36, 10), (3, 15, 80)]) == sent
    assert step([(5, 40, "e"), (5, 10, "e")]) == sent
    assert step([], [(6, 40, 90)]) == sent | {(6, "f", True)}
