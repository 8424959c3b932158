import datetime as dt

import pytest

from tidings.operators import alerts as ops
from tidings.schemas import EVENT_SCHEMA, MENTION_SCHEMA


# Small lookups: 200 scores -10, 180 scores -8, 030 scores 8, 040 scores 7,
# 020 has a score but no name.
SCALE = [("200", -10.0), ("180", -8.0), ("030", 8.0), ("040", 7.0), ("020", -9.0)]
NAMES = [("200", "use force"), ("180", "assault"), ("030", "intend"), ("040", "consult")]
T0 = dt.datetime(2019, 3, 1, 12, 0)


def _event(spark, rows):
    base = {n: None for n in EVENT_SCHEMA.names}
    out = []
    for r in rows:
        e = dict(base, globaleventid=1, isrootevent=True, eventcode="200", avgtone=-9.5,
                 actiongeo_countrycode="US", sourceurl="u1", dateadded=T0)
        e.update(r)
        out.append(tuple(e[n] for n in EVENT_SCHEMA.names))
    return spark.createDataFrame(out, EVENT_SCHEMA)


def _mention(spark, rows):
    base = {n: None for n in MENTION_SCHEMA.names}
    out = []
    for r in rows:
        m = dict(base, globaleventid=1, mentiontype=1, confidence=100, mentiondoctone=-9.5,
                 eventtimedate=T0, mentiontimedate=T0)
        m.update(r)
        out.append(tuple(m[n] for n in MENTION_SCHEMA.names))
    return spark.createDataFrame(out, MENTION_SCHEMA)


CASES = [
    ({}, {}, 1, 1),
    ({"eventcode": "180", "avgtone": -9.0}, {"confidence": 80, "mentiondoctone": -9.0}, 1, 1),
    ({"eventcode": "030", "avgtone": 9.0}, {}, 1, 1),
    ({"eventcode": "040"}, {}, 0, 0),
    ({"eventcode": "020"}, {}, 0, 0),
    ({"eventcode": "30"}, {}, 0, 0),
    ({"avgtone": -8.99}, {}, 0, 0),
    ({"avgtone": None}, {}, 0, 0),
    ({"isrootevent": False}, {}, 0, 0),
    ({"actiongeo_countrycode": ""}, {}, 1, 1),
    ({}, {"confidence": 79}, 1, 0),
    ({}, {"mentiontype": 2}, 1, 0),
    ({}, {"mentiontimedate": T0 + dt.timedelta(minutes=15)}, 1, 0),
    ({}, {"mentiondoctone": 8.99}, 1, 0),
    ({}, {"confidence": None}, 1, 0),
]


@pytest.mark.parametrize("event,mention,n_critical,n_alerts", CASES)
def test_alert_rule_cases(spark, event, mention, n_critical, n_alerts):
    dim = ops.event_scale_dim(spark.createDataFrame(SCALE, "event_code string, event_scale double"),
                              spark.createDataFrame(NAMES, "event_code string, event_name string"))
    critical = ops.critical_events(_event(spark, [event]), dim)
    assert critical.count() == n_critical
    alerts = ops.confirmed_alerts(critical, ops.qualified_mentions(_mention(spark, [mention])))
    assert alerts.count() == n_alerts


def test_repeats_and_two_urls(spark):
    dim = ops.event_scale_dim(spark.createDataFrame(SCALE, "event_code string, event_scale double"),
                              spark.createDataFrame(NAMES, "event_code string, event_name string"))
    twice = ops.critical_events(_event(spark, [{}, {}]), dim)
    mentions = ops.qualified_mentions(_mention(spark, [{}, {}]))
    assert twice.count() == 2
    assert ops.confirmed_alerts(twice, mentions).count() == 1
    urls = ops.critical_events(_event(spark, [{"sourceurl": "a"}, {"sourceurl": "b"}]), dim)
    assert ops.confirmed_alerts(urls, mentions).count() == 2
    blank = ops.critical_events(_event(spark, [{"actiongeo_countrycode": ""}]), dim,
                                require_country=True)
    assert blank.count() == 0
