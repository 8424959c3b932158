"""Record layouts of the event feed, the mention feed and the lookup tables.

Each feed has two forms. The *wire* form is what travels in feed files and
messages: original field names, every value a string. The *typed* form is
what the jobs work on: lower-case names, typed values, blank text as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DataType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(),
    "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp": TimestampType(), "binary": BinaryType(),
}

# Field names of an event record in feed order (61 fields), as they appear
# in the tab-separated export files and in event messages.
EVENT_WIRE_NAMES = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode",
    "Actor1Geo_ADM1Code", "Actor1Geo_ADM2Code", "Actor1Geo_Lat",
    "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode",
    "Actor2Geo_ADM1Code", "Actor2Geo_ADM2Code", "Actor2Geo_Lat",
    "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_ADM2Code", "ActionGeo_Lat",
    "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
]

# Field names of a mention record in feed order (16 fields), as they appear
# in the tab-separated mention files and in mention messages.
MENTION_WIRE_NAMES = [
    "GlobalEventID", "EventTimeDate", "MentionTimeDate", "MentionType",
    "MentionSourceName", "MentionIdentifier", "SentenceID",
    "Actor1CharOffset", "Actor2CharOffset", "ActionCharOffset", "InRawText",
    "Confidence", "MentionDocLen", "MentionDocTone",
    "MentionDocTranslationInfo", "Extras",
]

# Typed columns that are not strings. Dates come as yyyyMMdd, times as
# yyyyMMddHHmmss (UTC) and flags as 1/0 on the wire.
_EVENT_NON_STRING = {
    "globaleventid": "bigint", "sqldate": "date", "monthyear": "int",
    "year": "int", "fractiondate": "double", "isrootevent": "boolean",
    "quadclass": "int", "goldsteinscale": "double", "nummentions": "int",
    "numsources": "int", "numarticles": "int", "avgtone": "double",
    "dateadded": "timestamp",
}
for _place in ("actor1geo_", "actor2geo_", "actiongeo_"):
    _EVENT_NON_STRING.update({_place + "type": "int", _place + "lat": "double",
                              _place + "long": "double"})

_MENTION_NON_STRING = {
    "globaleventid": "bigint", "eventtimedate": "timestamp",
    "mentiontimedate": "timestamp", "mentiontype": "int", "sentenceid": "int",
    "actor1charoffset": "int", "actor2charoffset": "int",
    "actioncharoffset": "int", "inrawtext": "boolean", "confidence": "int",
    "mentiondoclen": "int", "mentiondoctone": "double",
}


def _layout(wire_names: list[str], non_string: dict[str, str]) -> list[tuple[str, str, str]]:
    """(wire name, typed name, typed type) per field, in feed order."""
    return [(w, w.lower(), non_string.get(w.lower(), "string")) for w in wire_names]


EVENT_LAYOUT = _layout(EVENT_WIRE_NAMES, _EVENT_NON_STRING)
MENTION_LAYOUT = _layout(MENTION_WIRE_NAMES, _MENTION_NON_STRING)


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


EVENT_SCHEMA = struct_of([(n, t) for _, n, t in EVENT_LAYOUT])
MENTION_SCHEMA = struct_of([(n, t) for _, n, t in MENTION_LAYOUT])
EVENT_WIRE_SCHEMA = struct_of([(w, "string") for w in EVENT_WIRE_NAMES])
MENTION_WIRE_SCHEMA = struct_of([(w, "string") for w in MENTION_WIRE_NAMES])

#: The archive layout: the live layout without the three second-level
#: administrative codes, with the event day called ``day``.
ARCHIVE_COLUMNS = [("day" if n == "sqldate" else n, n) for _, n, _ in EVENT_LAYOUT
                   if not n.endswith("adm2code")]

#: Landed feed files, as the ``binaryFile`` source returns them.
FEED_FILE_SCHEMA = struct_of([("path", "string"), ("modification_time", "timestamp"),
                              ("length", "bigint"), ("content", "binary")])

#: A partitioned message log: one row per message.
LOG_SCHEMA = struct_of([("topic", "string"), ("partition", "int"), ("offset", "bigint"),
                        ("key", "binary"), ("value", "binary"), ("timestamp", "timestamp")])

#: Postal-code file: headerless, tab-separated, twelve fields.
POSTAL_SCHEMA = struct_of([
    ("countrycode", "string"), ("postalcode", "string"), ("placename", "string"),
    ("name1", "string"), ("code1", "string"), ("name2", "string"), ("code2", "string"),
    ("name3", "string"), ("code3", "string"), ("latitude", "double"),
    ("longitude", "double"), ("accuracy", "int"),
])

#: Subscriber and lookup tables declared by ``operators.catalog.create_tables``.
TABLE_SCHEMAS: dict[str, StructType] = {
    "users": struct_of([
        ("id", "bigint"), ("login", "string"), ("pass", "string"), ("fname", "string"),
        ("lname", "string"), ("zipcode", "int"), ("statecode", "string"),
        ("state", "string"), ("countrycode", "string"), ("country", "string")]),
    "prefs": struct_of([("id", "bigint"), ("usersid", "bigint")]
                       + [(f"pref{i}", "string") for i in range(1, 6)]),
    "event_codes": struct_of([("event_code", "string"), ("event_name", "string")]),
    "event_scale": struct_of([("event_code", "string"), ("event_scale", "double")]),
    "actor_codes": struct_of([("actor_code", "string"), ("actor_name", "string")]),
    "religion_codes": struct_of([("religion_code", "string"), ("religion_name", "string")]),
    "gcam_dictdim": struct_of([
        ("dictdim_code", "string"), ("dict_id", "string"), ("dim_id", "string"),
        ("dict_type", "string"), ("lang_code", "string"), ("dict_humanname", "string"),
        ("dim_humanname", "string"), ("dict_citation", "string")]),
    "country_codes": struct_of([
        ("id", "int"), ("country_code", "string"), ("country_name", "string"),
        ("inet_users", "bigint"), ("inet_rank", "int"), ("population", "bigint"),
        ("alpha3code", "string")]),
    "iso_countrycodes": struct_of([
        ("country", "string"), ("alpha2code", "string"), ("alpha3code", "string"),
        ("numericcode", "int"), ("latitude", "double"), ("longitude", "double")]),
    "continents": struct_of([("id", "int"), ("contcode", "string"), ("contname", "string"),
                             ("geonameid", "bigint")]),
    "geocodes": POSTAL_SCHEMA,
    "geonames": struct_of([
        ("geonameid", "bigint"), ("name", "string"), ("asciiname", "string"),
        ("alternames", "string"), ("latitude", "double"), ("longitude", "double"),
        ("featureclass", "string"), ("featurecode", "string"), ("countrycode", "string"),
        ("cc2", "string"), ("code1", "string"), ("code2", "string"), ("code3", "string"),
        ("code4", "string"), ("population", "bigint"), ("elevation", "int"), ("dem", "int"),
        ("timezone", "string"), ("datemodified", "date")]),
}
