"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and, where they are plain comparisons, push down to the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_or_beyond(c: str | Column, threshold: float) -> Column:
    """``c <= -t OR c >= t``; NULL fails.

    Written as two comparisons rather than ``abs(c) >= t`` so that the
    predicate reaches the Parquet reader as a pushed filter.
    """
    c = col(c)
    return (c <= -threshold) | (c >= threshold)


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; anything else is kept as is."""
    c = col(c)
    return F.when(c != "", c)


def missing_as_empty(c: str | Column) -> Column:
    """NULL and the empty string fold into the empty string."""
    return F.coalesce(col(c), F.lit(""))


def truncate_to_int(c: str | Column) -> Column:
    """Truncate a number toward zero (9.99 -> 9, -10.9 -> -10)."""
    return col(c).cast("int")


def file_name(path: str | Column) -> Column:
    """The last segment of a path or URL, after the last ``/``."""
    return F.substring_index(col(path), "/", -1)


def feed_kind(path: str | Column) -> Column:
    """Feed kind of a landed file: the text between the first and second dot
    of its file name (``export``, ``mentions`` or ``gkg``)."""
    return F.split_part(file_name(path), F.lit("."), F.lit(2))


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def row_digest(names: list[str], prefix: str = "digest") -> list[Column]:
    """Two 64-bit hashes that together stand for the values of all columns.

    Spark's hashes pass over nulls, so which columns are null is hashed too.
    """
    missing = F.concat(*(F.col(name).isNull().cast("int").cast("string") for name in names))
    return [F.xxhash64(F.lit(seed), missing, *names).alias(f"{prefix}_{seed}") for seed in (1, 2)]


def slot_text(ts: str | Column) -> Column:
    """A timestamp as the 14-digit slot text ``yyyyMMddHHmmss`` in UTC,
    whatever the session's time zone."""
    seconds = F.unix_seconds(col(ts))
    day = F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyyMMdd")
    of_day = F.pmod(seconds, F.lit(86400))
    clock = (F.floor(of_day / 3600) * 10000 + F.floor(of_day / 60) % 60 * 100 + of_day % 60)
    return F.concat(day, F.lpad(clock.cast("string"), 6, "0"))


def slot_time(text: str | Column) -> Column:
    """The UTC time of a slot text; NULL if it isn't one."""
    return F.try_to_timestamp(F.concat(col(text), F.lit("Z")), F.lit("yyyyMMddHHmmssX"))


#: Decimal text of a number: no type suffixes, no names such as NaN.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def with_column_once(df, name: str, expr: Column):
    """Add column ``name`` so that ``expr`` is evaluated once per row.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, substituting the expression, so an expensive expression
    (JSON parsing, splitting a long line) used by both a filter and the
    output would run twice. A one-element generator is a boundary filters on
    its output cannot cross, so the expression runs once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def typed_field(text: Column, dtype: str) -> Column:
    """Convert one wire field to its typed value.

    Empty text is NULL; text that does not convert is NULL (the record is
    kept). Dates are ``yyyyMMdd``, times ``yyyyMMddHHmmss`` in UTC, flags
    ``1``/``0``, numbers decimal text.
    """
    value = blank_to_null(text)
    if dtype == "string":
        return value
    if dtype == "date":
        return F.try_to_date(value, "yyyyMMdd")
    if dtype == "timestamp":
        return slot_time(value)
    if dtype == "boolean":
        return F.when(value == "1", F.lit(True)).when(value == "0", F.lit(False))
    return F.when(value.rlike(DECIMAL), value.try_cast(dtype))


def typed_record(field_at, layout) -> list[Column]:
    """Typed columns for one record.

    ``field_at(i, wire_name)`` returns the wire text of field ``i``; ``layout``
    is a list of ``(wire name, typed name, type)`` in feed order.
    """
    return [typed_field(field_at(i, wire), dtype).alias(name)
            for i, (wire, name, dtype) in enumerate(layout)]
