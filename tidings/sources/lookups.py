"""Readers for lookup and subscriber tables, from files or a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.functions.columns import typed_field
from tidings.operators.checks import project_columns
from tidings.schemas import ARCHIVE_COLUMNS, EVENT_LAYOUT, POSTAL_SCHEMA


def scan_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A whole stored table, rows and values as stored."""
    return spark.read.format(fmt).load(path)


def scan_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A whole database table over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def id_ranges(ids: DataFrame, column: str = "id", parts: int = 100) -> list[str]:
    """Conditions that split a table into ranges of about equal row counts.

    Ids cluster where subscribers signed up in bulk, so the bounds are
    quantiles of the ids, not equal steps. Every row, whatever its id, meets
    exactly one condition; rows without one belong to the first.
    """
    shares = [k / parts for k in range(1, parts)]
    found = ids.agg(F.percentile_approx(column, shares or [0.5], 10_000)).first()[0] if parts > 1 else None
    bounds = sorted(set(found or []))
    if not bounds:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *inner, f"{column} >= {bounds[-1]}"]


def scan_ranges(table: DataFrame, ranges: list[str]) -> DataFrame:
    """A stored table read range by range; each skips the row groups outside it."""
    return reduce(DataFrame.unionAll, (table.where(condition) for condition in ranges))


def scan_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str = "id",
                          lower: int = 0, upper: int = 120_000_000, num_partitions: int = 100,
                          properties: dict[str, str] | None = None,
                          drop: tuple[str, ...] = ("pass",)) -> DataFrame:
    """A database table read in ``num_partitions`` parallel id ranges.

    A first pass over the ids alone, in equal steps from ``lower`` to
    ``upper``, finds ranges of equal size for the rows. Rows outside the
    steps are read too. The password is left out.
    """
    ids = spark.read.jdbc(url, f"(SELECT {column} FROM {table}) ids", column=column, lowerBound=lower,
                          upperBound=upper, numPartitions=num_partitions, properties=properties or {})
    rows = spark.read.jdbc(url, table, predicates=id_ranges(ids, column, num_partitions), properties=properties or {})
    return project_columns(rows, drop)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """A delimited text file with an explicit schema, keeping every line.

    Quoting is off, so a field that starts with ``"`` keeps its quote and
    cannot swallow the delimiter; only an empty field is NULL, so the code
    ``NA`` stays a code.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("quote", "").option("escape", "").option("mode", "PERMISSIVE")
            .csv(path))


def scan_postal_codes(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The twelve-column postal-code file; headerless, tab-separated.

    Postal codes stay text (leading zeros kept). ``fmt="parquet"`` reads a
    stored copy with the same schema.
    """
    if fmt == "csv":
        return read_delimited(spark, path, POSTAL_SCHEMA)
    return spark.read.schema(POSTAL_SCHEMA).format(fmt).load(path)


def scan_archive_strings(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """A headerless tab-separated archive file with every column a string."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": "string", "nullable": True, "metadata": {}} for n in names]})
    return read_delimited(spark, path, schema)


def scan_archive_table(spark: SparkSession, location: str) -> DataFrame:
    """The typed 58-column archive layout over a folder of headerless,
    tab-separated daily archive files.

    Fields are read as text by position and typed like the live feed: blank
    is NULL, dates ``yyyyMMdd``, times ``yyyyMMddHHmmss`` (a date-only
    ``dateadded`` also parses, as midnight UTC), flags ``1``/``0``.
    """
    types = {name: dtype for _, name, dtype in EVENT_LAYOUT}
    names = [dst for dst, _ in ARCHIVE_COLUMNS]
    raw = scan_archive_strings(spark, location, names)
    cols = []
    for dst, src in ARCHIVE_COLUMNS:
        value = typed_field(F.col(dst), types[src])
        if src == "dateadded":
            value = F.coalesce(value, typed_field(F.col(dst), "date").cast("timestamp"))
        cols.append(value.alias(dst))
    return raw.select(*cols)
