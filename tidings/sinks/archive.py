"""The daily event archive: each distinct event record once, stored by day of publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidings.functions.columns import row_digest, utc_day
from tidings.schemas import ARCHIVE_COLUMNS, EVENT_SCHEMA
from tidings.sinks.tables import append_new

#: Tasks that write one day of an append.
DAY_WRITERS = 8
#: The digest of a record, by which it is known again.
RECORD_KEY = ["record_1", "record_2"]


def append_archive(events: DataFrame, path: str) -> None:
    """Add the records of ``events`` that the archive at ``path`` doesn't hold yet.

    Records are the same if all columns of the event layout are equal, nulls
    included. They are told by a digest of these columns, stored with each row,
    so an append reads two numbers per row of the days it falls in and nothing
    of other days. Rows without a publication time form a day of their own.
    """
    records = (events.select(*row_digest(EVENT_SCHEMA.names, "record"), utc_day("dateadded").alias("archive_day"),
                             *[F.col(name).alias(archived) for archived, name in ARCHIVE_COLUMNS])
               .dropDuplicates(RECORD_KEY))
    days = [row[0] for row in events.select(utc_day("dateadded")).distinct().collect()]
    append_new(records, path, RECORD_KEY, partition_by="archive_day", partition_values=days,
               cluster_by=[F.col("archive_day"), F.pmod("record_1", F.lit(DAY_WRITERS))])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive: ``archive_day`` and the 58 columns of the archive layout."""
    types = {name: EVENT_SCHEMA[source].dataType for name, source in ARCHIVE_COLUMNS}
    schema = StructType([StructField("archive_day", DateType()), *(StructField(n, t) for n, t in types.items())])
    return spark.read.schema(schema).parquet(path).select(schema.names)
