"""Lists of expected feed files, and whether each has landed.

Feed files are published every 15 minutes and named by their slot,
``yyyyMMddHHmmss``, followed by a kind suffix. A manifest is built with
``spark.range`` and date arithmetic, so it is spread over tasks however long
the period; the landed check is a join with the file names of the landed
files.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.columns import file_name, slot_text, slot_time

SLOTS_PER_DAY = 96
SLOT_SECONDS = 900


def _with_landed(manifest: DataFrame, files: DataFrame | None) -> DataFrame:
    """Add ``landed``: some landed path ends in ``/`` + the url's file name."""
    if files is None:
        return manifest.withColumn("landed", F.lit(False))
    names = (files.filter(F.col("path").contains("/"))
             .select(file_name("path").alias("_name")).distinct())
    return (manifest.join(names, file_name("url") == F.col("_name"), "left")
            .select("slot", "url", F.col("_name").isNotNull().alias("landed")))


def feed_manifest(spark: SparkSession, start: str | dt.date, days: int = 1,
                  base: str = "", suffix: str = ".export.CSV.zip",
                  files: DataFrame | None = None) -> DataFrame:
    """``(slot, url, landed)`` for the 96 quarter-hour slots of each day from
    ``start`` 00:00 UTC; the end day is excluded."""
    origin = F.unix_date(F.lit(str(start)).cast("date")).cast("bigint") * 86400
    slots = spark.range(0, days * SLOTS_PER_DAY).select(
        F.timestamp_seconds(origin + F.col("id") * SLOT_SECONDS).alias("slot"))
    manifest = slots.select("slot", F.concat(F.lit(base), slot_text("slot"), F.lit(suffix))
                            .alias("url"))
    return _with_landed(manifest, files)


def feed_manifest_grid(spark: SparkSession, years, months, days, hours, minutes,
                       base: str = "", suffix: str = ".gkg.csv.zip",
                       files: DataFrame | None = None) -> DataFrame:
    """``(slot, url, landed)`` for every combination of the given date parts
    that is a real calendar time (seconds ``00``, UTC).

    Repeated values count once; impossible dates such as 30 February are
    dropped. Row ``i`` of ``spark.range`` decodes to one combination by mixed
    radix, so the grid is built in parallel with no driver-side loop.
    """
    parts = [sorted({int(v) for v in p}) for p in (years, months, days, hours, minutes)]
    sizes = [len(p) for p in parts]
    total = 1
    for s in sizes:
        total *= s
    if total == 0:
        return _with_landed(spark.createDataFrame([], "slot timestamp, url string"), files)
    strides = [1] + list(accumulate(reversed(sizes[1:]), lambda a, b: a * b))
    strides = list(reversed(strides))
    idx = F.col("id")
    values = [F.element_at(F.array(*[F.lit(v) for v in p]),
                           (F.floor(idx / stride) % size + 1).cast("int"))
              for p, stride, size in zip(parts, strides, sizes)]
    text = F.format_string("%04d%02d%02d%02d%02d00", *values)
    slots = (spark.range(0, total).select(slot_time(text).alias("slot"), text.alias("_text"))
             .filter(F.col("slot").isNotNull() & (slot_text("slot") == F.col("_text"))))
    manifest = slots.select("slot", F.concat(F.lit(base), F.col("_text"), F.lit(suffix))
                            .alias("url"))
    return _with_landed(manifest, files)
