"""Appends that commit in batches.

Each batch is written to a folder of its own and then entered in a list.
Readers see only what is listed, so a batch that fails half way leaves nothing
behind, while the batches before it stay. Running the append again adds the
rows that are still missing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidings.session import work_dir
from tidings.sinks.tables import only_new, stored_or_none


def commit(rows: DataFrame, path: str) -> None:
    """Add one batch to the table at ``path``."""
    spark, name = rows.sparkSession, uuid4().hex
    rows.write.parquet(f"{path}/rows/batch={name}")
    spark.createDataFrame([(name,)], "batch string").coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_committed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of committed batches; none if nothing is committed yet."""
    listed = stored_or_none(spark, f"{path}/commits")
    if listed is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())])).parquet(f"{path}/rows")
    return rows.join(F.broadcast(listed), "batch", "left_semi").select(schema.names)


def append_in_batches(rows: DataFrame, path: str, key: str = "id", batch_rows: int = 50_000) -> DataFrame:
    """Append the rows whose ``key`` isn't committed yet, at most ``batch_rows``
    in a commit; returns the table.

    The rows are computed and cut into batches once, in parallel; the commits
    follow one after the other, in order of the key.
    """
    spark = rows.sparkSession
    new = only_new(rows, read_committed(spark, path, rows.schema), [key])
    staged = f"{work_dir(spark, 'staged_batches')}/rows"
    new.repartitionByRange(key).sortWithinPartitions(key).write.option("maxRecordsPerFile", batch_rows).parquet(staged)
    for file in sorted(spark.read.schema(rows.schema).parquet(staged).inputFiles()):
        batch = spark.read.schema(rows.schema).parquet(file)
        if not batch.isEmpty():
            commit(batch, path)
    return read_committed(spark, path, rows.schema)
