"""Reading stored tables, in batch or as a stream.

A table is stored either as a single Parquet file ``<dir>/<name>.parquet`` or
as a folder of Parquet files ``<dir>/<name>/`` (the usual layout of a table
that files keep landing in). The stream reader handles both: for a single file
it watches the containing folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of the files that land in it.

    The schema is taken from the stored files when not given (a stream source
    needs it up front). ``max_files_per_trigger`` bounds each micro-batch. A
    table stored as a single file is streamed by watching its folder with a
    file-name filter; the file system is asked about that one path, so no
    files are listed.
    """
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    file = f"{name}.parquet"
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(found).isFile():
        folder = path.rstrip("/")[: -len(file)].rstrip("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)
