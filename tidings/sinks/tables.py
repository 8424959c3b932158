"""Writers for stored tables.

Every write goes through Spark's file commit protocol: a job's files become
visible only when the whole job commits, so a failed write leaves no partial
rows behind, and a retried task never duplicates output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table snapshot and return it read back.

    Reading the written files back cuts the lineage: later steps start from
    stored data instead of recomputing the plan, and survive the loss of the
    executors that computed it.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write job committed into ``path`` (its success marker
    exists). Checking the marker reads no data."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS")
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def stored_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored yet."""
    try:
        return spark.read.format(fmt).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def only_new(df: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) is not in ``stored``."""
    if stored is None:
        return df
    have = stored.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(have[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(have, cond, "left_anti")


def append_new(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet",
               batch_rows: int | None = None, partition_by: str | None = None,
               partition_values: list | None = None,
               key_range: tuple[int, int] | None = None,
               cluster_by: list[Column] | None = None,
               options: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not stored yet at ``path``.

    Rerunning the same append, also after a failed attempt, neither loses
    nor doubles a row: the file commit protocol makes each append all or
    nothing, and the key check skips what an earlier run stored. For a table
    partitioned by ``partition_by``, the check reads only the partitions in
    ``partition_values`` (those the new rows fall in), so its cost follows
    the size of the append, not of the table. ``key_range`` (for a single
    numeric key) bounds the check to the stored keys in that inclusive
    range; the bound is pushed to the Parquet reader, which skips row groups
    by their min/max statistics. ``cluster_by`` brings rows together before
    they are written, which keeps the number of files down. ``options`` go
    to the file writer.
    """
    stored = stored_or_none(df.sparkSession, path, fmt)
    if stored is not None and partition_by and partition_values is not None:
        known = [value for value in partition_values if value is not None]
        wanted = F.col(partition_by).isin(known)
        stored = stored.filter(wanted if len(known) == len(partition_values) else wanted | F.col(partition_by).isNull())
    if stored is not None and key_range is not None:
        stored = stored.filter(F.col(keys[0]).between(*key_range))
    fresh = only_new(df, stored, keys)
    if cluster_by:
        fresh = fresh.repartition(*cluster_by)
    writer = fresh.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if batch_rows:
        writer = writer.option("maxRecordsPerFile", batch_rows)
    writer.save(path)


def append_rows(spark: SparkSession, new_rows: DataFrame, table_path: str, key: str = "id",
                batch_rows: int = 50_000, fmt: str = "parquet",
                key_range: tuple[int, int] | None = None) -> DataFrame:
    """Append rows whose ``key`` is not yet stored; return the whole table.

    Output files hold at most ``batch_rows`` rows each; each append commits
    as a whole. ``key_range``, when the new keys are known to lie in it,
    limits the stored-key check to that range.
    """
    append_new(new_rows, table_path, [key], fmt=fmt, batch_rows=batch_rows, key_range=key_range)
    return spark.read.format(fmt).load(table_path)


def store_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                      files_per_partition: int | None = None) -> DataFrame:
    """Store ``df`` at the new folder ``path`` partitioned by the columns
    ``by`` (for the event archive: ``year``), and return it read back.

    Filters on those columns then prune whole folders before any file is
    opened. Rows are clustered by the partition columns first, so each task
    writes few files per partition; ``files_per_partition`` spreads a large
    partition over that many files by a hash of the row instead of writing
    it from a single task.
    """
    if files_per_partition:
        clustered = df.repartition(*[F.col(c) for c in by],
                                   F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition)))
    else:
        clustered = df.sortWithinPartitions(*by)
    clustered.write.format(fmt).mode("errorifexists").partitionBy(*by).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, hash-bucketed and
    sorted by ``key``.

    Two tables bucketed by their join keys into the same number of buckets
    join bucket by bucket, with neither side shuffled; stored once, that
    saves a full shuffle of both sides in every later join.
    """
    (df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path)
     .mode("errorifexists").saveAsTable(table))
    return df.sparkSession.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = 50_000) -> None:
    """Append to a database table over JDBC, committing every ``batch_rows``."""
    (df.write.mode("append").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))
