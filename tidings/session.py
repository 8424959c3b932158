"""Spark session settings and the shared work folder.

Jobs that write intermediate or result tables, or that run streams, put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared by all executors, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC times, adaptive execution (runtime
#: partition coalescing, skew-join splitting, broadcast promotion) and
#: byte-bounded Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches into pandas steps are bounded by bytes as well as rows:
    # a row of landed files carries a whole archive.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidings", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024**2,
               shuffle_fraction: float = 0.1, max_shuffle_partitions: int = 50_000) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes``.

    Scan splits aim at ``target_partition_bytes``. Shuffles carry far less
    than the input (columns are pruned, rows filtered and partially
    aggregated first), so shuffle partitions are sized for
    ``shuffle_fraction`` of the input at the same target size, capped so the
    map-by-reduce block count stays manageable; adaptive execution then
    coalesces partitions that turn out small and splits skewed ones. For
    100 TB this gives about 41,000 shuffle partitions.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = min(max_shuffle_partitions,
                     max(200, -(-shuffle_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    }


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only a local-mode session without one gets a private temporary
    folder; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tidings-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tidings/{job}/{uuid.uuid4().hex}"
