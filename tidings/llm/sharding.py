"""Placing documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its most preferred free slot, until
the table is full. A document's hash picks a slot and the slot names the shard:
all shards get almost equal shares, and when a shard is added or taken away
most documents stay where they are.
"""

from __future__ import annotations

from math import isqrt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime some thousand times the usual number of shards.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position in ``shards`` of the shard that owns it.

    The preference order of a shard is an arithmetic walk whose start and
    step come from its name; a prime ``size`` makes every such walk visit all
    slots. The table doesn't depend on the documents and has a fixed size.
    """
    if size < 3 or any(size % k == 0 for k in range(2, isqrt(size) + 1)):
        raise ValueError("the table size has to be a prime above 2")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("name each shard once, and at most as many as there are slots")
    at = [crc32(f"start {name}".encode()) % size for name in shards]
    step = [crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows ``(slot, shard)``."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*(F.lit(name) for name in shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", spread: str = "text",
          size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``.

    Rows of equal key share a shard. Rows without a key are spread by the
    column ``spread`` instead, so that they don't gather in one shard; where
    that is null too they share a shard. Columns of ``docs`` already named
    ``slot`` or ``shard`` are replaced.
    """
    lookup = F.broadcast(lookup_table(docs.sparkSession, shards, size))  # ``size`` rows
    hashed = F.when(F.col(key).isNull(), F.xxhash64(spread)).otherwise(F.xxhash64(key))
    slot = F.pmod(hashed, F.lit(size)).cast("int")
    return docs.drop("slot", "shard").withColumn("slot", slot).join(lookup, "slot").select(
        *docs.drop("slot", "shard").columns, "slot", "shard")
