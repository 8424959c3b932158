"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't
    matter. The result has a row ``(node, component)`` for every node but the
    smallest of its component. Every round hangs the larger neighbours of each
    node on its smallest neighbour, then does the same with the smaller ones,
    until only stars are left; the number of rounds grows with the logarithm
    of the longest path. Each round is stored, so a lost executor never sends
    the job back to the start.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        seen, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = links.union(links.select("b", "a"))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = _lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = stored(smaller.union(low).distinct(), "links")
