"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words. Documents are ordered by a hash of their
content, and a source takes those below a threshold. The threshold comes from
histograms: words are summed by source and hash bucket, the bucket in which
the budget runs out is split into finer buckets, and so on. Nothing is sorted,
and the same documents are taken in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.joins import bounded_broadcast
from tidings.llm.storage import stored
from tidings.llm.texts import n_words

#: Each refinement splits a bucket into 2**BITS finer ones.
BITS = 10
LEVELS = 4


def repeating_weights(weights: list[float]) -> Column:
    """Weights dealt out in turn to the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)


def targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """The budget of each source, from its ``source_size`` and ``weight``.

    ``share`` of all words is divided by weight. No source gets more than
    ``max_copies`` times its size; what exceeds that is divided among the
    others by weight until nobody is above. In the order in which sources
    reach their limit this takes one running sum: a source stops at its limit
    if the level (words per unit of weight) that remains for it and all later
    sources would lift it above. There is one row per source here, not per
    document.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    levels = sources.withColumn("limit", limit).withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(everything)
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size", "weight",
        F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), "limit")).alias("target"))


def _bucket(level: int) -> Column:
    """The ``level``-th group of hash bits."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND(2**BITS - 1)


def _prefix(level: int) -> Column:
    """All hash bits down to ``level``, as a number that orders like the hash."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the number of whole ``copies`` and the hash ``threshold``.

    Documents whose leading hash bits lie below the threshold are taken once
    more. The last level stops before or after the boundary bucket, whichever
    comes nearer to the budget.
    """
    copies = F.floor(F.try_divide("target", "source_size"))
    found = budgets.select("source", "target", F.coalesce(copies, F.lit(0)).alias("copies"),
                           (F.col("target") - F.coalesce(copies, F.lit(0)) * F.col("source_size")).alias("left"),
                           F.lit(0).cast("long").alias("threshold"))
    for level in range(LEVELS):
        edges = bounded_broadcast(found.select(F.col("source").alias("of"), "threshold"))
        inside = sized if not level else sized.join(
            edges, F.col("source").eqNullSafe(F.col("of")) & (_prefix(level - 1) == F.col("threshold")))
        sums = inside.groupBy(F.col("source").alias("of"), _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        buckets = sums.withColumn("upto", upto)
        last = level == LEVELS - 1
        # A bucket lies below the threshold if all of it fits; the last level rounds.
        fits = F.col("upto") - (F.col("words") / 2 if last else 0) <= F.col("left")
        cut = (buckets.join(bounded_broadcast(found), F.col("of").eqNullSafe(F.col("source")))
               .groupBy("of").agg(
                   F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit(2**BITS)).alias("edge"),
                   F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("below")))
        found = stored(found.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "target", "copies",
            (F.col("left") - F.coalesce("below", F.lit(0))).alias("left"),
            (F.col("threshold") * 2**BITS + F.coalesce("edge", F.lit(0))).alias("threshold")), "thresholds")
    return found


def _sized(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return stored(docs.select(F.col(key), F.col(source).alias("source"), F.xxhash64(key, text).alias("hash"),
                              n_words(F.col(text)).alias("size")), "sized")


def _cuts(sized: DataFrame, weights: list[float], share: float, max_copies: float) -> DataFrame:
    """Size, target, copies and threshold of each source, named ``of``."""
    if min(weights) <= 0:
        raise ValueError("weights have to be positive")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = stored(targets(sizes.withColumn("weight", repeating_weights(weights)), share, max_copies), "budgets")
    found = thresholds(sized, budgets).select(F.col("source").alias("of"), "copies", "threshold")
    return bounded_broadcast(budgets.join(found, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", "copies", "threshold"))


def _copies() -> Column:
    """Whole copies, and one more below the threshold; an empty text gains nothing from that."""
    return F.col("copies") + ((_prefix(LEVELS - 1) < F.col("threshold")) & (F.col("size") > 0)).cast("long")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, max_copies: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns the key, ``size`` (words of the text), ``source_size``, ``target``
    (the budget of its source), ``taken`` (words taken, repeats counted) and
    ``copies``. Rows that are equal in key and text are taken together. Null
    and empty texts have size 0. A null source is a source of its own. Other
    columns are not read. An empty table gives an empty result.
    """
    sized = _sized(docs, key, text, source)
    cuts = _cuts(sized, weights, share, max_copies)
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", _copies())
            .select(key, "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def take(docs: DataFrame, weights: list[float], share: float = 1.5, max_copies: float = 2.0,
         key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents themselves, each row as often as ``mix`` takes it.

    All columns of ``docs`` are passed on as they are.
    """
    cuts = _cuts(_sized(docs, key, text, source), weights, share, max_copies)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"),
                       F.xxhash64(key, text).alias("hash"), n_words(F.col(text)).alias("size"))
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", F.explode(F.array_repeat(F.lit(True), _copies().cast("int"))))
            .select("doc.*"))
