"""Merkle trees over a dataset: one digest that vouches for every row.

Rows are the leaves. Each group of rows (by default each language) has a tree
of its own in which up to eight neighbours share a parent, and the roots of
all groups are the leaves of a last tree, whose root stands for the dataset.
Whoever holds a row and the digests beside its path up, its proof, can tell
whether the row belongs to that dataset.

The tree is stored as one row for each run of siblings, linked to the run that
holds its own digest. A recursive query climbs these links from the leaves. It
gathers the siblings passed on the way and folds the digest of each leaf as it
is found now, so an altered row arrives at another root. Leaves of one run
share all siblings above it and climb as one row; their digests stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.joins import bounded_broadcast
from tidings.llm.storage import stored

#: Siblings below one parent.
RUN = 8
#: Columns of a document that its leaf vouches for.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Number of the tree over the roots of all groups; the groups count from 0.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (tree, run, parent, slot, found, path) AS (
    SELECT tree, run, parent, slot, found, CAST('' AS BINARY) FROM {starts}
  UNION ALL
    SELECT tree, run, parent, slot, transform(found, d -> unhex(sha2(concat(before, lower(hex(d)), after), 256))),
           concat(path, unhex(concat(before, after)))
    FROM (SELECT c.tree, c.run, n.parent, n.slot, c.found, c.path,
                 substring(n.digests, 1, 64 * c.slot) AS before, substring(n.digests, 64 * c.slot + 65) AS after
          FROM climb c JOIN {runs} n ON c.parent = n.id)
)
SELECT tree, run, found, path FROM climb WHERE parent IS NULL
"""


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256, in hex, of values written as length in bytes, a colon and the value; null is ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _link(tree: Column, height: Column, pos: Column, count: Column, trees: int) -> list[Column]:
    """The run that holds a node, and the node's place in it; null for the root of all.

    ``count`` is the number of nodes in the tree at that height: a single one
    is the tree's root, which belongs to the last tree.
    """
    def run(tree: Column, height: Column, pos: Column) -> Column:
        return F.struct(tree.cast("long").alias("tree"), height.cast("int").alias("height"),
                        F.floor(pos / RUN).alias("run"))

    above = (tree != TOP) & (trees > 1)
    return [F.when(count > 1, run(tree, height, pos)).when(above, run(F.lit(TOP), F.lit(0), tree)).alias("parent"),
            F.when(count > 1, pos % RUN).when(above, tree % RUN).cast("int").alias("slot")]


def _with_siblings(slot: Column, digest: Column) -> Column:
    """The digests of a run with another one in place of that at ``slot``."""
    return F.concat(F.substring(F.col("digests"), F.lit(1), 64 * slot), digest,
                    F.substring(F.col("digests"), 64 * slot + 65, F.lit(64 * RUN)))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``tree``, ``pos`` in it and the ``count`` of its leaves.

    Rows are sorted by range. The small table of how many rows of each group
    lie in each range tells how many come before, so no group is numbered by
    a single task. It has as many rows as there are ranges and groups.
    """
    order = ["group", "key", "leaf"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftrightunsigned("row", 33)
    group = Window.partitionBy("group")
    parts = (rows.groupBy("group", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select(F.col("group").alias("of"), "part", F.sum("n").over(group).alias("count"),
                     (F.col("first") - F.sum("n").over(group.orderBy("part")) + F.col("n")).alias("start"),
                     (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long").alias("tree")))
    return (rows.join(bounded_broadcast(parts), F.col("group").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .select("tree", "count", (F.col("row") - F.col("start")).alias("pos"), "key", "leaf", "found"))


def _grown(nodes: DataFrame, widest: int, trees: int) -> tuple[list[DataFrame], DataFrame]:
    """All runs above ``nodes`` (``tree, height, pos, count, digest``), and the root of each tree."""
    runs, roots = [], [nodes.where("count = 1")]
    while widest > 1:
        members = F.array_sort(F.collect_list(F.struct("pos", "digest")))
        level = stored(nodes.where("count > 1").groupBy("tree", "height", "count", F.floor(F.col("pos") / RUN).alias("run"))
                       .agg(F.array_join(members["digest"], "").alias("digests"))
                       .withColumn("digest", F.sha2("digests", 256)), "runs")
        nodes = level.select("tree", (F.col("height") + 1).alias("height"), F.col("run").alias("pos"),
                             F.ceil(F.col("count") / RUN).alias("count"), "digest")
        runs.append(level.select(
            F.struct("tree", "height", "run").alias("id"), "digests",
            *_link(F.col("tree"), F.col("height") + 1, F.col("run"), F.ceil(F.col("count") / RUN), trees)))
        roots.append(nodes.where("count = 1"))
        widest = -(-widest // RUN)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return runs, found


def proofs(docs: DataFrame, found: dict[str, Column] | None = None, key: str = "doc_id", group: str = "lang",
           fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Digests, proof and verdict of every row of ``docs``.

    ``found`` gives the columns that may have changed since the tree was built,
    as they are found now. The result has ``key`` and, in hex, the ``leaf``,
    the ``subroot`` of its group, the ``root``, ``proof_sha256`` (the digest of
    all siblings on the way up), ``folded_root`` (where the row as found now
    arrives) and ``verified`` (whether that is the root).

    Leaves are ordered by key within a group and groups by name, nulls first.
    A null key or group is a value like any other. Repeated rows are leaves
    beside each other and give repeated results; columns other than ``fields``
    are not read. A dataset of one row is its own root, with an empty proof; an
    empty one has an empty result.
    """
    spark = docs.sparkSession
    now = leaf_digest([(found or {}).get(name, F.col(name)) for name in fields])
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("group"),
                         leaf_digest([F.col(name) for name in fields]).alias("leaf"), now.alias("found"))
    placed = _placed(stored(leaves, "leaves"))
    first = stored(placed.groupBy("tree", "count", F.floor(F.col("pos") / RUN).alias("run"))
                   .agg(F.array_sort(F.collect_list(F.struct("pos", "leaf", "found", "key"))).alias("members"))
                   .withColumn("digests", F.array_join("members.leaf", "")), "first_runs")
    widest, trees = first.agg(F.max("count"), F.countDistinct("tree")).first()
    above = F.ceil(F.col("count") / RUN)
    nodes = first.select("tree", F.lit(1).alias("height"), F.col("run").alias("pos"), above.alias("count"),
                         F.when(F.col("count") > 1, F.sha2("digests", 256)).otherwise(F.col("digests")).alias("digest"))
    runs, subroots = _grown(nodes, -(-(widest or 0) // RUN), trees)
    subroots = stored(subroots.select("tree", "digest"), "subroots")
    last, root = _grown(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("height"),
                                        F.col("tree").alias("pos"), F.lit(trees).cast("long").alias("count"), "digest"),
                        trees, trees)
    linked = first.where("false").select(F.struct("tree", F.lit(0).alias("height"), "run").alias("id"), "digests",
                                         *_link(F.col("tree"), F.lit(0), F.col("run"), above, trees))
    for more in runs + last:
        linked = linked.unionByName(more)
    fold = F.transform("members", lambda m, i: F.unhex(
        F.when(F.col("count") == 1, m["found"]).otherwise(F.sha2(_with_siblings(i, m["found"]), 256))))
    starts = first.select("tree", "run", *_link(F.col("tree"), F.lit(1), F.col("run"), above, trees), fold.alias("found"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has a row for each run and height
    try:
        climbed = stored(spark.sql(CLIMB, starts=starts, runs=linked), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    top = root.first()
    top = F.lit(top["digest"] if top else None).cast("string")
    arrived = F.lower(F.hex(F.get("arrived", "slot")))
    return (first.join(climbed.select("tree", "run", F.col("found").alias("arrived"), "path"), ["tree", "run"])
            .join(bounded_broadcast(subroots.withColumnRenamed("digest", "subroot")), "tree")
            .select("digests", "arrived", "path", "subroot", F.posexplode("members").alias("slot", "member"))
            .select(F.col("member.key").alias(key), F.col("member.leaf").alias("leaf"), "subroot", top.alias("root"),
                    F.sha2(F.concat(_with_siblings(F.col("slot"), F.lit("")), F.lower(F.hex("path"))), 256).alias("proof_sha256"),
                    arrived.alias("folded_root"), (arrived == top).alias("verified")))
