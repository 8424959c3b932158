"""What stands out in the archive and in the subscriber base.

Surging kinds of events, central actors, and interests that subscribers with
the same interests share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.columns import row_digest, utc_day
from tidings.functions.joins import BROADCAST_ROW_LIMIT, fits_broadcast
from tidings.operators.subscribers import COUNTRY_KIND, SLOTS
from tidings.sinks.tables import write_snapshot


def surges(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` kinds of events that rise most above the week before, for each day.

    Returns ``day, rank, country, eventrootcode, n_events, n_week_before``. A
    kind is a root category in a first-actor place country; its surge is the
    day's distinct events less the daily mean of the seven days before. Events
    without a country count nowhere, and days without a full week of archive
    before them have no rows.
    """
    counts = (events.where(F.col("actor1geo_countrycode") != "")
              .groupBy(utc_day("dateadded").alias("day"), F.col("actor1geo_countrycode").alias("country"), "eventrootcode")
              .agg(F.count_distinct("globaleventid").alias("n_events")))
    number = F.unix_date("day")
    week = Window.partitionBy("country", "eventrootcode").orderBy(number).rangeBetween(-7, -1)
    rise = F.col("n_events") * 7 - F.col("n_week_before")
    best = Window.partitionBy("day").orderBy(rise.desc(), "country", "eventrootcode")
    first_day = events.agg(F.min(utc_day("dateadded"))).scalar()
    return (counts.withColumn("n_week_before", F.coalesce(F.sum("n_events").over(week), F.lit(0)))
            .where((rise > 0) & (F.col("day") >= F.date_add(first_day, 7)))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "country", "eventrootcode", "n_events", "n_week_before"))


def surge_messages(found: DataFrame, topic: str = "discover") -> DataFrame:
    """Surges as JSON messages, keyed by day and rank."""
    return found.select(F.lit(topic).alias("topic"), F.concat_ws("/", "day", "rank").alias("key"),
                        F.to_json(F.struct(*found.columns)).alias("value"), *found.columns)


def actor_links(events: DataFrame) -> DataFrame:
    """Who acts on whom: ``actor, target, weight``, the distinct events of each directed pair of names."""
    actor, target = F.col("actor1name"), F.col("actor2name")
    return (events.where((actor != "") & (target != "") & (actor != target))
            .groupBy(actor.alias("actor"), target.alias("target"))
            .agg(F.count_distinct("globaleventid").alias("weight")))


def prominence(links: DataFrame, work: str, damping: float = 0.85, precision: float = 1e-12, steps: int = 10,
               broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """PageRank of every actor in weighted ``links``: ``actor, prominence``, summing to 1.

    Actors without outgoing links pass their weight on to all actors alike.
    That only scales the solution of ``x = 1 + damping * inflow(x)``, so the
    steps need no such total and the result is scaled once, at the end.

    Every ``steps`` steps the values are stored under ``work`` and compared
    with those of the step before, which bounds the error of their sum; below
    ``precision`` the work is done. If the last changes form a geometric
    series, its rest is added at once. Values of more than ``broadcast_rows``
    actors are joined by shuffles.
    """
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("actor"))
    flows = write_snapshot(links.select("actor", "target", share.alias("share")), f"{work}/flows")
    actors = flows.select("actor").union(flows.select("target")).distinct()
    # A row from each actor to itself carries the constant term and the values of the steps before.
    flows = write_snapshot(flows.union(actors.select("actor", "actor", F.lit(None).cast("double"))), f"{work}/network")
    fits = fits_broadcast(actors, broadcast_rows)
    if fits:  # links stay where their targets are summed, so that a step moves nothing but the values
        flows = flows.repartition("target").persist()
    own = F.col("actor") == F.col("target")
    values = actors.select("actor", F.lit(1 / (1 - damping)).alias("value"), F.lit(None).cast("double").alias("before"))
    done = 0
    while True:
        for _ in range(steps):
            values = (flows.join(F.broadcast(values) if fits else values, "actor").groupBy(F.col("target").alias("actor"))
                      .agg(F.sum(F.when(own, 1.0).otherwise(damping * F.col("share") * F.col("value"))).alias("value"),
                           F.max(F.when(own, F.col("value"))).alias("before"),
                           F.max(F.when(own, F.col("before"))).alias("earlier")))
        done += steps
        values = write_snapshot(values, f"{work}/step_{done}")
        last, previous = F.col("value") - F.col("before"), F.col("before") - F.col("earlier")
        total, change, both, squares, old_squares = values.agg(
            F.sum("value"), F.sum(F.abs(last)), F.sum(last * previous), F.sum(last * last), F.sum(previous * previous)).first()
        if total is None or change * damping <= (1 - damping) * precision * total:
            flows.unpersist()
            return values.select("actor", (F.col("value") / F.lit(total)).alias("prominence"))
        ratio = both / old_squares if old_squares else 0.0
        if abs(ratio) < 1 and both * both > 0.99 * squares * old_squares:
            values = values.withColumn("value", F.col("value") + last * (ratio / (1 - ratio)))


def _ordered(share: str) -> list[Column]:
    return [F.col(share).desc(), F.col("other.kind"), F.col("other.value")]


def suggest_interests(interests: DataFrame, k: int = SLOTS) -> DataFrame:
    """Up to ``k`` further interests for each subscriber: ``usersid, rank, kind, value, score``.

    The score is the largest share, among the followers of one of the
    subscriber's interests, of those who also follow the suggested one.

    Most subscribers share their set of interests with many others, so all is
    worked out once per distinct set. A set of m interests needs only the first
    k + m - 1 companions of each: at most m - 1 of them are in the set already.
    Companions are therefore kept in blocks, of which nearly every set reads one.
    """
    value = F.when(F.col("kind") == COUNTRY_KIND, F.col("value")).otherwise(F.lower("value"))
    users = (interests.where(F.col("value") != "").groupBy("usersid")
             .agg(F.array_sort(F.collect_set(F.struct("kind", value.alias("value")))).alias("interests"))
             .select("usersid", "interests", *row_digest(["interests"], "set")))
    key = ["set_1", "set_2"]
    sets = users.groupBy(*key).agg(F.first("interests").alias("interests"), F.count("*").alias("n"))

    together = (sets.select("n", "interests", F.explode("interests").alias("interest"))
                .select("n", "interest", F.explode("interests").alias("other"))
                .groupBy("interest", "other").agg(F.sum("n").alias("n")))
    followers = F.max("n").over(Window.partitionBy("interest"))  # nothing occurs more often with it than itself
    place = F.row_number().over(Window.partitionBy("interest").orderBy(*_ordered("share")))
    block = k + SLOTS - 1
    companions = (together.withColumn("share", F.col("n") / followers).where("interest <> other")
                  .select("interest", "other", "share", F.floor((place - 1) / block).alias("block")))

    last_block = F.floor((k + F.size("interests") - 2) / block)
    wanted = (sets.select(*key, "interests", F.explode("interests").alias("interest"), last_block.alias("last"))
              .select(*key, "interests", "interest", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block")))
    best = (wanted.join(companions, ["interest", "block"]).where(~F.array_contains("interests", F.col("other")))
            .groupBy(*key, "other").agg(F.max("share").alias("score"))
            .withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*_ordered("score"))))
            .where(F.col("rank") <= k))
    return users.drop("interests").join(best, key).select("usersid", "rank", "other.kind", "other.value", "score")
