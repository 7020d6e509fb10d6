"""Groups of accounts that are knit together densely by links between them.

Joins name their method: tables of accounts would else be sent whole through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followcast.sources.sinks import materialize


def account_links(edges: DataFrame) -> DataFrame:
    """Each link between two different accounts once from either end: ``account_id, other_id``.

    ``edges`` has ``user_id`` and ``creator_id``; following each other makes one link. Rows without
    either are ignored.
    """
    ends = F.array(
        F.struct(F.col("user_id").alias("account_id"), F.col("creator_id").alias("other_id")),
        F.struct(F.col("creator_id").alias("account_id"), F.col("user_id").alias("other_id")),
    )
    return edges.where("user_id <> creator_id").select(F.inline(ends)).distinct()


def core_numbers(links: DataFrame, path: str) -> DataFrame:
    """``account_id``, ``links`` and ``core`` of every account.

    ``core`` is the largest k for which an account belongs to a set of accounts that each have k links
    within the set. It starts at the number of links. In each round it falls to the largest k for which k
    linked accounts have at least k, until none falls. An account's links are counted by core before they
    meet, so one with very many links brings few rows. A chain of accounts takes half as many rounds as it
    is long. Rounds are written under ``path``.
    """
    count = F.count(F.lit(1))
    cores = materialize(links.groupBy("account_id").agg(count.alias("links"), count.alias("core")), f"{path}/cores_0")
    total, turn = None, 0
    highest_first = Window.partitionBy("account_id").orderBy(F.desc("other_core"))
    while total != (now := cores.agg(F.sum("core")).first()[0]):
        total, turn = now, 1 - turn
        others = cores.select(F.col("account_id").alias("other_id"), F.col("core").alias("other_core"))
        counted = links.join(others.hint("merge"), "other_id").groupBy("account_id", "other_core").agg(count.alias("n"))
        reached = F.least("other_core", F.sum("n").over(highest_first))
        lower = counted.withColumn("reached", reached).groupBy("account_id")
        cores = materialize(lower.agg(F.sum("n").alias("links"), F.max("reached").alias("core")), f"{path}/cores_{turn}")
    return cores


def _towards_least(links: DataFrame) -> DataFrame:
    """Links ``a > b`` of each part, with every account's links moved to the least account around it."""
    ends = F.array(F.struct(F.col("a").alias("at"), F.col("b").alias("to")), F.struct(F.col("b").alias("at"), F.col("a").alias("to")))
    around = links.select("low", F.inline(ends))
    least = around.groupBy("low", "at").agg(F.least(F.min("to"), F.first("at")).alias("least"))
    links = around.join(least.hint("merge"), ["low", "at"]).where("to > at").select("low", F.col("to").alias("a"), F.col("least").alias("b"))
    links = links.distinct()
    least = links.groupBy("low", "a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), ["low", "a"]).where("b > least").select("low", F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _least_reached(links: DataFrame, path: str) -> DataFrame:
    """``low``, ``account_id`` and ``least``: the least account that links of the same part lead to.

    Accounts that are the least themselves have no row.
    """
    state, last, turn = materialize(links.select("low", "a", "b").distinct(), f"{path}/stars_0"), None, 0
    # Equal counts and sums of hashes: nothing has moved.
    size = [F.count(F.lit(1)), F.sum(F.xxhash64("low", "a", "b").cast("decimal(20,0)"))]
    while last != (now := state.agg(*size).first()):
        last, turn = now, 1 - turn
        state = materialize(_towards_least(state), f"{path}/stars_{turn}")
    return state.toDF("low", "account_id", "least")


def rings(links: DataFrame, path: str) -> DataFrame:
    """``account_id, links, core, ring_id`` of every account with a link.

    ``ring_id`` is the least account that can be reached by passing only accounts whose core is at least
    one's own. All cores are solved together by halving: links between accounts of the upper half join
    accounts to groups, and the lower half sees each group as its least account. So each link is in one
    part at a time, and the number of turns grows with the logarithm of the highest core.
    """
    cores = core_numbers(links, path)
    of = lambda end: cores.select(F.col("account_id").alias(end), F.col("core").alias(f"{end}_core"))
    known = links.where("account_id > other_id").toDF("a", "b").join(of("a").hint("merge"), "a").join(of("b").hint("merge"), "b")
    highest = cores.agg(F.max("core")).first()[0] or 1
    parts = known.select(
        F.lit(1).cast("long").alias("low"), F.lit(highest).cast("long").alias("high"), "a", "b", F.least("a_core", "b_core").alias("core")
    )
    parts, turn = materialize(parts, f"{path}/parts_0"), 0
    middle = F.expr("(low + high + 1) div 2")
    while highest > 1:
        highest, turn = (highest + 1) // 2, turn + 1
        upper = parts.where(F.col("core") >= middle)
        groups = _least_reached(upper.where("low < high"), f"{path}/turn_{turn}")
        lower = parts.where(F.col("core") < middle).withColumn("high", middle - 1)
        for end in ("a", "b"):
            group = groups.select("low", F.col("account_id").alias(end), "least")
            lower = lower.join(group.hint("merge"), ["low", end], "left").withColumn(end, F.coalesce("least", end)).drop("least")
        lower = lower.where("a <> b").groupBy("low", "high", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lower = lower.agg(F.max("core").alias("core"))
        parts = materialize(upper.withColumn("low", middle).unionByName(lower), f"{path}/parts_{turn}")
    found = _least_reached(parts, f"{path}/rings").withColumnRenamed("low", "core")
    ring_id = F.coalesce("least", "account_id").alias("ring_id")
    return cores.join(found.hint("merge"), ["core", "account_id"], "left").select("account_id", "links", F.col("core").cast("int"), ring_id)
