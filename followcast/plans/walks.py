"""Recommendations by random walks over the follower graph."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from followcast.config import DEFAULTS, TOP_K, as_date
from followcast.plans.common import Outputs
from followcast.plans.graph import stored_follow_graph
from followcast.sources.sinks import materialize

#: Chance that a step returns to the user.
RETURN = 0.15
#: Expected visits below this are dropped. Each step adds at most this much error, of which 85 % is passed on.
SMALLEST = 5e-6
#: Visits are settled once no number changes by more than this.
SETTLED = 5e-6


def _one_step_more(edges: DataFrame, starts: DataFrame, visits: DataFrame) -> DataFrame:
    """Expected visits per start, one step further than ``visits``, in parts that are yet to be added up.

    The row of a null creator counts all steps.
    """
    steps = edges.select("user_id", "creator_id", ((1 - RETURN) / F.col("follows")).alias("chance"))
    here = starts.select("user_id", F.inline(F.array(*[
        F.struct(creator.alias("creator_id"), F.lit(1.0).alias("visits")) for creator in (F.col("user_id"), F.lit(None).cast("long"))
    ])))
    known = visits.select(F.col("user_id").alias("account"), F.col("creator_id").alias("visited"), "visits")
    onward = steps.join(known, F.col("creator_id") == F.col("account"), "left")
    # An account that follows no one is itself visited once, and the walk returns.
    ends = F.array(*[F.struct(c.alias("creator_id"), F.lit(1.0).alias("visits")) for c in (F.col("creator_id"), F.lit(None).cast("long"))])
    goes_on = F.array(F.struct(F.col("visited").alias("creator_id"), F.col("visits").alias("visits")))
    reached = onward.select("user_id", "chance", F.inline(F.when(F.col("account").isNull(), ends).otherwise(goes_on)))
    reached = reached.select("user_id", "creator_id", (F.col("chance") * F.col("visits")).alias("visits"))
    return here.unionByName(reached)


def _next_visits(edges: DataFrame, starts: DataFrame, visits: DataFrame, path: str) -> tuple[DataFrame, float]:
    """Visits one step further, written to ``path``, and the most that any of them changed.

    The present visits are added up beside the next ones, so that both meet in one shuffle.
    """
    later = _one_step_more(edges, starts, visits).withColumn("before", F.lit(0.0))
    present = visits.select("user_id", "creator_id", F.lit(0.0).alias("visits"), F.col("visits").alias("before"))
    both = later.unionByName(present).groupBy("user_id", "creator_id").agg(F.sum("visits").alias("visits"), F.sum("before").alias("before"))
    both = both.withColumn("visits", F.when(F.col("visits") >= SMALLEST, F.col("visits")).otherwise(0.0))
    seen = Observation(f"visits_changed_{uuid.uuid4().hex}")
    both = both.observe(seen, F.max(F.abs(F.col("visits") - F.col("before"))).alias("change"))
    stored = materialize(both.where("visits > 0").drop("before"), path)
    return stored, seen.get.get("change") or 0.0


def walk_scores(edges: DataFrame, path: str) -> DataFrame:
    """Share of the steps of a returning walk that end at each creator: ``user_id, creator_id, score``.

    ``edges`` has one row per ``user_id`` and ``creator_id``. Between two returns a walk visits what the walks
    from the followed accounts would visit, so visits are first settled for followed accounts alone, which
    all users share, and one more step gives every user's. Scores are right to 0.0001. Rounds are written
    under ``path``, so a lost executor costs at most one round.
    """
    edges = edges.join(edges.groupBy("user_id").agg(F.count("*").alias("follows")), "user_id")
    starts = edges.select("user_id").distinct()
    followed = edges.select(F.col("creator_id").alias("user_id")).distinct()
    shared = materialize(edges.join(followed, "user_id", "left_semi"), f"{path}/shared_edges")
    shared_starts = materialize(shared.select("user_id").distinct(), f"{path}/shared_starts")
    both = F.array(F.col("user_id"), F.lit(None).cast("long"))
    visits = shared_starts.select("user_id", F.explode(both).alias("creator_id"), F.lit(1.0).alias("visits"))
    visits, change, turn = materialize(visits, f"{path}/visits_0"), 1.0, 0
    while change > SETTLED:
        turn = 1 - turn
        visits, change = _next_visits(shared, shared_starts, visits, f"{path}/visits_{turn}")
    reached = _one_step_more(edges, starts, visits).groupBy("user_id", "creator_id").agg(F.sum("visits").alias("visits"))
    reached = reached.where(F.col("visits") >= SMALLEST)
    steps = F.max(F.when(F.col("creator_id").isNull(), F.col("visits"))).over(Window.partitionBy("user_id"))
    return reached.withColumn("steps", steps).where(F.col("creator_id").isNotNull()).select(
        "user_id", "creator_id", (F.col("visits") / F.col("steps")).alias("score")
    )


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.log_end, k: int = TOP_K
) -> DataFrame:
    """Creators that a user reaches by following whom they follow, the ``k`` most visited first.

    Each step of a walk returns to the user with a chance of 15 %, and otherwise goes to one of the creators
    that the present account follows on ``day``. Users themselves and creators they follow are left out.
    """
    edges = stored_follow_graph(spark, data_dir, as_date(day)).select("user_id", "creator_id")
    out = Outputs(spark, data_dir)
    new = walk_scores(edges, out.path("scratch", "walks")).where("user_id <> creator_id").join(edges, ["user_id", "creator_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("creator_id"))
    best = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return materialize(best.select("user_id", "rank", "creator_id", "score"), out.path("random_walk_recommendations"))
