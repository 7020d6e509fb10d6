"""Follower-graph jobs: who follows whom on a day, and the jobs that need to know.

The graph of day D is the latest word on each (user, creator) pair in the follows of the action log
and the unfollow log. It is stored one partition per day; other jobs read the stored day while
neither log has changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.config import DEFAULTS, SURFACES, TOP_K, as_date
from followcast.functions.columns import MILLIS_PER_DAY, followed_after
from followcast.operators import attribution as attr
from followcast.plans.common import Inputs, Outputs
from followcast.plans.ranking import TOKENS_SQL, candidate_tokens
from followcast.plans.stats import TAGGED_ACTIONS_SQL
from followcast.sources.sinks import built_days, digest, note_days, partition_path, write_day

#: A follow undone within this time after it was made counts as lost.
RETENTION_MILLIS = 7 * MILLIS_PER_DAY

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("creator_id", T.LongType()),
        T.StructField("follow_time", T.LongType()),
    ]
)


def follow_edges(follows: DataFrame, unfollows: DataFrame) -> DataFrame:
    """Pairs whose latest follow is later than every unfollow: ``user_id, creator_id, follow_time``.

    ``follows`` has ``user_id, creator_id, follow_time``, ``unfollows`` has ``user_id, creator_id,
    log_time``. One aggregation over both, so a hot creator arrives as one row per pair and task.
    Rows without a creator or a user above 0 are ignored.
    """
    made = follows.select("user_id", "creator_id", "follow_time", F.lit(None).cast("long").alias("undone"))
    undone = unfollows.select("user_id", "creator_id", F.lit(None).cast("long").alias("follow_time"), F.col("log_time").alias("undone"))
    latest = (
        made.unionByName(undone)
        .where((F.col("user_id") > 0) & F.col("creator_id").isNotNull())
        .groupBy("user_id", "creator_id")
        .agg(F.max("follow_time").alias("follow_time"), F.max("undone").alias("undone"))
    )
    stands = F.col("follow_time").isNotNull() & (F.col("undone").isNull() | (F.col("undone") < F.col("follow_time")))
    return latest.where(stands).drop("undone")


def stored_follow_graph(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """The stored edges of ``day``, built first when absent or older than the logs."""
    inputs = Inputs(spark, data_dir)
    root = Outputs(spark, data_dir).path("creator_follow_graph")
    token = digest(sorted(inputs.action_days(last=day).items()), sorted(inputs.unfollow_days(day).items()))
    built = built_days(spark, root).get(day)
    if built is None or built.token != token:
        until = F.col("dt") <= F.lit(day)
        edges = follow_edges(attr.follow_events(inputs.actions().where(until)), inputs.unfollows().where(until))
        note_days(spark, root, {day: None})
        write_day(edges, root, day)
        note_days(spark, root, {day: token})
    return spark.read.schema(EDGE_SCHEMA).parquet(partition_path(root, day))


def creator_follow_graph_snapshot(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Who follows whom at the end of arrival day ``day``, stored as partition ``dt = day``.

    An edge stands when no unfollow is as late as, or later than, the pair's latest follow, so
    following again restores it. ``follow_time`` is that latest follow.
    """
    day = as_date(day)
    return stored_follow_graph(spark, data_dir, day).select(F.lit(day).alias("dt"), "user_id", "creator_id", "follow_time")


def merge_candidate_lists(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """One list per user of all recalled creators that are new to them, by creator id.

    The user and the creators they follow on ``day`` are left out. Of several tokens for one creator
    the first in byte order stays. Users with no creator left have no row.
    """
    edges = stored_follow_graph(spark, data_dir, as_date(day)).select("user_id", "creator_id")
    tokens = candidate_tokens(spark, data_dir).where(~F.col("creator_id").eqNullSafe(F.col("user_id")))
    chosen = tokens.groupBy("user_id", "creator_id").agg(F.min("token").alias("token"))
    new = chosen.join(edges, ["user_id", "creator_id"], "left_anti")
    items = F.array_sort(F.collect_list(F.struct("creator_id", "token")))
    return new.groupBy("user_id").agg(items.alias("items")).select(
        "user_id",
        F.size("items").alias("creators"),
        F.array_join(F.col("items.token"), ",").alias("tokens"),
    )


def similar_creators(edges: DataFrame, k: int) -> DataFrame:
    """For each creator, the ``k`` others whose followers overlap most (Jaccard similarity).

    ``edges`` has one row per ``user_id`` and ``creator_id``. Each pair of creators is counted once,
    from the users who follow both, and both directions are ranked from that count. Follower counts
    travel with the edges, so the pairs need no further join. A user who follows very many creators
    makes a large join partition, which adaptive execution splits.
    """
    followers = edges.groupBy("creator_id").agg(F.count(F.lit(1)).alias("followers"))
    sized = edges.select("user_id", "creator_id").join(followers, "creator_id")
    one = sized.select("user_id", F.col("creator_id").alias("a"), F.col("followers").alias("a_followers"))
    other = sized.select("user_id", F.col("creator_id").alias("b"), F.col("followers").alias("b_followers"))
    pairs = one.join(other, "user_id").where("a < b").groupBy("a", "b", "a_followers", "b_followers").agg(
        F.count(F.lit(1)).alias("common")
    )
    similarity = F.col("common").cast("double") / (F.col("a_followers") + F.col("b_followers") - F.col("common")).cast("double")
    both = F.array(
        F.struct(F.col("a").alias("creator_id"), F.col("b").alias("similar_id")),
        F.struct(F.col("b").alias("creator_id"), F.col("a").alias("similar_id")),
    )
    directed = pairs.select("common", similarity.alias("similarity"), F.inline(both))
    order = Window.partitionBy("creator_id").orderBy(F.desc("similarity"), F.asc("similar_id"))
    ranked = directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("creator_id", "rank", "similar_id", "common", "similarity")


def cofollow_similar_creators(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.log_end, k: int = TOP_K
) -> DataFrame:
    """Item-based recall: each creator's ``k`` most similar creators by shared followers on ``day``."""
    return similar_creators(stored_follow_graph(spark, data_dir, as_date(day)), k)


def follow_retention(pairs: DataFrame, unfollows: DataFrame) -> DataFrame:
    """Follows won per surface and creator, and how many were undone within seven days.

    ``pairs`` are attributed pairs (see :func:`attr.pair_activity`). The first unfollow at or after a
    follow comes from one ordered pass over each pair's follows and unfollows, so repeats add nothing.
    """
    won = [F.coalesce(followed_after(f"{s.name}_first", "last_follow") == 1, F.lit(False)).alias(s.name) for s in SURFACES]
    follows = pairs.where(F.col("user_id") > 0).select(
        "user_id", "creator_id", F.col("last_follow").alias("time"), F.lit(None).cast("long").alias("undone"), *won
    )
    follows = follows.where(" or ".join(s.name for s in SURFACES))
    undone = unfollows.where((F.col("user_id") > 0) & F.col("creator_id").isNotNull()).select(
        "user_id", "creator_id", F.col("log_time").alias("time"), F.col("log_time").alias("undone"),
        *[F.lit(False).alias(s.name) for s in SURFACES],
    )
    later = (
        Window.partitionBy("user_id", "creator_id")
        .orderBy(F.desc("time"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timed = follows.unionByName(undone.distinct()).withColumn("next_undone", F.min("undone").over(later))
    lost = F.coalesce(F.col("next_undone") <= F.col("time") + F.lit(RETENTION_MILLIS), F.lit(False))
    counts = []
    for s in SURFACES:
        counts += [F.count_if(F.col(s.name)).alias(f"{s.name}_follows"), F.count_if(F.col(s.name) & lost).alias(f"{s.name}_lost")]
    per_surface = F.array(
        *[
            F.struct(F.lit(s.name).alias("surface"), F.col(f"{s.name}_follows").alias("follows"), F.col(f"{s.name}_lost").alias("lost"))
            for s in SURFACES
        ]
    )
    rows = timed.where(F.col("undone").isNull()).groupBy("creator_id").agg(*counts).select("creator_id", F.inline(per_surface))
    kept = (F.col("follows") - F.col("lost")).cast("double") / F.col("follows").cast("double")
    return rows.where("follows > 0").select("surface", "creator_id", "follows", "lost", kept.alias("kept_rate"))


def follow_retention_7d(
    spark: SparkSession, data_dir: str, last: dt.date | str = DEFAULTS.log_end - dt.timedelta(days=7)
) -> DataFrame:
    """Per surface and creator: follows won by an impression up to day ``last``, and how many of
    them the user undid within seven days. The log should reach seven days past ``last``."""
    inputs = Inputs(spark, data_dir)
    actions = inputs.actions().where(F.col("dt") <= F.lit(as_date(last)))
    return follow_retention(attr.pair_activity(attr.tag_actions(actions)), inputs.unfollows())


# ---------------------------------------------------------------- reference SQL (DuckDB)

EDGES_SQL = """
edges AS (
  SELECT f.user_id, f.creator_id, f.follow_time
  FROM (SELECT user_id, creator_id, max(log_time) AS follow_time FROM tagged
        WHERE role = 'follow' AND user_id > 0 AND creator_id IS NOT NULL AND dt <= DATE '2026-03-29'
        GROUP BY user_id, creator_id) f
  WHERE NOT EXISTS (SELECT 1 FROM unfollow_log u WHERE u.user_id = f.user_id AND u.creator_id = f.creator_id
                    AND u.dt <= DATE '2026-03-29' AND u.log_time >= f.follow_time)
)
"""

CREATOR_FOLLOW_GRAPH_SNAPSHOT_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + EDGES_SQL + """
SELECT DATE '2026-03-29' AS dt, user_id, creator_id, follow_time FROM edges
"""

MERGE_CANDIDATE_LISTS_SQL = "WITH " + TOKENS_SQL + "," + TAGGED_ACTIONS_SQL + "," + EDGES_SQL + """,
chosen AS (
  SELECT t.user_id, t.creator_id, min(t.token) AS token FROM tokens t
  WHERE t.creator_id <> t.user_id
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = t.user_id AND e.creator_id = t.creator_id)
  GROUP BY t.user_id, t.creator_id
)
SELECT user_id, count(*)::INTEGER AS creators, string_agg(token, ',' ORDER BY creator_id) AS tokens
FROM chosen GROUP BY user_id
"""

COFOLLOW_SIMILAR_CREATORS_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + EDGES_SQL + """,
sizes AS (SELECT creator_id, count(*) AS n FROM edges GROUP BY creator_id),
pairs AS (
  SELECT a.creator_id, b.creator_id AS similar_id, count(*) AS common
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.creator_id <> b.creator_id GROUP BY ALL
),
scored AS (
  SELECT p.*, p.common::DOUBLE / (x.n + y.n - p.common)::DOUBLE AS similarity
  FROM pairs p JOIN sizes x ON x.creator_id = p.creator_id JOIN sizes y ON y.creator_id = p.similar_id
)
SELECT creator_id, (row_number() OVER (PARTITION BY creator_id ORDER BY similarity DESC, similar_id))::INTEGER AS rank,
       similar_id, common::BIGINT AS common, similarity
FROM scored QUALIFY rank <= 50
"""

FOLLOW_RETENTION_7D_SQL = "WITH " + TAGGED_ACTIONS_SQL + """,
won AS (
  SELECT a.surface, a.creator_id,
         EXISTS (SELECT 1 FROM unfollow_log u WHERE u.user_id = a.user_id AND u.creator_id = a.creator_id
                 AND u.log_time BETWEEN a.follow_time AND a.follow_time + 604800000) AS lost
  FROM attributed a WHERE a.converted = 1 AND a.user_id > 0 AND a.dt <= DATE '2026-03-22'
)
SELECT surface, creator_id, count(*)::BIGINT AS follows, count(*) FILTER (WHERE lost)::BIGINT AS lost,
       (count(*) - count(*) FILTER (WHERE lost))::DOUBLE / count(*)::DOUBLE AS kept_rate
FROM won GROUP BY surface, creator_id
"""
