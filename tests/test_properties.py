"""Properties of the feature pipeline on copies of the test tables."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from followcast.plans import features
from followcast.plans.stats import build_stats_and_samples
from followcast.sources.actions import ACTIONS_SCHEMA, read_actions

TABLES = ("user_actions", "follower_tsv", "post_json", "creator_factors", "user_factors", "candidate_lists", "creator_pool")


def _copy_inputs(src: str, skip: str) -> str:
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        if t == skip:
            continue
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst


def test_day_window_prunes_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, "follow", 5, None, None, dt.date(2026, 3, d)) for d in range(1, 11)]
    spark.createDataFrame(rows, ACTIONS_SCHEMA).write.partitionBy("dt").parquet(os.path.join(root, "log"))
    log = read_actions(spark, os.path.join(root, "log"))
    window = log.where(F.col("dt").between(F.lit(dt.date(2026, 3, 4)), F.lit(dt.date(2026, 3, 6))))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan.split("PartitionFilters")[1][:200]
    assert window.count() == 3


def test_snapshot_of_day_ignores_that_days_actions(spark, sf001):
    day = dt.date(2026, 3, 20)
    changed = _copy_inputs(sf001, skip="user_actions")
    log = spark.read.parquet(os.path.join(sf001, "user_actions.parquet"))
    # Day D's actions are dropped and the next day's doubled: neither may change snapshot D.
    edited = log.where(F.col("dt") != F.lit(day)).unionByName(log.where(F.col("dt") == F.lit(day + dt.timedelta(days=1))))
    edited.coalesce(1).write.parquet(os.path.join(changed, "user_actions.parquet"))
    want = sorted(map(tuple, features.creator_feature_snapshot(spark, sf001, day).collect()), key=str)
    got = sorted(map(tuple, features.creator_feature_snapshot(spark, changed, day).collect()), key=str)
    assert got == want and want


def test_training_and_scoring_features_agree_for_a_day(spark, sf001):
    from followcast.operators import features as fx

    day = dt.date(2026, 3, 29)
    creators = features.build_creator_snapshots(spark, sf001, day, day)
    users = features.build_user_snapshots(spark, sf001, day, day)
    samples = build_stats_and_samples(spark, sf001, (day - dt.timedelta(days=7), day - dt.timedelta(days=1)), (day, day))[1]
    keep = ["dt", "user_id", "creator_id"]
    training = fx.join_features(samples, creators, users, by_day=True, keep=keep)
    scoring = fx.join_features(samples, creators.drop("dt"), users.drop("dt"), by_day=False, keep=keep)
    a = sorted(map(tuple, training.collect()), key=str)
    b = sorted(map(tuple, scoring.collect()), key=str)
    assert a == b and a
