"""A creator holding a third of all rows: results stay exact and the feature join splits it.

The rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from followcast.operators import features as fx

D = dt.date(2026, 3, 10)


def test_hot_creator_join_is_split_and_exact(spark):
    n = 30_000
    rows = spark.range(n).select(
        F.lit(D).alias("dt"),
        (F.col("id") % 5000 + 1).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 100).alias("creator_id"),
        (F.col("id") % 2).cast("int").alias("label"),
    )
    creators = spark.range(100, 1097).select(
        F.lit(D).alias("dt"),
        F.col("id").alias("creator_id"),
        (F.col("id") * 3).alias("follower_count"),
        F.lit(None).cast("long").alias("post_count"),
        F.lit(None).cast("double").alias("add_rate"),
        F.lit(None).cast("double").alias("card_rate"),
        F.lit(None).cast("array<float>").alias("creator_vector"),
    ).unionByName(
        spark.createDataFrame([(D, 7, 5_000_000, 3, 0.01, 0.02, None)], creators_schema())
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = fx.join_features(rows, creators, None, by_day=True, keep=["dt", "user_id", "creator_id", "label"])
        result = joined.groupBy("creator_id").agg(F.count("*").alias("n"), F.sum(F.col("follower_buckets")[6]).alias("top"))
        got = {r.creator_id: (r.n, r.top) for r in result.collect()}
        plan = joined._jdf.queryExecution().executedPlan().toString()
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got[7] == (n // 3, float(n // 3))
    assert sum(v[0] for v in got.values()) == n
    assert "SortMergeJoin" in plan
    assert "skew=true" in final


def creators_schema():
    return (
        "dt date, creator_id long, follower_count long, post_count long, add_rate double, card_rate double, "
        "creator_vector array<float>"
    )
