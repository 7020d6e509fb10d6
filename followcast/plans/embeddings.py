"""Train the user and creator embeddings that the feature snapshots read."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.config import DEFAULTS, as_date
from followcast.functions.columns import affinity
from followcast.operators.nearest import (
    CREATORS_PER_BLOCK,
    USERS_PER_SLICE,
    dot_products,
    filled,
    rough_products,
    single_precision_room,
)
from followcast.operators.ordering import global_row_number
from followcast.plans.common import Outputs, table_path
from followcast.plans.graph import stored_follow_graph
from followcast.session import checkpoint_dir
from followcast.sources.sinks import materialize

FACTORS = 16
#: Weight of a follow against a pair without one, and of the penalty on long vectors.
CONFIDENCE, PENALTY, TURNS, SEED = 10.0, 0.1, 10, 42


def fit_factors(edges: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Vectors of every user and creator of ``edges``: ``user_id, vector`` and ``creator_id, vector``.

    Alternating least squares on implicit feedback: follows should have products near 1, all other pairs near
    0 with less weight. Ids are numbered in order, since the trainer takes 32-bit ids only.
    """
    checkpoint_dir(edges.sparkSession)
    numbers = {
        key: materialize(global_row_number(edges.select(key).distinct(), [key], f"{key}_number"), f"{path}/{key}_numbers")
        for key in ("user_id", "creator_id")
    }
    rows = edges.select("user_id", "creator_id").join(numbers["user_id"], "user_id").join(numbers["creator_id"], "creator_id")
    rows = rows.select(F.col("user_id_number").cast("int").alias("user"), F.col("creator_id_number").cast("int").alias("item"), F.lit(1.0).alias("rating"))
    als = ALS(rank=FACTORS, implicitPrefs=True, alpha=CONFIDENCE, regParam=PENALTY, maxIter=TURNS, seed=SEED)
    model = als.fit(materialize(rows.sort("user", "item"), f"{path}/follows"))
    found = []
    for key, factors in (("user_id", model.userFactors), ("creator_id", model.itemFactors)):
        named = factors.select(F.col("id").cast("long").alias(f"{key}_number"), F.col("features").alias("vector"))
        found.append(named.join(numbers[key], f"{key}_number").select(key, "vector"))
    return found[0], found[1]


def _lower_and_equal(tests: pd.DataFrame, creators: pd.DataFrame) -> pd.DataFrame:
    """For each test follow, how many of one block's creators have a lower, or the same, product with its user.

    Products in single precision decide all but the closest, which are worked out again in full.
    """
    lower, equal = np.zeros(len(tests), np.int64), np.zeros(len(tests), np.int64)
    if len(tests) and len(creators):
        users, theirs, own = np.stack(tests["vector"]), np.stack(creators["vector"]), tests["own"].to_numpy()
        # Vectors of like length together: the shorter they are, the less their products can be off.
        theirs = theirs[np.argsort(np.linalg.norm(theirs, axis=1))]
        for rows, columns, rough in rough_products(users, theirs):
            room = single_precision_room(users[rows], theirs[columns])
            with np.errstate(over="ignore"):
                least, most = (own[rows] - room).astype(np.float32), (own[rows] + room).astype(np.float32)
            below, above = rough < least[:, None], rough > most[:, None]
            surely = np.count_nonzero(below, axis=1)
            lower[rows] += surely
            close = np.flatnonzero(surely + np.count_nonzero(above, axis=1) < rough.shape[1])
            row, column = np.nonzero(~(below[close] | above[close]))
            row = close[row]
            exact, bar = dot_products(users[rows][row], theirs[columns][column]), own[rows][row]
            lower[rows] += np.bincount(row[exact < bar], minlength=len(rough))
            equal[rows] += np.bincount(row[exact == bar], minlength=len(rough))
    return pd.DataFrame({"user_id": tests["user_id"], "creator_id": tests["creator_id"], "lower": lower, "equal": equal})


def ranking_quality(tests: DataFrame, edges: DataFrame, users: DataFrame, creators: DataFrame) -> DataFrame:
    """One row: ``test_follows`` and ``ranking``, the mean share of other creators that a followed one beats.

    ``tests`` and ``edges`` have ``user_id, creator_id``. The others are all creators with a vector that the
    user does not follow in ``edges``; ties count one half. Tests meet all creators block by block, and what
    the user already follows is taken off afterwards.
    """
    users = users.select("user_id", filled("vector").alias("vector"))
    creators = creators.select("creator_id", filled("vector").alias("theirs"))
    own = tests.join(users, "user_id").join(creators, "creator_id").withColumn("own", affinity("vector", "theirs")).drop("theirs")
    total = creators.count()
    blocks, slices = total // CREATORS_PER_BLOCK + 1, own.count() // USERS_PER_SLICE + 1
    asking = own.withColumn("slice", F.pmod(F.xxhash64("user_id", "creator_id"), F.lit(slices)).cast("int"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("creator_id"), F.lit(blocks)).cast("int")
    spread = creators.select(F.col("theirs").alias("vector"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    counted = asking.groupBy("block", "slice").cogroup(spread.groupBy("block", "slice")).applyInPandas(
        _lower_and_equal, "user_id long, creator_id long, lower long, equal long"
    )
    followed = own.withColumnRenamed("creator_id", "tested").join(edges, "user_id").join(creators, "creator_id")
    product = affinity("vector", "theirs")
    followed = followed.select(
        "user_id", F.col("tested").alias("creator_id"), (-(product < F.col("own")).cast("long")).alias("lower"),
        (-(product == F.col("own")).cast("long")).alias("equal"), F.lit(1).alias("known"),
    )
    sums = counted.withColumn("known", F.lit(0)).unionByName(followed).groupBy("user_id", "creator_id").agg(
        *[F.sum(c).alias(c) for c in ("lower", "equal", "known")]
    )
    others = F.lit(total) - F.col("known") - 1
    share = F.when(others > 0, (F.col("lower") + (F.col("equal") - 1) / 2) / others)
    return sums.agg(F.count("*").alias("test_follows"), F.avg(share).alias("ranking"))


def train_follow_factors(
    spark: SparkSession,
    data_dir: str,
    train_day: dt.date | str = DEFAULTS.log_end - dt.timedelta(days=7),
    test_day: dt.date | str = DEFAULTS.log_end,
) -> DataFrame:
    """Train embeddings on who follows whom on ``train_day``, and test them on the follows added by ``test_day``.

    Both tables are written in the form of the factor exports, under ``trained_factors``, where snapshots can
    read them. ``ranking`` is 0.5 for vectors that know nothing, and 1 if every later follow came first.
    """
    edges, later = (stored_follow_graph(spark, data_dir, as_date(day)).select("user_id", "creator_id") for day in (train_day, test_day))
    out = Outputs(spark, data_dir)
    stored = []
    trained = fit_factors(edges, out.path("scratch", "factors")) if edges.head(1) else None
    for i, (name, key) in enumerate((("user_factors", "user_id"), ("creator_factors", "creator_id"))):
        vectors = trained[i] if trained else spark.createDataFrame([], f"{key} long, vector array<float>")
        table = vectors.select(F.col(key).cast("string").alias("id"), F.col("vector").alias("features"))
        written = materialize(table, table_path(out.path("trained_factors"), name))
        stored.append(written.select(F.col("id").cast("long").alias(key), F.col("features").alias("vector")))
    tests = later.join(edges, ["user_id", "creator_id"], "left_anti")
    quality = ranking_quality(tests, edges, *stored)
    return quality.select(F.lit(edges.count()).alias("train_follows"), "test_follows", "ranking")
