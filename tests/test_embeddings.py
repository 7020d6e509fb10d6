"""Trained embeddings: how they are judged, and that they know something."""

import os

import numpy as np
import pandas as pd
import pytest
from followcast.plans import embeddings
from followcast.plans.common import Inputs, Outputs


def test_ranking_matches_comparing_every_creator(spark):
    rng = np.random.default_rng(4)
    users, creators = rng.integers(-2, 3, (12, 3)).astype(float), rng.integers(-2, 3, (20, 3)).astype(float)
    known = {(int(u), int(c)) for u, c in np.argwhere(rng.random((12, 20)) < 0.2)}
    tests = {(int(u), int(c)) for u, c in np.argwhere(rng.random((12, 20)) < 0.1)} - known
    pairs, vectors = "user_id long, creator_id long", "vector array<double>"
    got = embeddings.ranking_quality(
        spark.createDataFrame([*tests, (99, 1)], pairs), spark.createDataFrame([*known], pairs),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], f"user_id long, {vectors}"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(creators)], f"creator_id long, {vectors}"),
    ).first()
    shares = []
    for u, c in tests:
        others = [users[u] @ creators[x] for x in range(20) if x != c and (u, x) not in known]
        own = users[u] @ creators[c]
        shares.append(np.mean([1.0 if x < own else 0.5 if x == own else 0.0 for x in others]))
    assert got.test_follows == len(tests) and got.ranking == pytest.approx(np.mean(shares))


def test_trained_vectors_foresee_follows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    row = embeddings.train_follow_factors(spark, folder).first()
    assert row.test_follows >= 1000 and row.ranking >= 0.55, row
    written = Inputs(spark, Outputs(spark, folder).path("trained_factors"))
    assert written.creator_factors().where("size(features) = 16").count() == written.creator_factors().count() > 0
