"""Follow lists of the nightly run and the ranker's walk-forward test, against brute force and laws."""

import datetime as dt
import random
from followcast.operators import model as mdl
from followcast.plans.features import build_training_set
from followcast.plans.graph import follow_edges


def test_an_edge_stands_while_its_last_follow_is_the_latest_word(spark):
    follows = [(1, 5, 10), (1, 5, 30), (2, 5, 10), (3, 5, 10), (4, 4, 1), (0, 5, 9), (None, 5, 9), (6, None, 9)]
    unfollows = [(1, 5, 20), (2, 5, 10), (3, 5, 9), (9, 5, 9), (0, 5, 1), (None, 5, 1)]
    edges = follow_edges(
        spark.createDataFrame(follows, "user_id long, creator_id long, follow_time long"),
        spark.createDataFrame(unfollows, "user_id long, creator_id long, log_time long"),
    )
    assert {tuple(r) for r in edges.collect()} == {(1, 5, 30), (3, 5, 10), (4, 4, 1)}
