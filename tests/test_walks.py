"""Random walks against the long-run shares of their transition matrix."""

import numpy as np

from followcast.plans import walks


def test_scores_are_long_run_shares(spark, tmp_path):
    rng = np.random.default_rng(2)
    n = 40
    follows = rng.random((n, n)) < 0.08
    follows[:, 3] |= rng.random(n) < 0.5
    follows[30:] = False
    follows[0, 0] = True
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in np.argwhere(follows)], "user_id long, creator_id long")
    got = np.zeros((n, n))
    for r in walks.walk_scores(edges, str(tmp_path / "walks")).collect():
        got[r.user_id, r.creator_id] = r.score
    for user in np.flatnonzero(follows.any(axis=1)):
        home = np.eye(n)[user]
        moves = np.array([0.15 * home + 0.85 * row / row.sum() if row.any() else home for row in follows.astype(float)])
        share = home
        for _ in range(300):
            share = share @ moves
        assert np.abs(share - got[user]).max() < 1e-4


def test_each_round_tells_how_much_visits_changed(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "user_id long, creator_id long, follows long")
    starts = edges.select("user_id")
    # The visit of 2 to account 3 leads nowhere any more, so it goes.
    visits = spark.createDataFrame([(1, 1, 1.0), (2, 2, 1.0), (2, 3, 0.9)], "user_id long, creator_id long, visits double")
    later, change = walks._next_visits(edges, starts, visits, str(tmp_path / "visits"))
    found = {(r.user_id, r.creator_id): round(r.visits, 9) for r in later.collect() if r.creator_id is not None}
    assert found == {(1, 1): 1.0, (1, 2): 0.85, (1, 3): 0.765, (2, 2): 1.0, (2, 1): 0.85}
    assert change == 1.0
