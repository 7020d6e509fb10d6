"""Diverse follow lists against a plain restatement of how places are filled."""

import math
import random

from followcast.plans import diversity, graph, ranking


def cosine(a, b):
    a, b = ([x or 0.0 for x in v or [0.0]] for v in (a, b))
    lengths = math.hypot(*a) * math.hypot(*b)
    return sum(x * y for x, y in zip(a, b)) / lengths if lengths else 0.0


def test_places_are_filled_one_after_the_other(spark):
    random.seed(5)
    odd = [None, [0.0, 0.0, 0.0], [None, 1.0, 0.5]]
    rows = [
        (user, creator, random.random(), odd[creator] if creator < 3 else [random.gauss(0, 1) for _ in range(3)])
        for user in range(4) for creator in range(0, 1 + 10 * user)
    ]
    scored = spark.createDataFrame(rows, "user_id long, creator_id long, score double, vector array<float>")
    got = {}
    for r in diversity.diverse_lists(scored, k=12).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r)
    for user in range(4):
        left = {r.creator_id: r for r in scored.where(f"user_id = {user}").collect()}
        top, placed = max(r.score for r in left.values()), []
        for r in got[user]:
            values = {c: x.score / top - 0.5 * max([cosine(x.vector, p.vector) for p in placed], default=0) for c, x in left.items()}
            best = min(values, key=lambda c: (-values[c], c))
            assert r.creator_id == best and math.isclose(r.value, values[best], abs_tol=1e-6)
            placed.append(left.pop(best))
        assert len(placed) == min(12, 1 + 10 * user)


def test_lists_hold_the_best_creator_first_and_none_twice(spark, sf001):
    got = diversity.diverse_top50(spark, sf001).toPandas()
    merged = {r.user_id: r.creators for r in graph.merge_candidate_lists(spark, sf001).collect()}
    assert got.groupby("user_id").size().to_dict() == {u: min(50, n) for u, n in merged.items()}
    assert not got.duplicated(["user_id", "creator_id"]).any()
    first = got[got["rank"] == 1].set_index("user_id").score.sort_index()
    assert (first == got.groupby("user_id").score.max()).all() and (got[got["rank"] == 1].value == 1).all()
    known = {(r.user_id, int(r.token.split(":")[0])): r.score for r in ranking.rerank_score_audit(spark, sf001).collect()}
    assert all(abs(known[r.user_id, r.creator_id] - r.score) < 1e-12 for r in got.itertuples())
