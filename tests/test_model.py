"""Ordering, AUC, split, ranking and model checks against brute-force versions."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from followcast.config import DEFAULTS, FOLLOW_RANKER
from followcast.operators import model as mdl
from followcast.operators.ordering import exact_auc, global_row_number
from followcast.plans import model as plans_model
from followcast.plans import ranking as plans_ranking
from followcast.plans import stats as plans_stats
from followcast.plans.features import TRAINING_KEY


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_global_row_number_is_a_total_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = global_row_number(df, ["v", "id"], partitions=7).collect()
    expect = {key: i + 1 for i, key in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert sorted(r.row_number for r in got) == list(range(1, 501))
    assert all(expect[(r.id, r.v)] == r.row_number for r in got)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_brute_force_with_ties(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b"]), float(rnd.randint(0, 12)) / 4, rnd.random() < 0.3) for _ in range(400)]
    df = spark.createDataFrame([(g, s, int(y)) for g, s, y in rows], "g string, s double, y int")
    overall = exact_auc(df, "s", "y", partitions=5).first()
    assert overall.auc == pytest.approx(brute_auc([r[1] for r in rows], [int(r[2]) for r in rows]), abs=1e-12)
    per = {r.g: r.auc for r in exact_auc(df, "s", "y", groups=["g"], partitions=5).collect()}
    for g in "ab":
        sub = [r for r in rows if r[0] == g]
        assert per[g] == pytest.approx(brute_auc([r[1] for r in sub], [int(r[2]) for r in sub]), abs=1e-12)


def test_auc_golden_and_one_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert exact_auc(df, "s", "y").first().auc == pytest.approx(0.875)
    one = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    assert exact_auc(one, "s", "y").first().auc is None


def test_split_depends_on_key_only(spark):
    df = spark.range(20000).select(
        F.lit("2026-03-01").cast("date").alias("dt"), F.col("id").alias("user_id"), (F.col("id") % 97).alias("creator_id")
    )
    a = df.withColumn("t", mdl.train_flag(FOLLOW_RANKER, TRAINING_KEY))
    b = df.repartition(13).orderBy(F.rand(3)).withColumn("t", mdl.train_flag(FOLLOW_RANKER, TRAINING_KEY))
    joined = a.join(b, TRAINING_KEY).where(a.t != b.t)
    assert joined.count() == 0
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.02


@pytest.fixture(scope="module")
def sf01_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_training_report_laws(spark, sf01_dir):
    rep = plans_model.train_follow_ranker(spark, sf01_dir).first()
    n = rep.train_rows + rep.test_rows
    assert abs(rep.test_rows / n - 0.2) <= 0.02
    rows = plans_model.score_training_set(spark, sf01_dir).toPandas()
    test = rows[rows.split == "test"]
    assert (rep.train_rows, rep.test_rows) == (len(rows) - len(test), len(test))
    assert rep.auc == pytest.approx(brute_auc(test.score, test.label), abs=1e-6)
    assert test.label.sum() < 100 or rep.auc >= 0.6

    per_day = {r.dt: r.auc for r in plans_model.auc_by_day(spark, sf01_dir).collect()}
    assert set(per_day) == set(test.dt)
    for day, own in test.groupby("dt"):
        assert per_day[day] == pytest.approx(brute_auc(own.score, own.label), abs=1e-6)

    tuned = {r.reg_param: r.auc for r in plans_model.tune_reg_param(spark, sf01_dir).collect()}
    assert tuned[FOLLOW_RANKER.reg_param] == pytest.approx(rep.auc, abs=1e-6)

    deciles = plans_model.calibration_by_score_decile(spark, sf01_dir).toPandas().sort_values("decile")
    parts = np.ceil(10 * np.arange(1, len(test) + 1) / len(test)).astype(int)
    ordered = np.sort(test.score)
    assert list(deciles.decile) == sorted(set(parts))
    assert list(deciles.rows) == [int((parts == d).sum()) for d in deciles.decile]
    assert np.allclose(deciles.mean_score, [ordered[parts == d].mean() for d in deciles.decile], atol=1e-6)
    assert (deciles.follow_rate * deciles.rows).sum() == pytest.approx(test.label.sum())


def test_popular_ranker_report(spark, sf01_dir):
    rep = plans_model.train_popular_ranker(spark, sf01_dir).first()
    follow = plans_model.split_rows(plans_model.build_training_set(spark, sf01_dir, DEFAULTS.log_end))
    assert (rep.train_rows, rep.test_rows) == (follow.where("is_train").count(), follow.where("not is_train").count())
    assert 0.5 < rep.auc <= 1.0


def test_reloaded_model_scores_alike_and_coefficients_rescore(spark, sf01_dir):
    rows = plans_model.score_with_reloaded_model(spark, sf01_dir).toPandas()
    assert (rows.score_fitted - rows.score_loaded).abs().max() <= 1e-12
    assert rows.score_fitted.between(0, 1).all()
    coef = {r.feature: r.weight for r in plans_model.ranker_coefficients(spark, sf01_dir).collect()}
    assert len(coef) == 21 and coef["affinity"] > 0


def test_scores_are_calibrated_on_train(spark, sf01_dir):
    rows = plans_model.score_training_set(spark, sf01_dir).toPandas()
    train = rows[rows.split == "train"]
    assert abs(train.score.mean() - train.label.mean()) <= 0.01


def test_rerank_laws(spark, sf01_dir):
    ranked = plans_ranking.rerank_candidates_top50(spark, sf01_dir).toPandas()
    tokens = plans_ranking.candidate_tokens(spark, sf01_dir).toPandas()
    per_user = tokens.groupby("user_id").token.apply(list).to_dict()
    assert set(ranked.user_id) == set(per_user)
    for u, result in zip(ranked.user_id, ranked.result):
        got = result.split(",")
        assert len(got) == min(50, len(per_user[u]))
        assert set(got) <= set(per_user[u])
    audit = plans_ranking.rerank_score_audit(spark, sf01_dir).toPandas()
    assert len(audit) == len(tokens)
    assert audit.score.between(0, 1).all()
    audit["creator_id"] = audit.token.str.split(":").str[0].astype("int64")
    best = audit.sort_values(["user_id", "score", "creator_id", "token"], ascending=[True, False, True, True])
    want = best.groupby("user_id").token.apply(lambda x: ",".join(x[:50])).to_dict()
    assert dict(zip(ranked.user_id, ranked.result)) == want


def test_ranked_list_audit_matches_brute_force(spark, sf01_dir):
    lists = {r.user_id: [int(t.split(":")[0]) for t in r.result.split(",")] for r in plans_ranking.rerank_candidates_top50(spark, sf01_dir).collect()}
    follows = {tuple(r) for r in plans_ranking.follow_pairs(spark, sf01_dir).collect()}
    got = {tuple(r) for r in plans_ranking.ranked_list_audit(spark, sf01_dir).collect()}
    assert got == {
        (u, len(c), c.count(u), sum((u, x) in follows for x in c), len(c) - len(set(c))) for u, c in lists.items()
    }


def test_popular_ranking_laws(spark, sf01_dir):
    out = plans_ranking.rank_popular_creators(spark, sf01_dir).toPandas().sort_values("rank")
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    assert (out.score.diff().dropna() <= 0).all()


def test_missing_window_day_fails(spark, sf01_dir):
    with pytest.raises(Exception, match="no data for"):
        plans_stats.follow_rates_7d(spark, sf01_dir, end="2026-03-04")


def test_recall_source_rank_share_matches_brute_force(spark, sf01_dir):
    got = {r.recall_source: (r.slots, r.exclusive_slots, r.share) for r in plans_ranking.recall_source_rank_share(spark, sf01_dir).collect()}
    ranked = plans_ranking.rerank_candidates_top50(spark, sf01_dir).toPandas()
    lists = spark.read.parquet(os.path.join(sf01_dir, "candidate_lists.parquet")).toPandas()
    have = {}
    for u, src, tokens in zip(lists.user_id, lists.recall_source, lists.tokens):
        for t in (tokens or "").split(","):
            if t:
                have.setdefault((u, t), set()).add(src)
    slots, excl, total = {}, {}, 0
    for u, result in zip(ranked.user_id, ranked.result):
        for t in result.split(","):
            total += 1
            for src in have[(u, t)]:
                slots[src] = slots.get(src, 0) + 1
                if len(have[(u, t)]) == 1:
                    excl[src] = excl.get(src, 0) + 1
    assert set(got) == set(slots)
    for src, (n, e, share) in got.items():
        assert (n, e) == (slots[src], excl.get(src, 0))
        assert share == pytest.approx(n / total)
