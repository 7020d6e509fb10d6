"""Snapshot building blocks on small hand-built rows (the ids and counts are made up)."""

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from followcast.functions.columns import midnight_millis
from followcast.operators import features as fx
from followcast.plans import features as jobs

D = dt.date(2024, 1, 30)
CUTOFF = midnight_millis(D - dt.timedelta(days=90))


def test_cutoff_constant():
    assert CUTOFF == 1698796800000


def posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, creator_id long, post_type long, post_time long, visible boolean")


def test_recent_post_window(spark):
    rows = [
        (1, 7, 18, CUTOFF, True),  # exactly at the cutoff: out
        (2, 7, 13, CUTOFF + 1, True),  # one millisecond later: in
        (3, 7, 22, midnight_millis(dt.date(2024, 1, 1)), True),  # not an original type
        (4, 7, 39, midnight_millis(dt.date(2024, 1, 30)) + 5, True),  # during day D: in
        (5, 7, 17, midnight_millis(dt.date(2024, 1, 31)), True),  # at D + 1 00:00: out
        (6, None, 13, CUTOFF + 5, True),  # no author
        (7, 8, 13, None, True),  # no time
    ]
    got = {r.creator_id: r.post_count for r in fx.recent_post_counts(posts(spark, rows), D, D).collect()}
    assert got == {7: 2}


def test_recent_posts_for_many_days_equal_single_days(spark):
    rows = [(i, i % 3, 13, CUTOFF + i * 7_200_000 * 13, True) for i in range(400)]
    df = posts(spark, rows)
    first, last = D - dt.timedelta(days=3), D + dt.timedelta(days=2)
    many = sorted(map(tuple, fx.recent_post_counts(df, first, last).collect()))
    single = []
    day = first
    while day <= last:
        single += list(map(tuple, fx.recent_post_counts(df, day, day).collect()))
        day += dt.timedelta(days=1)
    assert many == sorted(single)


def test_outer_merge_of_four_sources(spark):
    followers = spark.createDataFrame([(1, 10), (2, 20)], "creator_id long, follower_count long")
    post_counts = spark.createDataFrame([(D, 2, 1), (D, 3, 4)], "dt date, creator_id long, post_count long")
    rates = spark.createDataFrame(
        [(D, 3, 5, 1, 6, 2, 0.1, 0.2), (D, 4, 1, 0, 1, 0, 0.3, 0.4), (D, None, 9, 9, 9, 9, 0.5, 0.5)],
        "dt date, creator_id long, add_impressions long, add_follows long, card_impressions long, "
        "card_follows long, add_rate double, card_rate double",
    )
    factors = spark.createDataFrame([(4, [1.0]), (5, None)], "creator_id long, creator_vector array<float>")
    snap = fx.creator_snapshots(followers, post_counts, rates, factors, D, D).collect()
    by_id = {r.creator_id: r for r in snap}
    assert sorted(by_id) == [1, 2, 3, 4, 5]
    assert (by_id[1].follower_count, by_id[1].post_count, by_id[1].add_rate) == (10, None, None)
    assert (by_id[2].follower_count, by_id[2].post_count) == (20, 1)
    assert (by_id[3].post_count, by_id[3].card_rate) == (4, 0.2)
    assert by_id[4].creator_vector == [1.0] and by_id[5].creator_vector is None


def test_same_day_join_and_defaults(spark):
    creators = spark.createDataFrame(
        [(D - dt.timedelta(days=1), 9, 10, None, None, None, None), (D, 9, 1000, None, None, None, None)],
        "dt date, creator_id long, follower_count long, post_count long, add_rate double, card_rate double, "
        "creator_vector array<float>",
    )
    users = spark.createDataFrame([(D, 1, None)], "dt date, user_id long, user_vector array<float>")
    samples = spark.createDataFrame(
        [(D, 1, 9, 1), (D + dt.timedelta(days=1), 1, 9, 0), (D, 1, None, 0)],
        "dt date, user_id long, creator_id long, label int",
    )
    rows = fx.join_features(samples, creators, users, by_day=True, keep=["dt", "user_id", "creator_id", "label"])
    got = {(r.dt, r.creator_id): r for r in rows.collect()}
    on_day = got[(D, 9)]
    assert on_day.follower_buckets.index(1.0) == 3
    for key in ((D + dt.timedelta(days=1), 9), (D, None)):
        r = got[key]
        assert r.add_rate == pytest.approx(1 / 320) and r.card_rate == pytest.approx(1 / 120)
        assert r.follower_buckets == [1.0] + [0.0] * 6 and r.post_buckets == [1.0] + [0.0] * 9
        assert r.affinity == 0.0
    assert rows.where(F.col("affinity").isNull()).count() == 0


def test_user_snapshots_of_several_days_are_written_together(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "Outputs", lambda *_: type("Out", (), {"path": lambda self, *parts: "/".join([str(tmp_path), *parts])})())
    all_begun, write_day = Barrier(3), jobs.write_day

    def write_once_all_have_begun(*args):
        all_begun.wait(timeout=60)
        write_day(*args)

    monkeypatch.setattr(jobs, "write_day", write_once_all_have_begun)
    rows = jobs.build_user_snapshots(spark, odd, D, D + dt.timedelta(days=2))
    users = jobs.user_factors(spark, odd).count()
    assert {r.dt: r["count"] for r in rows.groupBy("dt").count().collect()} == {D + dt.timedelta(days=k): users for k in range(3)}


def test_renewed_rates_bring_in_no_creator_without_an_id(spark):
    values = {"add_impressions": 1, "add_follows": 0, "card_impressions": 1, "card_follows": 0, "add_rate": 0.1, "card_rate": 0.2}
    kinds = "add_impressions long, add_follows long, card_impressions long, card_follows long, add_rate double, card_rate double"
    rates = spark.createDataFrame([(D, c, *values.values()) for c in (7, 8, None)], f"dt date, creator_id long, {kinds}")
    stored = rates.where("creator_id = 7").selectExpr("*", "5L as follower_count", "1L as post_count", "array(1F) as creator_vector")
    assert sorted(r.creator_id for r in fx.with_rates(stored, rates).collect()) == [7, 8]
