"""Attribution, samples and rates on a small hand-built log.

The rows are made up for the test: one day of impressions and follows covering first versus
later impressions, ties, early follows, null ids and look-alike impressions.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from followcast.config import CARD
from followcast.operators import attribution as attr
from followcast.operators import rates as rt
from followcast.sources.actions import ACTIONS_SCHEMA

D = dt.date(2024, 1, 29)


def props(**kw):
    base = dict.fromkeys(["id", "page", "target", "resource", "resourceid", "targetid", "alg", "ref"])
    base.update(kw)
    return Row(**base)


def card(user, creator, t, day=D, resource="rcmmd_user"):
    return (user, "impress", t, props(page="eventpage", target="user_card", resource=resource, targetid=creator), None, day)


def add(user, creator, t, day=D):
    return (user, "impress", t, props(page="addfollow", target="follow", resourceid=creator), None, day)


def follow(user, creator, t, day=D):
    return (user, "follow", t, props(id=creator), None, day)


LOG = [
    card(1, "10", 100), add(1, "10", 150), follow(1, "10", 200), card(1, "10", 300),
    card(2, "10", 100), follow(2, "10", 100),
    follow(3, "10", 50), card(3, "10", 100), follow(3, "10", 400),
    card(0, "10", 100), follow(0, "10", 200),
    card(4, "20", 100),
    follow(5, "30", 50), add(5, "30", 100),
    follow(6, "40", 100),
    card(7, "x", 100), add(7, "x", 100), follow(7, "x", 200),
    card(8, "10", 100, resource="other"),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, ACTIONS_SCHEMA)


def stats_of(log):
    rows = attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(log))).collect()
    return {r["creator_id"]: tuple(r[c] for c in rt.COUNT_COLS) for r in rows}


def test_daily_stats_golden(log):
    assert stats_of(log) == {
        10: (1, 1, 4, 3),
        20: (None, None, 1, None),
        30: (1, 0, None, None),
        None: (1, None, 1, None),
    }


def test_samples_golden(log):
    rows = attr.labelled_samples(attr.pair_activity(attr.tag_actions(log)), CARD).collect()
    got = sorted((r.user_id, r.creator_id, r.impress_time, r.follow_time, r.label) for r in rows)
    assert got == [(1, 10, 100, 200, 1), (2, 10, 100, 100, 0), (3, 10, 100, 400, 1), (4, 20, 100, None, 0), (7, None, 100, None, 0)]


def test_rates_golden(log):
    stats = attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(log)))
    got = {r.creator_id: (r.add_rate, r.card_rate) for r in rt.follow_rates(stats, D, 7).collect()}
    assert got[10] == pytest.approx((2 / 321, 4 / 124))
    assert got[20] == pytest.approx((1 / 320, 1 / 121))
    assert got[30] == pytest.approx((1 / 321, 1 / 120))
    assert got[None] == pytest.approx((1 / 321, 1 / 121))


def test_next_day_follow_changes_nothing(spark, log):
    more = spark.createDataFrame(LOG + [follow(4, "20", 50, day=D + dt.timedelta(days=1))], ACTIONS_SCHEMA)
    assert {k: v for k, v in stats_of(more).items()} == stats_of(log)


def test_repeated_rows_change_nothing(spark, log):
    assert stats_of(log.unionByName(log)) == stats_of(log)


def test_many_days_equal_union_of_single_days(spark):
    rows = []
    for i in range(3):
        day = D + dt.timedelta(days=i)
        rows += [card(1, "10", 100 + i, day), follow(1, "10", 200 if i != 1 else 50, day), add(2, "10", 5, day)]
    log = spark.createDataFrame(rows, ACTIONS_SCHEMA)
    whole = attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(log)))
    parts = None
    for i in range(3):
        day = D + dt.timedelta(days=i)
        one = attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(log.where(F.col("dt") == day))))
        parts = one if parts is None else parts.unionByName(one)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_follows_never_exceed_impressions(spark, log):
    for r in attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(log))).collect():
        for s in ("add", "card"):
            assert (r[f"{s}_follows"] or 0) <= (r[f"{s}_impressions"] or 0)


def test_by_alg_splits_impressions_and_shares_follows(spark):
    rows = [
        (1, "impress", 100, props(page="eventpage", target="user_card", resource="rcmmd_user", targetid="10", alg="a0"), None, D),
        (1, "impress", 150, props(page="eventpage", target="user_card", resource="rcmmd_user", targetid="10", alg="a1"), None, D),
        (1, "follow", 120, props(id="10"), None, D),
    ]
    log = spark.createDataFrame(rows, ACTIONS_SCHEMA)
    got = {r.alg: (r.card_impressions, r.card_follows) for r in attr.daily_follow_stats_by_alg(attr.tag_actions(log)).collect()}
    assert got == {"a0": (1, 1), "a1": (1, 0)}


def test_by_alg_reads_the_log_once(spark, log, tmp_path):
    log.write.parquet(f"{tmp_path}/log")
    df = spark.read.schema(ACTIONS_SCHEMA).parquet(f"{tmp_path}/log")
    plan = attr.daily_follow_stats_by_alg(attr.tag_actions(df))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_attribution_plan_scans_log_once_without_python(spark, log):
    path = f"{spark.conf.get('spark.followcast.warehouse')}/plan_log"
    log.write.mode("overwrite").parquet(path)
    df = spark.read.schema(ACTIONS_SCHEMA).parquet(path)
    plan = attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(df)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "action" in plan and "PushedFilters" in plan
    # The free-text referrer is never read by attribution.
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and not any("ref:" in line for line in read_schema)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from followcast.plans.common import Inputs

    log = Inputs(spark, sf001).actions()
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            shuffled = log.repartition(int(n))
            stats = attr.daily_follow_stats(attr.pair_activity(attr.tag_actions(shuffled)))
            results.append(sorted(map(tuple, stats.collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_filters_on_the_creator_do_not_repeat_how_it_is_found(spark):
    log = spark.createDataFrame([], ACTIONS_SCHEMA)
    found = attr.tag_actions(log).where("user_id > 0 and creator_id is not null").select("role", "creator_id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rcmmd_user") == 1, plan
