"""Partitioned sinks, reruns of one day, missing days and schema checks."""

import datetime as dt
import os

import pytest

from followcast.plans import stats as plans_stats
from followcast.sources.actions import MissingDays, SchemaMismatch, read_actions, require_days
from followcast.sources.sinks import write_day, write_days


def _root(spark, name):
    return f"{spark.conf.get('spark.followcast.warehouse')}/{name}"


def _files(path):
    out = {}
    for base, _, files in os.walk(path.replace("file:", "")):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(base, f)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_write_days_replaces_only_those_days(spark):
    root = _root(spark, "sink_days")
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    first = spark.createDataFrame([(d1, 1), (d2, 2), (d3, 3)], "dt date, v long")
    write_days(first, root, [d1, d2, d3])
    before = {k: v for k, v in _files(root).items() if "dt=2026-01-01" in k}
    # Day 2 is recomputed with new rows, day 3 is recomputed and comes out empty.
    write_days(spark.createDataFrame([(d2, 20)], "dt date, v long"), root, [d2, d3])
    rows = sorted((r.dt, r.v) for r in spark.read.parquet(root).collect())
    assert rows == [(d1, 1), (d2, 20)]
    after = {k: v for k, v in _files(root).items() if "dt=2026-01-01" in k}
    assert before == after


def test_write_day_clears_the_day(spark):
    root = _root(spark, "sink_day")
    d1 = dt.date(2026, 1, 1)
    write_day(spark.createDataFrame([(d1, 1), (d1, 2)], "dt date, v long"), root, d1)
    write_day(spark.createDataFrame([(d1, 5)], "dt date, v long"), root, d1)
    write_day(spark.createDataFrame([(d1, 5)], "dt date, v long"), root, d1)
    assert [r.v for r in spark.read.parquet(root).collect()] == [5]


def test_require_days(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 1, 3),)], "dt date")
    with pytest.raises(MissingDays, match="2026-01-02"):
        require_days(df, dt.date(2026, 1, 1), dt.date(2026, 1, 3), "test")
    require_days(df, dt.date(2026, 1, 3), dt.date(2026, 1, 3), "test")


def test_log_schema_is_checked(spark):
    path = _root(spark, "bad_log")
    bad = spark.createDataFrame([("1", "impress", 5)], "user_id string, action string, log_time long")
    bad.write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_actions(spark, path)


def test_restate_replaces_one_day_and_is_idempotent(spark, sf001):
    full = plans_stats.daily_follow_stats(spark, sf001).toPandas()
    before = _files(plans_stats.Outputs(spark, sf001).path("daily_follow_stats"))
    day = dt.date(2026, 3, 15)
    # A stopped run leaves stale rows in day R: write a partial, wrong day.
    stats_root = plans_stats.Outputs(spark, sf001).path("daily_follow_stats")
    stale = spark.createDataFrame([(day, 1, 99, 99, None, None)], "dt date, creator_id long, add_impressions long, add_follows long, card_impressions long, card_follows long")
    write_day(stale, stats_root, day)
    once = plans_stats.restate_daily_stats_day(spark, sf001, day).toPandas()
    twice = plans_stats.restate_daily_stats_day(spark, sf001, day).toPandas()
    key = ["dt", "creator_id"]
    for got in (once, twice):
        a = got.sort_values(key, na_position="first").reset_index(drop=True)
        b = full.sort_values(key, na_position="first").reset_index(drop=True)
        assert a.fillna(-1).equals(b.fillna(-1))
    after = _files(plans_stats.Outputs(spark, sf001).path("daily_follow_stats"))
    other = {k: v for k, v in before.items() if "dt=2026-03-15" not in k}
    assert {k: v for k, v in after.items() if "dt=2026-03-15" not in k} == other


def test_text_exports_round_trip(spark, sf001):
    """Follower and post lines written as plain text parse exactly like the stored lines."""
    from followcast.plans.common import Inputs
    from followcast.sources.text import parse_follower_lines, parse_post_lines, read_lines

    inputs = Inputs(spark, sf001)
    for lines, parse in ((inputs.follower_lines(), parse_follower_lines), (inputs.post_lines(), parse_post_lines)):
        path = _root(spark, f"text_export_{parse.__name__}")
        lines.write.mode("overwrite").text(path)
        from_text = sorted(map(tuple, parse(read_lines(spark, path)).collect()), key=str)
        from_table = sorted(map(tuple, parse(lines).collect()), key=str)
        assert from_text == from_table and from_text


def test_daily_refresh_catches_up_then_only_redoes_yesterday(spark, sf001):
    from followcast.plans import features as plans_features

    day = dt.date(2026, 3, 27)
    root = plans_stats.Outputs(spark, sf001).path("daily_follow_stats")
    first = {r.table: r.rows for r in plans_features.daily_feature_refresh(spark, sf001, day).collect()}
    window = [f"dt={(day - dt.timedelta(days=k)).isoformat()}" for k in range(1, 8)]
    before = {k: v for k, v in _files(root).items() if any(w in k for w in window[1:])}
    second = {r.table: r.rows for r in plans_features.daily_feature_refresh(spark, sf001, day).collect()}
    after = {k: v for k, v in _files(root).items() if any(w in k for w in window[1:])}
    assert first == second
    assert before == after and before
