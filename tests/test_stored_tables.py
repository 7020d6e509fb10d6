"""Jobs read stored tables where they can, name outputs stably, and don't learn from later days."""

import datetime as dt
import glob
import os
import shutil
import uuid

import pytest

from followcast.config import DEFAULTS
from followcast.plans import features, model, stats
from followcast.plans.common import Outputs
from followcast.sources import sinks
from followcast.sources.sinks import dataset_key, write_days


@pytest.fixture()
def data(sf001, tmp_path):
    (tmp_path / "data").mkdir()
    for table in os.listdir(sf001):
        shutil.copyfile(f"{sf001}/{table}", f"{tmp_path}/data/{table}")
    return f"{tmp_path}/data"


def _rows(df):
    return sorted(map(str, df.collect()))


def _replace(spark, path, rows):
    """Write ``rows``, which may come from ``path``, in its place."""
    rows.write.parquet(f"{path}.new")
    os.replace(path, f"{path}.{uuid.uuid4().hex}")
    os.replace(f"{path}.new", path)


def _days(spark, data, table):
    """When each stored day was written last."""
    found = glob.glob(f"{Outputs(spark, data).path(table)}/dt=*/*.parquet".removeprefix("file:"))
    return {f.split("dt=")[1][:10]: os.stat(f).st_mtime_ns for f in found}


def test_second_report_reads_what_the_first_stored(spark, data, monkeypatch):
    first = stats.follow_rates_7d(spark, data)
    rows = sorted(first.collect(), key=str)

    def fail(*_, **__):
        raise AssertionError("the log was read again")

    with monkeypatch.context() as patched:
        patched.setattr(stats, "build_daily_stats", fail)
        patched.setattr(stats, "write_day", fail)
        stats.creator_leaderboard_7d(spark, data).collect()
        assert sorted(stats.follow_rates_7d(spark, data).collect(), key=str) == rows
    assert sorted(first.collect(), key=str) == rows


def test_changed_log_is_not_answered_from_old_tables(spark, data):
    before = stats.follow_rates_7d(spark, data).count()
    log = f"{data}/user_actions.parquet"
    _replace(spark, log, spark.read.parquet(log).where("user_id % 2 = 0"))
    assert 0 < stats.follow_rates_7d(spark, data).count() < before


@pytest.mark.parametrize("arrives", ["as a file", "in a rewritten log"])
def test_new_log_day_builds_that_day_only(spark, data, arrives):
    log, last = f"{data}/user_actions.parquet", DEFAULTS.log_end
    whole = spark.read.parquet(log)
    whole.write.parquet(f"{data}/whole")
    whole = spark.read.parquet(f"{data}/whole")
    _replace(spark, log, whole.where("dt < '2026-03-29'"))
    features.training_set_5d(spark, data, last - dt.timedelta(days=1))
    tables = ("daily_follow_stats", "labelled_samples", "creator_features", "user_features")
    before = {t: _days(spark, data, t) for t in tables}
    if arrives == "as a file":
        whole.where("dt = '2026-03-29'").write.mode("append").parquet(log)
    else:
        _replace(spark, log, whole)
    rates = _rows(stats.follow_rates_7d(spark, data, last))
    training = _rows(features.training_set_5d(spark, data, last))
    for table in tables:
        after = _days(spark, data, table)
        assert before[table] and {d: t for d, t in after.items() if d in before[table]} == before[table]
        assert table == "daily_follow_stats" or "2026-03-29" in after
    # The same as from nothing.
    spark.conf.set("spark.followcast.dataset", f"fresh-{uuid.uuid4().hex}")
    try:
        assert rates == _rows(stats.follow_rates_7d(spark, data, last))
        assert training == _rows(features.training_set_5d(spark, data, last))
    finally:
        spark.conf.unset("spark.followcast.dataset")


def test_later_exports_leave_snapshots_as_they_were(spark, data):
    day = dt.date(2026, 3, 28)
    then = _rows(features.creator_feature_snapshot(spark, data, day))
    dump = f"{data}/follower_tsv.parquet"
    more = spark.read.parquet(dump).selectExpr("regexp_replace(line, '^([0-9]+)\\t[0-9]+', '$1\t777') AS line")
    _replace(spark, dump, more)
    assert _rows(features.creator_feature_snapshot(spark, data, day)) == then
    features.training_set_5d(spark, data, day)
    assert _rows(features.creator_feature_snapshot(spark, data, day)) == then
    assert features.creator_feature_snapshot(spark, data, day, renew=True).where("follower_count = 777").count()


def test_restated_day_renews_what_was_made_from_it(spark, data):
    end, log = dt.date(2026, 3, 20), f"{data}/user_actions.parquet"
    old = _rows(stats.follow_rates_7d(spark, data, end)), _rows(features.creator_feature_snapshot(spark, data, end + dt.timedelta(days=1)))
    _replace(spark, log, spark.read.parquet(log).where("dt <> '2026-03-15' or user_id % 3 = 0"))
    os.remove(f"{data}/follower_tsv.parquet")
    stats.restate_daily_stats_day(spark, data, dt.date(2026, 3, 15))
    rates = stats.follow_rates_7d(spark, data, end)
    snapshot = features.creator_feature_snapshot(spark, data, end + dt.timedelta(days=1))
    assert _rows(rates) != old[0] and _rows(snapshot) != old[1]
    # The follower counts are those of the night, though the export is gone.
    assert snapshot.where("follower_count is not null").count() == sum("follower_count=None" not in r for r in old[1])
    compared = rates.where("creator_id is not null").join(snapshot.withColumnRenamed("card_rate", "kept"), "creator_id", "left")
    assert compared.where("not kept <=> card_rate").count() == 0


def test_day_of_a_stopped_run_is_built_again(spark, data, monkeypatch):
    whole = _rows(stats.follow_rates_7d(spark, data))
    day = dt.date(2026, 3, 27)

    def stop_halfway(df, root, days, col="dt"):
        write_days(df.where("creator_id % 2 = 0"), root, days, col)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_days", stop_halfway)
        with pytest.raises(KeyboardInterrupt):
            stats.restate_daily_stats_day(spark, data, day)
    assert _rows(stats.follow_rates_7d(spark, data)) == whole


def test_reports_write_no_stored_day(spark, data):
    stats.daily_follow_stats(spark, data)
    stats.daily_follow_stats_by_alg(spark, data)
    before = [_days(spark, data, t) for t in ("daily_follow_stats", "daily_follow_stats_by_alg")]
    for report in (stats.surface_funnel_daily, stats.creator_impression_skew, stats.alg_conversion_comparison):
        assert report(spark, data).count()
    assert before == [_days(spark, data, t) for t in ("daily_follow_stats", "daily_follow_stats_by_alg")]


def test_dataset_name_does_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    here = dataset_key("s3://bucket/logs/2026-03-29/")
    monkeypatch.chdir(tmp_path)
    assert dataset_key("s3://bucket/logs/2026-03-29") == here
    assert dataset_key("s3://other/logs/2026-03-29") != here
    assert dataset_key("s3://bucket/logs/2026-03-30", "logs") == dataset_key("s3://bucket/logs/2026-03-29", "logs")


def test_dated_inputs_can_share_one_dataset(spark):
    spark.conf.set("spark.followcast.dataset", "shared")
    try:
        assert Outputs(spark, "hdfs://a/2026-03-29").root == Outputs(spark, "hdfs://a/2026-03-30").root
    finally:
        spark.conf.unset("spark.followcast.dataset")


@pytest.mark.parametrize("popular", [False, True])
def test_first_ranker_trains_on_days_before_the_ranked_one(spark, monkeypatch, popular):
    seen = []
    monkeypatch.setattr(model, "path_exists", lambda *_: False)
    monkeypatch.setattr(model, "train_ranker", lambda _, __, end, popular: seen.append((end, popular)))
    monkeypatch.setattr(model.mdl, "load_model", lambda path: path)
    model.saved_model(spark, "data", dt.date(2026, 3, 15), popular)
    assert seen == [(dt.date(2026, 3, 14), popular)]


def test_next_day_gap_needs_the_next_day(spark, sf001):
    days = {r.dt for r in stats.next_day_follow_gap(spark, sf001).collect()}
    assert days and max(days) == DEFAULTS.log_end - dt.timedelta(days=1)


def test_a_day_is_written_to_few_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(0, 8000, 1, 16).selectExpr("id", "date_add(date'2026-03-01', cast(id % 4 as int)) as dt")
        days = [dt.date(2026, 3, 1 + k) for k in range(4)]
        write_days(rows, f"{tmp_path}/t", days)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f for _, _, names in os.walk(tmp_path / "t") for f in names if f.endswith(".parquet")]
    assert len(files) == 4


def test_user_snapshots_are_written_without_gathering_them(spark, data):
    path = f"{data}/user_factors.parquet"
    _replace(spark, path, spark.read.parquet(path).repartition(4))
    day = DEFAULTS.today
    got = features.build_user_snapshots(spark, data, day - dt.timedelta(days=1), day)
    want = features.user_factors(spark, data).count()
    assert {r["dt"]: r["count"] for r in got.groupBy("dt").count().collect()} == {day - dt.timedelta(days=1): want, day: want}
    assert len(glob.glob(f"{Outputs(spark, data).path('user_features')}/dt={day}/*.parquet".removeprefix("file:"))) == 4
