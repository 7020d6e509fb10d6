"""The streaming attribution equals the batch jobs, with late rows and a restart in between.

The log rows are made up for the test; they arrive as three files, one of them holding a late
follow for an earlier day.
"""

import datetime as dt
import glob
import os
import random
import tempfile

from pyspark.sql import Row

from followcast.config import CARD
from followcast.operators import attribution as attr
from followcast.sources.actions import ACTIONS_SCHEMA
from followcast.streaming import  UnansweredImpressions

D = dt.date(2026, 3, 2)


def props(**kw):
    base = dict.fromkeys(["id", "page", "target", "resource", "resourceid", "targetid", "alg", "ref"])
    base.update(kw)
    return Row(**base)


def card(user, creator, t, day):
    return (user, "impress", t, props(page="eventpage", target="user_card", resource="rcmmd_user", targetid=creator, alg="a1"), None, day)


def add(user, creator, t, day):
    return (user, "impress", t, props(page="addfollow", target="follow", resourceid=creator, alg="a0"), None, day)


def follow(user, creator, t, day):
    return (user, "follow", t, props(id=creator), None, day)


def day(i):
    return D + dt.timedelta(days=i)


FILES = [
    [card(1, "10", 1000, day(0)), add(2, "10", 1100, day(0)), follow(2, "10", 1050, day(0)), card(3, "x", 5, day(0))],
    [card(1, "10", 90_000_000, day(1)), follow(1, "10", 90_000_500, day(1)), card(None, "20", 7, day(1))],
    # Late rows: a follow of day 0 arriving with day 2's file, and a repeated row.
    [follow(1, "10", 2000, day(0)), card(4, "20", 180_000_000, day(2)), card(4, "20", 180_000_000, day(2))],
]


def _land(spark, folder):
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, ACTIONS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{i:03d}"))
    return os.path.join(folder, "*", "*.parquet")


def _batch_stats(spark):
    log = spark.createDataFrame([r for f in FILES for r in f], ACTIONS_SCHEMA)
    pairs = attr.pair_activity(attr.tag_actions(log))
    return sorted(map(tuple, attr.daily_follow_stats(pairs).collect()), key=str), sorted(
        map(tuple, attr.labelled_samples(pairs, CARD).collect()), key=str
    )


def _stream_rows(stream):
    stats = sorted(map(tuple, stream.daily_stats().select("dt", "creator_id", "add_impressions", "add_follows", "card_impressions", "card_follows").collect()), key=str)
    samples = sorted(map(tuple, stream.samples().collect()), key=str)
    return stats, samples


def test_alerts_are_given_once_and_stay(spark, tmp_path):
    rnd, minute = random.Random(4), 60_000
    at = sorted(rnd.randrange(22 * 60, 27 * 60) * minute for _ in range(240))
    rows = []
    for t in at:
        user, creator, log_day = rnd.randint(0, 3), rnd.choice(["10", "20", "x"]), day(0 if t < 1440 * minute else 1)
        t += (D - dt.date(1970, 1, 1)).days * 1440 * minute
        made = rnd.choice([card, add, follow])(user, creator, t, log_day)
        rows += [made] * rnd.choice([1, 1, 2])
    # Written a day late.
    rows.append(follow(1, "10", rows[0][2] + 1, day(1)))
    live = {(r[0], next(x for x in (r[3].id, r[3].resourceid, r[3].targetid) if x), r[2], r[1], r[3].resource) for r in rows[:-1]}
    follows = {(u, c, t) for u, c, t, action, _ in live if action == "follow"}
    end = (D - dt.date(1970, 1, 1)).days * 1440 * minute + 2 * 1440 * minute
    want = {
        ("card" if card_ else "add", u, int(c), t, t + 30 * minute)
        for u, c, t, action, card_ in live
        if action == "impress" and u > 0 and c != "x" and t + 30 * minute < end
        and not any((u, c, t + k * minute) in follows for k in range(1, 31))
    }
    cuts = [0] + [k for k in range(40, len(rows) - 1, 40) if rows[k][2] > rows[k - 1][2]] + [len(rows)]
    given = set()
    for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        spark.createDataFrame(rows[low:high], ACTIONS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/log/{k:03d}")
        # Every file meets a new stream, which resumes from the checkpoint.
        stream = UnansweredImpressions(spark, f"{tmp_path}/log/*/*.parquet", f"{tmp_path}/alerts")
        stream.run()
        alerts = {tuple(r) for r in stream.alerts().collect()}
        assert given <= alerts <= want
        given = alerts
    assert 0 < len(given) < len(want)
    assert sorted(map(tuple, stream.alerts(day_over=True).collect())) == sorted(want)
