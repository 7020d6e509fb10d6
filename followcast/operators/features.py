"""Dated creator and user feature snapshots, their encoding, and feature joins.

A creator snapshot of day D merges four sources: the follower dump, the count of original posts
in the 90 days before D, the seven-day follow rates ending D - 1 (so a label of day D never
feeds the rates of its own features), and the creator embedding. A creator found in any source
gets one row with nulls where a source lacks it.

Instead of chaining full outer joins (a shuffle per source, per day), every source row is sent
to the snapshot days it belongs to and one aggregation by (dt, creator_id) merges them: one
shuffle for any number of sources and days; only the embeddings are joined to the result. Each source holds at most one row per creator and
day, so taking the only non-null value per column is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followcast.config import (
    FOLLOWER_BUCKETS,
    ORIGINAL_POST_TYPES,
    POST_BUCKETS,
    PRIORS,
    RECENT_POST_DAYS,
)
from followcast.functions.columns import (
    affinity,
    fill_rate,
    log_bucket_one_hot,
    utc_date_of_millis,
)

RATE_FEATURES = ["add_impressions", "add_follows", "card_impressions", "card_follows", "add_rate", "card_rate"]
CREATOR_SNAPSHOT_COLS = ["dt", "creator_id", "follower_count", "post_count", *RATE_FEATURES, "creator_vector"]


def _days(first: dt.date, last: dt.date):
    return F.sequence(F.lit(first), F.lit(last))


def post_days(post_time, first: dt.date, last: dt.date, window: int = RECENT_POST_DAYS):
    """Snapshot days D in ``first..last`` for which a post at ``post_time`` (ms) is recent.

    A post counts for D when it is strictly after D - ``window`` 00:00 UTC and strictly before
    D + 1 00:00 UTC, i.e. for D from the post's UTC date to the date of (time - 1 ms) + window.
    """
    lo = F.greatest(utc_date_of_millis(post_time), F.lit(first))
    hi = F.least(F.date_add(utc_date_of_millis(post_time - F.lit(1)), window), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def recent_post_counts(
    posts: DataFrame,
    first: dt.date,
    last: dt.date,
    types: tuple[int, ...] = ORIGINAL_POST_TYPES,
    window: int = RECENT_POST_DAYS,
) -> DataFrame:
    """Original posts per (dt, creator_id) for snapshot days ``first..last``.

    Posts with a null creator, type or time do not count; creators with no post have no row.
    """
    qualifying = posts.where(
        F.col("creator_id").isNotNull() & F.col("post_time").isNotNull() & F.col("post_type").isin(list(types))
    )
    spread = qualifying.select("creator_id", F.explode(post_days(F.col("post_time"), first, last, window)).alias("dt"))
    return spread.groupBy("dt", "creator_id").agg(F.count(F.lit(1)).cast("long").alias("post_count"))


def creator_snapshots(
    followers: DataFrame,
    post_counts: DataFrame,
    lagged_rates: DataFrame,
    factors: DataFrame,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Creator snapshots for every day ``first..last``.

    Inputs: ``followers(creator_id, follower_count)``, ``post_counts(dt, creator_id,
    post_count)``, ``lagged_rates(dt, creator_id, <rate features>)`` already keyed by snapshot
    day, and ``factors(creator_id, creator_vector)``. Day-independent sources are offered to
    every snapshot day; followers may have a ``dt`` if they differ by day.
    """
    days = _days(first, last)
    parts = [
        followers if "dt" in followers.columns else followers.select(F.explode(days).alias("dt"), "creator_id", "follower_count"),
        post_counts.where(F.col("dt").between(F.lit(first), F.lit(last))).select("dt", "creator_id", "post_count"),
        lagged_rates.where(F.col("dt").between(F.lit(first), F.lit(last))).select("dt", "creator_id", *RATE_FEATURES),
        factors.select(F.explode(days).alias("dt"), "creator_id"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    union = union.where(F.col("creator_id").isNotNull())
    value_cols = ["follower_count", "post_count", *RATE_FEATURES]
    merged = union.groupBy("dt", "creator_id").agg(
        *[F.max(c).alias(c) for c in value_cols]
    )
    # The vectors join afterwards: inside the aggregation they would force it to sort.
    return merged.join(factors, "creator_id", "left").select(*CREATOR_SNAPSHOT_COLS)


def with_rates(snapshots: DataFrame, lagged_rates: DataFrame) -> DataFrame:
    """Stored creator snapshots with the given rates instead of theirs.

    A creator that was there for its rates alone goes if it has none now, and new ones come in. Rates of
    creators without a readable id have no snapshot.
    """
    other = F.coalesce("follower_count", "post_count").isNotNull() | F.col("creator_vector").isNotNull()
    kept = snapshots.where(other | F.col("card_rate").isNull()).drop(*RATE_FEATURES)
    days = snapshots.select("dt").distinct()
    lagged_rates = lagged_rates.where(F.col("creator_id").isNotNull())
    return kept.join(lagged_rates.join(days, "dt", "left_semi"), ["dt", "creator_id"], "full").select(*CREATOR_SNAPSHOT_COLS)


def user_snapshots(user_factors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """User snapshots ``dt, user_id, user_vector`` for every day ``first..last``."""
    return user_factors.select(F.explode(_days(first, last)).alias("dt"), "user_id", "user_vector")


def encoded_creator_columns(with_counts: bool = False):
    """Model inputs from a creator's (possibly missing) snapshot values.

    Missing rates take the prior's rate; follower and post counts become log-bucket one-hots, a
    missing count setting slot 0.
    """
    cols = [
        fill_rate("add_rate", PRIORS["add"].default_rate).alias("add_rate"),
        fill_rate("card_rate", PRIORS["card"].default_rate).alias("card_rate"),
        log_bucket_one_hot("follower_count", FOLLOWER_BUCKETS).alias("follower_buckets"),
        log_bucket_one_hot("post_count", POST_BUCKETS).alias("post_buckets"),
    ]
    return cols


def encode_creator_features(snapshot: DataFrame) -> DataFrame:
    """One day's creator snapshot as model inputs: ``creator_id, add_rate, card_rate, follower_buckets, post_buckets``."""
    return snapshot.select("creator_id", *encoded_creator_columns())


def left_join_keyed(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """``rows LEFT JOIN side USING keys``, with rows whose key has a null skipping the join.

    Null keys never match, and in a shuffled join they would all land on one task; those rows
    get the side's columns as nulls directly.
    """
    has_key = None
    for k in keys:
        c = F.col(k).isNotNull()
        has_key = c if has_key is None else (has_key & c)
    extra = [f for f in side.schema.fields if f.name not in keys]
    joined = rows.where(has_key).join(side, keys, "left")
    missing = rows.where(~has_key).select(
        *rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return joined.unionByName(missing)


def join_features(
    rows: DataFrame,
    creators: DataFrame,
    users: DataFrame | None,
    by_day: bool,
    keep: list[str],
) -> DataFrame:
    """Attach creator (and user) snapshot values to ``rows`` and encode them as model inputs.

    ``rows`` carries ``creator_id`` and ``user_id`` (and ``dt`` when ``by_day``). With ``by_day``
    a row of day D takes the snapshots of day D only; otherwise ids alone match (scoring with the
    current snapshots). Missing snapshots get the defaults of :func:`encoded_creator_columns`
    and an affinity of 0.0. ``keep`` lists the columns of ``rows`` to carry through.
    """
    ckey = ["dt", "creator_id"] if by_day else ["creator_id"]
    cvals = ["follower_count", "post_count", "add_rate", "card_rate"] + (["creator_vector"] if users is not None else [])
    joined = left_join_keyed(rows, creators.select(*ckey, *cvals), ckey)
    out_cols = [*keep, *encoded_creator_columns()]
    if users is not None:
        ukey = ["dt", "user_id"] if by_day else ["user_id"]
        joined = left_join_keyed(joined, users.select(*ukey, "user_vector"), ukey)
        out_cols.append(affinity("user_vector", "creator_vector").alias("affinity"))
    return joined.select(*out_cols)
