"""Attribution of follows to impressions.

A pair (day, user, creator) converts on a surface when the user's **last** follow of the creator
that day is **strictly** later than their **first** impression of the creator on the surface.
One follow can credit both surfaces. Attribution never crosses a day: everything is keyed by
``dt``, so a many-day run equals the union of one-day runs.

The log is read once. Each relevant action is tagged with its role (``add`` or ``card``
impression, or ``follow``) and the creator id read from the field that role uses; one
aggregation by (dt, user, creator) then gives both surfaces' first impressions and the last
follow. Because ``min`` and ``max`` combine map-side, a hot creator or a hot logged-out user
does not concentrate raw rows on one task. Null ids never convert: a follow with a null user or
creator is ignored, exactly as a join on those keys would ignore it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followcast.config import FOLLOW_ACTION, FOLLOW_CREATOR_FIELD, IMPRESS_ACTION, SURFACES, Surface
from followcast.functions.columns import followed_after, int_from_text

PAIR_KEY = ["dt", "user_id", "creator_id"]


def surface_condition(surface: Surface):
    """Exact-match predicate of a surface's impressions."""
    cond = F.col("action") == IMPRESS_ACTION
    for name, value in surface.match:
        cond = cond & (F.col("props")[name] == value)
    return cond


def role_column(surfaces: tuple[Surface, ...] = SURFACES):
    """``add``, ``card`` (one per surface name), ``follow`` or ``other``."""
    role = F.when(F.col("action") == FOLLOW_ACTION, F.lit("follow"))
    for s in surfaces:
        role = role.when(surface_condition(s), F.lit(s.name))
    return role.otherwise(F.lit("other"))


def creator_text_column(role, surfaces: tuple[Surface, ...] = SURFACES):
    """The raw creator text read by a row's role (null for ``other``)."""
    text = F.when(role == "follow", F.col("props")[FOLLOW_CREATOR_FIELD])
    for s in surfaces:
        text = text.when(role == s.name, F.col("props")[s.creator_field])
    return text


def role_and_creator(surfaces: tuple[Surface, ...] = SURFACES):
    """Two columns: a row's :func:`role_column` and its :func:`creator_text_column`.

    They are unpacked from an array, so that each is worked out once for a row. Later filters and keys would
    repeat plain expressions many times over, until they no longer run as compiled code.
    """
    both = lambda name, text: F.struct(F.lit(name).alias("role"), text.alias("creator_text"))
    found = F.when(F.col("action") == FOLLOW_ACTION, both("follow", F.col("props")[FOLLOW_CREATOR_FIELD]))
    for s in surfaces:
        found = found.when(surface_condition(s), both(s.name, F.col("props")[s.creator_field]))
    return F.inline(F.array(found.otherwise(both("other", F.lit(None).cast("string")))))


def tag_actions(actions: DataFrame, surfaces: tuple[Surface, ...] = SURFACES, keep_other: bool = False) -> DataFrame:
    """Rows of the log that matter to attribution, with ``role``, ``creator_id`` and ``alg``.

    Output: ``dt, user_id, log_time, role, creator_text, creator_id, alg``. Only impressions and
    follows are kept unless ``keep_other``; the ``action`` filter reaches the Parquet scan.
    """
    src = actions if keep_other else actions.where(F.col("action").isin(IMPRESS_ACTION, FOLLOW_ACTION))
    # Rebuild props with only the fields attribution reads, so the scan prunes the rest
    # (notably the long free-text referrer).
    needed = sorted({FOLLOW_CREATOR_FIELD, "alg"} | {n for s in surfaces for n, _ in s.match} | {s.creator_field for s in surfaces})
    src = src.withColumn("props", F.struct(*[F.col("props")[n].alias(n) for n in needed]))
    tagged = src.select("dt", "user_id", "log_time", F.col("props")["alg"].alias("alg"), role_and_creator(surfaces))
    out = tagged.select(
        "dt", "user_id", "log_time", "role", "creator_text", int_from_text("creator_text").alias("creator_id"), "alg"
    )
    return out if keep_other else out.where(F.col("role") != "other")


def follow_events(actions: DataFrame) -> DataFrame:
    """Every follow action as ``dt, user_id, creator_id, follow_time``; repeats and null ids kept."""
    return actions.where(F.col("action") == FOLLOW_ACTION).select(
        "dt",
        "user_id",
        int_from_text(F.col("props")[FOLLOW_CREATOR_FIELD]).alias("creator_id"),
        F.col("log_time").alias("follow_time"),
    )


def surface_impressions(actions: DataFrame, surface: Surface) -> DataFrame:
    """Every impression on ``surface`` as ``dt, user_id, creator_id, impress_time, alg``."""
    return actions.where(surface_condition(surface)).select(
        "dt",
        "user_id",
        int_from_text(F.col("props")[surface.creator_field]).alias("creator_id"),
        F.col("log_time").alias("impress_time"),
        F.col("props")["alg"].alias("alg"),
    )


def last_follow_per_pair(actions: DataFrame) -> DataFrame:
    """Latest follow time per (dt, user, creator); null ids form their own groups."""
    return follow_events(actions).groupBy(*PAIR_KEY).agg(F.max("follow_time").alias("follow_time"))


def _convertible_follow():
    """Follow times that can credit an impression: a follow with both ids known."""
    return F.when(
        (F.col("role") == "follow") & F.col("user_id").isNotNull() & F.col("creator_id").isNotNull(),
        F.col("log_time"),
    )


def _pair_times(surfaces: tuple[Surface, ...]) -> list[Column]:
    """Aggregates: each surface's first impression and the last convertible follow."""
    firsts = [F.min(F.when(F.col("role") == s.name, F.col("log_time"))).alias(f"{s.name}_first") for s in surfaces]
    return [*firsts, F.max(_convertible_follow()).alias("last_follow")]


def pair_state(tagged: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Per (dt, user, creator): each surface's first impression and the last convertible follow.

    Pairs that only followed are kept (their impressions may arrive later in a stream). Two
    states of the same pairs merge with :func:`merge_pair_state`.
    """
    return tagged.groupBy(*PAIR_KEY).agg(*_pair_times(surfaces))


def merge_pair_state(state: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Combine pair states (e.g. stored and new): earliest impressions, latest follow.

    ``min`` and ``max`` are idempotent, so merging the same rows twice changes nothing.
    """
    aggs = [F.min(f"{s.name}_first").alias(f"{s.name}_first") for s in surfaces]
    aggs.append(F.max("last_follow").alias("last_follow"))
    return state.groupBy(*PAIR_KEY).agg(*aggs)


def impressed(state: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Pairs with at least one impression."""
    cond = None
    for s in surfaces:
        c = F.col(f"{s.name}_first").isNotNull()
        cond = c if cond is None else (cond | c)
    return state.where(cond)


def pair_activity(tagged: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """One row per impressed (dt, user, creator) with each surface's first impression and the last follow.

    Columns: ``dt, user_id, creator_id, <surface>_first ..., last_follow``. Pairs that only
    followed are dropped. A null user or creator is one group whose ``last_follow`` is null.
    """
    return impressed(pair_state(tagged, surfaces), surfaces)


def attributed_impressions(pairs: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Pairs unpivoted to one row per surface impressed, with the follow and whether it converted.

    Columns: ``dt, surface, user_id, creator_id, impress_time, follow_time, converted``.
    """
    per_surface = F.array(
        *[F.struct(F.lit(s.name).alias("surface"), F.col(f"{s.name}_first").alias("impress_time")) for s in surfaces]
    )
    rows = pairs.select("dt", "user_id", "creator_id", "last_follow", F.inline(per_surface))
    return rows.where(F.col("impress_time").isNotNull()).select(
        "dt",
        "surface",
        "user_id",
        "creator_id",
        "impress_time",
        F.col("last_follow").alias("follow_time"),
        followed_after("impress_time", "last_follow").alias("converted"),
    )


def daily_follow_stats(pairs: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Per (dt, creator): users reached and users converted on each surface.

    ``<s>_impressions`` is null when no user saw the creator on the surface that day.
    ``<s>_follows`` is null when none of those users followed the creator that day, and 0 when
    all of them followed only earlier or at the same millisecond. Null creators share one row
    per day and never convert.
    """
    aggs = []
    for s in surfaces:
        first = F.col(f"{s.name}_first")
        aggs.append(F.sum(F.when(first.isNotNull(), F.lit(1))).cast("long").alias(f"{s.name}_impressions"))
        aggs.append(F.sum(followed_after(first, F.col("last_follow"))).cast("long").alias(f"{s.name}_follows"))
    return pairs.groupBy("dt", "creator_id").agg(*aggs)


def labelled_samples(pairs: DataFrame, surface: Surface) -> DataFrame:
    """One 0/1 example per (dt, user, creator) impressed on ``surface``, for users above 0.

    ``label`` is 1 when the last same-day follow is strictly after the first impression; ties,
    earlier follows and no follow give 0.
    """
    first = F.col(f"{surface.name}_first")
    return pairs.where(first.isNotNull() & (F.col("user_id") > 0)).select(
        "dt",
        "user_id",
        "creator_id",
        first.alias("impress_time"),
        F.col("last_follow").alias("follow_time"),
        F.coalesce(followed_after(first, F.col("last_follow")), F.lit(0)).alias("label"),
    )


def pair_activity_by_alg(tagged: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """:func:`pair_activity` split by the recall tag (``alg``) of the impression.

    The first impression is taken per (dt, user, creator, alg); the last follow is the pair's
    latest same-day follow under any tag. The log is reduced to one row per pair and tag before the
    pair's tags meet, so a hot or null key never brings raw rows together.
    """
    tags = tagged.groupBy(*PAIR_KEY, "alg").agg(*_pair_times(surfaces))
    last = F.max("last_follow").over(Window.partitionBy(*PAIR_KEY))
    return impressed(tags.withColumn("last_follow", last), surfaces)


def daily_follow_stats_by_alg(tagged: DataFrame, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Daily follow stats split by the recall tag (``alg``) of the impression."""
    pairs = pair_activity_by_alg(tagged, surfaces)
    aggs = []
    for s in surfaces:
        first = F.col(f"{s.name}_first")
        aggs.append(F.sum(F.when(first.isNotNull(), F.lit(1))).cast("long").alias(f"{s.name}_impressions"))
        aggs.append(F.sum(followed_after(first, F.col("last_follow"))).cast("long").alias(f"{s.name}_follows"))
    return pairs.groupBy("dt", "creator_id", "alg").agg(*aggs)
