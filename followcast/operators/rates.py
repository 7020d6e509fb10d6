"""Seven-day follow totals and smoothed follow rates per creator.

Daily stats are incremental partial counts: a window's totals are plain sums of its days, with
a null daily count read as 0, so the totals count user-days. Rates are smoothed with each
surface's beta prior, ``(follows + alpha) / (impressions + beta)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followcast.config import PRIORS, RATE_WINDOW_DAYS, SURFACES, Prior, Surface
from followcast.functions.columns import smoothed_rate

COUNT_COLS = ["add_impressions", "add_follows", "card_impressions", "card_follows"]


def _totals(surfaces: tuple[Surface, ...]):
    cols = []
    for s in surfaces:
        for kind in ("impressions", "follows"):
            name = f"{s.name}_{kind}"
            cols.append(F.sum(F.coalesce(F.col(name), F.lit(0))).cast("long").alias(name))
    return cols


def _rates(surfaces: tuple[Surface, ...], priors: dict[str, Prior]):
    return [
        smoothed_rate(f"{s.name}_follows", f"{s.name}_impressions", priors[s.name].alpha, priors[s.name].beta).alias(
            f"{s.name}_rate"
        )
        for s in surfaces
    ]


def follow_rates(
    daily_stats: DataFrame,
    end: dt.date,
    days: int = RATE_WINDOW_DAYS,
    surfaces: tuple[Surface, ...] = SURFACES,
    priors: dict[str, Prior] = PRIORS,
) -> DataFrame:
    """Totals over ``end - days + 1 .. end`` and smoothed rates, one row per creator (null included)."""
    start = end - dt.timedelta(days=days - 1)
    window = daily_stats.where(F.col("dt").between(F.lit(start), F.lit(end)))
    totals = window.groupBy("creator_id").agg(*_totals(surfaces))
    return totals.select("creator_id", *[c for s in surfaces for c in (f"{s.name}_impressions", f"{s.name}_follows")], *_rates(surfaces, priors))


def rolling_follow_rates(
    daily_stats: DataFrame,
    first_end: dt.date,
    last_end: dt.date,
    days: int = RATE_WINDOW_DAYS,
    surfaces: tuple[Surface, ...] = SURFACES,
    priors: dict[str, Prior] = PRIORS,
) -> DataFrame:
    """:func:`follow_rates` for every end day from ``first_end`` to ``last_end`` in one pass.

    Each daily row is sent to the end days whose window holds it (at most ``days`` of them), and
    one aggregation by (end_day, creator) sums every window at once: one shuffle however many
    end days are asked for.
    """
    lo = first_end - dt.timedelta(days=days - 1)
    rows = daily_stats.where(F.col("dt").between(F.lit(lo), F.lit(last_end)))
    ends = F.sequence(
        F.greatest(F.col("dt"), F.lit(first_end)),
        F.least(F.date_add(F.col("dt"), days - 1), F.lit(last_end)),
    )
    spread = rows.where(F.date_add(F.col("dt"), days - 1) >= F.lit(first_end)).withColumn("end_day", F.explode(ends))
    totals = spread.groupBy("end_day", "creator_id").agg(*_totals(surfaces))
    return totals.select(
        "end_day",
        "creator_id",
        *[c for s in surfaces for c in (f"{s.name}_impressions", f"{s.name}_follows")],
        *_rates(surfaces, priors),
    )


def rate_profile(rates: DataFrame, threshold: float, surfaces: tuple[Surface, ...] = SURFACES) -> DataFrame:
    """Distribution of raw follow rates among creators with more than ``threshold`` impressions.

    One row per surface (always, even when no creator qualifies): ``surface, creators,
    mean_rate, stddev_rate, min_rate, max_rate``. The null creator is excluded.
    """
    named = rates.where(F.col("creator_id").isNotNull())
    aggs = []
    for s in surfaces:
        n = F.col(f"{s.name}_impressions")
        raw = F.when(n > threshold, F.col(f"{s.name}_follows").cast("double") / n.cast("double"))
        aggs += [
            F.count(raw).alias(f"{s.name}_creators"),
            F.avg(raw).alias(f"{s.name}_mean"),
            F.stddev_samp(raw).alias(f"{s.name}_std"),
            F.min(raw).alias(f"{s.name}_min"),
            F.max(raw).alias(f"{s.name}_max"),
        ]
    one = named.agg(*aggs)
    per_surface = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("surface"),
                F.col(f"{s.name}_creators").cast("long").alias("creators"),
                F.col(f"{s.name}_mean").alias("mean_rate"),
                F.col(f"{s.name}_std").alias("stddev_rate"),
                F.col(f"{s.name}_min").alias("min_rate"),
                F.col(f"{s.name}_max").alias("max_rate"),
            )
            for s in surfaces
        ]
    )
    return one.select(F.inline(per_surface))


def moment_prior(profile: DataFrame) -> DataFrame:
    """Beta prior per surface by the method of moments from a :func:`rate_profile`.

    ``k = m (1 - m) / v - 1``, ``alpha = m k``, ``beta = (1 - m) k``; null when the mean or
    variance is unknown, the variance is 0, or ``k <= 0``.
    """
    m = F.col("mean_rate")
    v = F.col("stddev_rate") * F.col("stddev_rate")
    k = m * (F.lit(1.0) - m) / v - F.lit(1.0)
    ok = m.isNotNull() & v.isNotNull() & (v != 0) & (k > 0)
    alpha = F.when(ok, m * k)
    beta = F.when(ok, (F.lit(1.0) - m) * k)
    return profile.select(
        "surface",
        alpha.alias("alpha"),
        beta.alias("beta"),
        F.when(ok, m * k + (F.lit(1.0) - m) * k).alias("denominator"),
    )
