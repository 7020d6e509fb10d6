"""Approximate reports: distinct reach, latency and rate quantiles, heavy-hitter creators.

Sketches merge map-side, so a creator seen by a third of all users still aggregates in
parallel: each task builds a partial sketch and only the sketches are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.config import DEFAULTS, as_date
from followcast.operators import attribution as attr
from followcast.plans.common import Inputs
from followcast.plans.stats import TAGGED_ACTIONS_SQL, build_follow_rates, pairs_for

# log2 of the HLL sketch's bucket count: relative standard error about 0.8%; small counts are
# kept as an exact coupon list, so reach below a few hundred users is exact.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.tag_actions(Inputs(spark, data_dir).actions()).where(F.col("role") != "follow")


def approx_distinct_reach_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users who saw each creator on either surface over the whole log."""
    rows = _impressions(spark, data_dir).where(F.col("creator_id").isNotNull())
    sketch = F.hll_sketch_agg(F.col("user_id"), HLL_LG_K)
    return rows.groupBy("creator_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("users"))


def approx_follow_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds from first impression to follow."""
    conv = attr.attributed_impressions(pairs_for(Inputs(spark, data_dir).actions())).where(F.col("converted") == 1)
    latency = (F.col("follow_time") - F.col("impress_time")).cast("double") / F.lit(1000.0)
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return conv.groupBy("surface").agg(q.alias("q")).select(
        "surface", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Approximate quartiles and 99th percentile of creators' seven-day smoothed card rates."""
    rates = build_follow_rates(spark, data_dir, as_date(end)).where(F.col("creator_id").isNotNull())
    q = F.percentile_approx("card_rate", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return rates.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def approx_top_creators_by_reach(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Creators holding more than ``share`` of all impression rows (repeats included).

    Counts are exact: a per-creator count combines map-side just like a frequent-items sketch,
    so exact counting costs one small shuffle and is never wrong.
    """
    rows = _impressions(spark, data_dir)
    total = rows.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = rows.where(F.col("creator_id").isNotNull()).groupBy("creator_id").agg(
        F.count(F.lit(1)).cast("double").alias("rows")
    )
    return counts.where(F.col("rows") > total * F.lit(share))


APPROX_TOP_CREATORS_BY_REACH_SQL = "WITH " + TAGGED_ACTIONS_SQL + """
SELECT creator_id, count(*)::DOUBLE AS rows FROM tagged
WHERE role IN ('add', 'card') AND creator_id IS NOT NULL
GROUP BY creator_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM tagged WHERE role IN ('add', 'card'))
"""

APPROX_DISTINCT_REACH_28D_SQL = "WITH " + TAGGED_ACTIONS_SQL + """
SELECT creator_id, count(DISTINCT user_id)::DOUBLE AS users FROM tagged
WHERE role IN ('add', 'card') AND creator_id IS NOT NULL
GROUP BY creator_id
"""
