"""Attribution jobs: typed log views, daily follow stats, samples, seven-day rates and their reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.config import ADD, CARD, DEFAULTS, PRIORS, RATE_WINDOW_DAYS, SURFACES, as_date
from followcast.operators import attribution as attr
from followcast.operators import rates as rt
from followcast.functions.columns import followed_after
from followcast.operators.priors import fit_beta_binomial
from followcast.plans.common import Inputs, Outputs
from followcast.sources.actions import days_between, require_days, window_days
from followcast.sources.sinks import (
    built_days,
    digest,
    materialize,
    note_days,
    partition_path,
    read_days,
    rebuild_days,
    write_day,
    write_days,
)

DAILY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("creator_id", T.LongType()),
        T.StructField("add_impressions", T.LongType()),
        T.StructField("add_follows", T.LongType()),
        T.StructField("card_impressions", T.LongType()),
        T.StructField("card_follows", T.LongType()),
        T.StructField("dt", T.DateType()),
    ]
)
DAILY_STATS_COLS = ["dt", "creator_id", "add_impressions", "add_follows", "card_impressions", "card_follows"]
RATE_COLS = ["creator_id", "add_impressions", "add_follows", "card_impressions", "card_follows", "add_rate", "card_rate"]


def log_days(actions: DataFrame) -> list[dt.date]:
    """The arrival days present in the log (one small row per day reaches the driver)."""
    return sorted(r[0] for r in actions.select("dt").distinct().collect())


def on_days(rows: DataFrame, days: Iterable[dt.date] | None) -> DataFrame:
    """The rows of ``days``, or all of them."""
    return rows if days is None else rows.where(F.col("dt").isin([F.lit(d) for d in sorted(days)]))


def pairs_for(actions: DataFrame, days: Iterable[dt.date] | None = None) -> DataFrame:
    return attr.pair_activity(attr.tag_actions(on_days(actions, days)))


def outdated_days(spark: SparkSession, root: str, contents: dict[dt.date, str], days: Iterable[dt.date]) -> dict[dt.date, str]:
    """Which of ``days`` the table at ``root`` lacks, or holds from another state of the log than ``contents``.

    Days that the log no longer has stay as they are stored.
    """
    built = built_days(spark, root)
    return {d: contents.get(d, "") for d in days if d not in built or contents.get(d, built[d].token) != built[d].token}


# ---------------------------------------------------------------- typed views of the log


def follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow action as (dt, user_id, creator_id, follow_time), repeats kept."""
    return attr.follow_events(Inputs(spark, data_dir).actions())


def add_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every add-follow page impression as typed rows."""
    return attr.surface_impressions(Inputs(spark, data_dir).actions(), ADD)


def card_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommended-user card impression in the feed as typed rows."""
    return attr.surface_impressions(Inputs(spark, data_dir).actions(), CARD)


def last_follow_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest follow time per day, user and followed creator."""
    return attr.last_follow_per_pair(Inputs(spark, data_dir).actions())


def first_impression_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest impression time per day, surface, user and creator."""
    tagged = attr.tag_actions(Inputs(spark, data_dir).actions()).where(F.col("role") != "follow")
    return (
        tagged.groupBy("dt", F.col("role").alias("surface"), "user_id", "creator_id")
        .agg(F.min("log_time").alias("impress_time"))
    )


def attributed_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impressed pair per surface with its last same-day follow and whether it converted."""
    return attr.attributed_impressions(pairs_for(Inputs(spark, data_dir).actions()))


# ---------------------------------------------------------------- daily stats


def build_daily_stats(
    spark: SparkSession, data_dir: str, contents: dict[dt.date, str] | None = None
) -> DataFrame:
    """Compute daily follow stats for the days of ``contents`` (every log day when omitted), store them
    partitioned by ``dt`` replacing only those days, and return the stored table."""
    inputs = Inputs(spark, data_dir)
    contents = inputs.action_days() if contents is None else contents
    stats = attr.daily_follow_stats(pairs_for(inputs.actions(), contents)).select(*DAILY_STATS_COLS)
    rebuild_days(stats, Outputs(spark, data_dir).path("daily_follow_stats"), contents)
    return stored_daily_stats(spark, data_dir)


def stored_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    root = Outputs(spark, data_dir).path("daily_follow_stats")
    return read_days(spark, root, DAILY_STATS_SCHEMA).select(*DAILY_STATS_COLS)


def ensure_daily_stats(
    spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The stored table, once the days of ``first..last`` (every log day when omitted) are in it.

    Only days that are absent, or whose log has changed, are built.
    """
    contents = Inputs(spark, data_dir).action_days(first, last)
    days = contents if first is None else days_between(first, last)
    todo = outdated_days(spark, Outputs(spark, data_dir).path("daily_follow_stats"), contents, days)
    return build_daily_stats(spark, data_dir, todo) if todo else stored_daily_stats(spark, data_dir)


def daily_follow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reach and attributed follows per creator on both surfaces, for every day of the log.

    ``<surface>_impressions`` counts users who saw the creator on the surface that day (null if
    none); ``<surface>_follows`` counts those whose last same-day follow of the creator came
    strictly after their first impression (null if none of them followed that day, 0 if all
    followed earlier or at the same millisecond). Unreadable creator ids share one null-creator
    row per day that never converts. Stored partitioned by ``dt``, replacing the days computed.
    """
    return build_daily_stats(spark, data_dir)


def restate_daily_stats_day(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.restate_day
) -> DataFrame:
    """Rerun one day's follow stats after a stopped or faulty run, replacing that day only.

    Day ``day`` is recomputed from the log and its partition folder of the stored daily stats
    is overwritten whole, so partial or stale rows of a stopped run disappear; other days'
    files are not touched and a repeat run changes nothing. Rates, snapshots and training sets that
    use the day are renewed when they are next asked for. Returns the whole stored table.
    """
    day = as_date(day)
    return build_daily_stats(spark, data_dir, {day: Inputs(spark, data_dir).action_days(day, day).get(day, "")})


ALG_STATS_COLS = [*DAILY_STATS_COLS, "alg"]


def build_alg_stats(spark: SparkSession, data_dir: str, contents: dict[dt.date, str]) -> DataFrame:
    """Compute and store daily stats per recall tag for the days of ``contents``; returns the stored table."""
    actions, root = Inputs(spark, data_dir).actions(), Outputs(spark, data_dir).path("daily_follow_stats_by_alg")
    if contents:
        stats = attr.daily_follow_stats_by_alg(attr.tag_actions(on_days(actions, contents))).select(*ALG_STATS_COLS)
        rebuild_days(stats, root, contents)
    *fields, day = DAILY_STATS_SCHEMA.fields
    return read_days(spark, root, T.StructType([*fields, T.StructField("alg", T.StringType()), day])).select(*ALG_STATS_COLS)


def daily_follow_stats_by_alg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily follow stats per creator, surface and recall tag of the impression, stored by dt."""
    return build_alg_stats(spark, data_dir, Inputs(spark, data_dir).action_days())


SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("creator_id", T.LongType()),
        T.StructField("impress_time", T.LongType()),
        T.StructField("follow_time", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("dt", T.DateType()),
    ]
)
SAMPLE_COLS = ["dt", "user_id", "creator_id", "impress_time", "follow_time", "label"]


def build_stats_and_samples(
    spark: SparkSession,
    data_dir: str,
    stats_days: tuple[dt.date, dt.date],
    sample_days: tuple[dt.date, dt.date],
) -> tuple[DataFrame, DataFrame]:
    """Daily stats for ``stats_days`` and labelled samples for ``sample_days`` from one pass.

    Days that are stored already, and whose log has not changed since, are only read. The others of
    both tables come from one pair-state aggregation over their log days, which is stored for the two
    writes. Returns the stored stats and samples.
    """
    out, inputs = Outputs(spark, data_dir), Inputs(spark, data_dir)
    contents = inputs.action_days(min(stats_days[0], sample_days[0]), max(stats_days[1], sample_days[1]))
    stats, samples = (
        outdated_days(spark, out.path(name), contents, days_between(*days))
        for name, days in (("daily_follow_stats", stats_days), ("labelled_samples", sample_days))
    )
    if stats or samples:
        pairs = materialize(pairs_for(inputs.actions(), stats.keys() | samples.keys()), out.path("scratch", "pairs"))
        counted = attr.daily_follow_stats(on_days(pairs, stats)).select(*DAILY_STATS_COLS)
        rebuild_days(counted, out.path("daily_follow_stats"), stats)
        labelled = attr.labelled_samples(on_days(pairs, samples), CARD).select(*SAMPLE_COLS)
        rebuild_days(labelled, out.path("labelled_samples"), samples)
    return stored_daily_stats(spark, data_dir), stored_samples(spark, data_dir, days_between(*sample_days))


def stored_samples(spark: SparkSession, data_dir: str, days: Iterable[dt.date]) -> DataFrame:
    root = Outputs(spark, data_dir).path("labelled_samples")
    return on_days(read_days(spark, root, SAMPLES_SCHEMA), days).select(*SAMPLE_COLS)


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 example per day, user and creator shown on the feed card, for every log day.

    ``impress_time`` is the first card impression, ``follow_time`` the last same-day follow of
    the creator (null if none) and ``label`` 1 when the follow is strictly later. Users 0 and
    below (logged out, unknown devices) and null users are left out; stored by ``dt``.
    """
    inputs = Inputs(spark, data_dir)
    contents = inputs.action_days()
    samples = attr.labelled_samples(pairs_for(inputs.actions(), contents), CARD).select(*SAMPLE_COLS)
    rebuild_days(samples, Outputs(spark, data_dir).path("labelled_samples"), contents)
    return stored_samples(spark, data_dir, contents)


# ---------------------------------------------------------------- seven-day rates


def rates_token(spark: SparkSession, data_dir: str, end: dt.date, days: int = RATE_WINDOW_DAYS) -> str | None:
    """Changes when stored stats of the window ending ``end`` are built anew; null when a day is missing."""
    built = built_days(spark, Outputs(spark, data_dir).path("daily_follow_stats"))
    window = [built.get(d) for d in days_between(*window_days(end, days))]
    return None if None in window else digest(*(b.build for b in window))


def build_follow_rates(spark: SparkSession, data_dir: str, end: dt.date, days: int = RATE_WINDOW_DAYS) -> DataFrame:
    """Seven-day rates ending ``end`` from the stored daily stats, of which missing days are built first.

    Rates that are stored already, and whose daily stats are the same since, are only read. Fails
    when the log has no row of a day in the window.
    """
    first, last = window_days(end, days)
    stored = ensure_daily_stats(spark, data_dir, first, last)
    root, token = Outputs(spark, data_dir).path("follow_rates_7d"), rates_token(spark, data_dir, end, days)
    built = built_days(spark, root).get(end)
    if built is None or built.token != token:
        require_days(stored, first, last, "daily follow stats")
        note_days(spark, root, {end: None})
        write_day(rt.follow_rates(stored, end, days).select(*RATE_COLS), root, end)
        note_days(spark, root, {end: token})
    return spark.read.parquet(partition_path(root, end)).select(*RATE_COLS)


def follow_rates_7d(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Seven-day totals and smoothed follow rates per creator for the window ending ``end``.

    Totals sum the daily counts of ``end - 6 .. end`` with nulls as 0 (so they count user-days);
    ``add_rate = (add_follows + 1) / (add_impressions + 320)`` and
    ``card_rate = (card_follows + 1) / (card_impressions + 120)``. Fails when a day of the window
    has no stored stats; the rates are stored as the output of day ``end``.
    """
    return build_follow_rates(spark, data_dir, as_date(end))


def rolling_follow_rates(
    spark: SparkSession,
    data_dir: str,
    first_end: dt.date | str = DEFAULTS.log_start + dt.timedelta(days=RATE_WINDOW_DAYS - 1),
    last_end: dt.date | str = DEFAULTS.log_end,
) -> DataFrame:
    """Seven-day rates for every end day ``first_end..last_end``, one partition per end day."""
    first_end, last_end = as_date(first_end), as_date(last_end)
    first, _ = window_days(first_end, RATE_WINDOW_DAYS)
    stored = ensure_daily_stats(spark, data_dir, first, last_end)
    require_days(stored, first, last_end, "daily follow stats")
    rates = rt.rolling_follow_rates(stored, first_end, last_end)
    root = Outputs(spark, data_dir).path("rolling_follow_rates")
    write_days(rates, root, days_between(first_end, last_end), col="end_day")
    schema = T.StructType([f for f in rates.schema.fields if f.name != "end_day"] + [T.StructField("end_day", T.DateType())])
    return read_days(spark, root, schema).select("end_day", *RATE_COLS)


def creator_leaderboard_7d(
    spark: SparkSession,
    data_dir: str,
    end: dt.date | str = DEFAULTS.log_end,
    min_impressions: int = DEFAULTS.leaderboard_min_impressions,
    size: int = DEFAULTS.leaderboard_size,
) -> DataFrame:
    """The creators with the best smoothed card follow rate over the seven days ending ``end``.

    Creators need at least ``min_impressions`` card impressions; ties go to the lower id.
    """
    rates = build_follow_rates(spark, data_dir, as_date(end))
    top = (
        rates.where(F.col("creator_id").isNotNull() & (F.col("card_impressions") >= min_impressions))
        .orderBy(F.desc("card_rate"), F.asc("creator_id"))
        .limit(size)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("card_rate"), F.asc("creator_id"))).cast("int"))
    return ranked.select("rank", "creator_id", "card_impressions", "card_follows", "card_rate")


# ---------------------------------------------------------------- reports over the stats


def surface_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and surface: users reached, attributed follows, creators shown and raw conversion."""
    stats = ensure_daily_stats(spark, data_dir)
    per_surface = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("surface"),
                F.col(f"{s.name}_impressions").alias("n"),
                F.col(f"{s.name}_follows").alias("f"),
            )
            for s in SURFACES
        ]
    )
    rows = stats.select("dt", F.inline(per_surface))
    out = rows.groupBy("dt", "surface").agg(
        F.sum("n").cast("long").alias("impressions"),
        F.sum(F.coalesce(F.col("f"), F.lit(0))).cast("long").alias("follows"),
        F.count("n").cast("long").alias("creators"),
    )
    return out.where(F.col("creators") > 0).select(
        "dt", "surface", "impressions", "follows", "creators",
        (F.col("follows").cast("double") / F.col("impressions").cast("double")).alias("rate"),
    )


def alg_conversion_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach, attributed follows and smoothed rate per recall tag and surface over the whole log."""
    contents, root = Inputs(spark, data_dir).action_days(), Outputs(spark, data_dir).path("daily_follow_stats_by_alg")
    stats = build_alg_stats(spark, data_dir, outdated_days(spark, root, contents, contents))
    per_surface = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("surface"),
                F.col(f"{s.name}_impressions").alias("n"),
                F.col(f"{s.name}_follows").alias("f"),
            )
            for s in SURFACES
        ]
    )
    rows = stats.select("alg", F.inline(per_surface)).where(F.col("n").isNotNull())
    out = rows.groupBy("alg", "surface").agg(
        F.sum("n").cast("long").alias("impressions"),
        F.sum(F.coalesce(F.col("f"), F.lit(0))).cast("long").alias("follows"),
    )
    rate = F.lit(None).cast("double")
    for s in SURFACES:
        p = PRIORS[s.name]
        rate = F.when(
            F.col("surface") == s.name,
            (F.col("follows").cast("double") + F.lit(p.alpha)) / (F.col("impressions").cast("double") + F.lit(p.beta)),
        ).otherwise(rate)
    return out.select("alg", "surface", "impressions", "follows", rate.alias("rate"))


def creator_impression_skew(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The creators with the largest share of all impressions (user-days, both surfaces)."""
    stats = ensure_daily_stats(spark, data_dir).where(F.col("creator_id").isNotNull())
    reach = stats.groupBy("creator_id").agg(
        F.sum(F.coalesce(F.col("add_impressions"), F.lit(0)) + F.coalesce(F.col("card_impressions"), F.lit(0)))
        .cast("long")
        .alias("reach")
    )
    total = reach.select(F.sum("reach").cast("double")).scalar()
    best = reach.orderBy(F.desc("reach"), F.asc("creator_id")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("reach"), F.asc("creator_id"))).cast("int"))
    return ranked.select("rank", "creator_id", "reach", (F.col("reach").cast("double") / total).alias("share"))


def rate_profile(
    spark: SparkSession,
    data_dir: str,
    end: dt.date | str = DEFAULTS.log_end,
    threshold: int = DEFAULTS.rate_profile_threshold,
) -> DataFrame:
    """Distribution of raw seven-day follow rates per surface among well-sampled creators."""
    return rt.rate_profile(build_follow_rates(spark, data_dir, as_date(end)), threshold)


def estimate_rate_prior(
    spark: SparkSession,
    data_dir: str,
    end: dt.date | str = DEFAULTS.log_end,
    threshold: int = DEFAULTS.rate_profile_threshold,
) -> DataFrame:
    """Beta prior per surface by the method of moments over the rate profile."""
    return rt.moment_prior(rate_profile(spark, data_dir, end, threshold))


def fit_rate_prior_mle(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Beta prior per surface fitted by maximum likelihood to creators' seven-day follow counts."""
    rates = build_follow_rates(spark, data_dir, as_date(end)).where(F.col("creator_id").isNotNull())
    rows = []
    for s in SURFACES:
        n, k = F.col(f"{s.name}_impressions"), F.col(f"{s.name}_follows")
        counts = (
            rates.where(n > 0)
            .groupBy(n.alias("n"), k.alias("k"))
            .agg(F.count(F.lit(1)).cast("double").alias("w"))
            .cache()
        )
        try:
            fit = fit_beta_binomial(counts)
        finally:
            counts.unpersist()
        denom = fit.alpha + fit.beta if fit.alpha is not None else None
        rows.append((s.name, fit.alpha, fit.beta, denom, fit.creators))
    schema = "surface string, alpha double, beta double, denominator double, creators bigint"
    return spark.createDataFrame(rows, schema)


def next_day_follow_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and surface: impressed pairs that did not convert that day, and how many of them
    the user followed on the next day, which same-day attribution leaves uncredited.

    Only pairs with both ids known are counted (a null id can never be followed), and only days
    whose next day is in the log. A pair's next day is its next row in one pair-state aggregation.
    """
    actions = Inputs(spark, data_dir).actions()
    days = set(log_days(actions))
    followed = [F.lit(d) for d in sorted(days) if d + dt.timedelta(days=1) in days]
    state = attr.pair_state(attr.tag_actions(actions)).where("user_id is not null and creator_id is not null")
    pair = Window.partitionBy("user_id", "creator_id").orderBy("dt")
    later = (F.lead("dt").over(pair) == F.date_add("dt", 1)) & F.lead("last_follow").over(pair).isNotNull()
    rows = state.withColumn("later", F.coalesce(later, F.lit(False))).where(F.col("dt").isin(followed))
    counts = []
    for s in SURFACES:
        first = F.col(f"{s.name}_first")
        missed = first.isNotNull() & F.coalesce(followed_after(first, F.col("last_follow")), F.lit(0)).eqNullSafe(0)
        counts += [F.count_if(missed).alias(f"{s.name}_missed"), F.count_if(missed & F.col("later")).alias(f"{s.name}_later")]
    surfaces = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("surface"),
                F.col(f"{s.name}_missed").alias("unconverted_pairs"),
                F.col(f"{s.name}_later").alias("followed_next_day"),
            )
            for s in SURFACES
        ]
    )
    return rows.groupBy("dt").agg(*counts).select("dt", F.inline(surfaces)).where("unconverted_pairs > 0")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs return, in the join form: each surface's first
# impressions are joined to the pair's last follow. Tests run them with DuckDB over the same
# tables, registered as views under their table names, and compare.

TAGGED_ACTIONS_SQL = """
tagged AS (
  SELECT dt, user_id, log_time, role, props.alg AS alg, creator_text,
         CASE WHEN regexp_full_match(creator_text, '-?[0-9]+') THEN TRY_CAST(creator_text AS BIGINT) END AS creator_id
  FROM (
    SELECT *,
      CASE role WHEN 'follow' THEN props.id WHEN 'add' THEN props.resourceid WHEN 'card' THEN props.targetid END AS creator_text
    FROM (
      SELECT *,
        CASE WHEN action = 'follow' THEN 'follow'
             WHEN action = 'impress' AND props.page = 'addfollow' AND props.target = 'follow' THEN 'add'
             WHEN action = 'impress' AND props.page = 'eventpage' AND props.target = 'user_card'
                  AND props.resource = 'rcmmd_user' THEN 'card'
             ELSE 'other' END AS role
      FROM user_actions
    )
  )
  WHERE role <> 'other'
),
follows AS (
  SELECT dt, user_id, creator_id, max(log_time) AS follow_time
  FROM tagged WHERE role = 'follow' GROUP BY dt, user_id, creator_id
),
firsts AS (
  SELECT dt, role AS surface, user_id, creator_id, min(log_time) AS impress_time
  FROM tagged WHERE role IN ('add', 'card') GROUP BY dt, role, user_id, creator_id
),
attributed AS (
  SELECT i.dt, i.surface, i.user_id, i.creator_id, i.impress_time, f.follow_time,
         CASE WHEN f.follow_time IS NULL THEN NULL WHEN f.follow_time > i.impress_time THEN 1 ELSE 0 END AS converted
  FROM firsts i LEFT JOIN follows f
    ON i.dt = f.dt AND i.user_id = f.user_id AND i.creator_id = f.creator_id
),
surface_stats AS (
  SELECT dt, surface, creator_id, count(*)::BIGINT AS impressions, sum(converted)::BIGINT AS follows
  FROM attributed GROUP BY dt, surface, creator_id
),
daily AS (
  SELECT coalesce(a.dt, c.dt) AS dt, coalesce(a.creator_id, c.creator_id) AS creator_id,
         a.impressions AS add_impressions, a.follows AS add_follows,
         c.impressions AS card_impressions, c.follows AS card_follows
  FROM (SELECT * FROM surface_stats WHERE surface = 'add') a
  FULL OUTER JOIN (SELECT * FROM surface_stats WHERE surface = 'card') c
    ON a.dt = c.dt AND a.creator_id IS NOT DISTINCT FROM c.creator_id
)
"""

DAILY_FOLLOW_STATS_SQL = "WITH " + TAGGED_ACTIONS_SQL + """
SELECT dt, creator_id, add_impressions, add_follows, card_impressions, card_follows FROM daily
"""

FOLLOW_EVENTS_SQL = """
SELECT dt, user_id,
       CASE WHEN regexp_full_match(props.id, '-?[0-9]+') THEN TRY_CAST(props.id AS BIGINT) END AS creator_id,
       log_time AS follow_time
FROM user_actions WHERE action = 'follow'
"""

ADD_IMPRESSIONS_SQL = """
SELECT dt, user_id,
       CASE WHEN regexp_full_match(props.resourceid, '-?[0-9]+') THEN TRY_CAST(props.resourceid AS BIGINT) END AS creator_id,
       log_time AS impress_time, props.alg AS alg
FROM user_actions
WHERE action = 'impress' AND props.page = 'addfollow' AND props.target = 'follow'
"""

CARD_IMPRESSIONS_SQL = """
SELECT dt, user_id,
       CASE WHEN regexp_full_match(props.targetid, '-?[0-9]+') THEN TRY_CAST(props.targetid AS BIGINT) END AS creator_id,
       log_time AS impress_time, props.alg AS alg
FROM user_actions
WHERE action = 'impress' AND props.page = 'eventpage' AND props.target = 'user_card' AND props.resource = 'rcmmd_user'
"""

LAST_FOLLOW_PER_PAIR_SQL = "WITH " + TAGGED_ACTIONS_SQL + " SELECT dt, user_id, creator_id, follow_time FROM follows"

FIRST_IMPRESSION_PER_PAIR_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + " SELECT dt, surface, user_id, creator_id, impress_time FROM firsts"
)

ATTRIBUTED_IMPRESSIONS_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL
    + " SELECT dt, surface, user_id, creator_id, impress_time, follow_time, converted FROM attributed"
)

LABELLED_SAMPLES_SQL = "WITH " + TAGGED_ACTIONS_SQL + """
SELECT dt, user_id, creator_id, impress_time, follow_time, coalesce(converted, 0)::INTEGER AS label
FROM attributed WHERE surface = 'card' AND user_id > 0
"""


def window_rates_sql(end: str) -> str:
    """Seven-day totals and rates ending ``end`` (ISO date) over the ``daily`` CTE."""
    return f"""
rates AS (
  SELECT creator_id,
         sum(coalesce(add_impressions, 0))::BIGINT AS add_impressions,
         sum(coalesce(add_follows, 0))::BIGINT AS add_follows,
         sum(coalesce(card_impressions, 0))::BIGINT AS card_impressions,
         sum(coalesce(card_follows, 0))::BIGINT AS card_follows
  FROM daily
  WHERE dt BETWEEN DATE '{end}' - INTERVAL 6 DAY AND DATE '{end}'
  GROUP BY creator_id
),
rated AS (
  SELECT *, (add_follows + 1.0)::DOUBLE / (add_impressions + 320.0)::DOUBLE AS add_rate,
            (card_follows + 1.0)::DOUBLE / (card_impressions + 120.0)::DOUBLE AS card_rate
  FROM rates
)
"""


FOLLOW_RATES_7D_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + window_rates_sql("2026-03-29") + """
SELECT creator_id, add_impressions, add_follows, card_impressions, card_follows, add_rate, card_rate FROM rated
"""

CREATOR_LEADERBOARD_7D_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + window_rates_sql("2026-03-29") + """
SELECT (row_number() OVER (ORDER BY card_rate DESC, creator_id ASC))::INTEGER AS rank,
       creator_id, card_impressions, card_follows, card_rate
FROM rated WHERE creator_id IS NOT NULL AND card_impressions >= 100
ORDER BY card_rate DESC, creator_id ASC LIMIT 20
"""

ROLLING_FOLLOW_RATES_SQL = "WITH " + TAGGED_ACTIONS_SQL + """,
ends AS (SELECT CAST(d AS DATE) AS end_day FROM range(DATE '2026-03-08', DATE '2026-03-30', INTERVAL 1 DAY) t(d)),
totals AS (
  SELECT e.end_day, d.creator_id,
         sum(coalesce(add_impressions, 0))::BIGINT AS add_impressions,
         sum(coalesce(add_follows, 0))::BIGINT AS add_follows,
         sum(coalesce(card_impressions, 0))::BIGINT AS card_impressions,
         sum(coalesce(card_follows, 0))::BIGINT AS card_follows
  FROM ends e JOIN daily d ON d.dt BETWEEN e.end_day - INTERVAL 6 DAY AND e.end_day
  GROUP BY e.end_day, d.creator_id
)
SELECT end_day, creator_id, add_impressions, add_follows, card_impressions, card_follows,
       (add_follows + 1.0)::DOUBLE / (add_impressions + 320.0)::DOUBLE AS add_rate,
       (card_follows + 1.0)::DOUBLE / (card_impressions + 120.0)::DOUBLE AS card_rate
FROM totals
"""

SURFACE_FUNNEL_DAILY_SQL = "WITH " + TAGGED_ACTIONS_SQL + """
SELECT dt, surface, sum(impressions)::BIGINT AS impressions, sum(coalesce(follows, 0))::BIGINT AS follows,
       count(*)::BIGINT AS creators,
       sum(coalesce(follows, 0))::DOUBLE / sum(impressions)::DOUBLE AS rate
FROM surface_stats GROUP BY dt, surface
"""

CREATOR_IMPRESSION_SKEW_SQL = "WITH " + TAGGED_ACTIONS_SQL + """,
reach AS (
  SELECT creator_id, sum(coalesce(add_impressions, 0) + coalesce(card_impressions, 0))::BIGINT AS reach
  FROM daily WHERE creator_id IS NOT NULL GROUP BY creator_id
)
SELECT (row_number() OVER (ORDER BY reach DESC, creator_id))::INTEGER AS rank, creator_id, reach,
       reach::DOUBLE / (SELECT sum(reach) FROM reach)::DOUBLE AS share
FROM reach ORDER BY reach DESC, creator_id LIMIT 10
"""

RATE_PROFILE_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + window_rates_sql("2026-03-29") + """,
raw AS (
  SELECT 'add' AS surface, CASE WHEN add_impressions > 200 THEN add_follows::DOUBLE / add_impressions END AS r
  FROM rated WHERE creator_id IS NOT NULL
  UNION ALL
  SELECT 'card', CASE WHEN card_impressions > 200 THEN card_follows::DOUBLE / card_impressions END
  FROM rated WHERE creator_id IS NOT NULL
)
SELECT s.surface, count(r)::BIGINT AS creators, avg(r) AS mean_rate, stddev_samp(r) AS stddev_rate,
       min(r) AS min_rate, max(r) AS max_rate
FROM (VALUES ('add'), ('card')) s(surface) LEFT JOIN raw USING (surface)
GROUP BY s.surface
"""

ESTIMATE_RATE_PRIOR_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + window_rates_sql("2026-03-29") + """,
raw AS (
  SELECT 'add' AS surface, CASE WHEN add_impressions > 200 THEN add_follows::DOUBLE / add_impressions END AS r
  FROM rated WHERE creator_id IS NOT NULL
  UNION ALL
  SELECT 'card', CASE WHEN card_impressions > 200 THEN card_follows::DOUBLE / card_impressions END
  FROM rated WHERE creator_id IS NOT NULL
),
prof AS (
  SELECT s.surface, avg(r) AS m, var_samp(r) AS v
  FROM (VALUES ('add'), ('card')) s(surface) LEFT JOIN raw USING (surface) GROUP BY s.surface
),
k AS (SELECT surface, m, v, CASE WHEN v IS NOT NULL AND v <> 0 THEN m * (1 - m) / v - 1 END AS k FROM prof)
SELECT surface,
       CASE WHEN k > 0 THEN m * k END AS alpha,
       CASE WHEN k > 0 THEN (1 - m) * k END AS beta,
       CASE WHEN k > 0 THEN m * k + (1 - m) * k END AS denominator
FROM k
"""


NEXT_DAY_FOLLOW_GAP_SQL = "WITH " + TAGGED_ACTIONS_SQL + """
SELECT a.dt, a.surface, count(*)::BIGINT AS unconverted_pairs, count(n.user_id)::BIGINT AS followed_next_day
FROM attributed a
LEFT JOIN (SELECT DISTINCT dt - INTERVAL 1 DAY AS dt, user_id, creator_id FROM tagged
           WHERE role = 'follow' AND user_id IS NOT NULL AND creator_id IS NOT NULL) n
  ON n.dt = a.dt AND n.user_id = a.user_id AND n.creator_id = a.creator_id
WHERE a.user_id IS NOT NULL AND a.creator_id IS NOT NULL AND coalesce(a.converted, 0) = 0
  AND a.dt + INTERVAL 1 DAY IN (SELECT dt FROM user_actions)
GROUP BY a.dt, a.surface
"""

BY_ALG_SQL = """
alg_firsts AS (
  SELECT dt, role AS surface, user_id, creator_id, alg, min(log_time) AS impress_time
  FROM tagged WHERE role IN ('add', 'card') GROUP BY dt, role, user_id, creator_id, alg
),
alg_attributed AS (
  SELECT i.*, CASE WHEN f.follow_time IS NULL THEN NULL WHEN f.follow_time > i.impress_time THEN 1 ELSE 0 END AS converted
  FROM alg_firsts i LEFT JOIN follows f ON i.dt = f.dt AND i.user_id = f.user_id AND i.creator_id = f.creator_id
),
alg_surface AS (
  SELECT dt, surface, creator_id, alg, count(*)::BIGINT AS impressions, sum(converted)::BIGINT AS follows
  FROM alg_attributed GROUP BY dt, surface, creator_id, alg
),
by_alg AS (
  SELECT coalesce(a.dt, c.dt) AS dt, coalesce(a.creator_id, c.creator_id) AS creator_id,
         a.impressions AS add_impressions, a.follows AS add_follows,
         c.impressions AS card_impressions, c.follows AS card_follows,
         coalesce(a.alg, c.alg) AS alg
  FROM (SELECT * FROM alg_surface WHERE surface = 'add') a
  FULL OUTER JOIN (SELECT * FROM alg_surface WHERE surface = 'card') c
    ON a.dt = c.dt AND a.creator_id IS NOT DISTINCT FROM c.creator_id AND a.alg IS NOT DISTINCT FROM c.alg
)
"""

DAILY_FOLLOW_STATS_BY_ALG_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + BY_ALG_SQL + """
SELECT dt, creator_id, add_impressions, add_follows, card_impressions, card_follows, alg FROM by_alg
"""

ALG_CONVERSION_COMPARISON_SQL = "WITH " + TAGGED_ACTIONS_SQL + "," + BY_ALG_SQL + """
SELECT alg, surface, sum(impressions)::BIGINT AS impressions, sum(coalesce(follows, 0))::BIGINT AS follows,
       (sum(coalesce(follows, 0)) + 1.0)::DOUBLE
         / (sum(impressions) + CASE surface WHEN 'add' THEN 320.0 ELSE 120.0 END)::DOUBLE AS rate
FROM alg_surface GROUP BY alg, surface
"""
