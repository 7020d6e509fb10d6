"""Feature jobs: parsed exports, dated creator and user snapshots, encodings and training sets."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.config import (
    DEFAULTS,
    FOLLOWER_BUCKETS,
    ORIGINAL_POST_TYPES,
    POST_BUCKETS,
    PRIORS,
    RATE_WINDOW_DAYS,
    RECENT_POST_DAYS,
    TRAINING_DAYS,
    as_date,
)
from followcast.functions.columns import INTEGER_TEXT, log_bucket_slot, midnight_millis
from followcast.operators import features as fx
from followcast.operators import rates as rt
from followcast.plans.common import Inputs, Outputs
from followcast.plans.stats import (
    TAGGED_ACTIONS_SQL,
    build_daily_stats,
    build_follow_rates,
    build_stats_and_samples,
    ensure_daily_stats,
    on_days,
    rates_token,
    stored_daily_stats,
)
from followcast.sources.actions import days_between, require_days, window_days
from followcast.sources.factors import keyed_factors, require_uniform_lengths
from followcast.sources.sinks import built_days, digest, materialize, note_days, rebuild_days, write_day
from followcast.sources.text import parse_follower_lines, parse_post_lines

TRAINING_KEY = ["dt", "user_id", "creator_id"]
TRAINING_COLS = [*TRAINING_KEY, "label", "add_rate", "card_rate", "follower_buckets", "post_buckets", "affinity"]
POPULAR_TRAINING_COLS = TRAINING_COLS[:-1]
#: User snapshots are written for so many days at the same time.
DAYS_AT_ONCE = 8


# ---------------------------------------------------------------- parsed exports


def followers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_follower_lines(Inputs(spark, data_dir).follower_lines())


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_post_lines(Inputs(spark, data_dir).post_lines())


def creator_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_factors(Inputs(spark, data_dir).creator_factors(), "creator_id", "creator_vector")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_factors(Inputs(spark, data_dir).user_factors(), "user_id", "user_vector")


def parse_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower dump as one typed row per creator."""
    return followers(spark, data_dir)


def parse_post_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post metadata as typed rows; malformed lines go to a quarantine table beside the output."""
    parsed = materialize(
        parse_post_lines(Inputs(spark, data_dir).post_lines(), keep_malformed=True),
        Outputs(spark, data_dir).path("post_meta_parsed"),
    )
    parsed.where(F.col("malformed")).select("line").write.mode("overwrite").parquet(
        Outputs(spark, data_dir).path("post_meta_quarantine")
    )
    return parsed.where(~F.col("malformed")).drop("malformed", "line")


def keyed_creator_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creator embeddings keyed by integer creator id."""
    return creator_factors(spark, data_dir)


def recent_original_post_counts(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Original posts per creator in the 90 days before snapshot day ``day``."""
    day = as_date(day)
    return fx.recent_post_counts(posts(spark, data_dir), day, day).select("creator_id", "post_count")


def post_type_mix(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Post volume and distinct authors per post type over the 90 days before ``day``."""
    day = as_date(day)
    p = posts(spark, data_dir)
    recent = p.where(
        F.col("post_type").isNotNull()
        & F.col("post_time").isNotNull()
        & F.array_contains(fx.post_days(F.col("post_time"), day, day), F.lit(day))
    )
    return recent.groupBy("post_type").agg(
        F.count(F.lit(1)).cast("long").alias("posts"),
        F.countDistinct("creator_id").cast("long").alias("authors"),
    ).select("post_type", "posts", "authors", F.col("post_type").isin(list(ORIGINAL_POST_TYPES)).alias("original"))


def factor_vector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, missing vectors, null elements and lengths of both embedding exports."""
    inputs = Inputs(spark, data_dir)

    def check(df: DataFrame, name: str) -> DataFrame:
        v = F.col("features")
        return df.agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count(F.when(~F.col("id").rlike(INTEGER_TEXT) | F.col("id").isNull(), 1)).cast("long").alias("bad_ids"),
            F.count(F.when(v.isNull(), 1)).cast("long").alias("null_vectors"),
            F.count(F.when(F.exists(v, lambda x: x.isNull()), 1)).cast("long").alias("null_elements"),
            F.min(F.size(v)).cast("int").alias("min_length"),
            F.max(F.size(v)).cast("int").alias("max_length"),
        ).select(F.lit(name).alias("source"), "*")

    return check(inputs.creator_factors(), "creator_factors").unionByName(check(inputs.user_factors(), "user_factors"))


# ---------------------------------------------------------------- snapshots


def build_creator_snapshots(
    spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, renew: bool = False
) -> DataFrame:
    """Creator snapshots for ``first..last``, stored one ``dt`` partition per day.

    Absent days are built from the exports as they are now. A stored snapshot keeps what its exports said:
    later ones don't change it, unless ``renew`` asks for it. Only when daily stats behind its rates have
    been built anew, such as for a restated log day, are its rates taken from these.

    Rates of snapshot D are the seven-day rates ending D - 1, so the daily stats of
    ``first - 7 .. last - 1`` are needed; missing ones are built first.
    """
    root, days, eve = Outputs(spark, data_dir).path("creator_features"), days_between(first, last), dt.timedelta(days=1)
    ensure_daily_stats(spark, data_dir, window_days(first - eve, RATE_WINDOW_DAYS)[0], last - eve)
    built = built_days(spark, root)
    tokens = {d: rates_token(spark, data_dir, d - eve) for d in days}
    absent = {d: tokens[d] for d in days if renew or d not in built}
    restated = {d: t for d, t in tokens.items() if d not in absent and t is not None and t != built[d].token}
    if absent:
        posts_then = fx.recent_post_counts(posts(spark, data_dir), min(absent), max(absent))
        followers_now = followers(spark, data_dir).select("creator_id", "follower_count")
        rates = lagged_rates(spark, data_dir, min(absent), max(absent))
        made = fx.creator_snapshots(followers_now, posts_then, rates, creator_factors(spark, data_dir), min(absent), max(absent))
        rebuild_days(on_days(made, absent), root, absent)
    if restated:
        # Their partitions are replaced while they are read, hence the copy.
        kept = materialize(on_days(spark.read.parquet(root), restated), Outputs(spark, data_dir).path("scratch", "kept_features"))
        made = fx.with_rates(kept, lagged_rates(spark, data_dir, min(restated), max(restated)))
        rebuild_days(on_days(made, restated), root, restated)
    return _stored_between(spark, root, first, last).select(*fx.CREATOR_SNAPSHOT_COLS)


def _stored_between(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    return spark.read.parquet(root).where(F.col("dt").between(F.lit(first), F.lit(last)))


def lagged_rates(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """The rate features of snapshots ``first..last``: seven-day rates that end the day before."""
    ends = first - dt.timedelta(days=1), last - dt.timedelta(days=1)
    stats_first, _ = window_days(ends[0], RATE_WINDOW_DAYS)
    stored = ensure_daily_stats(spark, data_dir, stats_first, ends[1])
    require_days(stored, stats_first, ends[1], "daily follow stats")
    return rt.rolling_follow_rates(stored, *ends).select(F.date_add("end_day", 1).alias("dt"), "creator_id", *fx.RATE_FEATURES)


def build_user_snapshots(
    spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, renew: bool = False
) -> DataFrame:
    """User snapshots for ``first..last``; absent days, or all with ``renew``, are built first."""
    root = Outputs(spark, data_dir).path("user_features")
    built = {} if renew else built_days(spark, root)
    absent = {d: "export" for d in days_between(first, last) if d not in built}
    if absent:
        note_days(spark, root, dict.fromkeys(absent))
        factors = user_factors(spark, data_dir)
        # Every day holds the same export, so each is written straight from it, and at the same time as others:
        # the export has too few blocks for one day to keep all tasks busy.
        write = inheritable_thread_target(spark)(lambda day: write_day(fx.user_snapshots(factors, day, day), root, day))
        with ThreadPool(min(len(absent), DAYS_AT_ONCE)) as pool:
            pool.map(write, absent, chunksize=1)
        note_days(spark, root, absent)
    return _stored_between(spark, root, first, last).select("dt", "user_id", "user_vector")


def creator_feature_snapshot(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today, renew: bool = False
) -> DataFrame:
    """The creator snapshot of day ``day``: follower count, recent original posts, lagged rates, embedding.

    One row per creator found in any source: the follower dump, original posts (types 13, 17,
    18, 39) strictly after ``day - 90`` 00:00 UTC and before ``day + 1`` 00:00 UTC, the seven-day
    rates ending the day before (so a label of ``day`` never feeds its own features), and the
    creator embedding. Missing sources leave nulls. Stored as partition ``dt = day``; a stored snapshot
    stays as it is unless ``renew`` asks for today's exports.
    """
    day = as_date(day)
    return build_creator_snapshots(spark, data_dir, day, day, renew)


def creator_snapshots_backfill(
    spark: SparkSession,
    data_dir: str,
    first: dt.date | str = DEFAULTS.backfill_first,
    last: dt.date | str = DEFAULTS.today,
) -> DataFrame:
    """Creator snapshots for every day ``first..last`` in one pass, each day its own partition."""
    return build_creator_snapshots(spark, data_dir, as_date(first), as_date(last))


def user_feature_snapshot(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """The user snapshot of day ``day``: each user's embedding."""
    day = as_date(day)
    return build_user_snapshots(spark, data_dir, day, day)


def daily_feature_refresh(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """The daily chain for ``day``.

    1. Follow stats of yesterday (``day - 1``), plus any day of the seven-day window that is
       missing from the stored table (a first run or a skipped day catches up).
    2. The seven-day rates ending yesterday, stored as that day's rate output.
    3. Today's creator snapshot (rates lagged one day) and user snapshot, from today's exports.

    Earlier snapshots stay as they are. Returns one row per table and day written, with its row count.
    """
    day = as_date(day)
    yesterday = day - dt.timedelta(days=1)
    build_daily_stats(spark, data_dir, {yesterday: Inputs(spark, data_dir).action_days(yesterday, yesterday).get(yesterday, "")})
    rates = build_follow_rates(spark, data_dir, yesterday)
    creators = build_creator_snapshots(spark, data_dir, day, day, renew=True)
    users = build_user_snapshots(spark, data_dir, day, day, renew=True)
    stats = on_days(stored_daily_stats(spark, data_dir), [yesterday])
    parts = [
        stats.select(F.lit("daily_follow_stats").alias("table"), F.col("dt")),
        rates.select(F.lit("follow_rates_7d").alias("table"), F.lit(yesterday).alias("dt")),
        creators.select(F.lit("creator_features").alias("table"), F.col("dt")),
        users.select(F.lit("user_features").alias("table"), F.col("dt")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table", "dt").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def encode_creator_features(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """One day's creator snapshot as the model's creator inputs."""
    return fx.encode_creator_features(creator_feature_snapshot(spark, data_dir, day))


def feature_coverage_report(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """How complete one day's creator snapshot is, source by source."""
    snap = creator_feature_snapshot(spark, data_dir, day)
    has = {
        "with_followers": F.col("follower_count").isNotNull(),
        "with_posts": F.col("post_count").isNotNull(),
        "with_rates": F.col("add_rate").isNotNull(),
        "with_vector": F.col("creator_vector").isNotNull(),
    }
    all_four = has["with_followers"] & has["with_posts"] & has["with_rates"] & has["with_vector"]
    return snap.groupBy("dt").agg(
        F.count(F.lit(1)).cast("long").alias("creators"),
        *[F.count(F.when(c, 1)).cast("long").alias(n) for n, c in has.items()],
        F.count(F.when(all_four, 1)).cast("long").alias("all_four"),
    )


def follower_bucket_distribution(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Creators per follower-count bucket in one day's snapshot."""
    snap = creator_feature_snapshot(spark, data_dir, day)
    n = F.col("follower_count")
    bucket = (
        F.when(n.isNull(), F.lit("missing"))
        .when(n <= 0, F.lit("nonpositive"))
        .otherwise(log_bucket_slot(n, FOLLOWER_BUCKETS).cast("string"))
    )
    return snap.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("long").alias("creators"))


# ---------------------------------------------------------------- training sets


def build_training_set(
    spark: SparkSession, data_dir: str, end: dt.date, days: int = TRAINING_DAYS, with_users: bool = True
) -> DataFrame:
    """Labelled card samples of ``end - days + 1 .. end`` joined to same-day snapshots, encoded
    as model inputs and stored as a table. Fails when a sample day lacks its snapshots. A stored set
    whose samples and snapshots have not been built anew since is only read."""
    first, last = window_days(end, days)
    name, cols = ("training_set", TRAINING_COLS) if with_users else ("popular_training_set", POPULAR_TRAINING_COLS)
    out = Outputs(spark, data_dir)
    root = out.path(name if days == TRAINING_DAYS else f"{name}_{days}d")
    path = f"{root}/end={end.isoformat()}"
    # Stats for the snapshots' lagged rates (first - 7 .. last - 1) and the samples come from
    # one pass over the log.
    stats_first, _ = window_days(first - dt.timedelta(days=1), RATE_WINDOW_DAYS)
    _, samples = build_stats_and_samples(
        spark, data_dir, (stats_first, last - dt.timedelta(days=1)), (first, last)
    )
    creators = build_creator_snapshots(spark, data_dir, first, last)
    users = build_user_snapshots(spark, data_dir, first, last) if with_users else None
    used = [built_days(spark, out.path(t)) for t in ("labelled_samples", "creator_features", *(["user_features"] if with_users else []))]
    token = digest(*(table[d].build for table in used for d in days_between(first, last)))
    stored = built_days(spark, root).get(end)
    if stored is not None and stored.token == token:
        return spark.read.parquet(path).select(*cols)
    sample_days = [r[0] for r in samples.select("dt").distinct().collect()]
    if sample_days:
        lo, hi = min(sample_days), max(sample_days)
        require_days(creators, lo, hi, "creator snapshots")
        if users is not None:
            require_days(users, lo, hi, "user snapshots")
    if users is not None:
        require_uniform_lengths((creators, "creator_vector"), (users, "user_vector"))
    rows = fx.join_features(samples, creators, users, by_day=True, keep=[*TRAINING_KEY, "label"])
    note_days(spark, root, {end: None})
    stored = materialize(rows.select(*cols), path)
    note_days(spark, root, {end: token})
    return stored


def training_set_5d(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Five days of labelled samples with same-day creator and user features, encoded.

    A sample of day D takes the snapshots of day D only. Missing rates take the priors
    (1/320, 1/120); follower and post counts become log-bucket one-hots (a missing count sets
    slot 0, a count of 0 or less sets none); ``affinity`` is the dot product of the two
    embeddings (0.0 when either is missing). Fails when a sample day lacks its snapshots.
    """
    return build_training_set(spark, data_dir, as_date(end))


def popular_training_set(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Five days of labelled samples with same-day creator features only, for the popular ranker."""
    return build_training_set(spark, data_dir, as_date(end), with_users=False)


def follow_rate_by_follower_bucket(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Observed card follow rate of labelled samples by the creator's follower bucket that day."""
    rows = popular_training_set(spark, data_dir, end)
    bucket = (F.array_position(F.col("follower_buckets"), F.lit(1.0)) - F.lit(1)).cast("int")
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.sum("label").cast("long").alias("positives"),
    ).select("bucket", "samples", "positives", (F.col("positives") / F.col("samples")).alias("rate"))


def affinity_lift_bins(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Observed follow rate of labelled samples by embedding-affinity band of width 0.25."""
    rows = training_set_5d(spark, data_dir, end)
    band = F.least(F.greatest(F.floor(F.col("affinity") / F.lit(0.25)) * F.lit(0.25), F.lit(-1.0)), F.lit(1.0))
    return rows.groupBy(band.cast("double").alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.sum("label").cast("long").alias("positives"),
    ).select("band", "samples", "positives", (F.col("positives") / F.col("samples")).alias("rate"))



# ---------------------------------------------------------------- reference SQL (DuckDB)


def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _json_long(key: str) -> str:
    return f"TRY_CAST(json_extract_string(line, '$.{key}') AS BIGINT)"


PARSED_INPUTS_SQL = f"""
followers AS (
  SELECT {_int_sql('f[1]')} AS creator_id, {_int_sql('f[2]')} AS follower_count,
         {_int_sql('f[3]')} AS following_count, {_int_sql('f[4]')} AS updated_ms
  FROM (SELECT string_split(line, chr(9)) AS f FROM (SELECT DISTINCT line FROM follower_tsv))
  WHERE {_int_sql('f[1]')} IS NOT NULL
),
posts AS (
  SELECT {_json_long('EventId')} AS post_id, {_json_long('UserId')} AS creator_id, {_json_long('Type')} AS post_type,
         {_json_long('EventTime')} AS post_time,
         TRY_CAST(json_extract_string(line, '$.Visible') AS BOOLEAN) AS visible
  FROM (SELECT DISTINCT line FROM post_json)
  WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
),
cfactors AS (
  SELECT {_int_sql('id')} AS creator_id, features AS creator_vector FROM creator_factors WHERE {_int_sql('id')} IS NOT NULL
),
ufactors AS (
  SELECT {_int_sql('id')} AS user_id, features AS user_vector FROM user_factors WHERE {_int_sql('id')} IS NOT NULL
)
"""

_ORIGINAL = ", ".join(str(t) for t in ORIGINAL_POST_TYPES)


def _onehot_sql(n: str, size: int, base: float) -> str:
    slot = f"(CASE WHEN {n} IS NULL THEN 0 WHEN {n} > 0 THEN least(floor(log10({n}) / log10({base})), {size - 1}) END)"
    return "[" + ", ".join(f"CASE WHEN {slot} = {i} THEN 1.0 ELSE 0.0 END" for i in range(size)) + "]::DOUBLE[]"


def affinity_sql(u: str, c: str) -> str:
    return (
        f"CASE WHEN {u} IS NULL OR {c} IS NULL THEN 0.0 ELSE coalesce(list_sum(list_transform(range(1, len({u}) + 1), "
        f"lambda i: coalesce({u}[i]::DOUBLE * {c}[i]::DOUBLE, 0.0))), 0.0) END"
    )


def encoded_sql() -> str:
    a, c = PRIORS["add"], PRIORS["card"]
    return f"""coalesce(add_rate, {a.alpha}::DOUBLE / {a.beta}::DOUBLE) AS add_rate,
       coalesce(card_rate, {c.alpha}::DOUBLE / {c.beta}::DOUBLE) AS card_rate,
       {_onehot_sql('follower_count', FOLLOWER_BUCKETS.size, FOLLOWER_BUCKETS.base)} AS follower_buckets,
       {_onehot_sql('post_count', POST_BUCKETS.size, POST_BUCKETS.base)} AS post_buckets"""


def snapshot_sql(first: str, last: str) -> str:
    """CTEs ``days`` and ``snap``: creator snapshots for every day ``first..last`` (ISO dates)."""
    return f"""
days AS (SELECT CAST(d AS DATE) AS dt FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
lagged AS (
  SELECT days.dt, d.creator_id,
         sum(coalesce(add_impressions, 0))::BIGINT AS add_impressions,
         sum(coalesce(add_follows, 0))::BIGINT AS add_follows,
         sum(coalesce(card_impressions, 0))::BIGINT AS card_impressions,
         sum(coalesce(card_follows, 0))::BIGINT AS card_follows
  FROM days JOIN daily d ON d.dt BETWEEN days.dt - INTERVAL 7 DAY AND days.dt - INTERVAL 1 DAY
  WHERE d.creator_id IS NOT NULL
  GROUP BY days.dt, d.creator_id
),
pc AS (
  SELECT days.dt, p.creator_id, count(*)::BIGINT AS post_count
  FROM days JOIN posts p
    ON p.post_time > epoch_ms(CAST(days.dt AS TIMESTAMP) - INTERVAL {RECENT_POST_DAYS} DAY)
   AND p.post_time < epoch_ms(CAST(days.dt AS TIMESTAMP) + INTERVAL 1 DAY)
  WHERE p.creator_id IS NOT NULL AND p.post_type IN ({_ORIGINAL})
  GROUP BY days.dt, p.creator_id
),
ids AS (
  SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS dt, creator_id FROM followers
  UNION SELECT dt, creator_id FROM pc
  UNION SELECT dt, creator_id FROM lagged
  UNION SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS dt, creator_id FROM cfactors
),
snap AS (
  SELECT ids.dt, ids.creator_id, f.follower_count, pc.post_count,
         l.add_impressions, l.add_follows, l.card_impressions, l.card_follows,
         (l.add_follows + 1.0)::DOUBLE / (l.add_impressions + 320.0)::DOUBLE AS add_rate,
         (l.card_follows + 1.0)::DOUBLE / (l.card_impressions + 120.0)::DOUBLE AS card_rate,
         v.creator_vector
  FROM ids
  LEFT JOIN followers f ON f.creator_id = ids.creator_id
  LEFT JOIN pc ON pc.dt = ids.dt AND pc.creator_id = ids.creator_id
  LEFT JOIN lagged l ON l.dt = ids.dt AND l.creator_id = ids.creator_id
  LEFT JOIN cfactors v ON v.creator_id = ids.creator_id
)
"""


SNAPSHOT_COLS_SQL = (
    "dt, creator_id, follower_count, post_count, add_impressions, add_follows, card_impressions, card_follows, "
    "add_rate, card_rate, creator_vector"
)

PARSE_FOLLOWER_COUNTS_SQL = "WITH " + PARSED_INPUTS_SQL + """
SELECT creator_id, follower_count, following_count, updated_ms FROM followers
"""

PARSE_POST_META_SQL = "WITH " + PARSED_INPUTS_SQL + """
SELECT post_id, creator_id, post_type, post_time, visible FROM posts
"""

KEYED_CREATOR_FACTORS_SQL = "WITH " + PARSED_INPUTS_SQL + " SELECT creator_id, creator_vector FROM cfactors"

_D = DEFAULTS.today
_LO = midnight_millis(_D - dt.timedelta(days=RECENT_POST_DAYS))
_HI = midnight_millis(_D + dt.timedelta(days=1))

RECENT_ORIGINAL_POST_COUNTS_SQL = "WITH " + PARSED_INPUTS_SQL + f"""
SELECT creator_id, count(*)::BIGINT AS post_count FROM posts
WHERE creator_id IS NOT NULL AND post_type IN ({_ORIGINAL}) AND post_time > {_LO} AND post_time < {_HI}
GROUP BY creator_id
"""

POST_TYPE_MIX_SQL = "WITH " + PARSED_INPUTS_SQL + f"""
SELECT post_type, count(*)::BIGINT AS posts, count(DISTINCT creator_id)::BIGINT AS authors,
       post_type IN ({_ORIGINAL}) AS original
FROM posts WHERE post_type IS NOT NULL AND post_time > {_LO} AND post_time < {_HI}
GROUP BY post_type
"""

FACTOR_VECTOR_CHECK_SQL = """
SELECT source, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE id IS NULL OR NOT regexp_full_match(id, '-?[0-9]+'))::BIGINT AS bad_ids,
       count(*) FILTER (WHERE features IS NULL)::BIGINT AS null_vectors,
       count(*) FILTER (WHERE list_count(features) < len(features))::BIGINT AS null_elements,
       min(len(features))::INTEGER AS min_length, max(len(features))::INTEGER AS max_length
FROM (SELECT 'creator_factors' AS source, id, features FROM creator_factors
      UNION ALL SELECT 'user_factors', id, features FROM user_factors)
GROUP BY source
"""

CREATOR_FEATURE_SNAPSHOT_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + snapshot_sql("2026-03-30", "2026-03-30")
    + f" SELECT {SNAPSHOT_COLS_SQL} FROM snap"
)

CREATOR_SNAPSHOTS_BACKFILL_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + snapshot_sql("2026-03-25", "2026-03-30")
    + f" SELECT {SNAPSHOT_COLS_SQL} FROM snap"
)

USER_FEATURE_SNAPSHOT_SQL = "WITH " + PARSED_INPUTS_SQL + """
SELECT DATE '2026-03-30' AS dt, user_id, user_vector FROM ufactors
"""

ENCODE_CREATOR_FEATURES_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + snapshot_sql("2026-03-30", "2026-03-30")
    + f" SELECT creator_id, {encoded_sql()} FROM snap"
)

FEATURE_COVERAGE_REPORT_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + snapshot_sql("2026-03-30", "2026-03-30")
    + """
SELECT dt, count(*)::BIGINT AS creators,
       count(follower_count)::BIGINT AS with_followers, count(post_count)::BIGINT AS with_posts,
       count(add_rate)::BIGINT AS with_rates, count(creator_vector)::BIGINT AS with_vector,
       count(*) FILTER (WHERE follower_count IS NOT NULL AND post_count IS NOT NULL AND add_rate IS NOT NULL
                        AND creator_vector IS NOT NULL)::BIGINT AS all_four
FROM snap GROUP BY dt
"""
)

FOLLOWER_BUCKET_DISTRIBUTION_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + snapshot_sql("2026-03-30", "2026-03-30")
    + """
SELECT CASE WHEN follower_count IS NULL THEN 'missing' WHEN follower_count <= 0 THEN 'nonpositive'
            ELSE CAST(CAST(least(floor(log10(follower_count) / log10(10.0)), 6) AS BIGINT) AS VARCHAR) END AS bucket,
       count(*)::BIGINT AS creators
FROM snap GROUP BY 1
"""
)


def training_sql(end: str, with_users: bool = True, snapshots_until: str | None = None) -> str:
    """CTE ``training``: samples of the five days ending ``end`` with same-day features.

    The ``snap`` CTE it defines covers the training days, and up to ``snapshots_until`` when given.
    """
    e = dt.date.fromisoformat(end)
    first = (e - dt.timedelta(days=TRAINING_DAYS - 1)).isoformat()
    user_cols = f", {affinity_sql('u.user_vector', 's.creator_vector')} AS affinity" if with_users else ""
    user_join = "LEFT JOIN ufactors u ON u.user_id = a.user_id" if with_users else ""
    return snapshot_sql(first, snapshots_until or end) + f""",
training AS (
  SELECT a.dt, a.user_id, a.creator_id, coalesce(a.converted, 0)::INTEGER AS label,
         {encoded_sql()}
         {user_cols}
  FROM (SELECT * FROM attributed WHERE surface = 'card' AND user_id > 0
        AND dt BETWEEN DATE '{first}' AND DATE '{end}') a
  LEFT JOIN snap s ON s.dt = a.dt AND s.creator_id = a.creator_id
  {user_join}
)
"""


TRAINING_SET_5D_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + training_sql("2026-03-29")
    + " SELECT dt, user_id, creator_id, label, add_rate, card_rate, follower_buckets, post_buckets, affinity FROM training"
)

POPULAR_TRAINING_SET_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + training_sql("2026-03-29", with_users=False)
    + " SELECT dt, user_id, creator_id, label, add_rate, card_rate, follower_buckets, post_buckets FROM training"
)

FOLLOW_RATE_BY_FOLLOWER_BUCKET_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + training_sql("2026-03-29", with_users=False)
    + """
SELECT (coalesce(list_position(follower_buckets, 1.0), 0) - 1)::INTEGER AS bucket, count(*)::BIGINT AS samples,
       sum(label)::BIGINT AS positives, sum(label)::DOUBLE / count(*)::DOUBLE AS rate
FROM training GROUP BY 1
"""
)

AFFINITY_LIFT_BINS_SQL = (
    "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + training_sql("2026-03-29")
    + """
SELECT least(greatest(floor(affinity / 0.25) * 0.25, -1.0), 1.0)::DOUBLE AS band, count(*)::BIGINT AS samples,
       sum(label)::BIGINT AS positives, sum(label)::DOUBLE / count(*)::DOUBLE AS rate
FROM training GROUP BY 1
"""
)
