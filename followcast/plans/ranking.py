"""Candidate jobs: exploding recalled lists, current features, scoring, top-k lists and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.config import DEFAULTS, FOLLOW_RANKER, POPULAR_RANKER, TOP_K, as_date
from followcast.functions.columns import affinity, creator_of_token, nonempty_tokens
from followcast.operators import attribution as attr
from followcast.operators import features as fx
from followcast.operators import model as mdl
from followcast.operators.ranking import pack_ranked, top_k_per_user
from followcast.plans.common import Inputs, Outputs
from followcast.plans.features import (
    PARSED_INPUTS_SQL,
    training_sql,
    affinity_sql,
    build_creator_snapshots,
    build_user_snapshots,
    creator_factors,
    encoded_sql,
    snapshot_sql,
    training_set_5d,
    user_factors,
)
from followcast.plans.model import saved_model
from followcast.plans.stats import TAGGED_ACTIONS_SQL
from followcast.sources.factors import explode_candidates as explode
from followcast.sources.factors import require_uniform_lengths
from followcast.sources.sinks import materialize, read_tsv, write_tsv

SCORED_COLS = [
    "user_id",
    "token",
    "add_rate",
    "card_rate",
    "follower_buckets",
    "post_buckets",
    "affinity",
    "score",
]
RANKED_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("result", T.StringType())])


def explode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty candidate token with its 1-based position and creator id."""
    return explode(Inputs(spark, data_dir).candidates())


def candidate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty token occurrence of each user's pooled lists: user_id, token, creator_id."""
    return explode(Inputs(spark, data_dir).candidates(), keep_source=False).select("user_id", "token", "creator_id")


def user_creator_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding affinity for every distinct user-creator pair among the recalled candidates."""
    pairs = candidate_tokens(spark, data_dir).select("user_id", "creator_id").distinct()
    creators, users = creator_factors(spark, data_dir), user_factors(spark, data_dir)
    require_uniform_lengths((creators, "creator_vector"), (users, "user_vector"))
    joined = pairs.join(creators, "creator_id", "left").join(users, "user_id", "left")
    return joined.select("user_id", "creator_id", affinity("user_vector", "creator_vector").alias("affinity"))


def current_features(spark: SparkSession, data_dir: str, day: dt.date, with_users: bool = True) -> tuple[DataFrame, DataFrame | None]:
    creators = build_creator_snapshots(spark, data_dir, day, day)
    users = build_user_snapshots(spark, data_dir, day, day) if with_users else None
    return creators, users


def scoring_features_current(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Model inputs for every candidate token from the snapshots of ``day``, matched by id only."""
    day = as_date(day)
    creators, users = current_features(spark, data_dir, day)
    require_uniform_lengths((creators, "creator_vector"), (users, "user_vector"))
    rows = candidate_tokens(spark, data_dir)
    return fx.join_features(rows, creators, users, by_day=False, keep=["user_id", "token", "creator_id"])


def score_candidates(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Score every candidate token with the saved ranker."""
    features = scoring_features_current(spark, data_dir, day)
    model = saved_model(spark, data_dir, day)
    return mdl.score(features, model, FOLLOW_RANKER).select(*SCORED_COLS, "creator_id")


def rerank(spark: SparkSession, data_dir: str, day: dt.date, k: int = TOP_K, audit: bool = True) -> tuple[DataFrame, DataFrame]:
    """Scored candidates and each user's ranked list. With ``audit`` the scores are stored first and
    ranked as stored, so the audit and the lists see the same scores."""
    out = Outputs(spark, data_dir)
    scored = score_candidates(spark, data_dir, day)
    if audit:
        scored = materialize(scored, out.path("rerank_score_audit"))
    ranked = pack_ranked(top_k_per_user(scored, k))
    ranked_path = out.path("ranked_tsv")
    write_tsv(ranked.select("user_id", "result"), ranked_path)
    return scored, read_tsv(spark, ranked_path, RANKED_SCHEMA)


def rerank_candidates_top50(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Score every user's recalled creators with the saved ranker and keep each user's 50 best.

    All of a user's lists are pooled; empty tokens are dropped, repeats, self-candidates and
    already-followed creators stay. Features come from the snapshots of ``day`` matched by id.
    The result joins the best tokens with commas, highest score first, ties by creator id then
    token text, and is written as headerless ``user<TAB>list`` text.
    """
    _, ranked = rerank(spark, data_dir, as_date(day), audit=False)
    return ranked


def rerank_score_audit(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Every scored candidate token with the model inputs it was scored on, written beside the ranked lists."""
    scored, _ = rerank(spark, data_dir, as_date(day), audit=True)
    return scored.select(*SCORED_COLS)


def top50_by_affinity(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Baseline lists: each user's ``k`` candidate tokens with the highest embedding affinity."""
    rows = candidate_tokens(spark, data_dir)
    creators, users = creator_factors(spark, data_dir), user_factors(spark, data_dir)
    require_uniform_lengths((creators, "creator_vector"), (users, "user_vector"))
    joined = rows.join(creators, "creator_id", "left").join(users, "user_id", "left")
    scored = joined.select("user_id", "token", "creator_id", affinity("user_vector", "creator_vector").alias("score"))
    ranked = pack_ranked(top_k_per_user(scored, k))
    path = Outputs(spark, data_dir).path("affinity_ranked_tsv")
    write_tsv(ranked.select("user_id", "result"), path)
    return read_tsv(spark, path, RANKED_SCHEMA)


def rank_popular_creators(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today, k: int = TOP_K
) -> DataFrame:
    """One non-personalised ranking of the creator pool by the popular ranker's follow probability."""
    day = as_date(day)
    creators, _ = current_features(spark, data_dir, day, with_users=False)
    pool = Inputs(spark, data_dir).creator_pool().select("creator_id")
    rows = fx.join_features(pool, creators, None, by_day=False, keep=["creator_id"])
    model = saved_model(spark, data_dir, day, popular=True)
    scored = mdl.score(rows, model, POPULAR_RANKER)
    best = scored.orderBy(F.desc("score"), F.asc("creator_id")).limit(k)
    path = Outputs(spark, data_dir).path("popular_ranked")
    out = materialize(best.select("creator_id", "score"), path)
    # At most k rows: numbering them in one task is bounded by k.
    w = Window.orderBy(F.desc("score"), F.asc("creator_id"))
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "creator_id", "score")


def candidate_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recall source: lists, empty lists, tokens, empty pieces, repeats, self-candidates, long lists."""
    c = Inputs(spark, data_dir).candidates()
    tokens = nonempty_tokens("tokens")
    creators = F.transform(tokens, lambda t: creator_of_token(t))
    pieces = F.when(F.col("tokens").isNotNull(), F.size(F.split(F.col("tokens"), ","))).otherwise(F.lit(0))
    per_row = c.select(
        "recall_source",
        F.size(tokens).alias("n"),
        (pieces - F.size(tokens)).alias("empty_pieces"),
        (F.size(tokens) - F.size(F.array_distinct(creators))).alias("repeats"),
        F.size(F.filter(creators, lambda x: x == F.col("user_id"))).alias("selfs"),
    )
    return per_row.groupBy("recall_source").agg(
        F.count(F.lit(1)).cast("long").alias("lists"),
        F.count(F.when(F.col("n") == 0, 1)).cast("long").alias("empty_lists"),
        F.sum("n").cast("long").alias("tokens"),
        F.sum("empty_pieces").cast("long").alias("empty_tokens"),
        F.sum("repeats").cast("long").alias("repeated_tokens"),
        F.sum("selfs").cast("long").alias("self_tokens"),
        F.count(F.when(F.col("n") > TOP_K, 1)).cast("long").alias("long_lists"),
    )


def follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, creator_id) pairs with a follow on any day; unfollows are ignored."""
    f = attr.follow_events(Inputs(spark, data_dir).actions())
    return f.where(F.col("user_id").isNotNull() & F.col("creator_id").isNotNull()).select("user_id", "creator_id").distinct()


def followed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with any: distinct candidate creators and how many of them the user already follows."""
    cands = candidate_tokens(spark, data_dir).select("user_id", "creator_id").distinct()
    follows = follow_pairs(spark, data_dir).withColumn("followed", F.lit(1))
    joined = cands.join(follows, ["user_id", "creator_id"], "left")
    per_user = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.count("followed").cast("long").alias("followed"),
    )
    return per_user.where(F.col("followed") > 0)


def ranked_list_audit(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Per user's final list: slots, self-candidates, already-followed creators and repeated creators."""
    ranked = rerank_candidates_top50(spark, data_dir, day)
    items = ranked.select("user_id", F.posexplode(F.split("result", ",")).alias("pos", "token")).withColumn(
        "creator_id", creator_of_token("token")
    )
    follows = follow_pairs(spark, data_dir).withColumn("followed", F.lit(1))
    joined = items.join(follows, ["user_id", "creator_id"], "left")
    per_user = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("slots"),
        F.count(F.when(F.col("creator_id") == F.col("user_id"), 1)).cast("long").alias("self_slots"),
        F.count("followed").cast("long").alias("followed_slots"),
        F.countDistinct("creator_id").cast("long").alias("_distinct"),
    )
    return per_user.select(
        "user_id", "slots", "self_slots", "followed_slots", (F.col("slots") - F.col("_distinct")).alias("repeated_slots")
    )


def _slots(rows: DataFrame) -> DataFrame:
    return rows.select(F.posexplode(mdl.feature_array(FOLLOW_RANKER)).alias("slot", "value"))


def feature_drift_psi(
    spark: SparkSession,
    data_dir: str,
    end: dt.date | str = DEFAULTS.log_end,
    day: dt.date | str = DEFAULTS.today,
    bins: int = 10,
    floor: float = 0.0001,
) -> DataFrame:
    """Population stability index of each model input slot, training rows versus today's candidates.

    One-hot slots use two bins (0 and 1); other slots use ``bins`` equal-width bins over the
    training range, values outside it going to the end bins. Shares are floored at ``floor``.
    """
    ref = _slots(training_set_5d(spark, data_dir, end))
    cur = _slots(scoring_features_current(spark, data_dir, day))
    onehot = set(range(2, 19))
    ranges = ref.groupBy("slot").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))

    def binned(df: DataFrame) -> DataFrame:
        # One row per slot (20): a bounded table, broadcast to every task.
        j = df.join(F.broadcast(ranges), "slot", "left")
        norm = F.lit(float(bins)) / (F.col("hi") - F.col("lo"))
        cont = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) * norm), F.lit(0)), F.lit(bins - 1))
        )
        b = F.when(F.col("slot").isin(list(onehot)), F.col("value").cast("int")).otherwise(cont.cast("int"))
        return j.select("slot", b.alias("bin"))

    def shares(df: DataFrame, name: str) -> DataFrame:
        counts = binned(df).groupBy("slot", "bin").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("slot").agg(F.sum("n").alias("total"))
        return counts.join(totals, "slot").select("slot", "bin", (F.col("n") / F.col("total")).alias(name))

    both = shares(ref, "p").join(shares(cur, "q"), ["slot", "bin"], "full")
    p = F.greatest(F.coalesce(F.col("p"), F.lit(0.0)), F.lit(floor))
    q = F.greatest(F.coalesce(F.col("q"), F.lit(0.0)), F.lit(floor))
    return both.groupBy("slot").agg(F.sum((q - p) * F.log(q / p)).alias("psi")).select(
        F.col("slot").cast("int").alias("slot"), "psi"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


TOKENS_SQL = """
tokens AS (
  SELECT user_id, recall_source, pos::INTEGER AS pos, token,
         TRY_CAST(split_part(token, ':', 1) AS BIGINT) AS creator_id
  FROM (
    SELECT user_id, recall_source, token, row_number() OVER (PARTITION BY user_id, recall_source ORDER BY i) AS pos
    FROM (
      SELECT user_id, recall_source, unnest(string_split(tokens, ',')) AS token,
             unnest(range(1, len(string_split(tokens, ',')) + 1)) AS i
      FROM candidate_lists WHERE tokens IS NOT NULL
    ) WHERE token <> ''
  )
)
"""

EXPLODE_CANDIDATES_SQL = "WITH " + TOKENS_SQL + " SELECT user_id, recall_source, pos, token, creator_id FROM tokens"

USER_CREATOR_AFFINITY_SQL = "WITH " + TOKENS_SQL + "," + PARSED_INPUTS_SQL + f"""
SELECT p.user_id, p.creator_id, {affinity_sql('u.user_vector', 'c.creator_vector')} AS affinity
FROM (SELECT DISTINCT user_id, creator_id FROM tokens) p
LEFT JOIN cfactors c ON c.creator_id = p.creator_id
LEFT JOIN ufactors u ON u.user_id = p.user_id
"""

SCORING_FEATURES_CURRENT_SQL = (
    "WITH " + TOKENS_SQL + "," + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + snapshot_sql("2026-03-30", "2026-03-30")
    + f"""
SELECT t.user_id, t.token, t.creator_id, {encoded_sql()},
       {affinity_sql('u.user_vector', 's.creator_vector')} AS affinity
FROM tokens t
LEFT JOIN snap s ON s.creator_id = t.creator_id
LEFT JOIN ufactors u ON u.user_id = t.user_id
"""
)

TOP50_BY_AFFINITY_SQL = "WITH " + TOKENS_SQL + "," + PARSED_INPUTS_SQL + f""",
scored AS (
  SELECT t.user_id, t.token, t.creator_id, {affinity_sql('u.user_vector', 'c.creator_vector')} AS score
  FROM tokens t LEFT JOIN cfactors c ON c.creator_id = t.creator_id LEFT JOIN ufactors u ON u.user_id = t.user_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, creator_id, token) AS rk FROM scored
)
SELECT user_id, string_agg(token, ',' ORDER BY rk) AS result FROM ranked WHERE rk <= 50 GROUP BY user_id
"""

CANDIDATE_LIST_PROFILE_SQL = "WITH " + TOKENS_SQL + """,
per_row AS (
  SELECT c.recall_source, c.user_id, c.tokens,
         coalesce(len(string_split(c.tokens, ',')), 0) AS pieces,
         (SELECT count(*) FROM tokens t WHERE t.user_id = c.user_id AND t.recall_source = c.recall_source) AS n,
         (SELECT count(DISTINCT t.creator_id) FROM tokens t WHERE t.user_id = c.user_id AND t.recall_source = c.recall_source) AS d,
         (SELECT count(*) FROM tokens t WHERE t.user_id = c.user_id AND t.recall_source = c.recall_source
                                        AND t.creator_id = c.user_id) AS s
  FROM candidate_lists c
)
SELECT recall_source, count(*)::BIGINT AS lists, count(*) FILTER (WHERE n = 0)::BIGINT AS empty_lists,
       sum(n)::BIGINT AS tokens, sum(CASE WHEN tokens IS NULL THEN 0 ELSE pieces - n END)::BIGINT AS empty_tokens,
       sum(n - d)::BIGINT AS repeated_tokens, sum(s)::BIGINT AS self_tokens,
       count(*) FILTER (WHERE n > 50)::BIGINT AS long_lists
FROM per_row GROUP BY recall_source
"""

FOLLOWED_CANDIDATES_SQL = "WITH " + TOKENS_SQL + "," + TAGGED_ACTIONS_SQL + """,
cands AS (SELECT DISTINCT user_id, creator_id FROM tokens),
fpairs AS (SELECT DISTINCT user_id, creator_id FROM tagged WHERE role = 'follow' AND user_id IS NOT NULL AND creator_id IS NOT NULL)
SELECT c.user_id, count(*)::BIGINT AS candidates, count(f.user_id)::BIGINT AS followed
FROM cands c LEFT JOIN fpairs f ON f.user_id = c.user_id AND f.creator_id = c.creator_id
GROUP BY c.user_id HAVING count(f.user_id) > 0
"""

_FEATURES_SQL = "list_concat([add_rate, card_rate], follower_buckets, post_buckets, [affinity])"

FEATURE_DRIFT_PSI_SQL = (
    "WITH " + TOKENS_SQL + "," + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + ","
    + training_sql("2026-03-29", snapshots_until="2026-03-30")
    + """,
snap_today AS (SELECT * FROM snap WHERE dt = DATE '2026-03-30'),
current AS (
  SELECT t.user_id, """ + encoded_sql() + """,
         """ + affinity_sql("u.user_vector", "s.creator_vector") + """ AS affinity
  FROM tokens t LEFT JOIN snap_today s ON s.creator_id = t.creator_id LEFT JOIN ufactors u ON u.user_id = t.user_id
),
ref_vals AS (
  SELECT unnest(range(0, 20)) AS slot, unnest(""" + _FEATURES_SQL + """) AS value FROM training
),
cur_vals AS (
  SELECT unnest(range(0, 20)) AS slot, unnest(""" + _FEATURES_SQL + """) AS value FROM current
),
ranges AS (SELECT slot, min(value) AS lo, max(value) AS hi FROM ref_vals GROUP BY slot),
binned AS (
  SELECT 'p' AS side, v.slot,
         CASE WHEN v.slot BETWEEN 2 AND 18 THEN CAST(v.value AS INTEGER)
              WHEN r.hi = r.lo THEN 0
              ELSE least(greatest(floor((v.value - r.lo) * (10.0 / (r.hi - r.lo))), 0), 9) END AS bin
  FROM ref_vals v JOIN ranges r USING (slot)
  UNION ALL
  SELECT 'q', v.slot,
         CASE WHEN v.slot BETWEEN 2 AND 18 THEN CAST(v.value AS INTEGER)
              WHEN r.hi = r.lo THEN 0
              ELSE least(greatest(floor((v.value - r.lo) * (10.0 / (r.hi - r.lo))), 0), 9) END
  FROM cur_vals v JOIN ranges r USING (slot)
),
shares AS (
  SELECT side, slot, bin, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY side, slot) AS share
  FROM binned GROUP BY side, slot, bin
),
paired AS (
  SELECT coalesce(p.slot, q.slot) AS slot,
         greatest(coalesce(p.share, 0.0), 0.0001) AS p, greatest(coalesce(q.share, 0.0), 0.0001) AS q
  FROM (SELECT * FROM shares WHERE side = 'p') p
  FULL OUTER JOIN (SELECT * FROM shares WHERE side = 'q') q ON p.slot = q.slot AND p.bin = q.bin
)
SELECT slot::INTEGER AS slot, sum((q - p) * ln(q / p)) AS psi FROM paired GROUP BY slot
"""
)


def candidate_recall_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recall source: of the creators its users followed in the log, how many the source recalled.

    A followed pair (user, creator) counts for a source when the user has a list from that
    source; it is covered when the creator is among that list's tokens.
    """
    c = Inputs(spark, data_dir).candidates()
    listed = explode(c).select("user_id", "recall_source", "creator_id").distinct().withColumn("covered", F.lit(1))
    users = c.select("user_id", "recall_source").distinct()
    follows = follow_pairs(spark, data_dir)
    pairs = follows.join(users, "user_id").join(listed, ["user_id", "recall_source", "creator_id"], "left")
    out = pairs.groupBy("recall_source").agg(
        F.count(F.lit(1)).cast("long").alias("followed_pairs"),
        F.count("covered").cast("long").alias("covered_pairs"),
    )
    return out.select(
        "recall_source", "followed_pairs", "covered_pairs",
        (F.col("covered_pairs") / F.col("followed_pairs")).alias("coverage"),
    )


CANDIDATE_RECALL_COVERAGE_SQL = "WITH " + TOKENS_SQL + "," + TAGGED_ACTIONS_SQL + """,
fpairs AS (SELECT DISTINCT user_id, creator_id FROM tagged WHERE role = 'follow' AND user_id IS NOT NULL AND creator_id IS NOT NULL),
users AS (SELECT DISTINCT user_id, recall_source FROM candidate_lists),
listed AS (SELECT DISTINCT user_id, recall_source, creator_id FROM tokens)
SELECT u.recall_source, count(*)::BIGINT AS followed_pairs, count(l.creator_id)::BIGINT AS covered_pairs,
       count(l.creator_id)::DOUBLE / count(*)::DOUBLE AS coverage
FROM fpairs f JOIN users u ON u.user_id = f.user_id
LEFT JOIN listed l ON l.user_id = f.user_id AND l.recall_source = u.recall_source AND l.creator_id = f.creator_id
GROUP BY u.recall_source
"""


def recall_source_rank_share(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today) -> DataFrame:
    """Per recall source: how many final top-50 slots hold a token from that source's list.

    A slot is credited to every source whose list for that user contains the slot's exact token;
    ``exclusive_slots`` counts slots no other source could have supplied, and ``share`` is
    ``slots`` over all final slots (shares can add up to more than 1).
    """
    ranked = rerank_candidates_top50(spark, data_dir, day)
    slots = ranked.select("user_id", F.posexplode(F.split("result", ",")).alias("pos", "token"))
    sources = explode(Inputs(spark, data_dir).candidates()).select("user_id", "recall_source", "token").distinct()
    credited = slots.join(sources, ["user_id", "token"])
    per_slot = credited.groupBy("user_id", "pos").agg(F.count(F.lit(1)).alias("_sources"))
    total = slots.select(F.count(F.lit(1)).cast("double")).scalar()
    out = credited.join(per_slot, ["user_id", "pos"]).groupBy("recall_source").agg(
        F.count(F.lit(1)).cast("long").alias("slots"),
        F.count(F.when(F.col("_sources") == 1, 1)).cast("long").alias("exclusive_slots"),
    )
    return out.select("recall_source", "slots", "exclusive_slots", (F.col("slots") / total).alias("share"))
