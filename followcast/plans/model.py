"""Model jobs: feature layout, split, scaling, training, evaluation and inspection of the rankers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.feature import MinMaxScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.config import DEFAULTS, FOLLOW_RANKER, POPULAR_RANKER, RankerConfig, as_date
from followcast.operators import model as mdl
from followcast.operators.ordering import exact_auc, global_row_number
from followcast.plans.common import Outputs
from followcast.plans.features import PARSED_INPUTS_SQL, TRAINING_KEY, build_training_set, training_sql
from followcast.plans.stats import TAGGED_ACTIONS_SQL
from followcast.sources.sinks import materialize, path_exists

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


def model_path(spark: SparkSession, data_dir: str, popular: bool = False) -> str:
    return Outputs(spark, data_dir).path("models", "popular_ranker" if popular else "follow_ranker")


def _training(spark: SparkSession, data_dir: str, end: dt.date, popular: bool) -> DataFrame:
    return build_training_set(spark, data_dir, end, with_users=not popular)


def split_rows(rows: DataFrame, cfg: RankerConfig = FOLLOW_RANKER) -> DataFrame:
    return rows.withColumn("is_train", mdl.train_flag(cfg, TRAINING_KEY))


class Fit:
    """A ranker fitted on the training split, saved at ``path`` and loaded back for scoring.

    ``fitted`` is the in-memory model returned by the fit, ``model`` its stored copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        end: dt.date,
        popular: bool,
        path: str | None = None,
        reg_param: float | None = None,
    ):
        self.cfg = POPULAR_RANKER if popular else FOLLOW_RANKER
        self.rows = split_rows(_training(spark, data_dir, end, popular), self.cfg)
        self.fitted = mdl.fit_ranker(self.rows.where("is_train"), self.cfg, reg_param)
        self.path = path or Outputs(spark, data_dir).path("models", "scratch", uuid.uuid4().hex)
        self.model = mdl.stored(self.fitted, self.path)

    def scored(self) -> DataFrame:
        return mdl.score(self.rows, self.model, self.cfg)


def _report(spark: SparkSession, fit: Fit) -> DataFrame:
    test = fit.scored().where(~F.col("is_train"))
    auc = exact_auc(test, "score", "label").select("auc")
    counts = fit.rows.agg(
        F.count(F.when(F.col("is_train"), 1)).cast("long").alias("train_rows"),
        F.count(F.when(~F.col("is_train"), 1)).cast("long").alias("test_rows"),
    )
    c = counts.first()
    a = auc.first()
    return spark.createDataFrame([(c["train_rows"], c["test_rows"], a["auc"] if a else None)], REPORT_SCHEMA)


def train_ranker(spark: SparkSession, data_dir: str, end: dt.date, popular: bool = False) -> DataFrame:
    """Fit on the training split, save the model (replacing any earlier one), report held-out AUC."""
    fit = Fit(spark, data_dir, end, popular, path=model_path(spark, data_dir, popular))
    return _report(spark, fit)


def train_follow_ranker(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Fit the follow ranker on the five-day training set, save it, and report held-out AUC."""
    return train_ranker(spark, data_dir, as_date(end))


def train_popular_ranker(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Fit the creator-features-only ranker, save it, and report held-out AUC."""
    return train_ranker(spark, data_dir, as_date(end), popular=True)


def saved_model(spark: SparkSession, data_dir: str, day: dt.date, popular: bool = False):
    """Load the saved ranker to rank ``day`` with.

    When none has been saved yet, one is trained on the window that ends the day before, so it
    has seen nothing of the day it ranks.
    """
    path = model_path(spark, data_dir, popular)
    if not path_exists(spark, f"{path}/metadata"):
        train_ranker(spark, data_dir, day - dt.timedelta(days=1), popular)
    return mdl.load_model(path)


def assemble_features(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Each training row's model inputs as one 20-value array in the configured slot order."""
    rows = _training(spark, data_dir, as_date(end), popular=False)
    return rows.select(*TRAINING_KEY, "label", mdl.feature_array(FOLLOW_RANKER).alias("features"))


def train_test_split(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Deterministic 80/20 split of the training set, decided by the row key only."""
    rows = _training(spark, data_dir, as_date(end), popular=False)
    return split_rows(rows).select(*TRAINING_KEY, "is_train")


def min_max_scale(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Every feature slot rescaled to [0, 1] by its range over all rows (constant slots give 0.5)."""
    rows = assemble_features(spark, data_dir, end).withColumn("_v", array_to_vector("features"))
    scaled = MinMaxScaler(inputCol="_v", outputCol="_s").fit(rows).transform(rows)
    return scaled.select(*TRAINING_KEY, "label", vector_to_array("_s").alias("scaled"))


def score_training_set(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """The fitted ranker's follow probability for every training-set row, with its split."""
    fit = Fit(spark, data_dir, as_date(end), popular=False)
    return fit.scored().select(
        *TRAINING_KEY, "label", F.when(F.col("is_train"), "train").otherwise("test").alias("split"), "score"
    )


def score_with_reloaded_model(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Scores of the in-memory fitted ranker next to those of its saved and reloaded copy.

    ``score_fitted`` is computed from the parameters of the model held in memory (scaler
    ranges, weights and intercept); ``score_loaded`` is the reloaded pipeline's own output.
    """
    fit = Fit(spark, data_dir, as_date(end), popular=False, path=model_path(spark, data_dir))
    first = mdl.closed_form_score(fit.rows, fit.fitted, fit.cfg, "score_fitted")
    loaded = mdl.load_model(model_path(spark, data_dir))
    both = mdl.score(first, loaded, fit.cfg, "score_loaded")
    return both.select(*TRAINING_KEY, "score_fitted", "score_loaded")


def ranker_coefficients(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """The fitted ranker's weight per scaled input slot, plus the intercept."""
    fit = Fit(spark, data_dir, as_date(end), popular=False)
    weights, intercept = mdl.coefficients(fit.fitted)
    names = mdl.slot_names(fit.cfg) + ["intercept"]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame([(n, float(w)) for n, w in zip(names, [*weights, intercept])], schema)


def auc_by_day(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Held-out AUC of the fitted ranker for each day of the training window."""
    fit = Fit(spark, data_dir, as_date(end), popular=False)
    test = fit.scored().where(~F.col("is_train"))
    return exact_auc(test, "score", "label", groups=["dt"])


def affinity_auc(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """How well embedding affinity alone separates followed from unfollowed card impressions."""
    rows = _training(spark, data_dir, as_date(end), popular=False)
    return exact_auc(rows, "affinity", "label")


def calibration_by_score_decile(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Mean predicted score and observed follow rate per score decile of the held-out rows."""
    fit = Fit(spark, data_dir, as_date(end), popular=False)
    test = materialize(
        fit.scored().where(~F.col("is_train")).select(*TRAINING_KEY, "label", "score"),
        Outputs(spark, data_dir).path("scratch", "calibration_test_rows"),
    )
    numbered = global_row_number(test, ["score", *TRAINING_KEY], "i")
    n = test.count()
    decile = F.ceil(F.lit(10.0) * F.col("i") / F.lit(float(n))).cast("int")
    return numbered.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("follow_rate"),
    )


def tune_reg_param(spark: SparkSession, data_dir: str, end: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """Held-out AUC of the ranker for each L2 penalty strength, on the same split."""
    end = as_date(end)
    rows = split_rows(_training(spark, data_dir, end, popular=False))
    results = []
    for reg in DEFAULTS.reg_params:
        fitted = mdl.fit_ranker(rows.where("is_train"), FOLLOW_RANKER, reg)
        model = mdl.stored(fitted, Outputs(spark, data_dir).path("models", "scratch", uuid.uuid4().hex))
        test = mdl.score(rows.where(~F.col("is_train")), model, FOLLOW_RANKER)
        a = exact_auc(test, "score", "label").first()
        results.append((float(reg), a["auc"] if a else None))
    schema = T.StructType([T.StructField("reg_param", T.DoubleType()), T.StructField("auc", T.DoubleType())])
    return spark.createDataFrame(results, schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TRAINING_CTES = "WITH " + TAGGED_ACTIONS_SQL + "," + PARSED_INPUTS_SQL + "," + training_sql("2026-03-29")
_FEATURES = "list_concat([add_rate, card_rate], follower_buckets, post_buckets, [affinity])"

ASSEMBLE_FEATURES_SQL = _TRAINING_CTES + f"""
SELECT dt, user_id, creator_id, label, {_FEATURES} AS features FROM training
"""

MIN_MAX_SCALE_SQL = _TRAINING_CTES + f""",
assembled AS (SELECT dt, user_id, creator_id, label, {_FEATURES} AS f FROM training),
vals AS (SELECT unnest(range(1, 21)) AS i, unnest(f) AS v FROM assembled),
ranges AS (
  SELECT list(lo ORDER BY i) AS lo, list(hi ORDER BY i) AS hi
  FROM (SELECT i, min(v) AS lo, max(v) AS hi FROM vals GROUP BY i)
)
SELECT dt, user_id, creator_id, label,
       list_transform(range(1, 21), lambda i: CASE WHEN hi[i] = lo[i] THEN 0.5
                                                   ELSE (f[i] - lo[i]) / (hi[i] - lo[i]) END) AS scaled
FROM assembled, ranges
"""

AFFINITY_AUC_SQL = _TRAINING_CTES + """,
ranked AS (
  SELECT label,
         rank() OVER (ORDER BY affinity) + (count(*) OVER (PARTITION BY affinity) - 1) / 2.0 AS r
  FROM training
),
sums AS (
  SELECT count(*)::BIGINT AS rows, sum(label)::BIGINT AS positives,
         sum(CASE WHEN label = 1 THEN r ELSE 0 END) AS rank_sum FROM ranked
)
SELECT rows, positives,
       CASE WHEN positives > 0 AND rows > positives
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * (rows - positives)) END AS auc
FROM sums
"""
