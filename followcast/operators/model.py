"""The follow ranker: feature layout, deterministic split, fit, scoring and evaluation.

Model inputs stay ordinary array and double columns in tables; they become an ML vector only at
the model boundary. The pipeline is a min-max scaler fitted on the training rows followed by a
binary logistic regression with an L2 penalty, so a saved model carries its own scaling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followcast.config import FOLLOWER_BUCKETS, POST_BUCKETS, RankerConfig

VECTOR_COL = "_features_vec"
SCALED_COL = "_scaled"


def feature_array(cfg: RankerConfig) -> Column:
    """The configured input columns laid out as one ``array<double>``, in order."""
    parts = []
    for c in cfg.input_cols:
        if c.endswith("_buckets"):
            parts.append(F.col(c))
        else:
            parts.append(F.array(F.col(c).cast("double")))
    return F.concat(*parts)


def slot_names(cfg: RankerConfig) -> list[str]:
    """Names of the feature slots in order: rates, follower_i, post_i, affinity."""
    names = []
    for c in cfg.input_cols:
        if c == "follower_buckets":
            names += [f"follower_{i}" for i in range(FOLLOWER_BUCKETS.size)]
        elif c == "post_buckets":
            names += [f"post_{i}" for i in range(POST_BUCKETS.size)]
        else:
            names.append(c)
    return names


def train_flag(cfg: RankerConfig, key: list[str]) -> Column:
    """True for about ``train_percent`` % of rows, decided by a hash of the row key only.

    The split does not depend on partitioning, row order or reruns.
    """
    h = F.xxhash64(*[F.col(k) for k in key], F.lit(cfg.split_seed))
    return F.pmod(h, F.lit(100)) < F.lit(cfg.train_percent)


def model_input(df: DataFrame, cfg: RankerConfig) -> DataFrame:
    return df.withColumn(VECTOR_COL, array_to_vector(feature_array(cfg)))


def fit_ranker(train: DataFrame, cfg: RankerConfig, reg_param: float | None = None) -> PipelineModel:
    """Fit scaler and logistic regression on the training rows."""
    scaler = MinMaxScaler(inputCol=VECTOR_COL, outputCol=SCALED_COL)
    lr = LogisticRegression(
        featuresCol=SCALED_COL,
        labelCol=cfg.label_col,
        maxIter=cfg.max_iter,
        regParam=cfg.reg_param if reg_param is None else reg_param,
        elasticNetParam=cfg.elastic_net,
        fitIntercept=True,
        family="binomial",
    )
    data = model_input(train, cfg).withColumn(cfg.label_col, F.col(cfg.label_col).cast("double"))
    return Pipeline(stages=[scaler, lr]).fit(data)


def score(df: DataFrame, model: PipelineModel, cfg: RankerConfig, name: str = "score") -> DataFrame:
    """Add the predicted follow probability (element 1 of the probability vector) as ``name``."""
    out = model.transform(model_input(df, cfg))
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, prob.alias(name))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def stored(model: PipelineModel, path: str) -> PipelineModel:
    """Save ``model`` at ``path`` and return the copy loaded back from storage.

    Scoring always uses a stored model: it is exactly what later jobs load, and unlike a
    freshly fitted one it carries no training summary, whose reference to the session must not
    travel with scoring tasks.
    """
    save_model(model, path)
    return load_model(path)


def scaling(model: PipelineModel) -> tuple[list[float], list[float]]:
    """Per-slot training minimum and maximum of the fitted scaler."""
    scaler = model.stages[0]
    return list(scaler.originalMin.toArray()), list(scaler.originalMax.toArray())


def closed_form_score(df: DataFrame, model: PipelineModel, cfg: RankerConfig, name: str = "score") -> DataFrame:
    """The model's follow probability written out from its parameters as a native expression.

    Each slot is scaled by the training range ((x - min) / (max - min), or 0.5 for a constant
    slot), weighted, summed with the intercept and passed through the logistic function.
    """
    lo, hi = scaling(model)
    weights, intercept = coefficients(model)
    x = feature_array(cfg)
    margin = F.lit(float(intercept))
    for i, (a, b, w) in enumerate(zip(lo, hi, weights)):
        scaled = F.lit(0.5) if b == a else (x[i] - F.lit(float(a))) / F.lit(float(b - a))
        margin = margin + F.lit(float(w)) * scaled
    return df.withColumn(name, F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def coefficients(model: PipelineModel) -> tuple[list[float], float]:
    lr = model.stages[-1]
    return list(lr.coefficients.toArray()), float(lr.intercept)
