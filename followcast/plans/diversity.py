"""Follow lists in which similar creators do not crowd each other out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.config import DEFAULTS, FOLLOW_RANKER, TOP_K, as_date
from followcast.functions.columns import creator_of_token
from followcast.operators import features as fx
from followcast.operators import model as mdl
from followcast.operators.nearest import filled
from followcast.plans.common import Outputs
from followcast.plans.features import creator_factors
from followcast.plans.graph import merge_candidate_lists
from followcast.plans.model import saved_model
from followcast.plans.ranking import current_features
from followcast.sources.factors import require_uniform_lengths
from followcast.sources.sinks import materialize

#: How much of the likeness to a creator already placed is taken off a candidate's value.
LIKENESS_WEIGHT = 0.5


def place_diverse(scores: np.ndarray, vectors: np.ndarray, k: int, weight: float) -> tuple[list[int], list[float]]:
    """Positions of the ``k`` candidates placed, in order, and their values when placed.

    Candidates come in the order that settles equal values. A vector of zeros is like no other.
    """
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)
    relevance, likeness = scores / scores.max(), np.zeros(len(scores))
    left = np.ones(len(scores), bool)
    placed, values = [], []
    for rank in range(min(k, len(scores))):
        value = np.where(left, relevance - weight * likeness, -np.inf)
        best = int(value.argmax())
        placed.append(best)
        values.append(float(value[best]))
        left[best] = False
        # Added up row by row, so that equal vectors are equally alike.
        near = (units * units[best]).sum(axis=1)
        likeness = near if rank == 0 else np.maximum(likeness, near)
    return placed, values


def diverse_lists(scored: DataFrame, k: int = TOP_K, weight: float = LIKENESS_WEIGHT) -> DataFrame:
    """Each user's ``k`` places: ``user_id, rank, creator_id, score, value``; see :func:`diverse_top50`.

    ``scored`` has one row per ``user_id, creator_id`` with a ``score`` above 0 and a ``vector`` or null. A
    user's candidates meet in one row, as they do in the lists that they come from.
    """
    items = F.array_sort(F.collect_list(F.struct("creator_id", "score", filled("vector").alias("vector"))))
    lists = scored.groupBy("user_id").agg(items.alias("items"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for user, ids, scores, vectors in batch.itertuples(index=False, name=None):
                width = max((len(v) for v in vectors if v is not None), default=1)
                rows = np.stack([np.zeros(width) if v is None else v for v in vectors])
                placed, values = place_diverse(np.asarray(scores), rows, k, weight)
                yield pd.DataFrame({
                    "user_id": user, "rank": np.arange(1, len(placed) + 1), "creator_id": ids[placed],
                    "score": scores[placed], "value": values,
                })

    columns = lists.select("user_id", "items.creator_id", "items.score", "items.vector")
    return columns.mapInPandas(place, "user_id long, rank int, creator_id long, score double, value double")


def diverse_top50(
    spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.today, k: int = TOP_K, weight: float = LIKENESS_WEIGHT
) -> DataFrame:
    """Each user's ``k`` best new creators by the saved ranker, chosen so that they differ from each other.

    Candidates are those of :func:`merge_candidate_lists` on the day before ``day``. Places are filled one after
    the other, each by the candidate of highest ``value``: its score as a share of the user's highest, less
    ``weight`` times its highest cosine similarity to a creator already placed. Equal values go by creator id.
    """
    day = as_date(day)
    merged = merge_candidate_lists(spark, data_dir, day - dt.timedelta(days=1))
    candidates = merged.select("user_id", F.explode(F.split("tokens", ",")).alias("token"))
    candidates = candidates.select("user_id", creator_of_token("token").alias("creator_id"))
    creators, users = current_features(spark, data_dir, day)
    vectors = creator_factors(spark, data_dir).select("creator_id", F.col("creator_vector").alias("vector"))
    require_uniform_lengths((creators, "creator_vector"), (users, "user_vector"), (vectors, "vector"))
    features = fx.join_features(candidates, creators, users, by_day=False, keep=["user_id", "creator_id"])
    scored = mdl.score(features, saved_model(spark, data_dir, day), FOLLOW_RANKER).select("user_id", "creator_id", "score")
    lists = diverse_lists(scored.join(vectors, "creator_id", "left"), k, weight)
    return materialize(lists, Outputs(spark, data_dir).path("diverse_top50"))
