"""Nearest neighbours of many queries with one vantage-point tree per shard of the vectors.

A tree halves its vectors by their distance to one of them. A half is skipped for a query when the
triangle inequality shows that it holds nothing nearer than what is already found; ``factor``
below one skips halves earlier, which saves work and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followcast.plans.common import table_path

#: Vectors in a shard and queries in a block, on average; a task holds one of each.
SHARD, QUERIES = 10_000, 5_000
LEAF = 128

_FOUND = "query_id long, vec_id long, score double"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of each row of ``a`` to each of ``b``, without cancellation."""
    out = np.empty((len(a), len(b)))
    step = max(1, 2_000_000 // max(1, b.size))
    for k in range(0, len(a), step):
        apart = a[k : k + step, None, :] - b[None, :, :]
        out[k : k + step] = np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))
    return out


class Nearest:
    """The ``k`` nearest ids found so far for each query, ties to the smaller id.

    With ``repeats`` an id may be offered with several vectors, of which the nearest counts.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, repeats: bool = False):
        self.query_ids, self.queries, self.repeats = query_ids, queries, repeats
        self.score = np.full((len(queries), k), np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, who: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.broadcast_to(ids, scores.shape)
        scores = np.where(ids == self.query_ids[who, None], np.inf, scores)
        ids = np.where(np.isinf(scores), np.iinfo(np.int64).max, ids)
        ids = np.concatenate([self.ids[who], ids], axis=1)
        scores = np.concatenate([self.score[who], scores], axis=1)
        if self.repeats:
            order = np.lexsort((scores, ids), axis=-1)
            ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
            again = ids[:, 1:] == ids[:, :-1]
            scores[:, 1:][again], ids[:, 1:][again] = np.inf, np.iinfo(np.int64).max
        best = np.lexsort((ids, scores), axis=-1)[:, : self.ids.shape[1]]
        self.ids[who] = np.take_along_axis(ids, best, axis=1)
        self.score[who] = np.take_along_axis(scores, best, axis=1)


def _search(ids: np.ndarray, vectors: np.ndarray, found: Nearest, who: np.ndarray, factor: float) -> None:
    """Build the tree of some vectors as far as the queries ``who`` reach into it."""
    if len(ids) <= LEAF:
        found.offer(who, ids, _distances(found.queries[who], vectors))
        return
    point = vectors[:1]
    apart = _distances(point, vectors)[0]
    order = np.argsort(apart, kind="stable")
    near, far = order[: len(ids) // 2], order[len(ids) // 2 :]
    reach, begin = apart[near[-1]], apart[far[0]]
    own = _distances(found.queries[who], point)[:, 0]
    first = own - reach < begin - own
    for half, mine, gap in ((near, first, own - reach), (far, ~first, begin - own), (near, ~first, own - reach), (far, first, begin - own)):
        # Rounding must not hide a neighbour that is exactly as far as the bound.
        bound = factor * found.score[who, -1] + 1e-9 * (1 + own)
        open_ = mine & (gap <= bound)
        if open_.any():
            _search(ids[half], vectors[half], found, who[open_], factor)


def _only_reachable(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Leave out repeated rows, and copies of a vector that more than ``k`` smaller ids have: no result can hold them."""
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.concatenate([[True], same[order][1:] != same[order][:-1]])
    new = first | np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
    order, first = order[new], first[new]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[place <= k]


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with finite components, not all zero."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0))
        .select(F.col("vec_id").cast("long"), parts.alias("embedding"))
        .withColumn("dims", F.size("embedding"))
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need ``vec_id`` and ``embedding`` (numbers); other columns are ignored. A query never
    finds its own id. With ``factor`` 1 the result is exact; ties go to the smaller id. Null or zero
    vectors and those with null or non-finite components take no part, and vectors of different
    lengths don't meet. Of queries that share an id, the one with the smallest vector counts; of
    candidates that share one, the nearest. A query with fewer candidates than ``k`` finds them all.

    Vectors are dealt into shards, queries into blocks, and every pair of them is one task.
    """
    vectors = _usable(vectors)
    queries = _usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = queries.withColumn("dims", F.size("embedding"))
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // QUERIES))
    dealt = F.xxhash64("vec_id")
    key = ["dims", "shard", "block"]
    left = vectors.withColumns(
        {"shard": F.pmod(dealt, F.lit(shards)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    right = queries.withColumns(
        {"shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))), "block": F.pmod(dealt, F.lit(blocks)).cast("int")}
    )

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)}
        if len(shard) and len(asked):
            ids, values = arrays(shard)
            keep = _only_reachable(ids, values, k)
            found = Nearest(*arrays(asked), k, repeats=len(np.unique(ids[keep])) < len(keep))
            _search(ids[keep], values[keep], found, np.arange(len(asked)), factor)
            row, place = np.nonzero(np.isfinite(found.score))
            out = {"query_id": found.query_ids[row], "vec_id": found.ids[row, place], "score": found.score[row, place]}
        return pa.table(out)

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, _FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings to each one whose id is divisible by 100, searched exactly."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
