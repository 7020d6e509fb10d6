"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followcast.sources.sinks import materialize, warehouse


def _linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or else the smaller ones and itself) to the least of them."""
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        around = around.union(edges.select("b", "a"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    moved = around.join(least, "node").where("other > node" if larger else "other > least").select("other", "least")
    if not larger:
        moved = moved.union(least.where("node > least").select("node", "least"))
    return moved.toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the edges ``a``-``b``.

    Large-star and small-star steps by turns until each component is a star around its smallest
    node; a step never has more edges than the last. Each round is written to the session's shared store, so
    a lost executor repeats one round at most. Edges with a null end and loops are left out.
    """
    spark = edges.sparkSession
    root = warehouse(spark, f"components-{uuid.uuid4().hex}")
    state = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{root}/0",
    )
    size, turn = None, 0
    while True:
        turn += 1
        moved = _linked_to_least(_linked_to_least(state, larger=True), larger=False)
        state = materialize(moved, f"{root}/{turn}")
        # Equal sums of hashes: the edges are the same as before, hence final.
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == size:
            break
        size = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select("b", "b").distinct()
    )
