"""Distributed global ordering: row numbers and tie-aware ranks without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. Instead the rows are range
partitioned on the order columns and sorted within partitions; each row's position in its
partition comes from ``monotonically_increasing_id`` and each partition's offset from a table
with one row per partition (its size is bounded by the partition count, so it is broadcast).
The range-partitioned rows are checkpointed because the range boundaries come from sampling:
every consumer must see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followcast.session import checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(
    df: DataFrame, order: list[Column | str], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ascending unless a Column says otherwise).

    ``order`` should be a total order (include a unique key): the numbering is then
    deterministic, and the range partitioner can split a run of equal leading values across
    partitions by the later keys, so no partition holds a hot value alone.
    """
    n = _partitions(df, partitions)
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over this table is bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local + F.lit(1))
    return numbered.drop("_pid", "_mono", "_offset")


def global_cumsum(
    df: DataFrame, order: list[Column | str], value: str, name: str = "cumsum", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` in ``order`` (inclusive of the row itself).

    ``order`` should be unique per row. Rows are range partitioned and checkpointed; each
    partition's total comes from a table with one row per partition (broadcast), and the sum
    inside a partition is a window over that partition's rows only.
    """
    n = _partitions(df, partitions)
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.sum(value).over(within))
    return out.drop("_pid", "_offset")


def exact_auc(
    df: DataFrame, score: str, label: str, groups: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, per group.

    Computed as the Mann-Whitney rank sum with tied scores given their average rank, so a tie
    between a positive and a negative counts one half. Rows are first reduced to one row per
    distinct (group, score) with its size and positives (combined map-side, so a score shared
    by a third of all rows costs nothing extra); ranks come from a distributed running sum over
    those blocks. Output per group: ``rows``, ``positives`` and ``auc`` (null when a class is
    empty).
    """
    groups = list(groups or [])
    blocks = df.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("long")).alias("_pos")
    )
    ranked = global_cumsum(blocks, [*groups, score], "_n", "_upto", partitions)
    # Average rank of a tie block, counted from the start of its group.
    if groups:
        start = ranked.groupBy(*groups).agg(F.min(F.col("_upto") - F.col("_n")).alias("_start"))
        ranked = ranked.join(start, groups)
        before = F.col("_upto") - F.col("_n") - F.col("_start")
    else:
        before = F.col("_upto") - F.col("_n")
    avg_rank = before.cast("double") + (F.col("_n").cast("double") + F.lit(1.0)) / F.lit(2.0)
    sums = ranked.groupBy(*groups).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum("_pos").cast("long").alias("positives"),
        F.sum(F.col("_pos").cast("double") * avg_rank).alias("_rank_sum"),
    )
    p = F.col("positives").cast("double")
    q = (F.col("rows") - F.col("positives")).cast("double")
    auc = F.when((p > 0) & (q > 0), (F.col("_rank_sum") - p * (p + F.lit(1.0)) / F.lit(2.0)) / (p * q))
    return sums.select(*groups, "rows", "positives", auc.alias("auc"))
