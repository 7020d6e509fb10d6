"""Session settings the jobs are designed around.

The jobs leave physical choices to Spark, so they rely on adaptive execution: partition
coalescing after shuffles, runtime broadcast of join sides that turn out small (the size check
is Spark's own threshold on measured sizes, with a sort-merge join beyond it), and splitting of
skewed join partitions such as the rows of a very popular creator. Times are UTC.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Set the recommended runtime settings on an existing session (static settings excluded)."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as a shuffle has.

    A table of small rows is read in blocks of up to a million, each by one task. Where a row costs much
    more than its bytes, as a packed list or a text to parse does, its rows are dealt out first.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    It is read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one, where the driver's disk is the whole cluster, gets a
    fresh scratch folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="followcast-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
