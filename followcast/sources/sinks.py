"""Writers for the jobs' outputs, and the shared folder they write under.

Daily tables are Parquet partitioned by a date column (``dt`` unless stated). A job replaces
exactly the days it computed: the days with rows by dynamic partition overwrite, and any
computed day that came out empty by overwriting its partition folder with an empty result, so
stale rows of a stopped run never survive a rerun. Other days' files are left untouched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.session import checkpoint_dir

WAREHOUSE_CONF = "spark.followcast.warehouse"
DATASET_CONF = "spark.followcast.dataset"

_NOTES = "token string, build string, dt date"


def warehouse(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared store the cluster names for the session.

    ``spark.followcast.warehouse`` wins when set (use a stable folder in production so daily
    jobs see each other's tables); otherwise the session's checkpoint folder is used, so outputs
    land on storage every executor can reach.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), "followcast", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def dataset_key(data_dir: str, name: str | None = None) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart.

    ``name`` wins when given: inputs in a folder per date can so share one set of outputs. A path
    with a scheme counts as it is; only a plain local path depends on the working directory.
    """
    if name:
        return name
    full = data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", data_dir) else os.path.abspath(data_dir)
    return f"{os.path.basename(full) or 'data'}-{hashlib.sha1(full.encode()).hexdigest()[:8]}"


class Built(NamedTuple):
    """What a stored day was built from, and a name for that build, which no other build has."""

    token: str
    build: str


def built_days(spark: SparkSession, root: str) -> dict[dt.date, Built]:
    """The days of the table at ``root`` that were built to the end."""
    path = f"{root}_notes"
    if not path_exists(spark, path):
        return {}
    notes = spark.read.schema(_NOTES).parquet(path).where("token is not null").collect()
    return {r.dt: Built(r.token, r.build) for r in notes}


def note_days(spark: SparkSession, root: str, tokens: dict[dt.date, str | None]) -> None:
    """Note what days of the table at ``root`` were built from; null withdraws a day's note."""
    build = uuid.uuid4().hex
    notes = spark.createDataFrame([(token, build, day) for day, token in tokens.items()], _NOTES).coalesce(1)
    notes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(f"{root}_notes")


def rebuild_days(df: DataFrame, root: str, tokens: dict[dt.date, str]) -> None:
    """Replace the days of ``tokens`` with ``df``, and note for each what it was built from.

    Their notes are withdrawn first, so days that a stopped run leaves half written are built again.
    """
    if tokens:
        note_days(df.sparkSession, root, dict.fromkeys(tokens))
        write_days(df, root, list(tokens))
        note_days(df.sparkSession, root, tokens)


def digest(*parts: object) -> str:
    """A short text that differs when any of ``parts`` does."""
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def partition_path(root: str, day: dt.date, col: str = "dt") -> str:
    return f"{root.rstrip('/')}/{col}={day.isoformat()}"


def write_day(df: DataFrame, root: str, day: dt.date, col: str = "dt") -> None:
    """Replace the single partition ``col = day`` of the table at ``root`` with ``df``.

    ``df`` may carry the partition column; it is dropped because the folder name holds it.
    An empty ``df`` still clears the day.
    """
    body = df.drop(col) if col in df.columns else df
    body.write.mode("overwrite").parquet(partition_path(root, day, col))


def write_days(df: DataFrame, root: str, days: list[dt.date], col: str = "dt", gathered: bool = False) -> None:
    """Write ``df`` partitioned by ``col``, replacing exactly the partitions of ``days``.

    Only rows of ``days`` are written. The days that received rows are observed during the
    write itself (a set bounded by ``days``); every other day of ``days`` is then cleared, so a
    recomputed day that came out empty does not keep stale rows. Rows are brought together by day
    before the write, a large day in several tasks, so that a day has few files. With ``gathered`` they
    are so already, and are written as they come.
    """
    spark = df.sparkSession
    wanted = sorted(set(days))
    seen = Observation(f"days_written_{uuid.uuid4().hex}")
    body = df.where(F.col(col).isin([F.lit(d) for d in wanted])).observe(
        seen, F.collect_set(F.col(col)).alias("days")
    )
    if not gathered:
        body = body.hint("rebalance", F.col(col))
    body.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(col).parquet(root)
    written = set(seen.get.get("days") or [])
    schema = T.StructType([f for f in df.schema.fields if f.name != col])
    for day in wanted:
        if day not in written:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(partition_path(root, day, col))


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(root)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage at a durable table.

    Later stages restart from the written files instead of recomputing the whole plan when an
    executor is lost, and every consumer reads the same rows.
    """
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write headerless tab-separated text, replacing the previous output.

    Values are joined with tabs as they are; list values keep their commas unquoted.
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless tab-separated text written by :func:`write_tsv`."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "\u0000").csv(path)
