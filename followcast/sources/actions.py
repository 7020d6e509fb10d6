"""The client action log.

The log is read with a declared schema: no inference pass, and a missing or mistyped column
fails the job before any work runs. ``props`` is a struct so that Spark prunes the nested fields
a job does not need and pushes predicates on them down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROPS_FIELDS = ("id", "page", "target", "resource", "resourceid", "targetid", "alg", "ref")

PROPS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PROPS_FIELDS])

ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("log_time", T.LongType()),
        T.StructField("props", PROPS_SCHEMA),
        T.StructField("os", T.StringType()),
        T.StructField("dt", T.DateType()),
    ]
)


class SchemaMismatch(ValueError):
    """An input does not carry the columns, or the types, that a job declares."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when a declared column is missing from ``actual`` or has another type."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif isinstance(f.dataType, T.StructType) and isinstance(got, T.StructType):
            sub = {g.name.lower(): g.dataType for g in got.fields}
            for g in f.dataType.fields:
                if g.name.lower() not in sub:
                    problems.append(f"missing field {f.name}.{g.name}")
                elif sub[g.name.lower()] != g.dataType:
                    problems.append(f"{f.name}.{g.name} is {sub[g.name.lower()].simpleString()}")
        elif got != f.dataType:
            problems.append(f"{f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_actions(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read the action log at ``path`` (a Parquet file or a ``dt``-partitioned folder).

    With ``validate`` the file schema is checked against :data:`ACTIONS_SCHEMA` from the
    Parquet footers first, so a renamed or retyped column fails loudly instead of reading
    as nulls.
    """
    if validate:
        check_schema(spark.read.parquet(path).schema, ACTIONS_SCHEMA, f"action log {path}")
    return spark.read.schema(ACTIONS_SCHEMA).parquet(path)


def props_from_map(log: DataFrame) -> DataFrame:
    """A log whose ``props`` is a map of strings, in the declared form with ``props`` as a struct.

    A field takes the value of the key with exactly its name, or null; other keys are dropped.
    """
    fields = [F.try_element_at(F.col("props"), F.lit(name)).alias(name) for name in PROPS_FIELDS]
    return log.withColumn("props", F.struct(*fields)).select(*ACTIONS_SCHEMA.fieldNames())


def short_actions(log: DataFrame) -> DataFrame:
    """The log without its long texts, which impressions and follows do not need."""
    return log.select("user_id", "action", "log_time", F.col("props").dropFields("ref").alias("props"), "dt")


def day_files(log: DataFrame) -> DataFrame:
    """Per ``dt``, a number that changes when a file with rows of that day is added, removed or rewritten.

    Reads the ``dt`` column alone, and nothing where ``dt`` is in the folder names.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return log.select("dt", file.alias("file")).distinct().groupBy("dt").agg(_sum_of_hashes(F.col("file")).alias("files"))


def day_contents(log: DataFrame, columns: list[Column]) -> DataFrame:
    """Per ``dt``, a text that changes with the values of ``columns`` in its rows, whatever their order."""
    return log.groupBy("dt").agg(F.concat_ws("-", F.count("*"), _sum_of_hashes(F.xxhash64(*columns))).alias("content"))


def _sum_of_hashes(hashes: Column) -> Column:
    return F.sum(hashes.cast("decimal(20,0)")).cast("string")


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last``, both included."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def window_days(end: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``days``-long window that ends on ``end``."""
    return end - dt.timedelta(days=days - 1), end


class MissingDays(ValueError):
    """A job's window names days for which its input holds no data."""


def require_days(df: DataFrame, first: dt.date, last: dt.date, what: str, col: str = "dt") -> None:
    """Fail when some day of ``first..last`` has no row in ``df``.

    Only the distinct days of the window reach the driver (at most one row per day). On a
    ``dt``-partitioned table this reads partition values, not data.
    """
    present = {
        r[0]
        for r in df.where(F.col(col).between(F.lit(first), F.lit(last))).select(col).distinct().collect()
    }
    missing = [d for d in days_between(first, last) if d not in present]
    if missing:
        raise MissingDays(f"{what}: no data for " + ", ".join(d.isoformat() for d in missing))
