"""Live alerts for creators who were shown to a user and not followed in time.

The log is read as a file stream, in the order in which it was written. After each micro-batch the clock
stands at the latest time seen: impressions due before it can no longer be answered, so those without
a follow are alerts and stay so. What is still open, and nothing else, is handed to the next batch as a
table on shared storage. A batch replayed after a stop replaces its own alerts and its own open rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followcast.functions.columns import midnight_millis, utc_date_of_millis
from followcast.operators import attribution as attr
from followcast.sources.actions import ACTIONS_SCHEMA, short_actions
from followcast.sources.sinks import path_exists

WINDOW_MILLIS = 1_800_000
_EVENTS = "role string, user_id long, creator_id long, log_time long"
_ALERTS = "surface string, user_id long, creator_id long, impress_time long, due_time long"


def judged_impressions(events: DataFrame, window: int = WINDOW_MILLIS) -> DataFrame:
    """``events`` with ``answered``: whether the user followed the creator later, at most ``window`` after it."""
    later = Window.partitionBy("user_id", "creator_id").orderBy("log_time").rangeBetween(1, window)
    follow = F.max(F.col("role") == "follow").over(later)
    # Dealt by pair once, for both the repeats and the windows.
    return events.repartition("user_id", "creator_id").distinct().withColumn("answered", F.coalesce(follow, F.lit(False)))


class UnansweredImpressions:
    """Keeps alerts for the stream of log files at ``source`` under the folder ``root``.

    Files must arrive in order of time, up to ``disorder`` milliseconds: an alert waits for as long, and rows that are
    later still are ignored. So are rows that reached the log on another day than they happened.
    Users above 0 and known creators count.
    """

    def __init__(
        self, spark: SparkSession, source: str, root: str, window: int = WINDOW_MILLIS, disorder: int = 0, files_per_batch: int = 1
    ):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.window, self.disorder, self.files_per_batch = window, disorder, files_per_batch

    def start(self, available_now: bool = False) -> StreamingQuery:
        log = self.spark.readStream.schema(ACTIONS_SCHEMA).option("maxFilesPerTrigger", self.files_per_batch).parquet(self.source)
        writer = short_actions(log).writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def run(self) -> None:
        """Process every file there is, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()

    def _clock(self, before: int | None = None) -> tuple[int, int, dt.date] | None:
        """The last batch (before ``before``), its clock, and the last log day it had seen."""
        if not path_exists(self.spark, f"{self.root}/clock"):
            return None
        clocks = self.spark.read.schema("clock long, last_dt date, batch int").parquet(f"{self.root}/clock")
        if before is not None:
            clocks = clocks.where(F.col("batch") < before)
        return clocks.orderBy(F.desc("batch")).select("batch", "clock", "last_dt").first()

    def _open(self, batch: int) -> DataFrame:
        return self.spark.read.schema(_EVENTS).parquet(f"{self.root}/open/batch={batch}")

    def _alerts(self, judged: DataFrame) -> DataFrame:
        due = F.col("log_time") + self.window
        silent = judged.where((F.col("role") != "follow") & ~F.col("answered"))
        return silent.select(F.col("role").alias("surface"), "user_id", "creator_id", F.col("log_time").alias("impress_time"), due.alias("due_time"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Give the alerts that are due, and store what is still open."""
        in_time = batch.where(utc_date_of_millis("log_time") == F.col("dt"))
        seen = in_time.agg(F.max("log_time"), F.max("dt")).first()
        before = self._clock(batch_id)
        if seen[0] is None and before is None:
            return
        events = attr.tag_actions(in_time).where("user_id > 0 and creator_id is not null").select(*_names(_EVENTS))
        clock, last_dt = (seen[0] or 0) - self.disorder, seen[1]
        if before is not None:
            events = events.where(F.col("log_time") >= before.clock).unionByName(self._open(before.batch))
            clock, last_dt = max(clock, before.clock), max(last_dt or before.last_dt, before.last_dt)
        judged = judged_impressions(events, self.window).persist()
        due = F.col("log_time") + self.window < clock
        self._alerts(judged.where(due)).write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")
        # Since the clock, anything may still come; before it, only a follow that answers an open impression.
        waits = (F.col("log_time") >= clock) | ((F.col("role") != "follow") & ~F.col("answered") & ~due)
        judged.where(waits).drop("answered").write.mode("overwrite").parquet(f"{self.root}/open/batch={batch_id}")
        judged.unpersist()
        self.spark.createDataFrame([(clock, last_dt)], "clock long, last_dt date").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/clock/batch={batch_id}"
        )

    def alerts(self, day_over: bool = False) -> DataFrame:
        """The alerts given so far: ``surface, user_id, creator_id, impress_time, due_time``.

        With ``day_over`` the last log day is taken to be complete, so that impressions due by its end count too.
        """
        last = self._clock()
        if last is None:
            return self.spark.createDataFrame([], _ALERTS)
        given = self.spark.read.schema(_ALERTS).parquet(f"{self.root}/alerts").drop("batch")
        if not day_over:
            return given
        end = midnight_millis(last.last_dt + dt.timedelta(days=1))
        return given.unionByName(self._alerts(judged_impressions(self._open(last.batch), self.window)).where(F.col("due_time") < end))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
