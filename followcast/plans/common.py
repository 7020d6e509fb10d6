"""Input and output locations shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.config import FOLLOW_ACTION, IMPRESS_ACTION
from followcast.sources.actions import PROPS_FIELDS, day_contents, day_files, read_actions
from followcast.sources.sinks import DATASET_CONF, built_days, dataset_key, note_days, warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class Inputs:
    """The raw input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    def actions(self) -> DataFrame:
        """The action log, schema-checked against the declared log schema."""
        return read_actions(self.spark, table_path(self.data_dir, "user_actions"))

    def action_days(self, first: dt.date | None = None, last: dt.date | None = None) -> dict[dt.date, str]:
        """What each log day of ``first..last`` holds, as a text that changes with its impressions and follows."""
        read = [F.col("props")[name] for name in PROPS_FIELDS if name != "ref"]
        rows = F.col("action").isin(IMPRESS_ACTION, FOLLOW_ACTION)
        return self._days("user_actions", self.actions(), rows, ["user_id", "action", "log_time", *read], first, last)

    def unfollow_days(self, last: dt.date) -> dict[dt.date, str]:
        """What each day of the unfollow log up to ``last`` holds, as a text that changes with it."""
        return self._days("unfollow_log", self.unfollows(), F.lit(True), ["user_id", "creator_id", "log_time"], None, last)

    def _days(
        self, name: str, log: DataFrame, rows: Column, columns: list, first: dt.date | None, last: dt.date | None
    ) -> dict[dt.date, str]:
        """Day contents, kept beside the outputs: only days whose files have changed are read again."""
        if first is not None:
            log = log.where(F.col("dt") >= F.lit(first))
        if last is not None:
            log = log.where(F.col("dt") <= F.lit(last))
        root = Outputs(self.spark, self.data_dir).path("log_days", name)
        # One row per day.
        files = {r.dt: r.files for r in day_files(log).collect() if r.dt is not None}
        known = {d: b.token.split("/") for d, b in built_days(self.spark, root).items()}
        new = [d for d in files if known.get(d, [None])[0] != files[d]]
        if new:
            found = day_contents(log.where(F.col("dt").isin([F.lit(d) for d in new]) & rows), columns)
            content = {r.dt: r.content for r in found.collect()}
            known |= {d: [files[d], content.get(d, "none")] for d in new}
            note_days(self.spark, root, {d: "/".join(known[d]) for d in new})
        return {d: known[d][1] for d in files}

    def unfollows(self) -> DataFrame:
        return self.table("unfollow_log")

    def follower_lines(self) -> DataFrame:
        """Follower-dump lines as a ``line`` column (the dump is stored one line per row)."""
        return self.table("follower_tsv").select("line")

    def post_lines(self) -> DataFrame:
        """Post-metadata JSON lines as a ``line`` column."""
        return self.table("post_json").select("line")

    def creator_factors(self) -> DataFrame:
        return self.table("creator_factors")

    def user_factors(self) -> DataFrame:
        return self.table("user_factors")

    def candidates(self) -> DataFrame:
        return self.table("candidate_lists")

    def creator_pool(self) -> DataFrame:
        return self.table("creator_pool")


class Outputs:
    """Output folders of the jobs run over one data folder, under the session's shared store."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = warehouse(spark, dataset_key(data_dir, spark.conf.get(DATASET_CONF, None)))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
