"""Import jobs: exports that arrive as plain text, and logs that arrive in another form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.plans.stats import log_days
from followcast.sources.actions import ACTIONS_SCHEMA, props_from_map
from followcast.sources.sinks import materialize, write_days
from followcast.sources.text import follower_rows, post_rows, read_lines


def load_raw_exports(spark: SparkSession, followers: str, posts: str, output: str) -> DataFrame:
    """Load the follower TSV and post JSON-lines files under two paths into typed tables.

    Writes ``<output>/followers`` and ``<output>/posts`` with one typed row per distinct usable
    line, and ``<output>/<export>_rejected`` with each distinct unusable line and its number of
    copies. Returns one row per export that accounts for every line: ``lines`` is ``loaded`` plus
    ``repeated`` (further copies of loaded lines) plus ``rejected``.
    """
    reports = []
    for name, rows in (("followers", follower_rows(read_lines(spark, followers))), ("posts", post_rows(read_lines(spark, posts)))):
        counted = materialize(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")), f"{output}/{name}_counted")
        usable = ~F.col("malformed")
        counted.where(usable).drop("malformed", "line", "digest", "copies").write.mode("overwrite").parquet(f"{output}/{name}")
        counted.where(~usable).select("line", "copies").write.mode("overwrite").parquet(f"{output}/{name}_rejected")
        total = counted.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("lines"),
            F.count_if(usable).alias("loaded"),
            F.coalesce(F.sum(F.when(usable, F.col("copies") - 1)), F.lit(0)).alias("repeated"),
            F.coalesce(F.sum(F.when(~usable, F.col("copies"))), F.lit(0)).alias("rejected"),
        )
        reports.append(total.select(F.lit(name).alias("export"), "*"))
    return reports[0].unionByName(reports[1])


def import_map_log(spark: SparkSession, log: DataFrame, output: str) -> DataFrame:
    """Write an action log whose ``props`` is a string map in the declared form, partitioned by ``dt``.

    Every row is kept, repeats included; the folder can then serve as any job's ``user_actions``.
    """
    write_days(props_from_map(log), output, log_days(log))
    return spark.read.schema(ACTIONS_SCHEMA).parquet(output).select(*ACTIONS_SCHEMA.fieldNames())
