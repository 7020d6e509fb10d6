"""Recall of creators by embedding."""

import numpy as np
import pandas as pd

from pyspark.sql import functions as F
from followcast.sources.factors import explode_candidates


def test_lists_of_one_block_are_unpacked_in_several_tasks(spark):
    lists = spark.createDataFrame([(user, "7:cf,8,,9", "cf") for user in range(1, 41)], "user_id long, tokens string, recall_source string")
    tokens = explode_candidates(lists.coalesce(1)).withColumn("task", F.spark_partition_id()).collect()
    assert len(tokens) == 120 and len({t.task for t in tokens}) > 4
