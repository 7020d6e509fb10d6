"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack its documents.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns of
the ``documents`` table; the last one returns packed token sequences. What a stage returns is
written and read again before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followcast.llm import cleaning

STAGES = [
    ("toxicity", cleaning.without_toxic),
    ("near_duplicates", cleaning.without_near_duplicates),
    ("repeated_passages", cleaning.without_repeated_passages),
    ("benchmark_passages", cleaning.without_benchmark_passages),
    ("packing", cleaning.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    return cleaning.run_stages(spark, sf_dir, STAGES)
