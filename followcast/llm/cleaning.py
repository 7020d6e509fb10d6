"""Stages that clean a corpus, one after another, on the operators of this package.

A stage takes (spark, docs, data_dir), where ``docs`` has the columns of ``documents``, and keeps
every document that it has nothing against, with all its columns. ``n_chars`` follows the text.
Each row is judged by itself, also where ids are missing or repeated. Documents without a text pass
the filters and have nothing to pack but their end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.llm.decontaminate import find_benchmark_passages
from followcast.llm.encode import encode_texts, tokenizer_file
from followcast.llm.neardup import near_duplicate_groups
from followcast.llm.packing import pack_documents
from followcast.llm.substrings import remove_repeated_passages
from followcast.llm.toxicity import fit_toxicity, score_toxicity
from followcast.operators.ordering import global_row_number
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, warehouse

#: Words in a row that make a benchmark passage.
PASSAGE_WORDS = 8

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _by_row(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``judge`` keeps of ``docs``, which it sees with ids that are unique and not null.

    Where the given ids are not, rows are numbered in their order, those without one last, and get
    their own ids back afterwards. The numbers are stored, so that all that ``judge`` joins agrees.
    """
    rows = F.col("count") + F.isnull("doc_id").cast("int")
    if (docs.groupBy("doc_id").count().agg(F.max(rows)).first()[0] or 0) < 2:
        return judge(docs)
    given = docs.withColumns({"_given": F.col("doc_id"), "_row": F.monotonically_increasing_id()})
    numbered = global_row_number(given, [F.isnull("_given"), "_given", "_row"], name="_number")
    return judge(numbered.withColumn("doc_id", F.col("_number"))).withColumn("doc_id", F.col("_given")).select(docs.columns)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity, as learned from all ``labels``."""
    lexicon, weights = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return _by_row(docs, lambda rows: _without(rows, score_toxicity(rows, lexicon, weights).where("score >= 0.5")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of rows that are equal throughout."""

    def firsts(rows: DataFrame) -> DataFrame:
        if "_given" in rows.columns:
            # Texts without words are in no group, but their rows can be repeated too.
            wordless = F.coalesce(F.trim(F.translate("text", "\t\n\v\f\r", "     ")), F.lit("")) == ""
            same = rows.where(wordless).groupBy("_given", *[c for c in docs.columns if c != "doc_id"])
            once = same.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
            rows = rows.where(~wordless).unionByName(rows.where(wordless).join(once, "doc_id", "left_semi"))
        return _without(rows, near_duplicate_groups(rows).where("component_id <> doc_id"))

    return _by_row(docs, firsts)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""

    def rest(rows: DataFrame) -> DataFrame:
        name = max([*rows.columns, "cut"], key=len) + "_"
        cut = remove_repeated_passages(rows).where("n_removed > 0")
        cut = cut.select("doc_id", F.struct("text", (F.col("n_words") > F.col("n_removed")).alias("left")).alias(name))
        rest = F.col(name)["text"]
        kept = rows.join(cut, "doc_id", "left").where(F.coalesce(F.col(name)["left"], F.lit(True)))
        chars = F.when(rest.isNull(), F.col("n_chars")).otherwise(F.length(rest)).cast("long")
        return kept.withColumns({"text": F.coalesce(rest, "text"), "n_chars": chars}).select(rows.columns)

    return _by_row(docs, rest)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with PASSAGE_WORDS or more words in a row from ``benchmark``, or half of their words.

    An item of a few words, such as "Yes.", thus costs no document that merely uses them.
    """
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))

    def clean(rows: DataFrame) -> DataFrame:
        found = find_benchmark_passages(rows, benchmark).where(F.size("spans") > 0)
        # Spans list where each run of such words begins and ends.
        runs = F.transform(F.sequence(F.lit(1), F.size("spans"), F.lit(2)), lambda k: F.get("spans", k) - F.get("spans", k - 1))
        hit = F.aggregate(runs, F.lit(0).cast("long"), lambda a, b: a + b)
        return _without(rows, found.where((F.array_max(runs) >= PASSAGE_WORDS) | (2 * hit >= F.col("n_words"))))

    return _by_row(docs, clean)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents' ids, each ended by id 1, into sequences of at most 2048."""
    tokens, dtype = encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pack_documents(tokens, dtype, docs.count())


def run_stages(spark: SparkSession, data_dir: str, stages: list[tuple[str, Stage]]) -> DataFrame:
    """Apply stages to ``documents``, writing each one's result to the session's shared store."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    root = warehouse(spark, f"pipeline-{uuid.uuid4().hex}")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), f"{root}/{name}")
    return docs
