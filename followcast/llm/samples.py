"""What operators read of a document table: ids with texts, and bounded samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (string) alone.

    Columns that have these types already are taken as they are: a cast would rename them, and
    Spark would no longer see that two joins need the same shuffle.
    """
    types = dict(docs.select("doc_id", "text").dtypes)
    return docs.select(
        *(c if types[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in (("doc_id", "bigint"), ("text", "string")))
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, by hash of their ids.

    The ids are chosen first; as there are at most ``rows`` of them, they are sent to all tasks
    and documents are not shuffled. Rows without an id, a text or a label take no part.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    chosen = (
        known.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id")


def part_of(parts: int) -> Column:
    """Which of ``parts`` equal parts a document falls into, by the CRC of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
