"""How the filters of a cleaning chain depend on their order, and what each contributes.

What an order of filters has removed before a step depends only on which filters ran, not on their
order. So the steps of all orders are the edges of the lattice of filter subsets: with five filters
80 edges stand for 600 steps. An edge's counts come from the rows' sets of failed filters, of which
there are 32 at most. The number of orders that reach an edge, times the number that go on from it,
weights its removals in the filter's Shapley value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followcast.plans.common import table_path

#: A maximal run of anything but ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails")


@dataclass(frozen=True)
class Edge:
    """One filter applied after a set of others; sets are bit masks in the order of the filters."""

    before: int
    filter: int
    orders: int


def lattice_edges(filters: int) -> list[Edge]:
    """All edges between subsets of ``filters`` filters, with the number of orders through each."""
    full = (1 << filters) - 1
    into, out = [0] * (full + 1), [0] * (full + 1)
    into[0] = out[full] = 1
    steps = [(state, 1 << k) for state in range(full + 1) for k in range(filters) if not state & 1 << k]
    # A step always leads to a larger mask.
    for state, added in steps:
        into[state | added] += into[state]
    for state, added in reversed(steps):
        out[state] += out[state | added]
    return [Edge(state, added, into[state] * out[state | added]) for state, added in steps]


def _steps(names: str) -> Iterator[tuple[str, int, int, int]]:
    """Every order of the filters, step by step, with the edge that the step takes."""
    for order in permutations(range(len(names))):
        before = 0
        for step, k in enumerate(order, 1):
            yield "".join(names[j] for j in order), step, before, 1 << k
            before |= 1 << k


def audit_filters(
    rows: DataFrame, filters: dict[str, Column], marks: dict[str, Column], part: str, count: Column | None = None
) -> DataFrame:
    """One row per value of ``part``, order of the filters and step, with what the step does.

    ``filters`` maps one-letter names to conditions that hold for rows a filter removes; a null
    condition removes nothing. ``marks`` maps names to conditions of rows whose loss is counted
    apart. Each row stands for ``count`` of them, by default one. All orders are listed, so six filters
    are the most that make a readable report.

    Columns: ``part``, ``filter_order``, ``step``, ``kept`` after the step, ``removed`` in it,
    ``redundant`` (fails the filter but was removed earlier), ``unique_fails`` (fails this filter
    only), ``<mark>_lost`` for each mark, and ``shapley``: the filter's removals summed over all orders.
    Nulls of ``part`` are a part of their own. Repeated rows count one by one.
    """
    spark, names = rows.sparkSession, "".join(filters)
    fails = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(filters.values())), F.lit(0))
    n = F.lit(1) if count is None else count
    lost = [F.when(c, n).otherwise(0).alias(m) for m, c in marks.items()]
    counted = rows.select(F.col(part).alias("part"), fails.alias("fails"), n.alias("n"), *lost)
    sets = counted.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", *marks)))

    edges = F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in vars(e).items())) for e in lattice_edges(len(names))))
    passed, failed = F.col("fails").bitwiseAND(F.col("before")) == 0, F.col("fails").bitwiseAND(F.col("filter")) != 0
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    done = (
        sets.select("*", F.inline(edges))
        .groupBy("part", "before", "filter", "orders")
        .agg(
            total(passed & ~failed).alias("kept"),
            total(passed & failed).alias("removed"),
            total(~passed & failed).alias("redundant"),
            total(F.col("fails") == F.col("filter")).alias("unique_fails"),
            *(total(passed & failed, m).alias(f"{m}_lost") for m in marks),
        )
    )
    share = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = spark.createDataFrame(list(_steps(names)), "filter_order string, step int, before int, filter int")
    # As many rows as there are orders and filters, whatever the data.
    return done.withColumn("shapley", share).join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", *_COUNTS, *(f"{m}_lost" for m in marks), "shapley"
    )


def _with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` counted as ``rows`` without ids, with ``repeated``: whether a smaller id has the same ``digest``.

    Copies of a text are counted before they meet, so that one with very many is no large group.
    """
    kind = [c for c in docs.columns if c != "doc_id"]
    known = F.col("doc_id").isNotNull()
    same = docs.groupBy(*docs.columns).agg(F.count("*").alias("rows")).groupBy(*kind, known.alias("known")).agg(
        F.sum("rows").alias("rows"), F.min("doc_id").alias("first"), F.min_by("rows", "doc_id").alias("first_rows")
    )
    least = F.min("first").over(Window.partitionBy("digest"))
    # Only the smallest id is no repeat, and rows without an id, which have no smaller one.
    new = F.when(~F.col("known"), F.col("rows")).when(F.col("first") == least, F.col("first_rows")).otherwise(0)
    split = F.array(
        F.struct(F.lit(False).alias("repeated"), F.col("new").alias("rows")),
        F.struct(F.lit(True).alias("repeated"), (F.col("rows") - F.col("new")).alias("rows")),
    )
    return same.withColumn("new", new).select(*kind, F.inline(split)).where("rows > 0")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, per source.

    A removes texts under 50 words; B those with fewer than 65 distinct words in 100; C those with more
    than 5 capitals (A-Z) in 100 characters; D those with any of ``#$%&*|``; E copies of a text that has a
    smaller id anywhere in the table. ``good_lost`` and ``toxic_lost`` count removed documents whose label
    says good quality or toxic. A null text counts as empty, a null source as the empty string, and
    a document with several label rows has each label that any of them gives it.
    """
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    size, distinct = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    # Texts stay in the scan: only what is found in them is shuffled.
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (size < 50).alias("short"),
        (100 * distinct < 65 * size).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long")).alias("shouted"),
        text.rlike("[#$%&*|]").alias("marked"),
    )
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = _with_repeats(found.join(labelled, "doc_id", "left").fillna(False, ["good", "toxic"]))
    filters = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouted", "marked", "repeated")), strict=True))
    return audit_filters(rows, filters, {m: F.col(m) for m in ("good", "toxic")}, "source", F.col("rows"))
