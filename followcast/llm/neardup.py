"""Groups of near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A first permutation deals a document's shingles to places on a ring; a second one is read from
each place on, so one pass over a table row gives a shingle's value under every circular shift,
and the minimum over all shingles is the whole signature. Documents that agree on a band of the
signature are candidates; bands are so many that a pair at the threshold is missed once in
millions.

Equal shingle sets count once from then on. Candidates that hang together form a cluster, and
within a cluster shingle sets are compared exactly: starting from one document, all that are
similar enough join its group and leave the search, so a cluster of thousands of near copies
takes about as many steps as it has documents, not pairs. A cluster too large for one task is
dealt into parts, and each pair of parts is searched by a task of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.llm.components import connected_components
from followcast.llm.samples import ids_and_texts
from followcast.llm.words import NON_SPACE, Words, mix, packed, runs, split_words, text_slices
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, warehouse

#: At a similarity of 0.8, 50 bands of 6 all differ with a chance of 3 in 10 million.
BANDS, ROWS = 50, 6
RING = 1 << 20
#: Shingles of a cluster that one part of it may hold.
PART = 4_000_000

_SIGNED = "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>"


@cache
def _ring() -> np.ndarray:
    """The second permutation, from each place of the ring on, as far as the signature is long."""
    ring = np.random.default_rng(20).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[: BANDS * ROWS]]), BANDS * ROWS)


def _signature(shingles: np.ndarray) -> np.ndarray:
    ring = _ring()
    places = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    least = [ring[places[k : k + 4096]].min(axis=0) for k in range(0, len(places), 4096)]
    return np.minimum.reduce(least)


def _shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``n`` words, sorted; fewer words are one run, none give no run."""
    hashes = words.hashes()
    all_runs, out = runs(hashes, n), []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= n:
            values = np.sort(all_runs[low : high - n + 1])
            out.append(values[np.concatenate([[True], values[1:] != values[:-1]])])
        else:
            out.append(runs(hashes[low:high], high - low) if high > low else hashes[:0])
    return out


def _sign(docs: DataFrame, shingle: int) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = _shingle_sets(split_words(texts, NON_SPACE, lower=True), shingle)
                full = [x for x in sets if len(x)]
                bands = np.zeros((len(full), BANDS), dtype=np.uint64)
                if full:
                    signed = np.stack([_signature(x) for x in full]).reshape(-1, BANDS, ROWS).astype(np.uint64)
                    bands = bands + mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1))
                    for k in range(ROWS):
                        bands = mix(bands ^ signed[:, :, k])
                many = np.array([len(x) for x in sets], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(many > 0, BANDS, 0))]).astype(np.int32)
                prints = [
                    np.array([mix(x ^ np.uint64(seed)).sum(dtype=np.uint64) for x in sets], dtype=np.uint64)
                    for seed in (1, 2)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.row, len(texts)),
                        pa.array(many),
                        *(pa.array(x.view(np.int64)) for x in prints),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "print1", "print2", "bands"],
                )

    return docs.mapInArrow(sign, _SIGNED)


def _search(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the documents whose Jaccard similarity reaches ``percent``, at most one per document."""
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # Of each shingle the documents that hold it and are still unplaced.
    open_docs, codes_open = np.repeat(np.arange(len(sets)), sizes), codes
    unplaced, left, stale = np.ones(len(sets), dtype=bool), len(sets), 0
    own = np.zeros(len(values), dtype=bool)
    for seed in range(len(sets)):
        if not unplaced[seed]:
            continue
        unplaced[seed], left = False, left - 1
        queue = [seed]
        while queue and left:
            doc = queue.pop()
            own[codes[ends[doc] : ends[doc + 1]]] = True
            both = np.bincount(open_docs[own[codes_open]], minlength=len(sets))
            own[codes[ends[doc] : ends[doc + 1]]] = False
            near = np.flatnonzero(unplaced & (100 * both >= percent * (sizes + sizes[doc] - both)))
            unplaced[near] = False
            left -= len(near)
            stale += len(near) + 1
            queue += near.tolist()
            yield from ((int(ids[doc]), int(ids[x])) for x in near)
            if stale * 8 > left:
                keep = unplaced[open_docs]
                open_docs, codes_open, stale = open_docs[keep], codes_open[keep], 0


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document under links of Jaccard similarity ``percent`` / 100 or more.

    Similarity is that of the sets of distinct ``shingle``-word runs, with A-Z lower-cased; a text
    of fewer words is one run. ``docs`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored, whatever their names. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links reach from it, itself included. Null, empty
    and wordless texts have no shingles and no links. A row without an id stays alone with a null
    group; rows that share an id share a group. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = ids_and_texts(docs)
    root = warehouse(spark, f"neardup-{uuid.uuid4().hex}")
    signed = materialize(_sign(docs, shingle), f"{root}/signed")

    alike = ["print1", "print2", "n_shingles"]
    full = signed.where("doc_id is not null and n_shingles > 0")
    copies = materialize(full.groupBy(*alike).agg(F.min("doc_id").alias("first_id")), f"{root}/copies")
    firsts = full.join(copies.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    candidates = banded.join(common, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(candidates)

    sized = clusters.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART).cast("int").alias("parts"))
    # A document of part p meets parts q >= p in cell (p, q) and parts q < p in cell (q, p).
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.least(q, part) * F.col("parts") + F.greatest(q, part)
    )
    # Cells of a part with itself are covered by its other cells, if there are any.
    alone = part * F.col("parts") + part
    cells = (
        clusters.join(parts, "component")
        .select("node", "component", F.explode(meets).alias("cell"), alone.alias("alone"), "parts")
        .where("parts = 1 or cell <> alone")
        .select(F.col("node").alias("doc_id"), "component", "cell")
    )

    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = _shingle_sets(split_words(texts, NON_SPACE, lower=True), shingle)
                rows = batch.slice(texts.row, len(texts))
                shingles = packed(np.concatenate(sets), np.array([len(x) for x in sets]))
                columns = [rows.column("doc_id"), rows.column("component"), rows.column("cell"), shingles]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component", "cell", "shingles"])

    def search(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"].to_pylist()]
        links = list(_search(ids, sets, percent))
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    shingled = docs.join(cells, "doc_id").mapInArrow(sets_of, "doc_id long, component long, cell int, shingles binary")
    links = shingled.groupBy("component", "cell").applyInArrow(search, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "first_id")

    grouped = copies.join(linked, "first_id", "left").select(
        *alike, F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(grouped, alike, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles; the first of each group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")), shingle=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
