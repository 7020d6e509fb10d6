"""Remove passages that an earlier document already has.

A passage is a window of consecutive words (13 unless told otherwise). Two texts that share one
are found by difference-cover anchors: with a period of seven, two positions can always be moved
by the same step of at most six to positions that are both 0, 1 or 3 modulo seven. So it is
enough to compare short runs of words that begin at such positions (three in seven), and only
windows around a run that several documents have are hashed and compared whole.

Hashes travel packed: one row holds all hashes that a task sends to one bucket. What several
documents of a task have in common is settled in the task, which then passes on one entry for
all of them. A passage that a third of all documents hold therefore adds one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.llm.samples import ids_and_texts
from followcast.llm.words import (
    NON_SPACE,
    Texts,
    Words,
    mix,
    packed,
    runs,
    split_words,
    text_slices,
    unpacked,
)
from followcast.plans.common import table_path

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
#: Entries that a task gathers before it settles and sends them.
ENTRIES = 2_000_000

_SENT = "bucket int, hashes binary, checks binary, docs binary, told binary"
_FOUND = "doc_id long, hash long"


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in arrays sorted together."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _settle(hashes, checks, docs, told, owner_too: bool):
    """Sort entries by hash and document, and tell documents whose hash another one has too.

    Returns the sorted unique entries, which of them are told now, and which one speaks for its
    hash from here on (the smallest document). With ``owner_too`` all documents of a shared hash
    are told, else all but the smallest.
    """
    order = np.lexsort((~told, docs, checks, hashes))
    hashes, checks, docs, told = hashes[order], checks[order], docs[order], told[order]
    own = _first_of_each(hashes, checks, docs)
    hashes, checks, docs, told = hashes[own], checks[own], docs[own], told[own]
    head = _first_of_each(hashes, checks)
    group = np.cumsum(head) - 1
    shared = np.bincount(group)[group] > 1 if len(group) else head
    tell = shared & ~told & (owner_too | ~head)
    return hashes, checks, docs, told | (tell & owner_too), tell, head


def _send(parts: list[tuple], buckets: int, owner_too: bool) -> Iterator[pa.RecordBatch]:
    """Entries of a task by bucket of their hash; rows with bucket below 0 hold what it has settled."""
    hashes, checks, docs = (np.concatenate(x) for x in zip(*parts, strict=True))
    hashes, checks, docs, told, tell, head = _settle(hashes, checks, docs, np.zeros(len(docs), bool), owner_too)
    names = ["bucket", "hashes", "checks", "docs", "told"]
    settled = -1 - (mix(docs[tell].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    open_ = ((hashes[head] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    for bucket, which in ((settled, tell), (open_.astype(np.int64), head)):
        if len(bucket):
            # By document within a bucket, as runs of equal ids take less room.
            order = np.lexsort((docs[which], bucket))
            at = np.flatnonzero(_first_of_each(bucket[order]))
            sizes = np.diff(np.append(at, len(bucket)))
            columns = [packed(x[which][order], sizes) for x in (hashes, checks, docs, told)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][at].astype(np.int32)), *columns], names)


def _shared(entries: DataFrame, owner_too: bool) -> DataFrame:
    """Hashes per document that other documents have too, as one row (doc_id, found) per document."""

    def settle(group: pa.Table) -> pa.Table:
        hashes, docs = unpacked(group["hashes"], np.uint64), unpacked(group["docs"], np.int64)
        if group["bucket"][0].as_py() >= 0:
            checks, told = unpacked(group["checks"], np.uint64), unpacked(group["told"], np.bool_)
            hashes, _, docs, _, tell, _ = _settle(hashes, checks, docs, told, owner_too)
            hashes, docs = hashes[tell], docs[tell]
        return pa.table({"doc_id": docs, "hash": hashes.view(np.int64)})

    found = entries.groupBy("bucket").applyInArrow(settle, _FOUND)
    return found.groupBy("doc_id").agg(F.collect_list("hash").alias("found"))


def _listed(texts: Texts, found: pa.Array, row_hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the texts' hashes are in the list that came with their document."""
    lists = found.slice(texts.row, len(texts))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    own = np.repeat(np.arange(len(texts)), sizes).astype(np.uint64)
    marked = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + mix(own + np.uint64(1))
    return np.isin(row_hashes + mix(doc.astype(np.uint64) + np.uint64(1)), marked)


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover from which ``size`` words follow in the text, and their hashes."""
    place = np.arange(len(words.doc)) - words.first[words.doc]
    whole = words.together(size)
    at = np.flatnonzero(whole & COVER[place[: len(whole)] % PERIOD])
    return at, runs(words.hashes(), size)[at]


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(words.together(window))
    return at, runs(words.hashes(2), window)[at]


def _entries(docs: DataFrame, make, buckets: int, owner_too: bool) -> DataFrame:
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column("text")):
                hashes, checks, doc = make(texts, batch)
                parts.append((hashes, checks, ids[texts.row + doc]))
                held += len(hashes)
                if held >= ENTRIES:
                    yield from _send(parts, buckets, owner_too)
                    parts, held = [], 0
        if held:
            yield from _send(parts, buckets, owner_too)

    return docs.mapInArrow(send, _SENT)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut out of each text the words of every window that a document with a smaller id also has.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored, whatever their
    names. Returns ``doc_id``, ``text`` without those words (other spacing stays as it was),
    ``n_words`` and ``n_removed``, one row per input row. Windows are judged on the texts as
    given. A window repeated only inside one document stays. A null text has no words and stays
    null; a text shorter than a window stays whole. Rows without an id neither lose words nor
    take any from others; rows that share an id count as one document. An empty table gives an
    empty result.
    """
    if window < 2 * PERIOD - 1:
        raise ValueError(f"a window needs {2 * PERIOD - 1} words or more")
    size = window - PERIOD + 1
    docs = ids_and_texts(docs)
    known = docs.where("doc_id is not null")
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def anchors(texts: Texts, _: pa.RecordBatch):
        words = split_words(texts, NON_SPACE)
        at, hashes = _anchors(words, size)
        return hashes, np.zeros(len(at), dtype=np.uint64), words.doc[at]

    def windows(texts: Texts, batch: pa.RecordBatch):
        words = split_words(texts, NON_SPACE)
        at, hashes = _anchors(words, size)
        common = np.zeros(len(words.doc) + 1, dtype=np.int64)
        common[at[_listed(texts, batch.column("found"), hashes, words.doc[at])] + 1] = 1
        before = np.cumsum(common)
        at, hashes = _windows(words, window)
        near = before[at + PERIOD] > before[at]
        checks = runs(words.hashes(3), window)[at[near]]
        return hashes[near], checks, words.doc[at[near]]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = split_words(texts, NON_SPACE)
                at, hashes = _windows(words, window)
                at = at[_listed(texts, batch.column("found"), hashes, words.doc[at])]
                cover = np.zeros(len(words.doc) + 1, dtype=np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + window, -1)
                gone = np.cumsum(cover)[:-1] > 0
                # A word goes with the space up to the next word or the end of its text.
                last = words.first[words.doc + 1] - 1 == np.arange(len(words.doc))
                until = np.where(last, texts.offsets[words.doc + 1], np.append(words.start[1:], 0))
                edge = np.zeros(len(texts.data) + 1, dtype=np.int8)
                np.add.at(edge, words.start[gone], 1)
                np.add.at(edge, until[gone], -1)
                kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
                sizes = np.diff(np.concatenate([[0], np.cumsum(kept)])[texts.offsets])
                column = packed(texts.data[kept], sizes).cast(pa.string())
                rows = batch.slice(texts.row, len(texts))
                null = rows.column("text").is_null()
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pc.if_else(null, pa.scalar(None, pa.string()), column),
                        pa.array(np.diff(words.first)),
                        pa.array(np.bincount(words.doc[gone], minlength=len(texts))),
                    ],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    near = _shared(_entries(known, anchors, buckets, True), owner_too=True)
    repeated = _shared(_entries(known.join(near, "doc_id"), windows, buckets, False), owner_too=False)
    # Both joins take the same rows by the same key, so Spark shuffles the texts once.
    judged = known.join(repeated, "doc_id", "left")
    rest = docs.where("doc_id is null").withColumn("found", F.lit(None).cast("array<bigint>"))
    return judged.unionByName(rest).mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones in 13-word passages, and a digest of the rest.

    ``kept_sha256`` is the hash of the kept words joined by single spaces.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    space = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), space, " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256")
    )
