"""Find benchmark passages in documents by a prefix-filtered join on word shingles.

An item's passages are its windows of consecutive words. A document holds a window only if it
holds all of the window's shingles, so the necessary prefix of a window, its shingles ordered by
rarity, is the one that occurs least often in the corpus. Documents are joined on that shingle;
where it stands in the window tells where the window would have to begin, which must fit the
text; then all words are compared.

The benchmark is read in blocks with a bounded number of words, each of which is sent to all
tasks. Most benchmarks fit one block; further ones add a pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.llm.samples import ids_and_texts
from followcast.llm.words import ALPHANUMERIC, Words, runs, split_words, text_slices
from followcast.plans.common import table_path
from followcast.session import checkpoint_dir

#: Words in a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Words of benchmark text that are sent to the tasks at once.
BLOCK_WORDS = 1_000_000

_HITS = "doc_id long, n_words long, spans array<int>, item_ids array<string>"


@dataclass
class Lookup:
    """Finds values in a sorted array; a bit table turns most others away first."""

    values: np.ndarray
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros(1 << 22, dtype=bool)
        self.table[self.values >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and where they are in the sorted array."""
        at = np.flatnonzero(self.table[hashes >> np.uint64(42)])
        place = np.searchsorted(self.values, hashes[at])
        known = self.values[np.minimum(place, len(self.values) - 1)] == hashes[at] if len(self.values) else place < 0
        return at[known], place[known]


@dataclass
class Passages:
    """Distinct windows of one length, the items that hold them, and their shingles."""

    words: np.ndarray
    items: list[list[str]]
    shingles: Lookup
    #: For each window its shingles, as places in ``shingles``.
    parts: np.ndarray
    #: Windows ordered by their rarest shingle: its place, the window, and where it stands in it.
    anchor: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    window: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    offset: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.length)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        offset = counts[self.parts].argmin(axis=1)
        anchor = self.parts[np.arange(len(offset)), offset]
        self.window = np.argsort(anchor, kind="stable")
        self.anchor, self.offset = anchor[self.window], offset[self.window]

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions at which a window begins, and which one."""
        at, place = self.shingles.find(runs(hashes, self.shingle))
        low, high = np.searchsorted(self.anchor, place), np.searchsorted(self.anchor, place, side="right")
        many = high - low
        entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        at, window = np.repeat(at, many), self.window[entry]
        begin = at - self.offset[entry]
        doc = words.doc[at] if len(at) else at
        fits = (begin >= words.first[doc]) & (begin + self.length <= words.first[doc + 1])
        begin, window = begin[fits], window[fits]
        for k in range(self.length):
            same = hashes[begin + k] == self.words[window, k]
            begin, window = begin[same], window[same]
        return begin, window


def _passages(ids: list[str], texts: list[str | None], window: int) -> list[Passages]:
    """The windows of some items, by length: ``window`` words, or all words of a shorter item."""
    found: dict[int, dict[bytes, set[str]]] = {}
    for part in text_slices(pa.array(texts, pa.string())):
        words = split_words(part, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        for row in range(len(part)):
            own = hashes[words.first[row] : words.first[row + 1]]
            length = min(window, len(own))
            for k in range(len(own) - length + 1 if length else 0):
                found.setdefault(length, {}).setdefault(own[k : k + length].tobytes(), set()).add(ids[part.row + row])
    out = []
    for length, items in sorted(found.items()):
        words = np.frombuffer(b"".join(items), dtype=np.uint64).reshape(-1, length)
        size = min(SHINGLE, length)
        parts = np.stack([runs(row, size) for row in words])
        values, place = np.unique(parts, return_inverse=True)
        out.append(Passages(words, [sorted(x) for x in items.values()], Lookup(values), place.reshape(parts.shape)))
    return out


def _blocks(benchmark: DataFrame, window: int) -> Iterator[list[Passages]]:
    """Passages of as many items at a time as have about BLOCK_WORDS words."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += (row[1] or "").count(" ") + 1
        if size >= BLOCK_WORDS:
            yield _passages(ids, texts, window)
            ids, texts, size = [], [], 0
    yield _passages(ids, texts, window)


def _rank(docs: DataFrame, passages: list[Passages]) -> None:
    """Count the passages' shingles over all documents and order each window's by rarity."""
    sent = docs.sparkSession.sparkContext.broadcast([(p.shingle, p.shingles) for p in passages])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(lookup.values), dtype=np.int64) for _, lookup in sent.value]
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = split_words(texts, ALPHANUMERIC, lower=True)
                hashes = words.hashes()
                for total, (size, lookup) in zip(counts, sent.value, strict=True):
                    total += np.bincount(lookup.find(runs(hashes, size))[1], minlength=len(total))
        for k, total in enumerate(counts):
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), k, np.int32)), pa.array(at), pa.array(total[at])], ["part", "place", "n"]
            )

    counted = docs.select("text").mapInArrow(count, "part int, place long, n long")
    totals = [np.zeros(len(p.shingles.values), dtype=np.int64) for p in passages]
    for part, place, n in counted.groupBy("part", "place").agg(F.sum("n")).toLocalIterator():
        totals[part][place] = n
    for p, total in zip(passages, totals, strict=True):
        p.order_by_rarity(total)


def _mark(docs: DataFrame, passages: list[Passages], last: bool) -> DataFrame:
    """Add a block's hits to those that ``docs`` already carries; the text goes after the last block."""
    sent = docs.sparkSession.sparkContext.broadcast(passages)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = batch.slice(texts.row, len(texts))
                words = split_words(texts, ALPHANUMERIC, lower=True)
                hashes = words.hashes()
                cover = np.zeros(len(words.doc) + 1, dtype=np.int64)
                items: dict[int, set[str]] = {}
                for doc, (spans, ids) in enumerate(
                    zip(rows.column("spans").to_pylist(), rows.column("item_ids").to_pylist(), strict=True)
                ):
                    if ids:
                        items[doc] = set(ids)
                        np.add.at(cover, np.array(spans[::2]) + words.first[doc], 1)
                        np.add.at(cover, np.array(spans[1::2]) + words.first[doc], -1)
                for p in sent.value:
                    begin, window = p.find(words, hashes)
                    np.add.at(cover, begin, 1)
                    np.add.at(cover, begin + p.length, -1)
                    pairs = np.unique(np.stack([words.doc[begin], window]), axis=1) if len(begin) else np.zeros((2, 0), int)
                    for doc, w in pairs.T.tolist():
                        items.setdefault(doc, set()).update(p.items[w])
                hit = np.cumsum(cover)[:-1] > 0
                spans = [[] for _ in range(len(texts))]
                for doc in items:
                    own = np.concatenate([[0], hit[words.first[doc] : words.first[doc + 1]].view(np.int8), [0]])
                    spans[doc] = np.flatnonzero(np.diff(own)).tolist()
                columns = {
                    "doc_id": rows.column("doc_id"),
                    "n_words": pa.array(np.diff(words.first)),
                    "spans": pa.array(spans, pa.list_(pa.int32())),
                    "item_ids": pa.array([sorted(items.get(d, ())) for d in range(len(texts))], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(columns if last else columns | {"text": rows.column("text")})

    return docs.mapInArrow(mark, _HITS + ("" if last else ", text string"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document belong to a passage of a benchmark item.

    Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters. A passage is
    ``window`` consecutive words of an item, or the whole item where it has fewer.
    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored, whatever their names. Returns one row per input row: ``doc_id``,
    ``n_words``, ``spans`` (begin and end of each run of hit words, by turns) and ``item_ids``
    (sorted as text, each once). Null or wordless texts hit nothing and are hit by nothing; a
    missing item id counts as an empty one. Repeated rows are each marked alike.
    """
    docs = ids_and_texts(docs)
    marked = docs.withColumns(
        {"spans": F.lit(None).cast("array<int>"), "item_ids": F.lit(None).cast("array<string>")}
    )
    blocks = _blocks(benchmark, window)
    block = next(blocks)
    while block is not None:
        _rank(docs, block)
        following = next(blocks, None)
        marked = _mark(marked, block, last=following is None)
        if following is not None:
            checkpoint_dir(docs.sparkSession)
            marked = marked.checkpoint()
        block = following
    return marked


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words stand in 10-word benchmark passages, and of which items."""
    found = find_benchmark_passages(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    pairs = F.aggregate("spans", F.lit(0), lambda total, x: x - total)
    return found.select(
        "doc_id",
        "n_words",
        pairs.cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("item_ids") > 0).alias("contaminated"),
    )
