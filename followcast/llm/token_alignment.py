"""Which tokens of two tokenizers stand for the same text, and how often they do in a corpus.

Both tokenizers encode a whole text. Where both have a token that begins with a space at the same byte,
what stands before is tokenised independently, so the text falls into windows there, mostly one word
each. Windows repeat a lot: a worker aligns each pair of id tuples once and looks the others up by it.
Within a window, byte offsets where tokens of both sides end cut the ids into groups.

A pair of ids is linked where it shares a group. Pairs are counted by documents over the corpus, and
each document's links are then weighed by these counts. The most frequent pairs, a fixed number, go to
all tasks; links of rarer ones meet their counts in a join, where no key is frequent.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from followcast.llm.encode import spans, tokenizer_file, worker_encoder
from followcast.llm.samples import ids_and_texts
from followcast.llm.words import Texts, mix, packed, text_slices, unpacked
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, warehouse

#: Bits of a window's hash that choose its place in a worker's memory, and bytes of text held there at most.
PLACES, REMEMBERED = 20, 48_000_000
#: Pairs whose counts are sent to all tasks.
FREQUENT = 1_000_000
#: Bytes of text that are aligned at a time; a longer text stands alone.
SLICE_BYTES = 1 << 20
_LOW = (1 << 32) - 1
#: A window's hash, number of groups, and where its pairs and its text lie.
_WINDOW = [("hash", np.uint64), *((name, np.int64) for name in ("groups", "pair", "pairs", "at", "size"))]
_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, links binary"
)
_RESULT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


class Vocabulary:
    """The bytes behind each id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def text(self, ids: np.ndarray) -> np.ndarray:
        return spans(self.data, self.at[ids], self.size[ids])


def _byte_level(vocabulary: dict[str, int]) -> Vocabulary:
    """Tokens whose letters each stand for a byte: printable ones for themselves, then the others in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(own)))}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        tokens[k] = bytes(letters[x] for x in token)
    return Vocabulary(tokens)


def _pieces(model: SentencePieceProcessor) -> Vocabulary:
    """Pieces as UTF-8 with U+2581 for a space, or ``<0xHH>`` for one byte."""
    byte = re.compile("<0x([0-9A-F]{2})>")
    texts = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    found = [byte.fullmatch(t) for t in texts]
    return Vocabulary([bytes.fromhex(m[1]) if m else t.replace("▁", " ").encode() for m, t in zip(found, texts, strict=True)])


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B) on the same texts.

    Windows are told apart by 64-bit hashes of their id tuples. A new one takes the place of an older one
    whose hash begins alike.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.encoder = worker_encoder(byte_level, 0, special_as_text=True)
        self.model = SentencePieceProcessor(model_proto=pieces)
        self.a, self.b = _byte_level(self.encoder.tokenizer.get_vocab()), _pieces(self.model)
        self.decimal = Vocabulary([b"%d," % k for k in range(max(len(self.a.size), len(self.b.size)))])
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << PLACES, dtype=_WINDOW)
        self.pairs, self.links = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.text = np.zeros(0, dtype=np.uint8)

    def align(self, texts: Texts, plain: list[str]) -> pa.RecordBatch:
        """One row per text; ``texts`` have a space before what ``plain`` holds."""
        if len(self.text) > REMEMBERED:
            self._forget()
        size, ids_a = np.diff(texts.offsets), self.encoder.encode(texts)
        n_a = pc.binary_length(ids_a).cast(pa.int64()).to_numpy() // np.dtype(self.encoder.dtype).itemsize
        # The encoder ends each text with an id of its own.
        ids_a, n_a = np.delete(unpacked(ids_a, self.encoder.dtype), np.cumsum(n_a) - 1).astype(np.int64), n_a - 1
        found = self.model.encode(plain, num_threads=1)
        n_b = np.array([len(x) for x in found], dtype=np.int64)
        ids_b = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=n_b.sum())

        good = (size > 1) & (_sums(self.a.size[ids_a], n_a) == size) & (_sums(self.b.size[ids_b], n_b) == size)
        # Rows of equal length can be compared byte by byte.
        rows = np.flatnonzero(good)
        text = texts.data[np.repeat(good, size)]
        differs = self.a.text(ids_a[np.repeat(good, n_a)]) != text
        differs |= self.b.text(ids_b[np.repeat(good, n_b)]) != text
        good[rows[_sums(differs, size[rows]) > 0]] = False
        ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
        return self._rows(ids_a, ids_b, np.where(good, n_a, 0), np.where(good, n_b, 0), np.where(good, size, 0))

    def _rows(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        at_a, at_b = (np.cumsum(s) - s for s in (self.a.size[a], self.b.size[b]))
        anchors = np.intersect1d(at_a[self.a.spaced[a]], at_b[self.b.spaced[b]], assume_unique=True)
        found = self._windows(a, np.searchsorted(at_a, anchors), b, np.searchsorted(at_b, anchors))
        # Every text begins with a space, hence with a window.
        first = np.searchsorted(anchors, np.append(0, np.cumsum(size)))
        count = np.diff(first)

        pairs, links = (spans(x, found["pair"], found["pairs"]) for x in (self.pairs, self.links))
        per_row = _sums(found["pairs"], count)
        # A text's occurrences of a pair lie side by side once sorted by text and pair.
        values, pairs = np.unique(pairs, return_inverse=True)
        key = np.repeat(np.arange(len(size)) * max(1, len(values)), per_row) + pairs
        order = np.argsort(key, kind="stable")
        key, sorted_links = key[order], links[order]
        start = np.flatnonzero(np.diff(key, prepend=-1))
        distinct = np.bincount(key[start] // max(1, len(values)), minlength=len(size))
        total = np.add.reduceat(sorted_links, start) if len(start) else links
        return pa.RecordBatch.from_pydict(
            {
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": _sums(found["groups"], count),
                "n_links": _sums(links, per_row),
                "groups_sha256": pa.array([self._digest(found[i:j]) for i, j in pairwise(first.tolist())], pa.string()),
                "pairs": packed(values[key[start] % max(1, len(values))], distinct),
                "links": packed(total, distinct),
            }
        )

    def _digest(self, windows: np.ndarray) -> str:
        if not len(windows):
            return ""
        digest = hashlib.sha256()
        for k in range(0, len(windows), 100_000):
            part = windows[k : k + 100_000]
            text = spans(self.text, part["at"], part["size"])
            # The last group has nothing after it.
            digest.update(text if k + 100_000 < len(windows) else text[:-1])
        return digest.hexdigest()

    def _windows(self, a: np.ndarray, from_a: np.ndarray, b: np.ndarray, from_b: np.ndarray) -> np.ndarray:
        """What is known of the windows that begin at these ids; new ones are aligned, each once."""
        sides = [(a, from_a, np.diff(from_a, append=len(a))), (b, from_b, np.diff(from_b, append=len(b)))]
        hashes = np.zeros(len(from_a), dtype=np.uint64)
        for ids, low, size in sides:
            place = np.arange(len(ids)) - np.repeat(low, size)
            mixed = mix(ids.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)))
            hashes = mix(hashes + (np.add.reduceat(mixed, low) if len(low) else hashes))
        found = self.known[hashes >> np.uint64(64 - PLACES)]
        new = np.flatnonzero(found["hash"] != hashes)
        if len(new):
            values, one, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            learned = self._learn(*chain.from_iterable((spans(ids, low[one], size[one]), size[one]) for ids, low, size in sides))
            learned["hash"] = values
            found[new] = learned[same]
            self.known[values >> np.uint64(64 - PLACES)] = learned
        return found

    def _learn(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """Align windows of ``n_a`` and ``n_b`` ids each, and keep their pairs and their text."""
        ends_a, ends_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        out = np.zeros(len(n_a), dtype=_WINDOW)
        out["groups"] = np.diff(np.searchsorted(shared, ends_a[np.cumsum(n_a) - 1]) + 1, prepend=0)

        # Each distinct A id of a group with each distinct B id of it, and how many occurrences that links.
        (key_a, times_a), (key_b, times_b) = (
            np.unique((group << 32) + ids, return_counts=True) for group, ids in ((group_a, a), (group_b, b))
        )
        of_a, many_a, many_b = key_a >> 32, np.bincount(key_a >> 32), np.bincount(key_b >> 32)
        left = np.repeat(np.arange(len(key_a)), many_b[of_a])
        right = spans(np.arange(len(key_b)), (np.cumsum(many_b) - many_b)[of_a], many_b[of_a])
        out["pairs"] = _sums(many_a * many_b, out["groups"])
        out["pair"] = len(self.pairs) + np.cumsum(out["pairs"]) - out["pairs"]
        self.pairs = np.append(self.pairs, ((key_a[left] & _LOW) << 32) + (key_b[right] & _LOW))
        self.links = np.append(self.links, times_a[left] * times_b[right])

        # The text lists a group's A ids, then its B ids.
        ids, end = np.zeros(len(a) + len(b), dtype=np.int64), np.full(len(a) + len(b), ord(","), dtype=np.uint8)
        place_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(in_a)[group_b]
        ids[place_a], ids[place_b] = a, b
        end[place_a[np.cumsum(in_a) - 1]], end[place_b[np.cumsum(in_b) - 1]] = ord("|"), ord(";")
        text = self.decimal.text(ids).copy()
        text[np.cumsum(self.decimal.size[ids]) - 1] = end
        out["size"] = _sums(self.decimal.size[ids], n_a + n_b)
        out["at"] = len(self.text) + np.cumsum(out["size"]) - out["size"]
        self.text = np.append(self.text, text)
        return out


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``counts`` values each."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of this Python worker, which later tasks go on using."""
    return Aligner(byte_level, pieces)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``docs`` that have it linked, and whether none of its A id's pairs has ``best`` it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(unpacked(batch.column("pairs"), np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "docs": docs.astype(np.int64)})

    counts = aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    # No more rows per A id than B has ids.
    highest = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("docs") == highest)


def _weigh_rare(aligned: DataFrame, rare: DataFrame) -> DataFrame:
    """``row`` with the sums over its links of the pairs in ``rare``."""

    def list_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                sizes = [len(x) // 8 for x in part.column("pairs").to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": np.repeat(part.column("row").to_numpy(), sizes),
                        "pair": unpacked(part.column("pairs"), np.int64),
                        "links": unpacked(part.column("links"), np.int64),
                    }
                )

    listed = aligned.select("row", "pairs", "links").mapInArrow(list_links, "row long, pair long, links long")
    return listed.join(rare, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("links") * F.col("docs")).alias("rare_sum"),
    )


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """How two tokenizers' ids correspond in each document, weighed by the whole corpus.

    ``byte_level`` is the definition of a byte-level tokenizer (A), ``pieces`` a sentencepiece model (B)
    that puts a space before a text; A encodes the text with that space too. Strings of special tokens
    count as ordinary text.

    Columns: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``, occurrences of A and B
    tokens that share a group; ``n_best``, links whose pair is linked in as many documents as any pair of
    its A id; ``count_sum``, those numbers of documents over all links; and ``groups_sha256`` of the groups
    as ``a1,a2|b1;a3|b2,b3``. A text that is null, empty, or not what its tokens spell (U+2581 turns
    into a space) has zeros and an empty digest. Repeated rows are documents of their own, rows
    without an id stay, other columns are ignored, and an empty table gives none.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                ids, own = (batch.column(c).slice(texts.row, len(texts)) for c in ("doc_id", "text"))
                found = aligner.align(texts, [(x or " ")[1:] for x in own.to_pylist()])
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])

    spaced = ids_and_texts(docs).select("doc_id", F.concat(F.lit(" "), "text").alias("text"))
    root = warehouse(spark, f"alignment-{uuid.uuid4().hex}")
    found = spaced.mapInArrow(align, _ALIGNED).withColumn("row", F.monotonically_increasing_id())
    aligned = materialize(found, f"{root}/documents")
    counts = materialize(_pair_counts(aligned), f"{root}/pairs")

    top = counts.orderBy(F.desc("docs"), "pair").limit(FREQUENT).toArrow().combine_chunks()
    frequent = np.rec.fromarrays([top[c].to_numpy() for c in ("pair", "docs", "best")], names="pair,docs,best")
    last = frequent[-1] if len(frequent) else None
    held = spark.sparkContext.broadcast(np.sort(frequent, order="pair"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held.value
        for batch in batches:
            sizes = np.array([len(x) // 8 for x in batch.column("pairs").to_pylist()], dtype=np.int64)
            pairs, links = (unpacked(batch.column(c), np.int64) for c in ("pairs", "links"))
            at = np.minimum(np.searchsorted(table.pair, pairs), len(table) - 1)
            links = np.where(table.pair[at] == pairs, links, 0) if len(pairs) else links
            sums = {"n_best": _sums(links * table.best[at], sizes), "count_sum": _sums(links * table.docs[at], sizes)}
            kept = batch.drop_columns(["pairs", "links"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums.values())], [*kept.schema.names, *sums])

    kept = _ALIGNED.removesuffix(", pairs binary, links binary")
    weighed = aligned.mapInArrow(weigh, f"{kept}, row long, n_best long, count_sum long")
    if len(frequent) == FREQUENT:
        rare = counts.where((F.col("docs") < int(last.docs)) | (F.col("docs") == int(last.docs)) & (F.col("pair") > int(last.pair)))
        weighed = weighed.join(_weigh_rare(aligned, rare), "row", "left").withColumns(
            {
                "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
                "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)),
            }
        )
    return weighed.select(*_RESULT)


def aligned_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The alignment of a byte-level vocabulary and a piece vocabulary over all documents.

    ``folder`` is where the tokenizers lie, TOKENIZER_DIR by default.
    """
    pieces = Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json", folder), pieces)
