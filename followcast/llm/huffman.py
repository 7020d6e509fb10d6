"""Token files: ids in document order under one canonical, length-limited Huffman code.

A token folder holds two Parquet tables. ``code`` has the code length of each id, from which the
canonical code follows. ``ids`` has rows of about a million ids of whole documents: their doc_ids
and sizes, the packed codes, and the bit at which each block of 512 ids begins. Blocks decode
independently, which is why all of a row's blocks are decoded side by side, a table lookup per id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followcast.llm.encode import encode_texts, tokenizer_file
from followcast.llm.words import packed
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, warehouse

LONGEST = 20
BLOCK = 512
ROW_IDS = 1 << 20

_FILE = "part int, before long, n long, docs binary, sizes binary, blocks binary, bits binary"
_ROW = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64())]
    + [(x, pa.binary()) for x in ("docs", "sizes", "blocks", "bits")]
)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with codes of at most ``longest`` bits, by package-merge.

    Values that never occur get length 0; a single value gets one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} values don't fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order]
    merged, single = weights, [np.ones(len(order), dtype=bool)]
    for _ in range(longest - 1):
        even = len(merged) // 2 * 2
        merged = np.concatenate([weights, merged[0:even:2] + merged[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        merged = merged[by_weight]
        single.append(by_weight < len(order))
    take = 2 * len(order) - 2
    for own in reversed(single):
        values = int(own[:take].sum())
        lengths[order[:values]] += 1
        take = 2 * (take - values)
    return lengths


@dataclass
class Code:
    """The canonical code of given lengths: shorter codes first, equal lengths by id."""

    lengths: np.ndarray

    @cached_property
    def _ordered(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    @cached_property
    def _spans(self) -> np.ndarray:
        """How many of the 2**LONGEST bit patterns begin with each code."""
        return np.int64(1) << (LONGEST - self.lengths[self._ordered].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        out = np.zeros(len(self.lengths), dtype=np.uint64)
        first = np.cumsum(self._spans) - self._spans
        out[self._ordered] = first // self._spans
        return out

    @cached_property
    def table(self) -> np.ndarray:
        """The id that each pattern of LONGEST bits begins with."""
        found = np.repeat(self._ordered, self._spans).astype(np.uint32)
        return np.concatenate([found, np.zeros((1 << LONGEST) - len(found), dtype=np.uint32)])

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' codes one after another, and the bit at which each block begins."""
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        begin = end - size
        shifted = self.codes[ids] << (64 - (begin & 31) - size).astype(np.uint64)
        words = int(end[-1]) // 32 + 2 if len(ids) else 0
        # Codes don't overlap, so adding them up is the same as setting their bits.
        bits = np.bincount(begin >> 5, (shifted >> np.uint64(32)).astype(np.float64), words)
        bits += np.bincount((begin >> 5) + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        return bits.astype(">u4").tobytes(), begin[::BLOCK]

    def unpack(self, bits: bytes, blocks: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids that :meth:`pack` has packed."""
        out = np.zeros((BLOCK, len(blocks)), dtype=np.uint32)
        eights = np.ndarray(len(bits) + 1, ">u8", bits + bytes(8), 0, (1,))
        at, last = blocks.copy(), 8 * len(bits)
        for k in range(BLOCK if n >= BLOCK else n):
            seen = eights[at >> 3].astype(np.uint64) >> (64 - LONGEST - (at & 7)).astype(np.uint64)
            out[k] = self.table[seen & np.uint64((1 << LONGEST) - 1)]
            at = np.minimum(at + self.lengths[out[k]], last)
        return out.T.reshape(-1)[:n]


def _count(tokens: DataFrame, dtype: str) -> DataFrame:
    """How often each id occurs in all documents: one row per id and task, then per id."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), dtype=dtype))
                if len(own) > len(total):
                    total = np.concatenate([total, np.zeros(len(own) - len(total), dtype=np.int64)])
                total[: len(own)] += own
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(tokens: DataFrame, dtype: str, folder: str) -> None:
    """Write ``doc_id`` and ``ids`` (binary, of type ``dtype``) to a new token folder in ascending doc_id order.

    Documents without an id come first; those that share an id are ordered by a hash of their ids.
    """
    spark = tokens.sparkSession
    # As many rows as the vocabulary has ids.
    counts = np.array([tuple(x) for x in _count(tokens, dtype).toLocalIterator()], dtype=np.int64).reshape(-1, 2)
    totals = np.zeros(int(counts[:, 0].max(initial=0)) + 1, dtype=np.int64)
    totals[counts[:, 0]] = counts[:, 1]
    code = Code(code_lengths(totals))
    sent = spark.sparkContext.broadcast(code.lengths)
    table = [(int(x), int(code.lengths[x])) for x in np.flatnonzero(code.lengths)]
    spark.createDataFrame(table, "id int, length int").coalesce(1).write.parquet(f"{folder}/code")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = Code(sent.value), TaskContext.get().partitionId(), 0

        def row(docs: list, texts: list[np.ndarray]) -> pa.RecordBatch:
            ids = np.concatenate(texts)
            bits, blocks = code.pack(ids)
            known = np.array([x is not None for x in docs])
            values = np.array([x or 0 for x in docs], dtype=np.int64)
            cells = (np.stack([values, known], axis=1).tobytes(), np.array([len(x) for x in texts]).tobytes())
            return pa.RecordBatch.from_pylist(
                [dict(part=part, before=before, n=len(ids), docs=cells[0], sizes=cells[1], blocks=blocks.tobytes(), bits=bits)],
                _ROW,
            )

        docs, texts, held = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                docs.append(doc)
                texts.append(np.frombuffer(ids.as_buffer(), dtype=dtype))
                held += len(texts[-1])
                if held >= ROW_IDS:
                    yield row(docs, texts)
                    before, docs, texts, held = before + held, [], [], 0
        if docs:
            yield row(docs, texts)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark samples the keys on the driver to find the ranges, so they must be short.
    key = [F.col("doc_id"), F.xxhash64("ids")]
    ordered = tokens.repartitionByRange(parts, *key).sortWithinPartitions(*key, "ids")
    ordered.mapInArrow(pack, _FILE).write.parquet(f"{folder}/ids")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids of all before it) and ``ids``.

    ``ids`` is binary: one little-endian 32-bit value per id.
    """
    code = np.array([tuple(x) for x in spark.read.parquet(f"{folder}/code").toLocalIterator()], dtype=np.int64)
    lengths = np.zeros(int(code[:, 0].max()) + 1 if len(code) else 1, dtype=np.uint8)
    if len(code):
        lengths[code[:, 0]] = code[:, 1]
    sent = spark.sparkContext.broadcast(lengths)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(sent.value)
        for batch in batches:
            for row in range(len(batch)):
                cell = lambda name: batch.column(name)[row].as_buffer()
                docs = np.frombuffer(cell("docs"), dtype=np.int64).reshape(-1, 2)
                sizes = np.frombuffer(cell("sizes"), dtype=np.int64)
                blocks = np.frombuffer(cell("blocks"), dtype=np.int64)
                ids = code.unpack(cell("bits").to_pybytes(), blocks, int(sizes.sum()))
                start = np.cumsum(sizes) - sizes + batch.column("start")[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[:, 0], mask=docs[:, 1] == 0), pa.array(start), packed(ids, sizes)],
                    ["doc_id", "start", "ids"],
                )

    rows = spark.read.schema(_FILE).parquet(f"{folder}/ids")
    # One row per file, so the window and the broadcast are bounded by the number of files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    placed = rows.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("before")).alias("start"), "docs", "sizes", "blocks", "bits"
    )
    return placed.mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents' ids, each ended by id 2, to a new token folder, and digest what is read back.

    ``ids_crc32`` is the CRC of a document's ids as little-endian 32-bit values; a null text has
    the end id alone. ``folder`` is where the tokenizer lies, TOKENIZER_DIR by default.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokens, dtype = encode_texts(docs, tokenizer_file("word_bpe_49k.json", folder), end_id=2)
    root = warehouse(spark, f"tokens-{uuid.uuid4().hex}")
    write_tokens(materialize(tokens, f"{root}/encoded"), dtype, f"{root}/files")
    return read_tokens(spark, f"{root}/files").select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
