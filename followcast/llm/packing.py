"""Pack token sequences of one length by first-fit decreasing, in random groups of documents.

A document is cut into pieces of the full length and a rest. Full pieces are sequences of their
own; rests go, longest first, into the first sequence of their group that has room, which a
tournament tree over the sequences' free space finds in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.llm.encode import encode_texts, tokenizer_file
from followcast.plans.common import table_path

#: Documents that are packed together, on average.
GROUP = 4096

_PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Bins:
    """Bins of one capacity; the largest free space of each half is known at every branch."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Take ``size`` from the first bin with room; returns the bin and the free space it had."""
        free, at = self.free, 1
        while at < self.leaves:
            at *= 2
            if free[at] < size:
                at += 1
        bin_, had = at - self.leaves, free[at]
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
        return bin_, had


def pack_documents(tokens: DataFrame, dtype: str, documents: int, length: int = 2048) -> DataFrame:
    """Place all ids of all documents in sequences of at most ``length`` ids.

    ``tokens`` has ``doc_id`` and ``ids`` (binary values of type ``dtype``); ``documents`` is about how
    many rows it has, from which follows the number of groups. Returns the pieces:
    ``doc_id``, ``start`` (ids of the document before it), ``ids`` (little-endian 32-bit values),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Sequence ids are unique, with
    gaps between groups. Equal or repeated rows are packed each for itself; documents without ids
    (none come from :func:`encode_texts`) have no piece. An empty table has no sequences.
    """
    groups = max(1, -(-documents // GROUP))

    def pack(group: pa.Table) -> pa.Table:
        number = group["number"][0].as_py() << 32
        docs = group["doc_id"].to_pylist()
        texts = [np.frombuffer(x, dtype=dtype).astype("<u4") for x in group["ids"].to_pylist()]
        bins = Bins(len(texts), length)
        pieces, sequence = [], number + len(texts)
        rests = []
        for doc, ids in zip(docs, texts, strict=True):
            whole = len(ids) // length * length
            for start in range(0, whole, length):
                pieces.append((doc, start, ids[start : start + length].tobytes(), len(ids), sequence, 0))
                sequence += 1
            if whole < len(ids):
                rests.append((doc, whole, ids))
        rests.sort(key=lambda x: x[1] - len(x[2]))
        for doc, start, ids in rests:
            bin_, free = bins.put(len(ids) - start)
            pieces.append((doc, start, ids[start:].tobytes(), len(ids), number + bin_, length - free))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*pieces, strict=True) if pieces else [()] * len(types)
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    # Documents with one id (or none) would all meet in one group if it went by the id alone.
    number = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(groups))
    return tokens.withColumn("number", number).groupBy("number").applyInArrow(pack, _PIECES)


def packed_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All documents' ids, each ended by id 1, in sequences of at most 2048: where each piece lies, and its digest.

    ``folder`` is where the tokenizer lies, TOKENIZER_DIR by default.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokens, dtype = encode_texts(docs, tokenizer_file("byte_bpe_50k.json", folder), end_id=1)
    return pack_documents(tokens, dtype, docs.count()).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
