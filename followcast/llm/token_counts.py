"""Token counts of texts, kept by content so that no text is ever encoded twice.

A text is known by the digest of its content, a tokenizer by the digest of its definition. Counts lie
in a table under the tokenizer's digest, so a new tokenizer starts afresh. A run joins its texts to
that table, encodes each missing content once however many documents hold it, and appends the counts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from followcast.llm.encode import worker_encoder
from followcast.llm.samples import ids_and_texts
from followcast.llm.words import text_slices
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, path_exists, warehouse

_COUNTS = "digest binary, n_tokens long"
#: Changes when the way of counting does, so that older counts are not used.
COUNTING = b"1"


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _counter(definition: bytes, pieces: bool) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Counts the tokens of a column of texts, some rows at a time."""
    if pieces:
        return lambda column: (
            np.array([len(_pieces(definition).encode(text))], dtype=np.int64) for text in column.to_pylist()
        )
    encoder = worker_encoder(definition.decode(), 0)

    def count(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in text_slices(column):
            size = pc.binary_length(encoder.encode(texts)).cast(pa.int64()).to_numpy()
            # The encoder ends each text with an id of its own.
            yield size // np.dtype(encoder.dtype).itemsize - 1

    return count


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, normalised: Callable[[Column], Column] | None = None
) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row's whole text.

    ``tokenizer`` is a file on the caller's machine: ``.json`` of the tokenizers library, or ``.model``
    of sentencepiece. Texts are encoded as these do by default, without tokens added at the ends; the
    string of a special token inside a text counts as the library has it. ``cache`` is the folder of
    the stored counts; runs may share it, also at the same time. Equal texts count as one content.
    ``normalised`` may map texts onto fewer contents where the tokenizer can't tell them apart, such as
    :func:`pyspark.sql.functions.lower` for one that ignores case.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows stay, rows without an id too; other
    columns are ignored. An empty table gives none.
    """
    spark, definition = docs.sparkSession, Path(tokenizer).read_bytes()
    table = f"{cache}/{hashlib.sha256(COUNTING + definition).hexdigest()}"
    known = spark.createDataFrame([], _COUNTS)
    if path_exists(spark, f"{table}/_SUCCESS"):
        # Runs at the same time may each have stored a text.
        known = spark.read.schema(_COUNTS).parquet(table).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    text = F.coalesce("text", F.lit(""))
    content = (normalised or (lambda x: x))(text)
    texts = ids_and_texts(docs).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text")
    )
    key = F.coalesce("doc_id", F.lit(-1))
    sent, pieces = spark.sparkContext.broadcast(definition), tokenizer.endswith(".model")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = _counter(sent.value, pieces)
        for batch in batches:
            numbers = [part for part in counted(batch.column("text"))]
            numbers = pa.array(np.concatenate(numbers) if numbers else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), numbers], ["digest", "n_tokens"])

    # One row stands for each missing content. It is found by id as well as digest, so that very many
    # copies of a text don't meet in one task; where all contents are known, no text is moved.
    chosen = texts.groupBy("digest").agg(F.min(key).alias("key")).join(known, "digest", "left_anti")
    chosen = materialize(chosen, f"{cache}/missing-{uuid.uuid4().hex}")
    missing = texts.select("digest", key.alias("key"), "text").join(chosen, ["digest", "key"], "left_semi")
    missing = missing.dropDuplicates(["digest", "key"]).select("digest", "text")
    missing.mapInArrow(count, _COUNTS).write.mode("append").parquet(table)
    stored = spark.read.schema(_COUNTS).parquet(table).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return texts.drop("text").join(stored, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``folder`` is where the tokenizer lies, TOKENIZER_DIR by default. Counts are kept in the shared
    store, so a later run encodes only texts that are new.
    """
    tokenizer = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    counts = count_tokens(docs, tokenizer, warehouse(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
