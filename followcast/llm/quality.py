"""Text quality by a small convolutional network over bytes, written in numpy.

A text is read in chunks of 16 bytes, each half over the next, from its first byte to its last.
Learned filters answer to every chunk, each filter's largest answer over the whole text counts,
and a logistic layer turns those into one probability.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followcast.llm.samples import ids_and_texts, labelled_sample, part_of
from followcast.llm.words import Texts, text_slices
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, warehouse

CHUNK, STEP, WIDTH, FILTERS = 16, 8, 8, 32
#: Labelled documents and bytes of text that the network is fitted on at most.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 24 << 20
PASSES = 12


class ByteNetwork:
    """Byte vectors, filters over chunks of them, and weights of the filters' largest answers."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.weights = {
            "bytes": random.normal(0, 0.5, (256, WIDTH)),
            "filters": random.normal(0, (CHUNK * WIDTH) ** -0.5, (CHUNK * WIDTH, FILTERS)),
            "bias": np.zeros(FILTERS),
            "out": random.normal(0, 0.1, FILTERS),
            "base": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where chunks begin, in texts padded with zero bytes, and the first chunk of each text."""
        size = np.diff(texts.offsets)
        many = 1 + np.maximum(0, -(-(size - CHUNK) // STEP))
        first = np.cumsum(many) - many
        begin = np.repeat(texts.offsets[:-1], many) + STEP * (np.arange(many.sum()) - np.repeat(first, many))
        return begin, first

    def _bytes(self, texts: Texts, begin: np.ndarray, first: np.ndarray) -> np.ndarray:
        data = np.concatenate([texts.data, np.zeros(CHUNK, dtype=np.uint8)])
        chunks = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[begin]
        # The last chunk of a text ends with it; what follows belongs to the next text.
        last = np.append(first[1:], len(begin)) - 1
        past = begin[last, None] + np.arange(CHUNK) >= texts.offsets[1:, None]
        chunks[last] = np.where(past, 0, chunks[last])
        return chunks

    def forward(self, texts: Texts) -> tuple[np.ndarray, tuple]:
        """The probability of each text, and what learning needs of the way there."""
        w = self.weights
        begin, first = self._chunks(texts)
        chunks = self._bytes(texts, begin, first)
        answers = np.empty((len(chunks), FILTERS), dtype=np.float32)
        for k in range(0, len(chunks), 1 << 15):
            answers[k : k + (1 << 15)] = w["bytes"][chunks[k : k + (1 << 15)]].reshape(-1, CHUNK * WIDTH) @ w["filters"]
        largest = np.maximum.reduceat(answers, first, axis=0) if len(first) else answers
        hidden = np.tanh(largest + w["bias"])
        logit = hidden @ w["out"] + w["base"]
        return 1 / (1 + np.exp(-logit.astype(np.float64))), (chunks, answers, first, largest, hidden)

    def gradients(self, texts: Texts, label: np.ndarray) -> dict[str, np.ndarray]:
        score, (chunks, answers, first, largest, hidden) = self.forward(texts)
        w, off = self.weights, ((score - label) / len(label)).astype(np.float32)
        back = off[:, None] * w["out"] * (1 - hidden**2)
        out = {"out": hidden.T @ off, "base": off.sum(keepdims=True), "bias": back.sum(axis=0)}
        ends = np.append(first[1:], len(chunks))
        # Only the chunk with the largest answer learns.
        best = np.stack([low + answers[low:high].argmax(axis=0) for low, high in zip(first, ends, strict=True)])
        seen = w["bytes"][chunks[best]].reshape(*best.shape, CHUNK * WIDTH)
        out["filters"] = np.einsum("df,dfk->kf", back, seen)
        to_bytes = (back[:, :, None] * w["filters"].T).reshape(*best.shape, CHUNK, WIDTH)
        out["bytes"] = np.zeros_like(w["bytes"])
        np.add.at(out["bytes"], chunks[best], to_bytes)
        return out

    def fit(self, texts: pa.Array, labels: np.ndarray, passes: int = PASSES, rate: float = 0.01) -> None:
        """Adam over small batches in an order that a fixed seed shuffles."""
        random, t = np.random.default_rng(11), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for turn in range(passes):
            order = random.permutation(len(labels))
            for k in range(0, len(order), 32):
                rows = np.sort(order[k : k + 32])
                for part in text_slices(texts.take(pa.array(rows))):
                    t += 1
                    for name, g in self.gradients(part, labels[rows[part.row : part.row + len(part)]]).items():
                        mean[name] += 0.1 * (g - mean[name])
                        square[name] += 0.01 * (g * g - square[name])
                        step = mean[name] / (1 - 0.9**t) / (np.sqrt(square[name] / (1 - 0.99**t)) + 1e-7)
                        self.weights[name] -= np.float32(rate * (1 - turn / passes)) * step


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the network on at most SAMPLE_ROWS labelled documents, whole, and about SAMPLE_BYTES of text.

    Both limits follow a hash of the ids, so that no part of the table is preferred.

    Without labelled documents it keeps its random start.
    """
    spark = docs.sparkSession
    found = labelled_sample(docs, labels, "quality", SAMPLE_ROWS).withColumn("size", F.octet_length("text").cast("long"))
    # One parallel read of the documents; the rest is about these few rows.
    sample = materialize(found, warehouse(spark, f"quality-{uuid.uuid4().hex}"))
    before = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "text")) - F.col("size")
    rows = sample.withColumn("before", before).where(F.col("before") < SAMPLE_BYTES).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["text"]))
    network = ByteNetwork()
    if rows:
        network.fit(pa.array([r["text"] for r in rows], pa.string()), np.array([r["label"] for r in rows], np.float64))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row's whole text; null counts as empty, which has a score too."""
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), 1 << 20):
                ids = batch.column("doc_id").slice(texts.row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sent.value.forward(texts)[0])], ["doc_id", "score"])

    docs = ids_and_texts(docs)
    return docs.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels outside the held-out quarter."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    network = fit_quality(docs, labels.where(part_of(4) != 2))
    return score_quality(docs, network).select(
        "doc_id", (part_of(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
