"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A run of three letters is the product of
their vectors, each rotated by its place; a text is the sum over its runs, and a language the sum
of its texts, each scaled to length one. A text has the language whose vector has the largest
cosine with its own, after the mean of all languages is taken off both.

Letters are bytes here: a to z, each byte of a non-ASCII character, and one letter for all else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followcast.llm.samples import part_of
from followcast.llm.words import Texts, text_slices
from followcast.plans.common import table_path

SIZE = 512
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=np.int64)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = np.arange(1, 26 + 128 + 1)
_LETTERS = int(_LETTER.max()) + 1
#: Letter vectors, and the same rotated by one and by two places.
_RANDOM = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (_LETTERS, SIZE))
_ROTATED = [np.roll(_RANDOM, k, axis=1) for k in range(3)]


def text_vectors(texts: Texts) -> np.ndarray:
    """One vector of length one per text (lower-cased before), zero for a text without a run of letters."""
    letters = _LETTER[texts.data]
    runs = (letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:]
    # A gap between words tells something once, not when it is long.
    plain = (letters[:-2] > 0).astype(np.int8) + (letters[1:-1] > 0) + (letters[2:] > 0) >= 2
    seen = np.bincount(runs[plain], minlength=_LETTERS**3) if len(runs) else np.zeros(_LETTERS**3, dtype=np.int64)
    used = np.flatnonzero(seen)
    a, b, c = used // _LETTERS**2, used // _LETTERS % _LETTERS, used % _LETTERS
    bound = _ROTATED[2][a] * _ROTATED[1][b] * _ROTATED[0][c]
    place = np.zeros(_LETTERS**3, dtype=np.int64)
    place[used] = np.arange(len(used))
    out = np.zeros((len(texts), SIZE), dtype=np.float32)
    for row, (low, high) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
        own = place[runs[low : max(low, high - 2)][plain[low : max(low, high - 2)]]]
        if len(own):
            which, times = np.unique(own, return_counts=True)
            out[row] = np.sqrt(times, dtype=np.float32) @ bound[which].astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and the profile of each, from all rows whose language is known.

    What reaches the driver is one vector per language.
    """

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                vectors = text_vectors(texts)
                names = np.array(batch.column("lang").slice(texts.row, len(texts)).to_pylist(), dtype=object)
                for name in set(names):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))],
            ["lang", "profile"],
        )

    known = docs.where("lang is not null and text is not null")
    known = known.select(F.lower(F.col("text").cast("string")).alias("text"), F.col("lang").cast("string"))
    parts = known.mapInArrow(bundle, "lang string, profile array<double>").select("lang", F.posexplode("profile"))
    summed = parts.groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("p"))
    found = sorted((r[0], [x[1] for x in r[1]]) for r in rows.toLocalIterator())
    profiles = np.array([x[1] for x in found], dtype=np.float64).reshape(-1, SIZE)
    return [x[0] for x in found], profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row, from its whole text alone.

    The score is the winner's share of a softmax over the cosines, so it falls towards an even
    share where languages are hard to tell apart. Null texts and those without a letter are
    ``und`` with score 0, and so is every text if no language has been learned. Equal cosines go
    to the first language by name.
    """
    middle = profiles.mean(axis=0) if len(profiles) > 1 else np.zeros(SIZE)
    own = profiles - middle
    sent = docs.sparkSession.sparkContext.broadcast(
        (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9), middle)
    )

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, middle = sent.value
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                vectors = text_vectors(texts) - middle
                near = vectors @ profiles.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                share = np.exp(10 * (near - near.max(axis=1, keepdims=True)))
                share /= share.sum(axis=1, keepdims=True)
                rows = batch.slice(texts.row, len(texts))
                known = rows.column("letters").to_numpy(zero_copy_only=False)
                best = near.argmax(axis=1)
                names = [languages[x] if y else UNKNOWN for x, y in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, share.max(axis=1), 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.lower(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")
    )
    if not languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles from the three quarters of documents not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = part_of(4) == 2
    languages, profiles = language_profiles(docs.where(~held_out))
    found = identify_languages(docs, languages, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
