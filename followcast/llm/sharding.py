"""Cut a corpus into shards along a Hilbert curve through its metadata.

Each dimension is cut at its quantiles, which makes a document a cell of a grid; the curve visits
the grid so that neighbours on it are close in every dimension. A run of the curve therefore spans
a small range of each column, and a reader that filters on any of them can skip most shards.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followcast.operators.ordering import global_row_number
from followcast.plans.common import table_path
from followcast.sources.sinks import warehouse

#: Bits of each dimension's grid.
BITS = 8
#: Bytes of text in a file of a shard, about.
FILE_BYTES = 256_000_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells given as rows of coordinates below ``2**bits``.

    The coordinates are turned into the curve's transposed form from the highest bit down:
    wherever a bit is set, the lower bits of the first coordinate are mirrored, elsewhere they
    are swapped with the coordinate's own. A Gray code over the coordinates finishes it.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(dims):
            on = (x[k] >> bit & 1).astype(bool)
            swap = np.where(on, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(on, low, swap)
            x[k] ^= swap
    for k in range(1, dims):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for k in range(dims):
            out = out << 1 | (x[k] >> bit & 1)
    return out


def text_bounds(df: DataFrame, column: str, steps: list[float]) -> np.ndarray:
    """Whole values of a text column at which its rows reach each of ``steps``, in order."""
    values = df.select(column).where(F.col(column).isNotNull())
    ranks = global_row_number(values.distinct(), [column], name="_rank")
    cuts = values.join(ranks, column).agg(F.percentile_approx("_rank", steps)).first()[0]
    # No more than there are steps.
    return np.array(sorted(r[0] for r in ranks.where(F.col("_rank").isin(cuts or [])).select(column).collect()), dtype=object)


def curve_place(df: DataFrame, dimensions: list[str]) -> Column:
    """A row's place on the curve through some columns of ``df``, numbers or texts; nulls count as the least value."""
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    texts = [c for c, kind in df.select(*dimensions).dtypes if kind == "string"]
    found = df.agg(*[F.percentile_approx(c, steps).alias(c) for c in dimensions if c not in texts]).first()
    bounds = [text_bounds(df, c, steps) if c in texts else np.array(found[c] or [], dtype=np.float64) for c in dimensions]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = []
        for bound, column in zip(bounds, columns, strict=True):
            codes, values = pd.factorize(column)
            # The code of a null is -1, which takes the last cell.
            places = np.searchsorted(bound, np.asarray(values, dtype=bound.dtype), side="right")
            cells.append(np.append(places, 0)[codes])
        return pd.Series(hilbert_index(np.stack(cells, axis=1), BITS))

    return place(*dimensions)


def _curve_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with its order along the curve through size, language and source as ``_key``.

    Ties on the curve go by text, so that copies stay together, then by id. Repeated rows are told
    apart by their place in the input, so that a run of them can go on in the next shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("_doc"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )
    place = curve_place(rows, ["size", "lang", "source"])
    return rows.select("_doc", "size", F.struct(place.alias("place"), "crc", "id", "row").alias("_key"))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added while a column is called so."""
    while name.lower() in {x.lower() for x in taken}:
        name += "_"
    return name


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write whole documents into ``shards`` folders ``shard=0``, ``shard=1``, ... in curve order.

    The order goes on from file to file by name. ``docs`` needs ``doc_id``, ``text``, ``lang`` and
    ``source``; all columns are written. Where one is called ``shard``, the folders are called by
    :func:`free_name`. Shards differ by one row at most, whatever values are frequent. A large shard has several files, each written by one task.

    The small keys are numbered first. Those at which files begin then tell where a document goes,
    so that the texts are shuffled once.
    """
    folder = free_name("shard", docs.columns)
    keyed = _curve_keys(docs)
    numbered = global_row_number(keyed.select("size", "_key.*"), ["place", "crc", "id", "row"], name="number")
    total, size = numbered.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    each = max(1, -(-size // (shards * FILE_BYTES)))
    files = shards * each
    firsts = {-(-k * total // files) + 1 for k in range(1, files)}
    found = numbered.join(F.broadcast(docs.sparkSession.createDataFrame([(x,) for x in firsts], "number long")), "number")
    begins = {r.number: (r.place, r.crc, r.id, r.row) for r in found.collect()} if files > 1 else {}
    # Files beyond the last row begin after every key.
    bounds = [begins.get(-(-k * total // files) + 1, (float("inf"),)) for k in range(1, files)]

    @F.pandas_udf("int")
    def file_of(place: pd.Series, crc: pd.Series, doc: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, key) for key in zip(place, crc, doc, row, strict=True)], dtype="int32")

    dealt = keyed.withColumn("_file", file_of("_key.place", "_key.crc", "_key.id", "_key.row"))
    dealt = dealt.withColumn("shard", F.expr(f"_file div {each}").cast("int")).repartitionById(files, F.col("_file"))
    placed = dealt.sortWithinPartitions("shard", "_key").select("_doc.*", F.col("shard").alias(folder))
    placed.write.partitionBy(folder).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Documents of ``schema`` from :func:`write_shards`, with ``shard`` and ``slot``, the place in the shard from 0.

    Where documents have columns called so, the two are named by :func:`free_name`.
    """
    shard, slot, name, index, count, begin = (free_name(x, schema.names) for x in ("shard", "slot", "_name", "_index", "_rows", "_begin"))
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(shard, T.IntegerType())])).parquet(path)
    file = stored.metadataColumn("_metadata")
    rows = stored.select("*", file["file_name"].alias(name), file["row_index"].alias(index))
    files = rows.groupBy(shard, name).agg(F.count(F.lit(1)).alias(count))
    earlier = Window.partitionBy(shard).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select(name, F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(begin))
    placed = rows.join(F.broadcast(begins), name).withColumn(slot, F.col(begin) + F.col(index))
    return placed.select(*stored.columns, slot)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Write documents into shards in the session's shared store and tell where each one is.

    Returns what the written files hold: ``doc_id``, ``size`` (UTF-8 bytes of the text, none if
    null, plus 8), ``text_crc32``, ``shard`` and ``slot``. See :func:`write_shards`.
    """
    path = warehouse(docs.sparkSession, f"shards-{uuid.uuid4().hex}")
    write_shards(docs, path, shards)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return read_shards(docs.sparkSession, path, docs.schema).select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[F.col(free_name(x, docs.columns)).alias(x) for x in ("shard", "slot")],
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with equal row counts (law ``rows``)."""
    placed = shard_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
