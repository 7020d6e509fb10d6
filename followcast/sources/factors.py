"""Embedding exports and recalled candidate lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followcast.functions.columns import creator_of_token, int_from_text, nonempty_tokens
from followcast.session import spread


def keyed_factors(factors: DataFrame, key: str, vector: str) -> DataFrame:
    """Factor rows keyed by integer id: ``id`` text becomes the long ``key`` column.

    Rows whose id is not an optional '-' and digits are dropped; ``features`` is renamed to
    ``vector`` and left unchanged (a null array stays null, null elements stay in place).
    """
    return factors.select(int_from_text("id").alias(key), F.col("features").alias(vector)).where(
        F.col(key).isNotNull()
    )


def explode_candidates(candidates: DataFrame, keep_source: bool = True) -> DataFrame:
    """One row per non-empty token of each packed candidate list.

    Output: ``user_id``, optionally ``recall_source``, ``pos`` (1-based among the row's
    non-empty tokens), ``token`` (whole text) and ``creator_id`` (text before the first ':').
    Empty pieces from trailing or doubled commas are dropped; a null or empty list gives no
    rows. Repeats and self-candidates stay. The lists are dealt out by user while they are packed.
    """
    cols = ["user_id"] + (["recall_source"] if keep_source else [])
    exploded = spread(candidates, "user_id").select(*cols, F.posexplode(nonempty_tokens("tokens")).alias("pos0", "token"))
    return exploded.select(
        *cols,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "token",
        creator_of_token("token").alias("creator_id"),
    )


class VectorLengthMismatch(ValueError):
    """Factor vectors that are to be multiplied do not all have one length."""


def require_uniform_lengths(*tables: tuple[DataFrame, str]) -> None:
    """Fail unless every non-null vector in the given (table, column) pairs has the same length.

    One small aggregate per table; only its minimum and maximum length reach the driver.
    """
    lengths: set[int] = set()
    for df, col in tables:
        row = df.where(F.col(col).isNotNull()).agg(F.min(F.size(col)), F.max(F.size(col))).first()
        if row is not None and row[0] is not None:
            lengths |= {int(row[0]), int(row[1])}
    if len(lengths) > 1:
        raise VectorLengthMismatch(f"factor vectors have lengths {sorted(lengths)}; one length is required")
