"""Native column expressions for the ranking workload.

Each function takes and returns ``pyspark.sql.Column`` objects so that the work stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from followcast.config import LogBuckets

# An integer written as an optional minus sign and decimal digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+$"
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(text: Column | str) -> Column:
    """Read text as a 64-bit integer; anything but an optional '-' and digits (or an overflow) is null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def followed_after(impress_time: Column | str, follow_time: Column | str) -> Column:
    """1 when the follow is strictly later than the impression, 0 when not, null when either is null."""
    return (_col(follow_time) > _col(impress_time)).cast("int")


def smoothed_rate(follows: Column | str, impressions: Column | str, alpha: float, beta: float) -> Column:
    """Beta-smoothed follow rate ``(follows + alpha) / (impressions + beta)`` in double precision.

    Null counts are read as 0, so an unseen surface gets the prior ``alpha / beta``.
    """
    f = F.coalesce(_col(follows).cast("double"), F.lit(0.0))
    n = F.coalesce(_col(impressions).cast("double"), F.lit(0.0))
    return (f + F.lit(float(alpha))) / (n + F.lit(float(beta)))


def fill_rate(rate: Column | str, default: float) -> Column:
    """A stored rate, or the prior's rate when the creator has none."""
    return F.coalesce(_col(rate), F.lit(float(default)))


def log_bucket_slot(n: Column | str, buckets: LogBuckets) -> Column:
    """Slot ``floor(log10(n) / log10(base))`` capped at the last slot; null for n <= 0 or null n.

    The ratio of base-10 logarithms is used on purpose: ``log(base, n)`` puts exact powers such
    as 1,000 one slot too low.
    """
    x = _col(n)
    ratio = F.log10(x.cast("double")) / F.log10(F.lit(float(buckets.base)))
    return F.when(x > 0, F.least(F.floor(ratio), F.lit(buckets.size - 1)).cast("int"))


def log_bucket_one_hot(n: Column | str, buckets: LogBuckets) -> Column:
    """One-hot ``array<double>`` of a count's log bucket.

    A count of 0 or less sets no slot. A missing (null) count sets slot 0, the same as the
    smallest positive counts: this is the default vector of a creator without the source.
    """
    x = _col(n)
    slot = F.when(x.isNull(), F.lit(0)).otherwise(log_bucket_slot(x, buckets))
    return F.array(*[F.when(slot == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(buckets.size)])


def affinity(u: Column | str, c: Column | str) -> Column:
    """Dot product of two factor vectors in double precision.

    A null element counts as 0 and a missing vector on either side gives 0.0. Vectors of
    different lengths are an error in the factor exports, so the expression raises.
    """
    a, b = _col(u), _col(c)
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)))
    total = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(0.0))
        .when(
            F.size(a) != F.size(b),
            F.raise_error(F.lit("factor vectors differ in length")).cast("double"),
        )
        .otherwise(total)
    )


def nonempty_tokens(packed: Column | str, sep: str = ",") -> Column:
    """Split a packed list on ``sep`` and drop empty pieces; null or empty input gives []."""
    parts = F.split(F.coalesce(_col(packed), F.lit("")), sep)
    return F.filter(parts, lambda t: t != "")


def creator_of_token(token: Column | str) -> Column:
    """The creator id of a candidate token: its text before the first ':', as a long.

    A token whose id is not an integer is a broken candidate list, so the expression raises.
    """
    head = F.substring_index(_col(token), ":", 1)
    return F.when(head.rlike(INTEGER_TEXT), head.try_cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("candidate token without an integer creator id: "), _col(token))).cast("long")
    )


def utc_date_of_millis(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def midnight_millis(day: dt.date) -> int:
    """Epoch milliseconds of 00:00 UTC on ``day``."""
    return (day - dt.date(1970, 1, 1)).days * MILLIS_PER_DAY
