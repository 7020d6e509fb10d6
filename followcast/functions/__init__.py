"""Column expressions used across the jobs. All are native Spark expressions (no Python UDFs)."""

from followcast.functions.columns import (
    affinity,
    creator_of_token,
    fill_rate,
    followed_after,
    int_from_text,
    log_bucket_one_hot,
    log_bucket_slot,
    nonempty_tokens,
    smoothed_rate,
    utc_date_of_millis,
    midnight_millis,
)

__all__ = [
    "affinity",
    "creator_of_token",
    "fill_rate",
    "followed_after",
    "int_from_text",
    "log_bucket_one_hot",
    "log_bucket_slot",
    "nonempty_tokens",
    "smoothed_rate",
    "utc_date_of_millis",
    "midnight_millis",
]
