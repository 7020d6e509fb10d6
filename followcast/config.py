"""Settings of the ranking workload as frozen dataclasses.

The defaults are the workload's constants: which logged actions count as impressions on each
surface, the beta priors used to smooth follow rates, the log-bucket encodings of follower and
post counts, and the logistic-regression settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Surface:
    """A place where creators are shown, and how to recognise its impressions in the log.

    ``match`` maps ``props`` field names to the exact value each must have; ``creator_field``
    is the ``props`` field that holds the creator shown.
    """

    name: str
    match: tuple[tuple[str, str], ...]
    creator_field: str


# The two surfaces: the add-follow page and the recommended-user card in the post feed.
ADD = Surface("add", (("page", "addfollow"), ("target", "follow")), "resourceid")
CARD = Surface(
    "card",
    (("page", "eventpage"), ("target", "user_card"), ("resource", "rcmmd_user")),
    "targetid",
)
SURFACES: tuple[Surface, ...] = (ADD, CARD)

IMPRESS_ACTION = "impress"
FOLLOW_ACTION = "follow"
# The props field naming the followed creator on a follow action.
FOLLOW_CREATOR_FIELD = "id"


@dataclass(frozen=True)
class Prior:
    """Beta prior used to smooth a surface's follow rate: (follows + alpha) / (impressions + beta)."""

    alpha: float
    beta: float

    @property
    def default_rate(self) -> float:
        return self.alpha / self.beta


# Smoothing priors per surface name.
PRIORS: dict[str, Prior] = {"add": Prior(1.0, 320.0), "card": Prior(1.0, 120.0)}


@dataclass(frozen=True)
class LogBuckets:
    """One-hot of a count's order of magnitude in ``base``, capped at the last of ``size`` slots."""

    size: int
    base: float


FOLLOWER_BUCKETS = LogBuckets(size=7, base=10.0)
POST_BUCKETS = LogBuckets(size=10, base=2.0)

# Post kinds counted as original content.
ORIGINAL_POST_TYPES: tuple[int, ...] = (13, 17, 18, 39)
# Posts count toward a snapshot day D when they are newer than midnight of D - RECENT_POST_DAYS.
RECENT_POST_DAYS = 90

# Length of the follow-rate window, in days (end day included).
RATE_WINDOW_DAYS = 7
# Days of labelled samples in a training set.
TRAINING_DAYS = 5


@dataclass(frozen=True)
class RankerConfig:
    """Logistic-regression ranker settings and the model's input columns, in slot order."""

    input_cols: tuple[str, ...] = (
        "add_rate",
        "card_rate",
        "follower_buckets",
        "post_buckets",
        "affinity",
    )
    max_iter: int = 200
    reg_param: float = 0.1
    elastic_net: float = 0.0
    train_percent: int = 80
    split_seed: int = 42
    label_col: str = "label"


FOLLOW_RANKER = RankerConfig()
POPULAR_RANKER = RankerConfig(input_cols=("add_rate", "card_rate", "follower_buckets", "post_buckets"))

TOP_K = 50


@dataclass(frozen=True)
class Defaults:
    """Default days of the jobs, for the log that ends on ``log_end``."""

    log_start: dt.date = dt.date(2026, 3, 2)
    log_end: dt.date = dt.date(2026, 3, 29)
    # The scoring day: the day after the last full log day.
    today: dt.date = dt.date(2026, 3, 30)
    restate_day: dt.date = dt.date(2026, 3, 15)
    backfill_first: dt.date = dt.date(2026, 3, 25)
    leaderboard_min_impressions: int = 100
    leaderboard_size: int = 20
    rate_profile_threshold: int = 200
    reg_params: tuple[float, ...] = field(default=(0.001, 0.01, 0.1, 1.0))


DEFAULTS = Defaults()


def as_date(day: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))
