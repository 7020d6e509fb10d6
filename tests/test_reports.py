"""Laws of reports whose output is approximate or has no single exact statement."""

import math
import os

import numpy as np
import pytest

from followcast.plans import sketches, stats
from tests.helpers import duck

SF = "sf0.01"


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], SF)


def _within_rank_band(value, sorted_values, q, band=0.01):
    n = len(sorted_values)
    lo = sorted_values[max(0, math.floor((q - band) * (n - 1)))]
    hi = sorted_values[min(n - 1, math.ceil((q + band) * (n - 1)))]
    return lo - 1e-9 <= value <= hi + 1e-9


def test_latency_quantiles_within_rank_band(spark, data):
    got = {r.surface: r for r in sketches.approx_follow_latency_quantiles(spark, data).collect()}
    exact = duck(
        "WITH " + stats.TAGGED_ACTIONS_SQL + """
        SELECT surface, (follow_time - impress_time) / 1000.0 AS latency FROM attributed WHERE converted = 1""",
        data,
    )
    for surface, rows in exact.groupby("surface"):
        values = np.sort(rows.latency.to_numpy())
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank_band(getattr(got[surface], name), values, q)


def test_rate_quantiles_within_rank_band(spark, data):
    got = sketches.approx_rate_quantiles(spark, data).first()
    exact = duck(
        "WITH " + stats.TAGGED_ACTIONS_SQL + "," + stats.window_rates_sql("2026-03-29")
        + " SELECT card_rate FROM rated WHERE creator_id IS NOT NULL",
        data,
    )
    values = np.sort(exact.card_rate.to_numpy())
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
        assert _within_rank_band(getattr(got, name), values, q)


def test_distinct_reach_within_allowed_error(spark, data):
    got = {r.creator_id: r.users for r in sketches.approx_distinct_reach_28d(spark, data).collect()}
    exact = duck(sketches.APPROX_DISTINCT_REACH_28D_SQL, data)
    assert set(got) == set(exact.creator_id)
    for cid, users in zip(exact.creator_id, exact.users):
        if users <= 100:
            assert got[cid] == users
        else:
            assert abs(got[cid] - users) <= 0.05 * users


def test_fitted_prior_beats_neighbours(spark, data):
    rows = {r.surface: r for r in stats.fit_rate_prior_mle(spark, data).collect()}
    rates = duck(stats.FOLLOW_RATES_7D_SQL, data)
    rates = rates[rates.creator_id.notna()]
    for s in ("add", "card"):
        n = rates[f"{s}_impressions"].to_numpy(float)
        k = rates[f"{s}_follows"].to_numpy(float)
        keep = n > 0
        n, k = n[keep], k[keep]

        def ll(a, b):
            return sum(math.lgamma(x + a) + math.lgamma(m - x + b) - math.lgamma(m + a + b) for m, x in zip(n, k)) + len(
                n
            ) * (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))

        r = rows[s]
        assert r.creators == len(n)
        best = ll(r.alpha, r.beta)
        for fa in (0.999, 1.001):
            for fb in (0.999, 1.001):
                assert ll(r.alpha * fa, r.beta * fb) <= best + 1e-9
        assert r.denominator == pytest.approx(r.alpha + r.beta)
