"""Column expressions on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from followcast.config import FOLLOWER_BUCKETS, POST_BUCKETS
from followcast.functions.columns import (
    affinity,
    creator_of_token,
    followed_after,
    int_from_text,
    log_bucket_one_hot,
    nonempty_tokens,
    smoothed_rate,
    utc_date_of_millis,
)


def slot_of(row):
    return [i for i, v in enumerate(row) if v == 1.0]


def test_int_from_text(spark):
    df = spark.createDataFrame(
        [("12",), ("-3",), ("12.7",), (" 5",), ("undefined",), ("",), (None,), ("99999999999999999999",)], "s string"
    )
    got = [r[0] for r in df.select(int_from_text("s")).collect()]
    assert got == [12, -3, None, None, None, None, None, None]


def test_followed_after_nulls_and_ties(spark):
    df = spark.createDataFrame([(100, 200), (100, 100), (100, 50), (100, None), (None, 5)], "i long, f long")
    assert [r[0] for r in df.select(followed_after("i", "f")).collect()] == [1, 0, 0, None, None]


def test_smoothed_rate_reads_null_as_zero(spark):
    df = spark.createDataFrame([(1, 4), (None, None)], "f long, n long")
    got = [r[0] for r in df.select(smoothed_rate("f", "n", 1.0, 120.0)).collect()]
    assert got == pytest.approx([2 / 124, 1 / 120])


@pytest.mark.parametrize(
    "n,slot",
    [(1, [0]), (9, [0]), (10, [1]), (999, [2]), (1000, [3]), (999_999, [5]), (1_000_000, [6]), (100_000_000, [6]),
     (0, []), (-5, []), (None, [0])],
)
def test_follower_buckets(spark, n, slot):
    df = spark.createDataFrame([(n,)], "n long")
    row = df.select(log_bucket_one_hot("n", FOLLOWER_BUCKETS)).first()[0]
    assert len(row) == 7 and slot_of(row) == slot


@pytest.mark.parametrize("n,slot", [(1, [0]), (2, [1]), (7, [2]), (8, [3]), (511, [8]), (512, [9]), (5000, [9])])
def test_post_buckets(spark, n, slot):
    df = spark.createDataFrame([(n,)], "n long")
    row = df.select(log_bucket_one_hot("n", POST_BUCKETS)).first()[0]
    assert len(row) == 10 and slot_of(row) == slot


def test_exact_powers_of_ten_and_two(spark):
    rows = [(10**e,) for e in range(0, 9)] + [(2**e,) for e in range(0, 21)]
    df = spark.createDataFrame(rows, "n long")
    f = [slot_of(r[0]) for r in df.select(log_bucket_one_hot("n", FOLLOWER_BUCKETS)).collect()]
    p = [slot_of(r[0]) for r in df.select(log_bucket_one_hot("n", POST_BUCKETS)).collect()]
    assert f[:9] == [[min(e, 6)] for e in range(9)]
    assert p[9:] == [[min(e, 9)] for e in range(21)]


def test_affinity(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([1.0, None], [2.0, 3.0]), (None, [1.0]), ([], [])],
        "u array<float>, c array<float>",
    )
    assert [r[0] for r in df.select(affinity("u", "c")).collect()] == [32.0, 2.0, 0.0, 0.0]


def test_affinity_raises_on_length_mismatch(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "u array<float>, c array<float>")
    with pytest.raises(Exception, match="differ in length"):
        df.select(affinity("u", "c")).collect()


def test_tokens(spark):
    df = spark.createDataFrame([("10:a,,20:b",), ("10:a,,",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(nonempty_tokens("s")).collect()]
    assert got == [["10:a", "20:b"], ["10:a"], [], []]
    ids = spark.createDataFrame([("10:a:b",), ("30",)], "t string").select(creator_of_token("t")).collect()
    assert [r[0] for r in ids] == [10, 30]
    with pytest.raises(Exception, match="integer creator id"):
        spark.createDataFrame([("abc:a",)], "t string").select(creator_of_token("t")).collect()


def test_utc_date_of_millis_ignores_session_zone(spark):
    df = spark.createDataFrame([(0,), (86_399_999,), (86_400_000,)], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0].isoformat() for r in df.select(utc_date_of_millis("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["1970-01-01", "1970-01-01", "1970-01-02"]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(["1"], "10:a", 5)], "v array<string>, t string, n long")
    plan = df.select(
        affinity(F.col("v").cast("array<float>"), F.col("v").cast("array<float>")),
        creator_of_token("t"),
        log_bucket_one_hot("n", FOLLOWER_BUCKETS),
    )._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mixed_vector_lengths_fail_the_job(spark):
    from followcast.sources.factors import VectorLengthMismatch, require_uniform_lengths

    a = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "id long, v array<float>")
    b = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "id long, v array<float>")
    require_uniform_lengths((a, "v"), (a, "v"))
    with pytest.raises(VectorLengthMismatch):
        require_uniform_lengths((a, "v"), (b, "v"))
