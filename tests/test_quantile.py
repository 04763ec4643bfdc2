"""Exact quantile search against sorting, including ties, infinities and weights."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from coinpulse.operators.quantile import rank_position, rank_value


def brute(values, q):
    data = sorted(values)
    return data[rank_position(q, len(data)) - 1] if data else None


def test_rank_position_is_exact():
    assert rank_position(0.9, 10) == 9 and rank_position(0.9, 11) == 10 and rank_position(0.9, 1) == 1


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e300, 1e300, allow_nan=False)),
                min_size=0, max_size=60),
       st.sampled_from([0.1, 0.5, 0.9, 1.0]))
def test_matches_sorting(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    # Few buckets force many passes.
    got = rank_value(df, q=q, buckets=4)
    assert got == brute(values, q)


def test_infinities_and_heavy_ties(spark):
    values = [float("inf")] * 3 + [7.0] * 50 + [-float("inf")] + [float(i) for i in range(20)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.01, 0.5, 0.9, 0.99, 1.0):
        assert rank_value(df, q=q, buckets=3) == brute(values, q)


def test_weights(spark):
    rows = [(1.0, 5), (2.0, 1), (3.0, 4)]
    df = spark.createDataFrame(rows, "v double, w long")
    expanded = [v for v, w in rows for _ in range(w)]
    for q in (0.1, 0.5, 0.6, 0.9):
        assert rank_value(df, q=q, weight="w", buckets=2) == brute(expanded, q)
    assert rank_value(df.limit(0), q=0.9, weight="w") is None
    assert math.isinf(rank_value(spark.createDataFrame([(float("inf"),)], "v double"), q=0.5))
