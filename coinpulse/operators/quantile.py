"""Exact quantiles that hold up on very large, skewed inputs.

``percentile_disc`` would give the exact value, but it gathers every distinct
value into a single aggregation buffer.  ``rank_value`` instead narrows the
search with equal-width histograms: each pass is one distributed aggregation
that returns at most ``buckets`` rows and keeps only the bucket holding the wanted
position, until a single value is left.  The smallest and largest value always fall
into different buckets, so every pass gets closer.  A value held by a third of all
rows is a single value and costs nothing extra.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def rank_position(q: float, n: int) -> int:
    """``ceil(q * n)`` computed exactly (no binary rounding of ``q``), at least 1."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def _bucket(v: Column, lo: float, hi: float, buckets: int) -> Column:
    if hi - lo < _INF:
        part = (v - lo) / (hi - lo)
    else:  # halves keep the width finite near the double limit
        part = (v / 2 - lo / 2) / (hi / 2 - lo / 2)
    return F.least(F.floor(part * buckets), F.lit(buckets - 1)).cast("int")


def rank_value(values: DataFrame, k: int | None = None, q: float | None = None, *,
               value: str = "v", weight: str | None = None, buckets: int = 4096):
    """The ``k``-th smallest value (1-based, ties each take a position) of column
    ``value``, each row counting ``weight`` times (1 when ``weight`` is None).

    Give either ``k`` or ``q``; with ``q`` the position is ``ceil(q * n)`` over the
    total weight ``n``.  NULL and NaN values must already be removed.  Returns
    None when the input holds no such position.
    """
    w = F.col(weight) if weight else F.lit(1)
    cur = values.select(F.col(value).cast("double").alias("v"), w.cast("long").alias("w"))
    v = F.col("v")
    finite = F.abs(v) != F.lit(_INF)
    weights = cur.agg(F.sum("w").alias("all"), F.sum(F.when(v == F.lit(-_INF), F.col("w"))).alias("lowest"),
                      F.sum(F.when(finite, F.col("w"))).alias("finite")).first()
    n, below, inside = (x or 0 for x in weights)
    if k is None:
        k = rank_position(q, n)
    if not n or k > n:
        return None
    if k <= below:
        return -_INF
    if k > below + inside:
        return _INF
    cur = cur.where(finite)
    while True:
        lo, hi = cur.agg(F.min("v"), F.max("v")).first()
        if lo == hi:
            return lo
        bucket = _bucket(v, lo, hi, buckets)
        for row in sorted(cur.groupBy(bucket.alias("b")).agg(F.sum("w").alias("w")).collect()):
            if below + row["w"] >= k:
                cur = cur.where(bucket == F.lit(row["b"]))
                break
            below += row["w"]


def exact_quantile(df: DataFrame, column: str, q: float, **kwargs):
    """Exact ``q`` quantile of ``column``: the value at position ``ceil(q * n)`` in
    ascending order among its n values that are neither NULL nor NaN."""
    c = F.col(column)
    usable = df.where(c.isNotNull() & ~F.isnan(c)).select(c.alias("v"))
    return rank_value(usable, q=q, **kwargs)
