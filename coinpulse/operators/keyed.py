"""Keyed reductions: keep one row per key by an ordering column.

``first``/``last`` pick the row with the smallest/largest ordering value per key
with ``min_by``/``max_by``.  Both are ordinary aggregates, so Spark combines
them map-side before the shuffle: a hot key costs one row per map task, not one
row per message.  Because the ordering value (a message's arrival position) is
unique and stored with the row, applying the same input twice, or applying old
and new rows in any order, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: list[str], order: Column, fields: list[str],
                 policy: str = "first") -> DataFrame:
    """One row per ``keys``: the ``fields`` of the row with the smallest (``first``)
    or largest (``last``) ``order`` value."""
    if policy not in ("first", "last"):
        raise ValueError(f"policy must be 'first' or 'last', not {policy!r}")
    row = F.struct(*[F.col(f) for f in fields])
    pick = F.min_by(row, order) if policy == "first" else F.max_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("__row")).select(*keys, "__row.*")
