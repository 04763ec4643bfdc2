"""Interleaving sources in the proportions of target weights (Pfair scheduling).

Each source is cut into blocks of documents.  From its share w of the total weight, block b
gets a window in the mix: it is released after b / w blocks and due after (b + 1) / w.

Two queues are merged by taking the piece with the earlier deadline, the middle of its
window, first.  The place at which this puts piece k of a queue with share r has a closed
form, ceil((k + 1/2) / r) - 1.  So sources are merged in pairs, the two lightest queues first,
and every row finds its place by itself, by following the forks from its source to the root.
Nothing repeats after a period, so no rounding adds up.

A fork puts a queue at most half a piece off.  Seen from a source, the queues it runs through
grow at least like Fibonacci numbers, which leaves it at most 1.68 pieces off in all.  Pieces
are half a block, so every source is always less than one block away from its target.
"""

from __future__ import annotations

import heapq
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from coinpulse.llm.storage import corpus_table, free_name

OTHERS = "(others)"
#: Weights are whole numbers that add up to about this.
UNITS = 10**15
FORKS = "array<struct<total: decimal(17,0), twice_own: decimal(17,0), first: int>>"


def interleave(docs: DataFrame, weights: dict[str, float], into: str = "mix", block_rows: int = 16,
               id_col: str = "doc_id", source_col: str = "source", spread: int = 1024) -> DataFrame:
    """``docs`` with a struct column ``into``: lane, block, release, deadline and position.

    Ordering by ``position`` gives the mix; release and deadline are positions too.  The last
    row of a block comes after its release, the first one before its deadline.  Every row is
    placed once: when a source runs out, the others go on in proportion, and ``position`` has
    gaps there.  Sources without a weight, a NULL source too, share the lane ``(others)``; its
    weight is that of the key ``(others)`` in ``weights`` or else the smallest one.  Repeated
    rows are placed separately.  A column of ``docs`` named as ``into`` is replaced.
    """
    if block_rows < 2 or block_rows % 2:
        raise ValueError("block_rows must be even")
    source, spot, part, place, lane, share, forks, before, row, at = (
        free_name(docs, c) for c in ("source_", "spot", "part", "place", "lane", "share", "forks", "before", "row", "at"))
    plan = docs.sparkSession.createDataFrame(lanes(weights), f"{source} string, {lane} string, {share} double, {forks} {FORKS}")
    # A large source is numbered in many parts at once, by a hash of the row.
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, (MapType, VariantType))]
    rows = docs.withColumns({source: F.coalesce(F.col(source_col).cast("string"), F.lit(OTHERS)), spot: F.xxhash64(*hashed)})
    rows = rows.withColumn(part, F.pmod(spot, F.lit(spread)).cast("int"))
    counts = rows.groupBy(source, part).agg(F.count("*").alias(place))
    listed = counts.join(plan, source)
    unlisted = (counts.join(plan, source, "left_anti")
                .join(plan.filter(F.col(source) == OTHERS).drop(source), F.lit(True)))
    in_lane = Window.partitionBy(lane).orderBy(source, part)
    parts = (listed.unionByName(unlisted)
             .withColumn(before, F.sum(place).over(in_lane) - F.col(place)).drop(place))
    half = block_rows // 2
    block = F.floor(F.col(row) / block_rows)
    return (
        rows.withColumn(place, F.row_number().over(Window.partitionBy(source, part).orderBy(spot, id_col)) - 1)
        .join(parts, [source, part])
        .withColumn(row, F.col(before) + F.col(place))
        .withColumn(at, F.expr(f"aggregate({forks}, {row} div {half}, (k, fork) -> "
                               "(cast(2 * k + 1 as decimal(20,0)) * fork.total - fork.first) div fork.twice_own)"))
        .withColumn(into, F.struct(
            F.col(lane).alias("lane"), block.alias("block"),
            F.floor(block * block_rows / F.col(share)).alias("release"),
            F.ceil((block + 1) * block_rows / F.col(share)).alias("deadline"),
            (F.col(at) * half + F.col(row) % half).alias("position")))
        .select(*(F.col(f"`{c}`") for c in dict.fromkeys([*docs.columns, into]))))


def lanes(weights: dict[str, float]) -> list[tuple[str, str, float, list[tuple[Decimal, Decimal, int]]]]:
    """(source, lane, share, forks) for each weight and for all other sources together.

    Forks lead from the lane to the whole mix.  Each has the weight of both its queues, twice
    that of the lane's own queue, and 1 if that queue goes first when deadlines are equal.
    There are at most about 75 of them, since the weights grow along the way."""
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    shares = dict(weights)
    shares.setdefault(OTHERS, min(weights.values(), default=1.0))
    total = sum(shares.values())
    sizes = [max(1, round(w / total * UNITS)) for w in shares.values()]
    queues = [(size, i) for i, size in enumerate(sizes)]
    heapq.heapify(queues)
    joined: dict[int, tuple[int, int]] = {}
    while len(queues) > 1:
        (_, a), (_, b) = heapq.heappop(queues), heapq.heappop(queues)
        joined[a], joined[b] = (len(sizes), 1), (len(sizes), 0)
        heapq.heappush(queues, (sizes[a] + sizes[b], len(sizes)))
        sizes.append(sizes[a] + sizes[b])
    found = []
    for i, source in enumerate(shares):
        forks, queue = [], i
        while queue in joined:
            whole, first = joined[queue]
            forks.append((Decimal(sizes[whole]), Decimal(2 * sizes[queue]), first))
            queue = whole
        found.append((source, source, sizes[i] / sizes[-1], forks))
    return found


def tempered_weights(docs: DataFrame, power: float = 0.5, source_col: str = "source") -> dict[str, float]:
    """Target weights that damp large sources: rows to the given power.  Every source gets its
    own, so the driver holds one number a source."""
    counts = docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit(OTHERS)).alias("lane")).agg(F.count("*").alias("n"))
    return {r["lane"]: float(r["n"]) ** power for r in counts.orderBy("lane").collect()}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix whose source weights are square roots of their sizes."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source")
    return interleave(docs, tempered_weights(docs)).select("doc_id", "source", "mix.*")
