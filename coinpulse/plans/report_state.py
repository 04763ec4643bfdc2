"""Mergeable state from which all twenty game reports follow.

The state holds counts and sums of the records by everything that a report groups by, and by
final balance.  States of different records add up to that of all of them, so new records cost
only their own work.  The cohort threshold moves as records arrive; it is found among the
balances of the state, and the cohort's reports add up the rows from there on.

The number of rows is bounded by the different balances times the different choices, not by
the records.

=====  ==========================================================================
kind   one row per balance and ...
=====  ==========================================================================
game   leverage and both recommendation flags; sums of the three remaining times
pick   picked coin
sell   sell slot and sold coin; sums of the sell times
=====  ==========================================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.functions.game import coin_picks, in_cohort, is_usable_balance, sell_slots
from coinpulse.operators.quantile import rank_value
from coinpulse.schemas import COHORT_QUANTILE, GAME_REPORTS

GROUPS = {"kind": "string", "balance": "double", "leverage": "long", "aiRecommend_1": "boolean", "aiRecommend_2": "boolean",
          "slot": "int", "coin": "string"}
#: Rows, and for up to three times their sum and how many there are.
SUMS = {"rows": "long", **{name: kind for i in (1, 2, 3) for name, kind in ((f"time_{i}", "double"), (f"times_{i}", "long"))}}
STATE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in (GROUPS | SUMS).items())


def report_state(clicks: DataFrame) -> DataFrame:
    """The state of some records.  Each kind reads only its own columns of them."""
    balance = F.col("balance")
    picks = clicks.select("balance", F.explode(coin_picks(F.col("coins"))).alias("coin"))
    sells = clicks.select("balance", F.inline(sell_slots()))

    def counted(rows: DataFrame, kind: str, keys: list[str], times: dict[int, str]) -> DataFrame:
        sums = {"rows": F.count("*")}
        for i, name in times.items():
            sums |= {f"time_{i}": F.sum(F.col(name).cast("double")), f"times_{i}": F.count(name)}
        return rows.groupBy(balance, *keys).agg(*[total.alias(name) for name, total in sums.items()]).withColumn("kind", F.lit(kind))

    state = (counted(clicks, "game", ["leverage", "aiRecommend_1", "aiRecommend_2"], {i: f"remainingTime_{i}" for i in (1, 2, 3)})
             .unionByName(counted(picks, "pick", ["coin"], {}), allowMissingColumns=True)
             .unionByName(counted(sells, "sell", ["slot", "coin"], {1: "time"}), allowMissingColumns=True))
    return state.select(*[F.col(name).cast(of) for name, of in (GROUPS | SUMS).items()])


def merge_states(states: DataFrame) -> DataFrame:
    """One state from the rows of several."""
    return states.groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in SUMS])


def state_threshold(state: DataFrame):
    """The exact balance from which on records belong to the top cohort."""
    balances = state.where(F.col("kind") == "game").where(is_usable_balance(F.col("balance")))
    return rank_value(balances, q=COHORT_QUANTILE, value="balance", weight="rows")


def reports_from_state(state: DataFrame, threshold) -> dict[str, DataFrame]:
    """All twenty published reports."""
    top = state.where(in_cohort(F.col("balance"), threshold))
    reports = _reports(state, "", F.col("ratio")) | _reports(top, "top_10_percent_", F.round("ratio", 2))
    return {name: reports[name] for name in GAME_REPORTS}


def _reports(state: DataFrame, prefix: str, coin_share: Column) -> dict[str, DataFrame]:
    games, picks, sells = (state.where(F.col("kind") == kind) for kind in ("game", "pick", "sell"))
    # Groups without a balance are counted, but take no part in its mean.
    mean_balance = (F.sum(F.col("balance") * F.col("rows")) / F.nullif(F.sum(F.when(F.col("balance").isNotNull(), F.col("rows"))), F.lit(0))).alias("avg_balance")

    def share(rows: DataFrame, key: str) -> DataFrame:
        counts = rows.groupBy(key).agg(F.sum("rows").alias("count"))
        return counts.select(key, "count", (F.col("count") / F.sum("count").over(Window.partitionBy()) * 100).alias("ratio"))

    def mean(i: int, only: Column | None = None) -> Column:
        total, n = (F.col(c) if only is None else F.when(only, F.col(c)) for c in (f"time_{i}", f"times_{i}"))
        return F.sum(total) / F.nullif(F.sum(n), F.lit(0))

    slots = sells.agg(*[mean(1, F.col("slot") == i).alias(f"avg_sell_time_{i}") for i in (1, 2, 3)])
    reports = {
        "coin_ratio": share(picks, "coin").withColumn("ratio", coin_share),
        "page_time_avg": games.agg(*[mean(i).alias(f"avg_time_{i}") for i in (1, 2, 3)]),
        "sell_time_avg": slots,
        "avg_sell_time_by_category": slots,
        "coin_avg_sell_time": sells.where("coin is not null").groupBy("coin").agg(mean(1).alias("avg_sell_time")),
        "leverage_ratio": share(games, "leverage"),
        "leverage_avg_balance": games.groupBy("leverage").agg(mean_balance),
        "avg_balance": games.agg(mean_balance),
    }
    for flag in (1, 2):
        reports[f"ai_recommend_{flag}_ratio"] = share(games, f"aiRecommend_{flag}")
        reports[f"ai_recommend_{flag}_avg_balance"] = games.groupBy(f"aiRecommend_{flag}").agg(mean_balance)
    return {prefix + name: report for name, report in reports.items()}
