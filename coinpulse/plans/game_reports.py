"""The published game reports, over all records and over the top-10% cohort.

Every report aggregates just the columns it needs: the scan reads no others, counts and
means are combined in each task before the shuffle, and nothing grows with the number of
distinct balances.  Cohort reports first find the exact threshold from ``balance`` alone
and then filter the records.

Semantics kept from the game back office: repeated deliveries count again; a
NULL group key is a group of its own; ratios are ``count / total * 100``; means
skip NULLs, are NULL when nothing is left and NaN when a NaN balance is present;
the cohort keeps ties and NaN balances.  Only the cohort coin share is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions.game import coin_picks, in_cohort, sell_slots
from coinpulse.operators.quantile import exact_quantile
from coinpulse.schemas import COHORT_QUANTILE
from coinpulse.sources import tables


def cohort_threshold(clicks: DataFrame):
    """Exact 0.9 quantile of balance over the records (NULL and NaN left out): the
    balance at position ``ceil(0.9 n)`` in ascending order, repeats counted."""
    return exact_quantile(clicks, "balance", COHORT_QUANTILE)


def cohort(clicks: DataFrame, threshold) -> DataFrame:
    return clicks.where(in_cohort(F.col("balance"), threshold))


def coin_rows(clicks: DataFrame) -> DataFrame:
    """One row per coin pick."""
    return clicks.select(F.explode(coin_picks(F.col("coins"))).alias("coin"))


def sell_rows(clicks: DataFrame) -> DataFrame:
    """One row per sell slot of each record: slot, coin and time, either may be NULL."""
    return clicks.select(F.inline(sell_slots()))


# -- report builders over the records -------------------------------------------------------

def _share(rows: DataFrame, key: str, rounded: bool = False) -> DataFrame:
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    # The total runs over the grouped rows only (one row per key value).
    ratio = F.col("count") / F.sum("count").over(Window.partitionBy()) * 100
    if rounded:
        ratio = F.round(ratio, 2)
    return counts.select(key, "count", ratio.alias("ratio"))


def coin_ratio_report(clicks: DataFrame, rounded: bool = False) -> DataFrame:
    return _share(coin_rows(clicks), "coin", rounded)


def page_time_avg_report(clicks: DataFrame) -> DataFrame:
    return clicks.agg(*[F.avg(f"remainingTime_{i}").alias(f"avg_time_{i}") for i in (1, 2, 3)])


def sell_time_avg_report(clicks: DataFrame) -> DataFrame:
    return sell_rows(clicks).agg(*[
        F.avg(F.when(F.col("slot") == i, F.col("time"))).alias(f"avg_sell_time_{i}") for i in (1, 2, 3)])


def coin_avg_sell_time_report(clicks: DataFrame) -> DataFrame:
    return sell_rows(clicks).where("coin is not null").groupBy("coin").agg(F.avg("time").alias("avg_sell_time"))


def coin_slot_avg_sell_time_report(clicks: DataFrame) -> DataFrame:
    return sell_rows(clicks).where("coin is not null").groupBy("slot", "coin").agg(
        F.count(F.lit(1)).alias("sells"), F.avg("time").alias("avg_sell_time"))


def leverage_ratio_report(clicks: DataFrame) -> DataFrame:
    return _share(clicks, "leverage")


def leverage_avg_balance_report(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("leverage").agg(F.avg("balance").alias("avg_balance"))


def ai_recommend_ratio_report(clicks: DataFrame, which: int) -> DataFrame:
    return _share(clicks, f"aiRecommend_{which}")


def ai_recommend_avg_balance_report(clicks: DataFrame, which: int) -> DataFrame:
    return clicks.groupBy(f"aiRecommend_{which}").agg(F.avg("balance").alias("avg_balance"))


def ai_recommend_combo_report(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("aiRecommend_1", "aiRecommend_2").agg(
        F.count(F.lit(1)).alias("count"), F.avg("balance").alias("avg_balance"))


def avg_balance_report(clicks: DataFrame) -> DataFrame:
    return clicks.agg(F.avg("balance").alias("avg_balance"))


def build_reports(clicks: DataFrame, threshold) -> dict[str, DataFrame]:
    """All twenty published reports from the records and one cohort threshold."""
    top = cohort(clicks, threshold)
    return {
        "coin_ratio": coin_ratio_report(clicks),
        "page_time_avg": page_time_avg_report(clicks),
        "sell_time_avg": sell_time_avg_report(clicks),
        "coin_avg_sell_time": coin_avg_sell_time_report(clicks),
        "leverage_ratio": leverage_ratio_report(clicks),
        "leverage_avg_balance": leverage_avg_balance_report(clicks),
        "ai_recommend_1_ratio": ai_recommend_ratio_report(clicks, 1),
        "ai_recommend_2_ratio": ai_recommend_ratio_report(clicks, 2),
        "ai_recommend_1_avg_balance": ai_recommend_avg_balance_report(clicks, 1),
        "ai_recommend_2_avg_balance": ai_recommend_avg_balance_report(clicks, 2),
        "avg_balance": avg_balance_report(clicks),
        "top_10_percent_coin_ratio": coin_ratio_report(top, rounded=True),
        "top_10_percent_avg_sell_time_by_category": sell_time_avg_report(top),
        "top_10_percent_coin_avg_sell_time": coin_avg_sell_time_report(top),
        "top_10_percent_leverage_ratio": leverage_ratio_report(top),
        "top_10_percent_leverage_avg_balance": leverage_avg_balance_report(top),
        "top_10_percent_ai_recommend_1_ratio": ai_recommend_ratio_report(top, 1),
        "top_10_percent_ai_recommend_2_ratio": ai_recommend_ratio_report(top, 2),
        "top_10_percent_ai_recommend_1_avg_balance": ai_recommend_avg_balance_report(top, 1),
        "top_10_percent_ai_recommend_2_avg_balance": ai_recommend_avg_balance_report(top, 2),
    }


# -- queries over a tables folder --------------------------------------------------------

def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.clickstream(spark, tables.table_path(tables_dir, "game_records"))


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = _clicks(spark, tables_dir)
    return cohort(clicks, cohort_threshold(clicks))


def coin_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all coin picks taken by each coin (NULL coin its own row)."""
    return coin_ratio_report(_clicks(spark, tables_dir))


def page_time_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean remaining time on each of the three game pages; always one row."""
    return page_time_avg_report(_clicks(spark, tables_dir))


def sell_time_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sell time of each sell slot, whatever coin was sold; always one row."""
    return sell_time_avg_report(_clicks(spark, tables_dir))


def coin_avg_sell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sell time per coin, pooling the three sell slots."""
    return coin_avg_sell_time_report(_clicks(spark, tables_dir))


def coin_slot_avg_sell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of sells and mean sell time per (slot, coin)."""
    return coin_slot_avg_sell_time_report(_clicks(spark, tables_dir))


def leverage_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records per chosen leverage."""
    return leverage_ratio_report(_clicks(spark, tables_dir))


def leverage_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean final balance per chosen leverage."""
    return leverage_avg_balance_report(_clicks(spark, tables_dir))


def ai_recommend_1_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records by use of the first recommendation feature."""
    return ai_recommend_ratio_report(_clicks(spark, tables_dir), 1)


def ai_recommend_2_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records by use of the second recommendation feature."""
    return ai_recommend_ratio_report(_clicks(spark, tables_dir), 2)


def ai_recommend_1_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean final balance by use of the first recommendation feature."""
    return ai_recommend_avg_balance_report(_clicks(spark, tables_dir), 1)


def ai_recommend_2_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean final balance by use of the second recommendation feature."""
    return ai_recommend_avg_balance_report(_clicks(spark, tables_dir), 2)


def ai_recommend_combo_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and mean balance per combination of the two recommendation flags."""
    return ai_recommend_combo_report(_clicks(spark, tables_dir))


def avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean final balance over all records; always one row."""
    return avg_balance_report(_clicks(spark, tables_dir))


def balance_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0.9 quantile of final balance: the entry bar of the top-10% cohort."""
    threshold = cohort_threshold(_clicks(spark, tables_dir))
    return spark.createDataFrame([(threshold,)], "threshold double")


def top_10_percent_coin_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin share of the cohort's picks, rounded to two places."""
    return coin_ratio_report(_cohort(spark, tables_dir), rounded=True)


def top_10_percent_avg_sell_time_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sell time per sell slot over the cohort; always one row."""
    return sell_time_avg_report(_cohort(spark, tables_dir))


def top_10_percent_coin_avg_sell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sell time per coin over the cohort."""
    return coin_avg_sell_time_report(_cohort(spark, tables_dir))


def top_10_percent_leverage_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cohort records per leverage."""
    return leverage_ratio_report(_cohort(spark, tables_dir))


def top_10_percent_leverage_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean balance per leverage over the cohort."""
    return leverage_avg_balance_report(_cohort(spark, tables_dir))


def top_10_percent_ai_recommend_1_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cohort records by use of the first recommendation feature."""
    return ai_recommend_ratio_report(_cohort(spark, tables_dir), 1)


def top_10_percent_ai_recommend_2_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cohort records by use of the second recommendation feature."""
    return ai_recommend_ratio_report(_cohort(spark, tables_dir), 2)


def top_10_percent_ai_recommend_1_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cohort balance by use of the first recommendation feature."""
    return ai_recommend_avg_balance_report(_cohort(spark, tables_dir), 1)


def top_10_percent_ai_recommend_2_avg_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cohort balance by use of the second recommendation feature."""
    return ai_recommend_avg_balance_report(_cohort(spark, tables_dir), 2)
