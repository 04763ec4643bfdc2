"""Jobs over the landed game records besides the published reports: the scan
itself, picks and sell slots as rows, deduplication, data quality, balance
distribution, per-player views and pair and cohort analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions.game import (
    coin_picks, in_cohort, is_usable_balance, is_valid_coins, is_valid_sell_slot,
    outside_int_range, sell_slots)
from coinpulse.operators.quantile import exact_quantile
from coinpulse.plans.game_reports import coin_rows, cohort, cohort_threshold
from coinpulse.schemas import COHORT_QUANTILE, GAME_COLUMNS
from coinpulse.session import new_work_dir
from coinpulse.sources import tables
from coinpulse.sources.sinks import write_new

DEDUP_COLUMNS = ["record_id", "landed_at", "userName", "coins", "leverage", "balance"]
COHORT_COLUMNS = ["record_id", "userName", "coins", "leverage", "aiRecommend_1", "aiRecommend_2", "balance"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.game_records(spark, tables_dir)


def picks(records: DataFrame) -> DataFrame:
    """One row per coin pick: record_id, 0-based position and the coin text."""
    return records.select("record_id", F.posexplode(coin_picks(F.col("coins"))).alias("position", "coin"))


def stacked_slots(records: DataFrame) -> DataFrame:
    """One row per (record, sell slot) with a coin: record_id, slot, coin, time."""
    return (records.select("record_id", F.inline(sell_slots()))
            .where(F.col("coin").isNotNull()))


def quality(records: DataFrame) -> DataFrame:
    """Per game column: NULL count and count of malformed values."""
    checks = {
        "coins": ~is_valid_coins(F.col("coins")),
        "userSellTime_1": ~is_valid_sell_slot(F.col("userSellTime_1")),
        "userSellTime_2": ~is_valid_sell_slot(F.col("userSellTime_2")),
        "userSellTime_3": ~is_valid_sell_slot(F.col("userSellTime_3")),
        "remainingTime_1": outside_int_range(F.col("remainingTime_1")),
        "remainingTime_2": outside_int_range(F.col("remainingTime_2")),
        "balance": F.isnan(F.col("balance")),
    }
    aggs = []
    for name in GAME_COLUMNS:
        c = F.col(name)
        bad = checks.get(name)
        malformed = F.count(F.when(c.isNotNull() & bad, 1)) if bad is not None else F.lit(0).cast("long")
        aggs.append(F.struct(F.lit(name).alias("column_name"),
                             F.count(F.when(c.isNull(), 1)).alias("nulls"),
                             malformed.alias("malformed")))
    # One pass over the records, then 12 rows unpacked from the single result row.
    return records.agg(F.array(*aggs).alias("q")).select(F.inline("q"))


def histogram(records: DataFrame, width: float = 100_000.0) -> DataFrame:
    b = F.col("balance")
    bucket = (F.floor(b / F.lit(width)).cast("double") * F.lit(width)).alias("bucket_start")
    return (records.where(is_usable_balance(b)).groupBy(bucket)
            .agg(F.count(F.lit(1)).alias("count"), F.avg("leverage").alias("avg_leverage")))


def leaderboard(records: DataFrame, top: int = 100) -> DataFrame:
    """Players ranked by best balance; every player with rank <= ``top`` (ties kept).

    A distributed top-k picks the cut-off balance; fewer than ``top`` distinct
    balances lie above it, so ranking those values is a bounded computation that
    is broadcast back to the (possibly many, tied) candidates.
    """
    players = (records.where(F.col("userName").isNotNull() & is_usable_balance(F.col("balance")))
               .groupBy("userName")
               .agg(F.max("balance").alias("best_balance"), F.count(F.lit(1)).alias("games")))
    cutoff = players.orderBy(F.col("best_balance").desc()).limit(top).agg(F.min("best_balance")).first()[0]
    if cutoff is None:
        return players.select("userName", "best_balance", "games", F.lit(1).alias("rank")).limit(0)
    candidates = players.where(F.col("best_balance") >= F.lit(cutoff))
    per_value = candidates.groupBy("best_balance").agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.col("best_balance").desc())
                             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_value.select("best_balance", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("rank"))
    return (candidates.join(F.broadcast(ranks), "best_balance")
            .where(F.col("rank") <= top).select("userName", "best_balance", "games", "rank"))


def player_stats(records: DataFrame) -> DataFrame:
    return records.where(F.col("userName").isNotNull()).groupBy("userName").agg(
        F.count(F.lit(1)).alias("games"), F.avg("balance").alias("avg_balance"),
        F.max("leverage").alias("max_leverage"),
        F.avg(F.col("aiRecommend_1").cast("double")).alias("ai_share"))


def pick_pairs(records: DataFrame) -> DataFrame:
    """Records holding each unordered pair of distinct coins (coin_a < coin_b)."""
    coins = F.array_sort(F.array_distinct(F.filter(coin_picks(F.col("coins")), lambda c: c.isNotNull())))
    pairs = F.flatten(F.transform(coins, lambda a, i: F.transform(
        F.slice(coins, i + 2, F.size(coins) - i - 1),
        lambda b: F.struct(a.alias("coin_a"), b.alias("coin_b")))))
    return (records.select(F.inline(pairs)).groupBy("coin_a", "coin_b")
            .agg(F.count(F.lit(1)).alias("records")))


def coin_lift(clicks: DataFrame, threshold) -> DataFrame:
    def shares(rows: DataFrame, name: str) -> DataFrame:
        counts = coin_rows(rows).where("coin is not null").groupBy("coin").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("coin", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias(name))
    everyone = shares(clicks, "all_share")
    top = shares(cohort(clicks, threshold), "top_share")
    top_has_picks = top.count() > 0
    joined = everyone.join(top, "coin", "left")
    top_share = F.coalesce(F.col("top_share"), F.lit(0.0)) if top_has_picks else F.lit(None).cast("double")
    return joined.select("coin", "all_share", top_share.alias("top_share")).withColumn(
        "lift", F.col("top_share") / F.col("all_share"))


# -- queries over a tables folder --------------------------------------------------------

def clickstream_scan(spark: SparkSession, tables_dir: str, skip_unreadable: bool = False) -> DataFrame:
    """Every landed record under the game schema, first two remaining times narrowed."""
    return tables.clickstream(spark, tables.table_path(tables_dir, "game_records"), skip_unreadable)


def coin_picks_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per coin pick of every record."""
    return picks(_records(spark, tables_dir))


def sell_slot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sell slots of every record stacked into (coin, time) rows."""
    return stacked_slots(_records(spark, tables_dir))


def clickstream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record id, written as a table and read back."""
    deduped = _records(spark, tables_dir).select(*DEDUP_COLUMNS).dropDuplicates(["record_id"])
    folder = new_work_dir(spark, "game-records-dedup")
    write_new(deduped, folder, 3, "deduplicated game records")
    return spark.read.parquet(folder)


def clickstream_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and malformed counts per game column."""
    return quality(_records(spark, tables_dir))


def balance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and mean leverage per balance bucket of 100,000."""
    return histogram(_records(spark, tables_dir))


def balance_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.9 balance quantile (rank error at most n/10,000) in one pass."""
    b = F.col("balance")
    return (_records(spark, tables_dir).where(is_usable_balance(b))
            .agg(F.percentile_approx(b, COHORT_QUANTILE, 10_000).alias("threshold")))


def balance_deciles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate balance deciles 1 to 9 in one pass."""
    b = F.col("balance")
    qs = [d / 10 for d in range(1, 10)]
    sketch = (_records(spark, tables_dir).where(is_usable_balance(b))
              .agg(F.percentile_approx(b, qs, 10_000).alias("q")))
    return sketch.select(F.posexplode("q").alias("pos", "balance")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), "balance")


def distinct_players_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct player names (HyperLogLog++, 1% target error)."""
    return _records(spark, tables_dir).agg(
        F.approx_count_distinct("userName", 0.01).cast("long").alias("players"))


def player_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 players by best final balance, ties sharing a rank."""
    return leaderboard(_records(spark, tables_dir))


def player_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, mean balance, largest leverage and recommendation share per player."""
    return player_stats(_records(spark, tables_dir))


def coin_pick_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of coins picked together, with the number of records holding both."""
    return pick_pairs(_records(spark, tables_dir))


def cohort_coin_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often the top-10% cohort picks each coin than everyone does."""
    clicks = tables.clickstream(spark, tables.table_path(tables_dir, "game_records"))
    return coin_lift(clicks, cohort_threshold(clicks))


def top_decile_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records at or above the exact 0.9 balance quantile (ties and NaN kept)."""
    records = _records(spark, tables_dir)
    threshold = exact_quantile(records, "balance", COHORT_QUANTILE)
    return records.where(in_cohort(F.col("balance"), threshold)).select(*COHORT_COLUMNS)
