"""Jobs about players: what to recommend to them, whether they come back, how often they win."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions.game import coin_picks, in_cohort
from coinpulse.functions.ticks import utc_date
from coinpulse.plans.game_reports import cohort_threshold
from coinpulse.sources import tables

#: Coins are linked if at least one record in so many holds both.
LINKED_RECORDS = 1000
#: Records whose players are given recommendations in one task.
RECORDS_PER_PART = 10_000


def coin_links(records: DataFrame) -> DataFrame:
    """(coin, other, strength): of the records with ``coin``, the share that also holds ``other``.

    Only pairs held by a thousandth of all records are links.  So a link's coins are each in a
    thousandth of the records too, and records are cut down to such coins before pairing them.
    Both tables are small whatever the number of records: there are at most 1,000 times as many
    frequent coins as a record has coins on average, and 1,000 times as many links as it has pairs.
    """
    coins = F.array_distinct(F.array_compact(coin_picks(F.col("coins"))))
    held = records.select(coins.alias("coins"))
    needed = F.lit(records.count() / LINKED_RECORDS)
    holding = held.select(F.explode("coins").alias("coin")).groupBy("coin").agg(F.count("*").alias("with_coin")).where(F.col("with_coin") >= needed)
    frequent = [r["coin"] for r in holding.select("coin").collect()]
    kept = F.filter("coins", lambda c: c.isin(frequent))
    pairs = F.flatten(F.transform(kept, lambda a: F.transform(F.filter(kept, lambda b: b != a), lambda b: F.struct(a.alias("coin"), b.alias("other")))))
    both = held.select(F.inline(pairs)).groupBy("coin", "other").agg(F.count("*").alias("with_both")).where(F.col("with_both") >= needed)
    return both.join(holding, "coin").select("coin", "other", (F.col("with_both") / F.col("with_coin")).alias("strength"))


def recommend_coins(records: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` coins per player that they never picked, by the strongest link from a coin
    that they did; equal scores in binary order of the coin."""
    # A pick becomes one row per link, so players are dealt over parts by their number, not by bytes.
    parts = math.ceil(records.count() / RECORDS_PER_PART) or 1
    picked = (records.where("userName is not null").select("userName", F.explode(coin_picks(F.col("coins"))).alias("coin"))
              .where("coin is not null").distinct().repartition(parts, "userName"))
    links = coin_links(records).groupBy("coin").agg(F.collect_list(F.struct(F.col("other").alias("coin"), "strength")).alias("links"))
    # Picked coins come along without a score, which tells them from candidates in one grouping.
    itself = F.array(F.struct("coin", F.lit(None).cast("double").alias("strength")))
    candidates = (picked.join(F.broadcast(links), "coin", "left").select("userName", F.inline(F.coalesce(F.concat(itself, "links"), itself)))
                  .groupBy("userName", "coin").agg(F.max("strength").alias("score"), F.bool_or(F.isnull("strength")).alias("picked")).where("not picked"))
    rank = F.row_number().over(Window.partitionBy("userName").orderBy(F.desc("score"), "coin"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= most).select("userName", "rank", "coin", "score")


def retention(records: DataFrame) -> DataFrame:
    """Per day of first play and number of days since: players active, and their share of all
    who first played that day.  Days are UTC; without active players there is no row."""
    active = records.where("userName is not null").select("userName", utc_date(F.col("landed_at")).alias("day")).distinct()
    since = active.withColumn("first_date", F.min("day").over(Window.partitionBy("userName")))
    players = since.groupBy("first_date", F.datediff("day", "first_date").alias("day_number")).agg(F.count("*").alias("players"))
    # All who first played on a day were active on its day 0.
    started = F.max(F.when(F.col("day_number") == 0, F.col("players"))).over(Window.partitionBy("first_date"))
    return players.select("first_date", "day_number", "players", (F.col("players") / started).alias("share"))


def cohort_share(records: DataFrame) -> DataFrame:
    """Per player: games, and how many of them reached the top-10% cohort of all records."""
    reached = F.coalesce(in_cohort(F.col("balance"), cohort_threshold(records)), F.lit(False)).cast("long")
    return (records.where("userName is not null").groupBy("userName")
            .agg(F.count("*").alias("games"), F.sum(reached).alias("cohort_games"))
            .withColumn("share", F.col("cohort_games") / F.col("games")))


# -- queries over a tables folder --------------------------------------------------------

def coin_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five coins for each player that go with the ones they pick."""
    return recommend_coins(tables.game_records(spark, tables_dir))


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of players who come back, by day of first play."""
    return retention(tables.game_records(spark, tables_dir))


def player_cohort_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each player's games reach the top-10% cohort."""
    return cohort_share(tables.game_records(spark, tables_dir))
