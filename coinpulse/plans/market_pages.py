"""Jobs over all three data sets, matched by market code: the daily market page and the
reconciliation of codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions.game import coin_picks
from coinpulse.functions.ticks import utc_date
from coinpulse.plans import markets
from coinpulse.plans.game_records import stacked_slots
from coinpulse.plans.ticks import daily_stats, first_write_table, valid_ticks
from coinpulse.session import new_work_dir
from coinpulse.sources import tables


def daily_pages(tick_table: DataFrame, records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per code and UTC day with ticks or picks: the day's first and last price, its
    picks, and the warning as last known by the end of that day.

    The days of ticks, of picks and of snapshots are stacked and reduced to one row each, so the
    warning of a day is the last one up to it, in one pass over a code's few days."""
    elements = markets.accepted_elements(snapshots)
    stats = daily_stats(tick_table).select("code", F.col("trade_date").alias("report_date"), "first_price", "last_price", "ticks")
    picks = (records.select(F.explode(coin_picks(F.col("coins"))).alias("code"), utc_date(F.col("landed_at")).alias("report_date"))
             .where("code is not null").groupBy("code", "report_date").agg(F.count("*").alias("picks")))
    warnings = (elements.groupBy(F.col("market").alias("code"), utc_date(F.col("fetched_at")).alias("report_date"))
                .agg(F.max_by("market_warning", F.struct("fetched_at", "snapshot_id", "position")).alias("known_warning")))
    days = (stats.unionByName(picks, allowMissingColumns=True).unionByName(warnings, allowMissingColumns=True)
            .groupBy("code", "report_date").agg(*[F.max(c).alias(c) for c in ("first_price", "last_price", "ticks", "picks", "known_warning")]))
    so_far = Window.partitionBy("code").orderBy("report_date")
    first, last = (F.col(c).cast("double") for c in ("first_price", "last_price"))
    change = F.when(F.col("first_price") != 0, (last - first) / first)
    names = markets.market_table(elements).select(F.col("market").alias("code"), "korean_name", "english_name")
    return (days.withColumn("market_warning", F.last("known_warning", ignorenulls=True).over(so_far))
            .where("ticks is not null or picks is not null").join(names, "code", "left")
            .select("code", "report_date", "korean_name", "english_name", "first_price", "last_price", change.alias("price_change"),
                    F.coalesce("ticks", F.lit(0)).alias("ticks"), F.coalesce("picks", F.lit(0)).alias("picks"), "market_warning"))


def publish_days(pages: DataFrame, folder: str) -> None:
    """Publish the pages as JSON Lines, one folder ``report_date=<day>`` with one file per day.  Days
    published before are replaced, others stay."""
    (pages.repartition("report_date").write.partitionBy("report_date").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").json(folder))


def reconcile_codes(messages: DataFrame, records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every code that occurs anywhere, with where it occurs and how often.

    Each input is counted by code first; the small counts are then stacked and added up."""
    elements = markets.accepted_elements(snapshots)
    last = F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id"))
    # An accepted snapshot may list no market at all, so the last one is found before its elements.
    latest = markets.snapshot_check(snapshots).where("accepted").agg(last.alias("snapshot_id"))
    one = F.lit(1).cast("long")
    counted = [
        elements.groupBy(F.col("market").alias("code")).agg(F.max(one).alias("in_market_table")),
        elements.join(latest, "snapshot_id", "left_semi").groupBy(F.col("market").alias("code")).agg(F.max(one).alias("listed")),
        valid_ticks(messages).groupBy("code").agg(F.count("*").alias("messages")),
        records.select(F.explode(coin_picks(F.col("coins"))).alias("code")).where("code is not null").groupBy("code").agg(F.count("*").alias("picks")),
        stacked_slots(records).groupBy(F.col("coin").alias("code")).agg(F.count("*").alias("sells")),
    ]
    stacked = counted[0]
    for other in counted[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    totals = stacked.groupBy("code").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("in_market_table", "listed", "messages", "picks", "sells")])
    return totals.withColumns({c: F.col(c) > 0 for c in ("in_market_table", "listed")})


# -- queries over a tables folder --------------------------------------------------------

def market_daily_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Build the market pages of all days, publish them by day and return them."""
    work = new_work_dir(spark, "market-pages")
    daily_pages(first_write_table(spark, tables_dir), tables.game_records(spark, tables_dir),
                tables.market_snapshots(spark, tables_dir)).write.parquet(f"{work}/pages")
    pages = spark.read.parquet(f"{work}/pages")
    publish_days(pages, folder or f"{work}/published")
    return pages


def market_code_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent markets and unknown codes: every code with its ticks, picks and sells."""
    return reconcile_codes(tables.tick_messages(spark, tables_dir), tables.game_records(spark, tables_dir),
                           tables.market_snapshots(spark, tables_dir))
