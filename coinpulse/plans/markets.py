"""The market dimension table and the views over it.

Snapshots are applied in fetch order (``fetched_at``, then ``snapshot_id``); a
snapshot that fails validation is rejected whole.  Within a snapshot the last
element of a market wins; across snapshots an upsert replaces all eight
attributes and never deletes.  That is the same as keeping, per market, the
element with the largest (fetched_at, snapshot_id, position), so the final table
is one keyed reduction, and applying snapshots again, or late, changes nothing.
The loaded table keeps that position with each row for later loads.

Snapshots are few and small next to the tick and game data; the per-snapshot
checks run on each row's own array with higher-order functions, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions import markets as MF
from coinpulse.operators.keyed import pick_per_key
from coinpulse.plans import ticks as tick_plans
from coinpulse.schemas import MARKET_ATTRIBUTES, MARKET_COLUMNS, MARKET_FLAG_COLUMNS
from coinpulse.session import new_work_dir
from coinpulse.sources import tables
from coinpulse.sources.sinks import VersionedTable

ORDER_COLUMNS = ["src_fetched_at", "src_snapshot_id", "src_position"]
CAUTION_COLUMNS = MARKET_FLAG_COLUMNS[1:]


def snapshot_check(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: element count, whether it can be loaded, distinct and repeated markets."""
    items = MF.elements(F.col("body"))
    checked = snapshots.select("snapshot_id", "fetched_at", items.alias("items"))
    accepted = F.coalesce(F.forall("items", MF.is_loadable_element), F.lit(False))
    distinct = F.size(F.array_distinct(F.transform("items", lambda e: MF.string_member(e, "$.market"))))
    return checked.select(
        "snapshot_id", "fetched_at", accepted.alias("accepted"),
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("elements"),
        F.when(accepted, distinct).cast("int").alias("distinct_markets"),
        F.when(accepted, F.size("items") - distinct).cast("int").alias("repeated"),
    )


def flatten(snapshots: DataFrame) -> DataFrame:
    """One row per object element of every array body, with its position."""
    exploded = snapshots.select("snapshot_id", "fetched_at",
                                F.posexplode(MF.elements(F.col("body"))).alias("position", "element"))
    return (exploded.where(MF.is_object(F.col("element")))
            .select("snapshot_id", "fetched_at", F.col("position").cast("int"),
                    MF.flatten_element(F.col("element")).alias("m"))
            .select("snapshot_id", "fetched_at", "position", "m.*"))


def accepted_elements(snapshots: DataFrame) -> DataFrame:
    """Flattened elements of the snapshots that pass validation."""
    ok = snapshot_check(snapshots).where(F.col("accepted")).select("snapshot_id")
    return flatten(snapshots.join(ok, "snapshot_id", "left_semi"))


def market_table(elements: DataFrame) -> DataFrame:
    """Final market table (plus source position) from accepted, flattened elements."""
    ordered = elements.select(
        *MARKET_COLUMNS, F.col("fetched_at").alias("src_fetched_at"),
        F.col("snapshot_id").alias("src_snapshot_id"), F.col("position").alias("src_position"))
    return upsert(ordered)


def upsert(rows: DataFrame) -> DataFrame:
    """Keep, per market, the row from the latest source position."""
    return pick_per_key(rows, ["market"], F.struct(*ORDER_COLUMNS),
                        MARKET_ATTRIBUTES + ORDER_COLUMNS, "last")


def load_snapshots(spark: SparkSession, snapshots: DataFrame, table_root: str) -> DataFrame:
    """Apply landed snapshots to the versioned market table at ``table_root``.

    Rejected snapshots are dropped before anything is written; the new table is
    written as a complete new version and becomes current only once written, so a
    load is all-or-nothing.  Returns the committed table.
    """
    table = VersionedTable(spark, table_root)
    new_rows = market_table(accepted_elements(snapshots))
    current = table.read()
    merged = new_rows if current is None else upsert(
        current.select(*MARKET_COLUMNS, *ORDER_COLUMNS).unionByName(new_rows))
    version = table.commit(merged)
    return spark.read.parquet(f"{table.root}/v={version}")


def flagged(table: DataFrame) -> DataFrame:
    cautions = sum(F.col(c).cast("int") for c in CAUTION_COLUMNS)
    any_flag = F.col("market_warning")
    for c in CAUTION_COLUMNS:
        any_flag = any_flag | F.col(c)
    return table.where(any_flag).select("market", "english_name", "market_warning",
                                        cautions.alias("cautions"))


def caution_summary(table: DataFrame) -> DataFrame:
    quote = F.substring_index(F.col("market"), "-", 1).alias("quote")
    return table.groupBy(quote).agg(
        F.count(F.lit(1)).alias("markets"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in MARKET_FLAG_COLUMNS])


def listing_changes(snapshots: DataFrame) -> DataFrame:
    """Markets listed or delisted between consecutive accepted snapshots."""
    elems = accepted_elements(snapshots)
    present = elems.select("snapshot_id", "market").distinct()
    ids = snapshot_check(snapshots).where(F.col("accepted")).select("snapshot_id", "fetched_at")
    # One row per accepted snapshot: ordering them is cheap next to their contents.
    order = Window.orderBy("fetched_at", "snapshot_id")
    pairs = ids.select("snapshot_id", "fetched_at",
                       F.lag("snapshot_id").over(order).alias("prev_id")).where(F.col("prev_id").isNotNull())
    prev_present = present.select(F.col("snapshot_id").alias("prev_id"), "market")
    listed = (pairs.join(present, "snapshot_id")
              .join(prev_present, ["prev_id", "market"], "left_anti")
              .select("snapshot_id", "fetched_at", "market", F.lit("listed").alias("change")))
    delisted = (pairs.join(prev_present, "prev_id")
                .join(present, ["snapshot_id", "market"], "left_anti")
                .select("snapshot_id", "fetched_at", "market", F.lit("delisted").alias("change")))
    return listed.unionByName(delisted)


def states_at_fetch(elements: DataFrame, attributes: list[str]) -> DataFrame:
    """(market, fetched_at) with a market's attributes from that time on.  Of several snapshots with
    one fetch time, and of several entries in a snapshot, the last counts."""
    return pick_per_key(elements, ["market", "fetched_at"], F.struct("snapshot_id", "position"), attributes, "last")


def history(snapshots: DataFrame) -> DataFrame:
    """One row per period during which a market's eight attributes stayed the same."""
    per_snapshot = states_at_fetch(accepted_elements(snapshots), MARKET_ATTRIBUTES)
    w = Window.partitionBy("market").orderBy("fetched_at")
    attrs = F.struct(*MARKET_ATTRIBUTES)
    starts = (per_snapshot.withColumn("prev", F.lag(attrs).over(w))
              .where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(attrs)))
    return starts.select(
        "market", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"), *MARKET_ATTRIBUTES)


def warning_episodes(snapshots: DataFrame) -> DataFrame:
    """One row per unbroken period with a market's warning on; ``ended_at`` is NULL while it is."""
    by_time = Window.partitionBy("market").orderBy("fetched_at")
    before = F.coalesce(F.lag("market_warning").over(by_time), F.lit(False))
    turns = states_at_fetch(accepted_elements(snapshots), ["market_warning"]).withColumn("before", before).where("market_warning <> before")
    return (turns.withColumn("ended_at", F.lead("fetched_at").over(by_time)).where("market_warning")
            .select("market", F.col("fetched_at").alias("started_at"), "ended_at"))


# -- queries over a tables folder --------------------------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.market_snapshots(spark, tables_dir)


def final_market_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_table(accepted_elements(_snapshots(spark, tables_dir))).select(*MARKET_COLUMNS)


def market_snapshot_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed snapshot can be loaded, with element and market counts."""
    return snapshot_check(_snapshots(spark, tables_dir))


def market_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot flattened to one row per listed market element."""
    return flatten(_snapshots(spark, tables_dir)).drop("fetched_at")


def market_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed snapshots into a new versioned market table and read it back."""
    root = new_work_dir(spark, "market-table")
    return load_snapshots(spark, _snapshots(spark, tables_dir), root).select(*MARKET_COLUMNS)


def flagged_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets currently under a warning or any caution."""
    return flagged(final_market_table(spark, tables_dir))


def market_caution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets and flag counts per quote currency."""
    return caution_summary(final_market_table(spark, tables_dir))


def market_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets appearing or disappearing between consecutive accepted snapshots."""
    return listing_changes(_snapshots(spark, tables_dir))


def market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each market's attributes."""
    return history(_snapshots(spark, tables_dir))


def market_warning_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each market's warning was on."""
    return warning_episodes(_snapshots(spark, tables_dir))


def tick_market_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price board joined with the current market table for names and flags.

    The market table is small, but its size is not assumed: the join is left to
    the planner, which broadcasts it only when its measured size allows."""
    board = tick_plans.tick_latest_per_code(spark, tables_dir)
    markets = final_market_table(spark, tables_dir)
    any_caution = F.lit(False)
    for c in CAUTION_COLUMNS:
        any_caution = any_caution | F.col(c)
    markets = markets.select(F.col("market").alias("code"), "english_name", "korean_name",
                             "market_warning", any_caution.alias("any_caution"))
    return board.join(markets, "code", "left").select(
        "code", "trade_timestamp", "trade_price", "english_name", "korean_name",
        "market_warning", "any_caution")
