"""Alerts on sudden price moves, kept current while tick messages stream in.

A tick raises an alert when its price is 2% above the lowest, or below the highest, price of
its market within the ten minutes before it.  Alerts are those of the complete tick table,
whatever the split into batches: a late tick also changes the alerts of the ten minutes after
it, so each batch evaluates the stored ticks again in just the time slices that it reaches.

A slice is as long as the look-back.  The look-back of a tick then covers the end of one slice
and the beginning of the next, so its lowest price is the smaller of two running minima: one
from the start of its own slice, one from the end of the slice before.  That takes one sort a
slice, however many ticks the ten minutes hold, and a busy market is spread over its slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions import ticks as TF
from coinpulse.schemas import PRICE_TYPE, TICK_KEY
from coinpulse.session import new_work_dir
from coinpulse.sources import fs
from coinpulse.sources.sinks import append_batch, stream_name
from coinpulse.streaming.tick_ingest import ARRIVAL_COLUMNS, TickIngest, run_ingest

EVALUATED_SCHEMA = ", ".join(
    ["code string", "trade_timestamp long", *[f"{c} {PRICE_TYPE.simpleString()}" for c in ("trade_price", "lowest", "highest")],
     "evaluated_at timestamp"])
#: A batch that reaches more different days than this reads the whole tick table.
NAMED_DAYS = 1000


def at_least(a: Column, times_a: int, b: Column, times_b: int) -> Column:
    """Whether ``a * times_a >= b * times_b`` for two prices, exactly.  Spark would round the
    products, so whole parts and fractions are multiplied apart."""
    def multiplied(x: Column, times: int, kind: str) -> Column:
        return x.cast(kind) * F.lit(times).cast("decimal(4,0)")

    whole = multiplied(F.floor(a), times_a, "decimal(20,0)") - multiplied(F.floor(b), times_b, "decimal(20,0)")
    fraction = multiplied(a % 1, times_a, "decimal(19,18)") - multiplied(b % 1, times_b, "decimal(19,18)")
    # Fractions add less than 10,000 either way, so larger whole parts may be cut to that.
    return F.greatest(F.least(whole, F.lit(10_000)), F.lit(-10_000)).cast("decimal(6,0)") + fraction >= 0


def price_extremes(ticks: DataFrame, look_back_ms: int) -> DataFrame:
    """``ticks`` with ``lowest`` and ``highest``, the extreme prices of the code from
    ``look_back_ms`` before each tick up to itself, both included; prices of 0 or less are left
    out, and without any others both are NULL.

    ``ticks`` has one row per code and trade_timestamp, with trade_price and ``changed``.  If
    ``changed`` holds for a tick, ``revised`` is true for all whose look-back may reach it."""
    at, price = F.col("trade_timestamp"), F.when(F.col("trade_price") > 0, F.col("trade_price"))
    own_slice, none = F.floor(at / look_back_ms), F.lit(None).cast(PRICE_TYPE)
    # Each tick also stands in the next slice, at the last time whose look-back reaches it.
    places = F.array(
        F.struct(own_slice.alias("slice"), at.alias("at"), price.alias("now"), none.alias("before"), F.lit(True).alias("here")),
        F.struct((own_slice + 1).alias("slice"), (at + look_back_ms).alias("at"), none.alias("now"), price.alias("before"), F.lit(False).alias("here")))
    in_slice = Window.partitionBy("code", "place.slice")
    from_start = in_slice.orderBy("place.at")
    from_end = in_slice.orderBy(F.desc("place.at"))
    return (ticks.withColumn("place", F.explode(places))
            .withColumns({
                "lowest": F.least(F.min("place.now").over(from_start), F.min("place.before").over(from_end)),
                "highest": F.greatest(F.max("place.now").over(from_start), F.max("place.before").over(from_end)),
                "revised": F.max("changed").over(in_slice)})
            .where("place.here").drop("place", "changed"))


def moves(percent: int) -> tuple[Column, Column]:
    """Whether the price is ``percent`` above the lowest, and ``percent`` below the highest, of the look-back."""
    price = F.col("trade_price")
    return ((price > 0) & at_least(price, 100, F.col("lowest"), 100 + percent),
            (price > 0) & at_least(F.col("highest"), 100 - percent, price, 100))


def raised_alerts(evaluated: DataFrame, percent: int = 2) -> DataFrame:
    """One row per tick and direction in which its price moved by ``percent``."""
    rise, fall = moves(percent)
    alerts = F.array(F.when(rise, F.struct(F.lit("RISE").alias("direction"), F.col("lowest").alias("reference_price"))),
                     F.when(fall, F.struct(F.lit("FALL").alias("direction"), F.col("highest").alias("reference_price"))))
    return (evaluated.withColumn("alert", F.explode(F.array_compact(alerts)))
            .select("code", "trade_timestamp", "alert.direction", "trade_price", "alert.reference_price"))


@dataclass
class PriceAlerts(TickIngest):
    """A tick ingest that also keeps a table of alerts.  One stream writes to a root at a time."""

    look_back_ms: int = 600_000
    percent: int = 2

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().process_batch(batch, batch_id)
        spark = batch.sparkSession
        if fs.has_data_files(spark, self.table):
            evaluated = price_extremes(self._ticks_in_reach(spark, batch_id), self.look_back_ms).where("evaluate")
            rise, fall = moves(self.percent)
            # Where a stored tick was replaced, ticks without an alert are written too: they
            # take back an alert of an earlier batch.
            self._append(evaluated.where(rise | fall | F.col("revised")).select(
                *TICK_KEY, "trade_price", "lowest", "highest", F.current_timestamp().alias("evaluated_at")), self.alerts, batch_id)

    def _ticks_in_reach(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Stored ticks of the slices that this batch's ticks can change, marked ``evaluate``, and
        of the slices before those; ``changed`` where the batch replaced a stored tick."""
        at = F.col("trade_timestamp")
        stored = self.stored_ticks(spark)
        fresh = F.coalesce((F.col("stream") == stream_name(spark)) & (F.col("batch") == batch_id), F.lit(False))
        days = (stored.where(fresh).select(F.explode(F.array(*[TF.trade_date(at + k * self.look_back_ms) for k in (-2, 0, 2)])).alias("day"))
                .distinct().limit(NAMED_DAYS + 1).collect())
        near = stored if len(days) > NAMED_DAYS else stored.where(F.col("trade_date").isin([d["day"] for d in days]))
        slices = F.transform(F.array(*[F.lit(k) for k in (-1, 0, 1)]), lambda k: F.struct(
            (F.floor(at / self.look_back_ms) + k).alias("slice"), (k >= 0).alias("evaluate")))
        reached = stored.where(fresh).select("code", F.inline(slices)).groupBy("code", "slice").agg(F.max("evaluate").alias("evaluate"))
        choose = F.min_by if self.policy == "first" else F.max_by
        return (near.withColumns({"slice": F.floor(at / self.look_back_ms), "fresh": fresh}).join(reached, ["code", "slice"])
                .groupBy(*TICK_KEY).agg(choose(F.struct("trade_price", "evaluate", "fresh"), F.struct(*ARRIVAL_COLUMNS)).alias("tick"),
                                        F.min("fresh").alias("new"))
                .select(*TICK_KEY, "tick.trade_price", "tick.evaluate", (F.col("tick.fresh") & ~F.col("new")).alias("changed")))

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts of all ticks stored so far, each tick as last evaluated."""
        if not fs.has_data_files(spark, self.alerts):
            return raised_alerts(spark.createDataFrame([], EVALUATED_SCHEMA), self.percent)
        last = spark.read.schema(EVALUATED_SCHEMA).parquet(self.alerts).groupBy(*TICK_KEY).agg(
            F.max_by(F.struct("trade_price", "lowest", "highest"), "evaluated_at").alias("tick"))
        return raised_alerts(last.select(*TICK_KEY, "tick.*"), self.percent)


def tick_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert on price moves of 2% or more within ten minutes while the topic streams in."""
    return run_ingest(spark, tables_dir, PriceAlerts(new_work_dir(spark, "price-alerts"))).read_alerts(spark)
