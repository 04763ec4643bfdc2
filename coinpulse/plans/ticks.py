"""Batch jobs over the tick topic: decoding, validation, the keyed tick table and
the price views derived from it.

The keyed tick table holds one row per ``(code, trade_timestamp)``.  Under the
``first`` policy a key keeps the fields of its earliest-arriving valid message;
under ``last`` those of its latest.  Arrival is (broker time, partition, offset),
never the message's own ``timestamp`` field.  ``tick_table`` builds the table in
one pass for a whole topic; the streaming ingest maintains the same table batch
by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.functions import ticks as TF
from coinpulse.operators.keyed import pick_per_key
from coinpulse.schemas import DEFAULT_TICK_ALLOWLIST, TICK_FIELDS, TICK_KEY, TICK_PAYLOAD
from coinpulse.session import new_work_dir
from coinpulse.sources import tables
from coinpulse.sources.sinks import publish_messages, write_quarantine

MESSAGE_ID = ["kafka_partition", "kafka_offset"]


def valid_ticks(messages: DataFrame, more_numbers: tuple[str, ...] = ()) -> DataFrame:
    """Typed valid ticks, one per valid message, with their topic position and, if wanted,
    more number fields of the message."""
    return (TF.validate(messages, more_numbers).where(F.col("is_valid"))
            .select(*MESSAGE_ID, "broker_time", *TICK_FIELDS, *more_numbers))


def allowlisted(ticks: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Ticks whose code is exactly one of ``codes`` (case and spaces matter)."""
    return ticks.where(F.col("code").isin(list(codes or DEFAULT_TICK_ALLOWLIST)))


def tick_table(ticks: DataFrame, policy: str = "first", more: tuple[str, ...] = ()) -> DataFrame:
    """One row per (code, trade_timestamp) with the fields of the first or last
    arriving valid message, those named in ``more`` too, plus its arrival position."""
    with_arrival = ticks.withColumn("arrival", TF.arrival())
    return pick_per_key(with_arrival, TICK_KEY, F.col("arrival"), [*TICK_PAYLOAD, *more, "arrival"], policy)


def latest_per_code(table: DataFrame) -> DataFrame:
    """Price board: the stored tick with the largest trade_timestamp of each code."""
    row = F.struct("trade_timestamp", "trade_price", "change", "change_rate", "timestamp")
    return (table.groupBy("code").agg(F.max_by(row, F.col("trade_timestamp")).alias("r"))
            .select("code", "r.*"))


def median_prices(table: DataFrame) -> DataFrame:
    """Approximate median price per code and day.  The sketch works on doubles, so the
    result is the stored price nearest to its estimate."""
    keys = ["code", "trade_date"]
    dated = table.select("code", TF.trade_date(F.col("trade_timestamp")).alias("trade_date"), "trade_price")
    estimates = dated.groupBy(*keys).agg(F.percentile_approx("trade_price", 0.5, 10_000).alias("estimate"))
    return (dated.join(estimates, keys).groupBy(*keys)
            .agg(F.min_by("trade_price", F.abs(F.col("trade_price") - F.col("estimate"))).alias("median_price")))


def daily_stats(table: DataFrame) -> DataFrame:
    ts, price = F.col("trade_timestamp"), F.col("trade_price")
    return (table.groupBy("code", TF.trade_date(ts).alias("trade_date"))
            .agg(F.min_by(price, ts).alias("first_price"), F.max_by(price, ts).alias("last_price"),
                 F.max(price).alias("high"), F.min(price).alias("low"),
                 F.count(F.lit(1)).alias("ticks")))


def minute_candles(table: DataFrame) -> DataFrame:
    ts, price = F.col("trade_timestamp"), F.col("trade_price")
    return (table.groupBy("code", TF.minute_start_ms(ts).alias("minute_start"))
            .agg(F.min_by(price, ts).alias("open"), F.max(price).alias("high"),
                 F.min(price).alias("low"), F.max_by(price, ts).alias("close"),
                 F.count(F.lit(1)).alias("ticks")))


def minute_vwap(table: DataFrame) -> DataFrame:
    """Volume-weighted mean price per code and minute, over the ticks with a trade_volume above 0;
    without any, volume is 0 and vwap NULL."""
    volume = F.when(F.col("trade_volume") > 0, F.col("trade_volume"))
    return (table.groupBy("code", TF.minute_start_ms(F.col("trade_timestamp")).alias("minute_start"))
            .agg((F.sum(F.col("trade_price").cast("double") * volume) / F.sum(volume)).alias("vwap"),
                 F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("ticks")))


def policy_diff(ticks: DataFrame) -> DataFrame:
    """Keys whose first and last valid message differ in any payload field."""
    with_arrival = ticks.withColumn("arrival", TF.arrival())
    row = F.struct(*TICK_PAYLOAD)
    both = with_arrival.groupBy(*TICK_KEY).agg(
        F.min_by(row, F.col("arrival")).alias("first"), F.max_by(row, F.col("arrival")).alias("last"))
    differs = F.lit(False)
    for f in TICK_PAYLOAD:
        differs = differs | ~F.col(f"first.{f}").eqNullSafe(F.col(f"last.{f}"))
    return both.where(differs).select(
        *TICK_KEY,
        F.col("first.timestamp").alias("first_timestamp"), F.col("last.timestamp").alias("last_timestamp"),
        F.col("first.trade_price").alias("first_trade_price"),
        F.col("last.trade_price").alias("last_trade_price"))


def duplicate_stats(ticks: DataFrame) -> DataFrame:
    """Per code: valid messages, distinct keys, exact repeats and resends.

    Identical text implies an identical key, so one shuffle on (code, key, text
    digest) gives all three counts; the 128-bit digest keeps whole message texts
    out of the shuffle.
    """
    per_text = (ticks.groupBy("code", "trade_timestamp", F.md5(F.col("value")).alias("digest"))
                .agg(F.count(F.lit(1)).alias("messages")))
    per_key = per_text.groupBy("code", "trade_timestamp").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("texts"))
    per_code = per_key.groupBy("code").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("keys"),
        F.sum("texts").alias("texts"))
    return per_code.select(
        "code", "messages", "keys",
        (F.col("messages") - F.col("texts")).alias("exact_repeats"),
        (F.col("texts") - F.col("keys")).alias("resends"))


# -- queries over a tables folder --------------------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.tick_messages(spark, tables_dir)


def _valid_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (TF.validate(_messages(spark, tables_dir)).where(F.col("is_valid"))
            .select(*MESSAGE_ID, "broker_time", "value", *TICK_FIELDS))


def first_write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tick_table(valid_ticks(_messages(spark, tables_dir)), "first")


def tick_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its nine stored fields as raw text and a parsed flag."""
    return TF.decode(_messages(spark, tables_dir)).select(*MESSAGE_ID, "parsed", *TICK_FIELDS)


def tick_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid ticks, one per valid message, duplicates still present."""
    return valid_ticks(_messages(spark, tables_dir)).select(*MESSAGE_ID, *TICK_FIELDS)


def tick_allowlist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks of the allowlisted markets only."""
    return allowlisted(valid_ticks(_messages(spark, tables_dir))).select(*MESSAGE_ID, *TICK_FIELDS)


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages, written unchanged to a quarantine folder and read back."""
    rejected = (TF.validate(_messages(spark, tables_dir)).where(~F.col("is_valid"))
                .select(*MESSAGE_ID, "broker_time", "value"))
    folder = new_work_dir(spark, "tick-quarantine")
    write_quarantine(rejected, folder)
    return spark.read.parquet(folder).select(*MESSAGE_ID, "broker_time", "value")


def tick_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages counted by the first rule they break."""
    checked = TF.validate(_messages(spark, tables_dir))
    return (checked.where(~F.col("is_valid")).groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def tick_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read, valid and rejected, and the offset range, per topic partition."""
    checked = TF.validate(_messages(spark, tables_dir))
    valid = F.col("is_valid").cast("long")
    return checked.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(valid).alias("valid"),
        F.sum(1 - valid).alias("rejected"),
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))


def tick_message_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and valid messages per code and minute of broker time."""
    checked = TF.validate(_messages(spark, tables_dir))
    return checked.groupBy("code", TF.minute_of(F.col("broker_time")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("is_valid").cast("long")).alias("valid"))


def tick_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages that reached the broker more than a minute after their trade time."""
    ticks = valid_ticks(_messages(spark, tables_dir))
    broker_ms = F.floor(F.unix_micros(F.col("broker_time")) / 1000).cast("long")
    lateness = (broker_ms - F.col("trade_timestamp")).alias("lateness_ms")
    return (ticks.select(*MESSAGE_ID, "code", "trade_timestamp", lateness)
            .where(F.col("lateness_ms") > 60_000))


def tick_duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: valid messages, keys, exact repeats and resends."""
    return duplicate_stats(_valid_with_text(spark, tables_dir))


def tick_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trade keys per code (HyperLogLog++, 1% target error)."""
    ticks = valid_ticks(_messages(spark, tables_dir))
    return ticks.groupBy("code").agg(
        F.approx_count_distinct("trade_timestamp", 0.01).cast("long").alias("keys"))


def dedup_policy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowlisted keys whose first- and last-write rows differ."""
    return policy_diff(allowlisted(valid_ticks(_messages(spark, tables_dir))))


def tick_latest_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price board over the first-write tick table."""
    return latest_per_code(first_write_table(spark, tables_dir))


def tick_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles per code over the first-write tick table."""
    return minute_candles(first_write_table(spark, tables_dir))


def tick_vwap_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute volume-weighted prices per code; each stored tick has the volume of its own message."""
    volume = ("trade_volume",)
    return minute_vwap(tick_table(valid_ticks(_messages(spark, tables_dir), volume), "first", volume))


def tick_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily first, last, high and low price and tick count per code."""
    return daily_stats(first_write_table(spark, tables_dir))


def tick_median_price_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median trade price per code (bounded-memory sketch per group)."""
    return median_prices(first_write_table(spark, tables_dir))


def tick_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward every message untouched to a topic folder and read back what landed."""
    folder = new_work_dir(spark, "tick-topic")
    publish_messages(_messages(spark, tables_dir).select("value"), folder)
    return spark.read.parquet(folder).select("value")
