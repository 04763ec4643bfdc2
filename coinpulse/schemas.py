"""Schemas and fixed values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of a game record, as the game front end sends them.
GAME_COLUMNS = [
    "userName", "coins",
    "remainingTime_1", "remainingTime_2", "remainingTime_3",
    "userSellTime_1", "userSellTime_2", "userSellTime_3",
    "leverage", "aiRecommend_1", "aiRecommend_2", "balance",
]

GAME_SCHEMA = T.StructType([
    T.StructField("userName", T.StringType()),
    T.StructField("coins", T.StringType()),
    T.StructField("remainingTime_1", T.LongType()),
    T.StructField("remainingTime_2", T.LongType()),
    T.StructField("remainingTime_3", T.LongType()),
    T.StructField("userSellTime_1", T.StringType()),
    T.StructField("userSellTime_2", T.StringType()),
    T.StructField("userSellTime_3", T.StringType()),
    T.StructField("leverage", T.LongType()),
    T.StructField("aiRecommend_1", T.BooleanType()),
    T.StructField("aiRecommend_2", T.BooleanType()),
    T.StructField("balance", T.DoubleType()),
])

# Landed game records carry an ingest id and landing time besides the game columns.
LANDED_GAME_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("landed_at", T.TimestampType())]
    + GAME_SCHEMA.fields)

# Rows of the tick topic as they are read: partition, offset, broker append time, payload.
TICK_MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Landed market-list documents.
MARKET_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Decimal type used for every stored price.
PRICE_TYPE = T.DecimalType(38, 18)

# The nine tick fields the keyed tick table stores; the first two form its key.
TICK_KEY = ["code", "trade_timestamp"]
TICK_PAYLOAD = ["timestamp", "high_price", "low_price", "trade_price",
                "change", "change_price", "change_rate"]
TICK_FIELDS = TICK_KEY + TICK_PAYLOAD
TICK_PRICE_FIELDS = ["high_price", "low_price", "trade_price", "change_price", "change_rate"]
TICK_TIME_FIELDS = ["trade_timestamp", "timestamp"]

# Markets whose ticks the upsert ingest keeps by default (exact, case-sensitive codes).
DEFAULT_TICK_ALLOWLIST = [
    "KRW-BTC", "KRW-ETH", "KRW-DOGE", "KRW-BIGTIME", "KRW-SUI",
    "KRW-UXLINK", "KRW-SOL", "KRW-XRP", "KRW-SXP",
]

# Caution keys of a market-list element, paired with the market table's column names.
MARKET_CAUTIONS = [
    ("PRICE_FLUCTUATIONS", "price_fluctuations"),
    ("TRADING_VOLUME_SOARING", "trading_volume_soaring"),
    ("DEPOSIT_AMOUNT_SOARING", "deposit_amount_soaring"),
    ("GLOBAL_PRICE_DIFFERENCES", "global_price_differences"),
    ("CONCENTRATION_OF_SMALL_ACCOUNTS", "concentration_of_small_accounts"),
]
MARKET_FLAG_COLUMNS = ["market_warning"] + [name for _, name in MARKET_CAUTIONS]
MARKET_ATTRIBUTES = ["korean_name", "english_name"] + MARKET_FLAG_COLUMNS
MARKET_COLUMNS = ["market"] + MARKET_ATTRIBUTES

# The published game reports, in publication order.
ALL_RECORD_REPORTS = [
    "coin_ratio", "page_time_avg", "sell_time_avg", "coin_avg_sell_time",
    "leverage_ratio", "leverage_avg_balance",
    "ai_recommend_1_ratio", "ai_recommend_2_ratio",
    "ai_recommend_1_avg_balance", "ai_recommend_2_avg_balance", "avg_balance",
]
COHORT_REPORTS = [
    "top_10_percent_coin_ratio", "top_10_percent_avg_sell_time_by_category",
    "top_10_percent_coin_avg_sell_time", "top_10_percent_leverage_ratio",
    "top_10_percent_leverage_avg_balance",
    "top_10_percent_ai_recommend_1_ratio", "top_10_percent_ai_recommend_2_ratio",
    "top_10_percent_ai_recommend_1_avg_balance", "top_10_percent_ai_recommend_2_avg_balance",
]
GAME_REPORTS = ALL_RECORD_REPORTS + COHORT_REPORTS

# The top cohort starts at this quantile of the final balance.
COHORT_QUANTILE = 0.9
