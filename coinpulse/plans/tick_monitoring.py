"""Watching the tick feed: gaps in a market's ticks, and the fields that messages carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.functions import json as J
from coinpulse.plans.ticks import valid_ticks
from coinpulse.sources import tables

#: Type names of JSON values by how the parsed value's type begins.
JSON_TYPES = {"STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
              "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def tick_gaps(messages: DataFrame, minutes: int = 60) -> DataFrame:
    """Stretches of more than ``minutes`` of broker time without a valid tick, per code.

    The last gap of a code is open (``gap_end`` NULL) and counts up to the latest message of
    any kind.  No gap fits between two ticks of the same ``minutes``, so only the first and
    last tick of each such span are compared, and a busy market costs no more than a quiet one.
    """
    latest = messages.agg(F.max("broker_time")).first()[0]
    span = F.floor(F.unix_micros("broker_time") / F.lit(minutes * 60_000_000))
    spans = (valid_ticks(messages).groupBy("code", span.alias("span"))
             .agg(F.min("broker_time").alias("first"), F.max("broker_time").alias("gap_start")))
    following = F.lead("first").over(Window.partitionBy("code").orderBy("span"))
    length = F.unix_micros(F.coalesce("gap_end", F.lit(latest))) - F.unix_micros("gap_start")
    return (spans.withColumn("gap_end", following).withColumn("length", length)
            .where(F.col("length") > minutes * 60_000_000)
            .select("code", "gap_start", "gap_end", F.floor(F.col("length") / 1_000_000).alias("gap_seconds")))


def field_profile(messages: DataFrame) -> DataFrame:
    """Per top-level key and JSON type of its value: how many messages hold it, and since and
    until when.  Messages that are no JSON objects are left out; of a repeated key the last counts."""
    spark = messages.sparkSession
    with J.last_key_counts(spark):
        docs = messages.select("broker_time", F.when(J.looks_like_object(F.col("value")), J.parse(F.col("value"))).alias("doc"))
    members = docs.lateralJoin(spark.tvf.variant_explode(F.col("doc").outer()))
    kind = F.regexp_extract(J.json_type(F.col("value")), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return (members.groupBy(F.col("key").alias("field"), names[kind].alias("json_type"))
            .agg(F.count("*").alias("messages"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen")))


# -- queries over a tables folder --------------------------------------------------------

def tick_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than an hour without a valid tick, per market."""
    return tick_gaps(tables.tick_messages(spark, tables_dir))


def tick_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the messages carry, of which type and since when."""
    return field_profile(tables.tick_messages(spark, tables_dir))
