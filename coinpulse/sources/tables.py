"""Readers for the three landed data sets.

A "tables folder" holds one Parquet data set per table, named ``<table>.parquet``
(a single file or a folder of part files).  Every reader applies a fixed schema,
so no job depends on schema inference and a file missing a column reads as NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.schemas import (
    GAME_COLUMNS, LANDED_GAME_SCHEMA, MARKET_SNAPSHOT_SCHEMA, TICK_MESSAGE_SCHEMA)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema, skip_unreadable: bool = False) -> DataFrame:
    """Scan every file under ``path`` (recursively) as one table under ``schema``.

    With ``skip_unreadable`` a corrupt or vanished file is skipped instead of
    failing the job; by default it fails.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    return reader.parquet(path)


def landed_game_records(spark: SparkSession, path: str, skip_unreadable: bool = False) -> DataFrame:
    """Landed game records: ``record_id``, ``landed_at`` and the twelve game columns."""
    return read_parquet(spark, path, LANDED_GAME_SCHEMA, skip_unreadable)


def game_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_game_records(spark, table_path(tables_dir, "game_records"))


def clickstream(spark: SparkSession, path: str, skip_unreadable: bool = False) -> DataFrame:
    """The twelve game columns of every landed record, repeats kept, with the
    first two remaining times narrowed to 32-bit integers (out of range -> NULL)."""
    raw = landed_game_records(spark, path, skip_unreadable).select(*GAME_COLUMNS)
    return narrow_remaining_times(raw)


def narrow_remaining_times(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "remainingTime_1": F.col("remainingTime_1").try_cast("int"),
        "remainingTime_2": F.col("remainingTime_2").try_cast("int"),
    })


def tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick topic as landed: partition, offset, broker time and message text."""
    return read_parquet(spark, table_path(tables_dir, "ticker_messages"), TICK_MESSAGE_SCHEMA)


def market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "market_snapshots"), MARKET_SNAPSHOT_SCHEMA)


def landed_snapshot_documents(spark: SparkSession, path: str) -> DataFrame:
    """Market-list documents landed as raw JSON files, one document per file, as
    snapshot rows: a stable id from the file path, the file's modification time
    as fetch time, the path as source and the whole text as body."""
    docs = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_path").alias("source"),
        F.col("value").alias("body"),
    )
