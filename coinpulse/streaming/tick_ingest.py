"""Streaming ingest of the tick topic into a keyed tick table.

Each micro-batch (``foreachBatch``):

1. decodes and validates the messages; rejected ones go, unchanged and with their
   partition and offset, to the quarantine table;
2. records messages, valid and rejected counts per topic partition;
3. optionally keeps only allowlisted codes;
4. reduces the batch to one row per (code, trade_timestamp) by arrival order and appends
   these rows, with their arrival position, to the tick table;
5. appends the newest tick of each code to the price board.

What a batch writes grows with the batch, never with what is stored.  Readers pick the
first (or last) arrival per key over all batches, which gives the same answer whatever the
split into batches, also when an earlier arrival lands in a later batch.  Every write goes
to partitions named after the stream and the batch: a batch that stopped half-way is
replayed from the stream checkpoint into the same place.

``compact`` merges what the batches wrote into few files per trade date.  Readers take the
compacted files together with those of all batches that are still there.  A row found in both
is the same arrival, so nothing changes before, during and after it, nor when a batch that
was merged is replayed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.functions import ticks as TF
from coinpulse.operators.keyed import pick_per_key
from coinpulse.plans.ticks import latest_per_code, minute_candles
from coinpulse.schemas import (
    DEFAULT_TICK_ALLOWLIST, PRICE_TYPE, TICK_FIELDS, TICK_KEY, TICK_MESSAGE_SCHEMA, TICK_PAYLOAD, TICK_TIME_FIELDS)
from coinpulse.session import new_work_dir
from coinpulse.sources import fs
from coinpulse.sources.sinks import VersionedTable, append_batch, stream_name

ARRIVAL_COLUMNS = ["arrival_time", "arrival_partition", "arrival_offset"]
BOARD_COLUMNS = ["code", "trade_timestamp", "trade_price", "change", "change_rate", "timestamp"]
STORED_SCHEMA = ", ".join(
    f"{f} {'string' if f in ('code', 'change') else 'long' if f in TICK_TIME_FIELDS else PRICE_TYPE.simpleString()}" for f in TICK_FIELDS
) + ", arrival_time timestamp, arrival_partition int, arrival_offset long"

#: Ticks that one compacted file should hold.
TICKS_PER_FILE = 2_000_000


@dataclass
class TickIngest:
    """Where an ingest keeps its tables, and which arrival wins."""

    root: str
    policy: str = "first"
    allowlist: list[str] | None = None
    write_attempts: int = 3
    batches: list[int] = field(default_factory=list)
    #: Folders written by this run that compaction has replaced since.
    replaced: list[str] = field(default_factory=list)
    written: set[tuple[str, int]] = field(default_factory=set)
    compacted_versions: list[int] = field(default_factory=list)

    @property
    def table(self) -> str:
        return f"{self.root}/ticks"

    @property
    def compacted(self) -> str:
        return f"{self.root}/ticks-compacted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def partition_counts(self) -> str:
        return f"{self.root}/partition_counts"

    @property
    def board(self) -> str:
        return f"{self.root}/board"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    # -- one micro-batch ---------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("is_valid")
        # Texts are most of a batch, and only those of rejected messages are written.
        checked = TF.validate(batch).withColumn("value", F.when(~is_valid, F.col("value"))).drop("parsed").persist()
        try:
            self._append(checked.where(~is_valid).select(
                "kafka_partition", "kafka_offset", "broker_time", "value", "reject_reason"), self.quarantine, batch_id)
            self._append(checked.groupBy("kafka_partition").agg(
                F.count(F.lit(1)).alias("messages"), F.sum(is_valid.cast("long")).alias("valid"),
                F.sum((~is_valid).cast("long")).alias("rejected")), self.partition_counts, batch_id)
            valid = checked.where(is_valid)
            if self.allowlist is not None:
                valid = valid.where(F.col("code").isin(list(self.allowlist)))
            reduced = self._winners(valid.select(
                *TICK_FIELDS, F.col("broker_time").alias("arrival_time"), F.col("kafka_partition").alias("arrival_partition"),
                F.col("kafka_offset").alias("arrival_offset")))
            # Each date's rows come together, or every task would write a file for every date; a
            # date with many ticks is still split over several tasks.
            dated = reduced.withColumn("trade_date", TF.trade_date(F.col("trade_timestamp"))).hint("rebalance", "trade_date")
            self._append(dated, self.table, batch_id, ("trade_date",))
            self.written.add((stream_name(batch.sparkSession), batch_id))
            newest = reduced.groupBy("code").agg(F.max_by(
                F.struct(*[c for c in reduced.columns if c != "code"]), "trade_timestamp").alias("tick")).select("code", "tick.*")
            self._append(newest, self.board, batch_id)
        finally:
            checked.unpersist()
        self.batches.append(batch_id)

    def _append(self, rows: DataFrame, table: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
        append_batch(rows, table, batch_id, partitions, self.write_attempts)

    def _winners(self, rows: DataFrame) -> DataFrame:
        """One row per key: that of the first or last arrival."""
        return pick_per_key(rows, TICK_KEY, F.struct(*ARRIVAL_COLUMNS), TICK_PAYLOAD + ARRIVAL_COLUMNS, self.policy)

    # -- the streaming query -----------------------------------------------------------

    def start(self, messages: DataFrame, trigger: dict | None = None):
        """Start the query over a streaming DataFrame of tick messages."""
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    # -- compaction ----------------------------------------------------------------------

    def compact(self, spark: SparkSession, ticks_per_file: int = TICKS_PER_FILE) -> None:
        """Merge all stored ticks into few files per trade date, one row per key.

        The new files count once they are complete and named as current, so a run that stops
        before leaves the table as it was.  The replaced ones stay for readers that have begun;
        ``remove_replaced`` removes them."""
        stored = self.stored_ticks(spark)
        batches = [tuple(r) for r in stored.where("batch is not null").select("stream", "batch", F.col("trade_date").cast("string")).distinct().collect()]
        if not batches:
            return
        # At most a row per calendar day, so it can always be broadcast.
        files = self.stored_files(spark).groupBy("trade_date").agg(
            F.least(F.ceil(F.sum("ticks") / ticks_per_file), F.count("*")).alias("files"))
        rows = self._winners(stored).withColumn("trade_date", TF.trade_date(F.col("trade_timestamp")))
        part = F.pmod(F.xxhash64(*TICK_KEY), F.col("files"))
        table = VersionedTable(spark, self.compacted)
        version = table.commit(
            rows.join(F.broadcast(files), "trade_date").withColumn("part", part).repartition("trade_date", "part")
            .sortWithinPartitions("trade_date", *TICK_KEY).drop("files", "part"), ("trade_date",))
        self.replaced += [f"{self.table}/trade_date={day}/stream={stream}/batch={batch}" for stream, batch, day in batches if (stream, batch) in self.written]
        self.replaced += [f"{self.compacted}/v={v}" for v in self.compacted_versions]
        self.compacted_versions = [version]

    def remove_replaced(self, spark: SparkSession) -> None:
        """Remove the files that compaction replaced, as far as this run wrote them.  Call it once
        no reader is left that began before the compaction.  Files of earlier runs stay; they
        cost readers time but change no row."""
        while self.replaced:
            fs.delete(spark, self.replaced.pop())

    # -- readers; all give an empty table before the first valid message -----------------

    def _stored(self, spark: SparkSession, table: str) -> DataFrame:
        if not fs.has_data_files(spark, table):
            return spark.createDataFrame([], STORED_SCHEMA)
        return spark.read.schema(STORED_SCHEMA).parquet(table)

    def stored_ticks(self, spark: SparkSession) -> DataFrame:
        """All stored rows with trade_date, and stream and batch unless they are compacted.  A key
        may have several rows."""
        place = {"trade_date": "date", "stream": "string", "batch": "long"}
        # The batches are listed before the current version is looked up: what is no longer in
        # the one list is then in the other.
        batches = self._stored(spark, self.table)
        version = VersionedTable(spark, self.compacted).current_version()
        if version is not None:
            batches = batches.unionByName(self._stored(spark, f"{self.compacted}/v={version}"), allowMissingColumns=True)
        return batches.select("*", *[F.lit(None).alias(c) for c in place if c not in batches.columns]).withColumns(
            {name: F.col(name).cast(kind) for name, kind in place.items()})

    def stored_files(self, spark: SparkSession) -> DataFrame:
        """(trade_date, file, ticks): the data files that a reader of the tick table needs."""
        return (self.stored_ticks(spark).select("trade_date", F.input_file_name().alias("file"))
                .groupBy("trade_date", "file").agg(F.count("*").alias("ticks")))

    def read_table(self, spark: SparkSession) -> DataFrame:
        """The tick table: one row per (code, trade_timestamp)."""
        return self._winners(self.stored_ticks(spark)).select(*TICK_FIELDS)

    def read_board(self, spark: SparkSession) -> DataFrame:
        """The newest tick of each code, from one row per code and batch."""
        return latest_per_code(self._winners(self._stored(spark, self.board))).select(*BOARD_COLUMNS)

    def read_candles(self, spark: SparkSession) -> DataFrame:
        """One-minute candles, a view of the tick table and so always as current."""
        return minute_candles(self.read_table(spark)).select(
            "code", "minute_start", "open", "high", "low", "close", "ticks")


def file_tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tick messages landed as Parquet files, read as a stream (new files only).

    ``path`` is a folder of landed files, or a single landed file."""
    reader = spark.readStream.schema(TICK_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_tick_stream(spark: SparkSession, bootstrap_servers: str, topic: str | None = None,
                      assign: str | None = None, starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Tick messages read from Kafka, as (kafka_partition, kafka_offset, broker_time, value).

    Subscribe to ``topic``, or pass ``assign`` (JSON of topic partitions) to read
    fixed partitions.  Needs the Spark Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    reader = reader.option("assign", assign) if assign else reader.option("subscribe", topic)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value"))


# -- queries over a tables folder --------------------------------------------------------

def run_ingest(spark: SparkSession, tables_dir: str, ingest: TickIngest,
               max_files_per_trigger: int | None = None) -> TickIngest:
    """Run an ingest over the landed tick topic until all of it is processed."""
    path = f"{tables_dir.rstrip('/')}/ticker_messages.parquet"
    query = ingest.start(file_tick_stream(spark, path, max_files_per_trigger))
    query.awaitTermination()
    return ingest


def tick_ingest_first_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a keyed tick table where the first valid write wins."""
    ingest = run_ingest(spark, tables_dir, TickIngest(new_work_dir(spark, "ticks-first")))
    return ingest.read_table(spark)


def tick_ingest_allowlist_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream allowlisted markets into a keyed tick table where the last valid write wins."""
    ingest = TickIngest(new_work_dir(spark, "ticks-last"), policy="last",
                        allowlist=list(DEFAULT_TICK_ALLOWLIST))
    return run_ingest(spark, tables_dir, ingest).read_table(spark)


def tick_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the price board current while the topic streams in."""
    ingest = run_ingest(spark, tables_dir,
                        TickIngest(new_work_dir(spark, "ticks-board")))
    return ingest.read_board(spark)


def tick_candles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one-minute candles current while the topic streams in."""
    ingest = run_ingest(spark, tables_dir,
                        TickIngest(new_work_dir(spark, "ticks-candles")))
    return ingest.read_candles(spark)
