"""Sinks: published report files, quarantine folders, the tick topic, versioned tables."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.sources import fs

log = logging.getLogger(__name__)


def with_retries(action, attempts: int, what: str, base_delay: float = 1.0):
    """Run ``action`` up to ``attempts`` times, backing off between tries; re-raise the
    last error so the caller (for a stream: the micro-batch) fails and is replayed."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("%s failed (attempt %d of %d); retrying", what, attempt, attempts)
            time.sleep(base_delay * 2 ** (attempt - 1))
    return None


def write_new(df: DataFrame, path: str, attempts: int, what: str, fmt: str = "parquet", partitions: tuple[str, ...] = ()) -> None:
    """Write ``df`` to a folder that must not exist yet, retrying failed attempts.

    Each attempt writes a staging folder of its own beside ``path`` and then renames it,
    so the folder appears complete or not at all, and one that another writer finished
    first is neither replaced nor removed."""
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new folder")
    parent, name = path.rstrip("/").rsplit("/", 1)

    def attempt():
        staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
        try:
            df.write.format(fmt).partitionBy(*partitions).save(staging)
            fs.rename_new(spark, staging, path)
        except Exception:
            fs.delete(spark, staging)
            raise

    with_retries(attempt, attempts, what)


def stream_name(spark: SparkSession) -> str:
    """The id, kept in its checkpoint, of the stream whose batch is being processed; ``direct``
    for a batch handed over outside a stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def append_batch(df: DataFrame, table: str, batch_id: int, partitions: tuple[str, ...] = (), attempts: int = 3) -> None:
    """Add a micro-batch to ``table`` under partitions named after its stream and number.

    A replayed batch replaces its own partitions and no others, so it never loses or
    repeats rows."""
    named = df.withColumns({"stream": F.lit(stream_name(df.sparkSession)), "batch": F.lit(batch_id)})
    with_retries(lambda: named.write.mode("overwrite").partitionBy(*partitions, "stream", "batch")
                 .option("partitionOverwriteMode", "dynamic").parquet(table), attempts, f"append to {table}")


def publish_json_lines(report: DataFrame, target_file: str) -> None:
    """Publish a small report as one JSON Lines file at ``target_file``, replacing
    the previous one.  NULL fields are omitted, an all-NULL row is ``{}`` and an
    empty report gives an empty file.  The staging folder is removed, also after a failure.
    """
    spark = report.sparkSession
    staging = f"{target_file}._staging-{uuid.uuid4().hex[:8]}"
    try:
        report.coalesce(1).write.mode("overwrite").json(staging)
        parts = [name for name in fs.list_names(spark, staging) if name.startswith("part-")]
        if parts:
            part = f"{staging}/{parts[0]}"
        else:
            part = f"{staging}/empty.json"
            fs.write_text(spark, part, "")
        fs.rename_replace(spark, part, target_file)
    finally:
        fs.delete(spark, staging)


def write_quarantine(rejected: DataFrame, folder: str, attempts: int = 3) -> None:
    """Write rejected messages, unchanged, to a new quarantine folder."""
    write_new(rejected, folder, attempts, f"quarantine write to {folder}")


def publish_messages(messages: DataFrame, target: str, *, kafka_options: dict | None = None,
                     topic: str | None = None, retries: int = 5) -> None:
    """Forward messages (a ``value`` column) to the tick topic, untouched and without a key.

    With ``kafka_options`` the rows go to a Kafka topic with all-replica
    acknowledgement and five producer retries; otherwise to a Parquet folder that
    stands in for the topic.  A failed write of that folder is retried up to ``retries``
    times and never duplicates rows; on Kafka retrying is left to the producer, since
    sending everything again would repeat what had arrived.
    """
    if kafka_options is not None:
        options = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "0", **kafka_options}
        writer = messages.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.option("topic", topic).save()
        return
    write_new(messages.select("value"), target, retries + 1, f"publish to {target}")


class VersionedTable:
    """A table kept as numbered, immutable versions under one folder.

    Each commit writes a complete new version ``v=<n>`` and then a marker file
    naming it, so readers only ever see committed versions and a failed write
    leaves the current version untouched.  Suited to dimension tables that are
    small next to the data that updates them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self) -> str:
        return f"{self.root}/_current"

    def current_version(self) -> int | None:
        text = fs.read_text(self.spark, self._marker())
        return int(text) if text and text.strip() else None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def commit(self, table: DataFrame, partitions: tuple[str, ...] = ()) -> int:
        """Write ``table`` as the next version and make it current.  Folders left by
        a commit that failed before its marker was written are skipped, not reused."""
        taken = [int(name[2:]) for name in fs.list_names(self.spark, self.root)
                 if name.startswith("v=") and name[2:].isdigit()]
        version = max(taken + [self.current_version() or 0]) + 1
        path = f"{self.root}/v={version}"
        write_new(table, path, 1, f"version {version} of {self.root}", partitions=partitions)
        fs.write_text(self.spark, self._marker(), str(version))
        return version
