"""Continuously maintained game reports.

Newly landed game-record files are read as a stream (the file source remembers which
files it has processed in the checkpoint).  Each micro-batch reduces its own records to the
counts and sums behind the reports, adds them to the stored state and republishes all twenty
reports from it.  A batch never reads earlier records again, so its work does not grow with
them; the cohort threshold, which moves as records arrive, is found among the state's balances.

The state names the last batch of each stream that it holds.  It is stored as a new version
together with that mark, so a stop in the middle loses nothing and a replayed batch counts once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.plans.refresh import RESULT_SCHEMA, publish_reports
from coinpulse.plans.report_state import STATE_SCHEMA, merge_states, report_state, reports_from_state, state_threshold
from coinpulse.schemas import GAME_REPORTS, LANDED_GAME_SCHEMA
from coinpulse.session import new_work_dir
from coinpulse.sources import fs
from coinpulse.sources.sinks import VersionedTable, stream_name
from coinpulse.sources.tables import narrow_remaining_times


@dataclass
class IncrementalReports:
    """Where the job keeps its state, reports and progress.  One stream at a time writes there."""

    root: str
    written: list[int] = field(default_factory=list)

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def output_dir(self) -> str:
        return f"{self.root}/reports"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table, stream = VersionedTable(spark, self.state), stream_name(spark)
        state = table.read()
        if state is None:
            state = spark.createDataFrame([], STATE_SCHEMA)
        # The mark of a stream is a row of its own kind: the stream's name and its last batch.
        mark = (F.col("kind") == "stream") & (F.col("coin") == stream)
        last = state.where(mark).select("rows").first()
        if last is None or last["rows"] < batch_id:
            added = report_state(narrow_remaining_times(batch))
            marked = spark.range(1).select(F.lit("stream").alias("kind"), F.lit(stream).alias("coin"), F.lit(batch_id).cast("long").alias("rows"))
            version = table.commit(merge_states(state.where(~F.coalesce(mark, F.lit(False))).unionByName(added))
                                   .unionByName(marked, allowMissingColumns=True))
            self._forget_old_versions(spark, version)
            state = table.read()
        publish_reports(spark, reports_from_state(state, state_threshold(state)), self.output_dir)

    def _forget_old_versions(self, spark: SparkSession, version: int) -> None:
        """Remove the versions that this run wrote, but for the current one and the one before."""
        self.written.append(version)
        while len(self.written) > 2:
            fs.delete(spark, f"{self.state}/v={self.written.pop(0)}")

    def start(self, records: DataFrame, trigger: dict | None = None):
        writer = (records.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def published(self, spark: SparkSession) -> DataFrame:
        rows = [(name, spark.read.text(f"{self.output_dir}/{name}.json").count())
                for name in GAME_REPORTS if fs.exists(spark, f"{self.output_dir}/{name}.json")]
        return spark.createDataFrame(rows, RESULT_SCHEMA)


def landed_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed game-record files read as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_GAME_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_incremental(spark: SparkSession, path: str, root: str,
                    max_files_per_trigger: int | None = None) -> IncrementalReports:
    job = IncrementalReports(root)
    job.start(landed_record_stream(spark, path, max_files_per_trigger)).awaitTermination()
    return job


def game_report_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the twenty reports from a stream of landed records; (report, rows)."""
    path = f"{tables_dir.rstrip('/')}/game_records.parquet"
    job = run_incremental(spark, path, new_work_dir(spark, "game-reports-stream"))
    return job.published(spark).where(F.col("rows").isNotNull())
