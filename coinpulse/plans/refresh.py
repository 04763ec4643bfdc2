"""Daily refresh of the published game reports.

One call reads every landed file under the input prefix, with the fixed game schema, and
reduces it to the counts and sums behind all reports.  From these it finds one exact
cohort threshold and publishes the twenty reports as JSON Lines files named after them,
replacing the previous files.  Each run covers the whole prefix; scheduling is the caller's.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from coinpulse.plans.report_state import STATE_SCHEMA, report_state, reports_from_state, state_threshold
from coinpulse.schemas import GAME_REPORTS
from coinpulse.session import new_work_dir
from coinpulse.sources import fs, tables
from coinpulse.sources.sinks import publish_json_lines

RESULT_SCHEMA = "report string, rows bigint"


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], output_dir: str,
                    parallel: int = 8) -> DataFrame:
    """Publish each report as ``<output_dir>/<name>.json``; return (report, rows).

    The reports are small, independent jobs over the same state, so they
    are submitted from a few driver threads at once instead of one by one."""
    fs.mkdirs(spark, output_dir)

    def publish(name: str) -> tuple[str, int]:
        target = f"{output_dir.rstrip('/')}/{name}.json"
        publish_json_lines(reports[name], target)
        return name, spark.read.text(target).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(publish, GAME_REPORTS))
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def refresh_reports(spark: SparkSession, input_path: str, output_dir: str,
                    skip_unreadable: bool = False) -> DataFrame:
    """Recompute and publish all twenty reports from every file under ``input_path``.

    With no input files nothing is published and the result is empty.  Unreadable
    files fail the run unless ``skip_unreadable`` is set.
    """
    if not fs.has_data_files(spark, input_path):
        return spark.createDataFrame([], RESULT_SCHEMA)
    clicks = tables.clickstream(spark, input_path, skip_unreadable)
    folder = new_work_dir(spark, "report-state")
    try:
        report_state(clicks).write.parquet(folder)
        state = spark.read.schema(STATE_SCHEMA).parquet(folder)
        return publish_reports(spark, reports_from_state(state, state_threshold(state)), output_dir)
    finally:
        fs.delete(spark, folder)


def game_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the twenty reports from the landed game records into a new folder."""
    return refresh_reports(spark, tables.table_path(tables_dir, "game_records"),
                           new_work_dir(spark, "game-reports"))
