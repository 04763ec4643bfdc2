"""Reports from merged state equal those computed from the records themselves."""

import math
import os

import pytest

from coinpulse.plans import game_reports as G
from coinpulse.plans.report_state import merge_states, report_state, reports_from_state, state_threshold
from coinpulse.schemas import GAME_REPORTS, GAME_SCHEMA
from coinpulse.sources.sinks import publish_json_lines
from coinpulse.sources.tables import clickstream, narrow_remaining_times, table_path
from coinpulse.streaming.game_reports import IncrementalReports
from tests.helpers import tables_dir
from tests.test_game_reports import SMALL, odd_rows


def canon(report):
    def value(x):
        if isinstance(x, float):
            return "nan" if math.isnan(x) else float(f"{x:.10g}")
        return x
    return report.columns, [t for _, t in report.dtypes], sorted((tuple(map(value, r)) for r in report.collect()), key=repr)


def assert_same_reports(clicks, state):
    threshold = G.cohort_threshold(clicks)
    assert state_threshold(state) == threshold
    expected, found = G.build_reports(clicks, threshold), reports_from_state(state, threshold)
    assert list(found) == GAME_REPORTS
    for name in GAME_REPORTS:
        assert canon(found[name]) == canon(expected[name]), name


@pytest.mark.parametrize("rows", [SMALL, odd_rows(), SMALL + odd_rows() + SMALL, [], SMALL[3:4]])
def test_small_cases(spark, rows):
    clicks = narrow_remaining_times(spark.createDataFrame(rows, GAME_SCHEMA)).cache()
    parts = [report_state(clicks.sparkSession.createDataFrame(clicks.collect()[i::2], clicks.schema)) for i in range(2)]
    assert_same_reports(clicks, merge_states(parts[0].unionByName(parts[1])).cache())


def test_landed_records(spark):
    clicks = clickstream(spark, table_path(tables_dir(), "game_records"))
    assert_same_reports(clicks, report_state(clicks).cache())


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    job = IncrementalReports(scratch_dir)
    batches = [SMALL[:2], SMALL[2:], odd_rows(), SMALL]
    for batch_id in (0, 1, 1, 2, 3, 3):
        job.process_batch(spark.createDataFrame(batches[batch_id], GAME_SCHEMA), batch_id)
    clicks = narrow_remaining_times(spark.createDataFrame(sum(batches, []), GAME_SCHEMA))
    expected = G.build_reports(clicks, G.cohort_threshold(clicks))
    assert {r["report"]: r["rows"] for r in job.published(spark).collect()} == {name: expected[name].count() for name in GAME_REPORTS}
    ratio = {r["coin"]: r["count"] for r in spark.read.json(f"{job.output_dir}/coin_ratio.json").collect()}
    assert ratio == {r["coin"]: r["count"] for r in expected["coin_ratio"].collect()}
    # Only the current state and the one before are kept.
    assert sorted(n for n in os.listdir(job.state) if n.startswith("v=")) == ["v=3", "v=4"]


def test_a_failed_publish_leaves_no_staging(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/report.json/not-a-file")
    with pytest.raises(Exception):
        publish_json_lines(spark.range(3), f"{scratch_dir}/report.json")
    assert os.listdir(scratch_dir) == ["report.json"]
