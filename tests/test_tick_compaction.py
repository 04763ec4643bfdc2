"""Compaction changes how the tick table is stored, never its rows."""

import json
import os

import pytest

from coinpulse.sources.sinks import VersionedTable
from coinpulse.streaming.price_alerts import PriceAlerts
from coinpulse.streaming.tick_ingest import ARRIVAL_COLUMNS, TickIngest
from coinpulse.schemas import TICK_MESSAGE_SCHEMA
from tests.test_price_alerts import alerts_of, made_up_messages, plain_alerts


def ingest(job, spark, rows, batch_ids, batches=4):
    for i in batch_ids:
        job.process_batch(spark.createDataFrame(rows[i::batches], TICK_MESSAGE_SCHEMA), i)


def rows_of(job, spark):
    """The table with each row's arrival position."""
    return sorted(map(repr, job._winners(job.stored_ticks(spark)).select("*").collect()))


def data_files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize("policy", ["first", "last"])
def test_rows_stay_the_same(spark, scratch_dir, policy):
    rows = made_up_messages(3, 200)
    job, plain = TickIngest(f"{scratch_dir}/a", policy), TickIngest(f"{scratch_dir}/b", policy)
    ingest(job, spark, rows, [0, 1, 2])
    ingest(plain, spark, rows, [0, 1, 2])
    before, files = rows_of(job, spark), data_files(job.table)
    early_reader = job.read_table(spark)
    job.compact(spark)
    assert rows_of(job, spark) == before and early_reader.count() == len(before)
    job.remove_replaced(spark)
    assert rows_of(job, spark) == before == rows_of(plain, spark)
    assert data_files(job.table) == 0 and 0 < data_files(job.compacted) < files
    # A merged batch is replayed, new ones arrive, and the table is compacted again.
    ingest(job, spark, rows, [1, 3])
    ingest(plain, spark, rows, [3])
    for _ in range(2):
        assert rows_of(job, spark) == rows_of(plain, spark)
        job.compact(spark)
        job.remove_replaced(spark)
    assert rows_of(job, spark) == rows_of(plain, spark)
    assert [c for c in ARRIVAL_COLUMNS if c not in job.stored_ticks(spark).columns] == []


def test_a_batch_writes_a_file_per_date(spark, scratch_dir, monkeypatch):
    # Made-up messages of five days; small shuffle partitions stay apart, as large ones do.
    at = lambda i: 1_700_000_000_000 + i % 5 * 86_400_000 + i
    rows = [(p, o, t, json.dumps({**json.loads(value), "trade_timestamp": at(i)})) for i, (p, o, t, value) in enumerate(made_up_messages(6, 200))]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        job = TickIngest(scratch_dir)
        ingest(job, spark, rows, [0], batches=1)
    finally:
        spark.conf.set(setting, before)
    assert job.read_table(spark).count() == 200 and data_files(job.table) == 5


def test_a_stopped_run_changes_nothing(spark, scratch_dir, monkeypatch):
    job = TickIngest(scratch_dir)
    job.compact(spark)
    assert job.read_table(spark).count() == 0
    ingest(job, spark, made_up_messages(4, 100), [0, 1])
    before = rows_of(job, spark)
    with monkeypatch.context() as stopped:
        stopped.setattr("coinpulse.sources.fs.write_text", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.compact(spark)
    job.remove_replaced(spark)
    assert VersionedTable(spark, job.compacted).current_version() is None
    assert rows_of(job, spark) == before
    # Another run compacts, but leaves the files that it did not write.
    later = TickIngest(scratch_dir)
    later.compact(spark)
    later.remove_replaced(spark)
    assert rows_of(later, spark) == before and data_files(job.table) > 0


def test_alerts_go_on_after_compaction(spark, scratch_dir):
    rows = made_up_messages(5, 200)
    job = PriceAlerts(scratch_dir)
    for i in (0, 1, 1):
        job.process_batch(spark.createDataFrame(rows[i::2], TICK_MESSAGE_SCHEMA), i)
        job.compact(spark)
        job.remove_replaced(spark)
    assert alerts_of(job, spark) == plain_alerts(rows)
