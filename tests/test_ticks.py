"""Tick decoding, validation and the keyed tick table on a hand-checked case."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from coinpulse.functions import ticks as TF
from coinpulse.plans import ticks as K
from coinpulse.schemas import TICK_MESSAGE_SCHEMA
from coinpulse.streaming.tick_ingest import TickIngest, file_tick_stream

T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


def tick(code, trade_ts, ts, price, **extra):
    body = {"type": "ticker", "code": code, "trade_timestamp": trade_ts, "timestamp": ts,
            "high_price": 101.0, "low_price": 99.0, "trade_price": price, "change": "RISE",
            "change_price": 1.5, "change_rate": 0.01}
    body.update(extra)
    return json.dumps(body)


# (seq, micro-batch, message text).  Prices and codes are made up for the test.
CASE = [
    (1, 0, tick("KRW-BTC", 1000, 1005, 100.1)),
    (2, 0, tick("KRW-BTC", 1000, 1009, 100.2)),
    (3, 0, tick("BTC-ETH", 1000, 1001, 0).replace('"trade_price": 0', '"trade_price": 5.1e-07')),
    (4, 0, tick("KRW-ETH", 2000, 2001, 1.0).replace(', "trade_price": 1.0', "")),
    (5, 1, tick("KRW-ETH", 2000, 2002, 50)),
    (6, 1, tick("KRW-BTC", 1000, 1002, 100.3)),
    (7, 1, tick("KRW-BTC", 1, 2, 99)),
]


def messages(spark, rows=CASE):
    data = [(0, seq, T0 + datetime.timedelta(seconds=seq), text) for seq, _, text in rows]
    return spark.createDataFrame(data, TICK_MESSAGE_SCHEMA)


def keyed(df):
    return {(r["code"], r["trade_timestamp"]): r["timestamp"] for r in df.collect()}


def test_decode_keeps_number_spelling(spark):
    dec = TF.decode(messages(spark)).where(F.col("kafka_offset") == 3).first()
    assert dec["parsed"] and dec["trade_price"] == "5.1e-07" and dec["code"] == "BTC-ETH"


def test_validation_and_reasons(spark):
    checked = TF.validate(messages(spark)).select("kafka_offset", "is_valid", "reject_reason", "trade_price")
    rows = {r["kafka_offset"]: r for r in checked.collect()}
    assert not rows[4]["is_valid"] and rows[4]["reject_reason"] == "bad_price"
    assert str(rows[3]["trade_price"].normalize()) == "5.1E-7"
    assert all(rows[i]["is_valid"] for i in (1, 2, 3, 5, 6, 7))


def test_odd_messages(spark):
    # Made-up broken messages, one per rejection rule, plus odd but valid forms.
    rows = [
        (1, 0, '{"code":"KRW-BTC","trade_timestamp":1'),
        (2, 0, tick("KRW-BTC", 1000, 1001, 1.0).replace('"code": "KRW-BTC"', '"code": 5')),
        (3, 0, tick("KRW-BTC", 1000, 1001, 1.0).replace('"trade_timestamp": 1000', '"trade_timestamp": "1000.0"')),
        (4, 0, tick("KRW-BTC", 1000, 1001, 1.0).replace('"trade_price": 1.0', '"trade_price": "12.5 KRW"')),
        (5, 0, tick("krw-btc ", 1000, 1001, 1.0).replace('"trade_timestamp": 1000', '"trade_timestamp": "1000"')),
        (6, 0, tick("KRW-BTC", 1000, 1001, 1.0).replace('"trade_timestamp": 1000', '"trade_timestamp": 1999.9')
         .replace('"trade_price": 1.0', '"trade_price": "123.5"').replace('"change": "RISE"', '"change": null')),
        (7, 0, "[1, 2]"),
    ]
    checked = {r["kafka_offset"]: r for r in TF.validate(messages(spark, rows)).collect()}
    assert [checked[i]["reject_reason"] for i in (1, 2, 3, 4, 7)] == [
        "not_json", "bad_code", "bad_time", "bad_price", "not_json"]
    assert checked[5]["is_valid"] and checked[5]["code"] == "krw-btc " and checked[5]["trade_timestamp"] == 1000
    assert checked[6]["is_valid"] and checked[6]["trade_timestamp"] == 1999 and checked[6]["change"] is None
    assert float(checked[6]["trade_price"]) == 123.5


def test_first_and_last_write(spark):
    valid = K.valid_ticks(messages(spark))
    assert keyed(K.tick_table(valid, "first")) == {("KRW-BTC", 1000): 1005, ("BTC-ETH", 1000): 1001,
                                                   ("KRW-ETH", 2000): 2002, ("KRW-BTC", 1): 2}
    assert keyed(K.tick_table(K.allowlisted(valid), "last")) == {
        ("KRW-BTC", 1000): 1002, ("KRW-ETH", 2000): 2002, ("KRW-BTC", 1): 2}


def land(spark, folder, rows):
    """Write each micro-batch of the case as its own landed file, in order."""
    for batch in sorted({b for _, b, _ in rows}):
        part = [r for r in rows if r[1] == batch]
        messages(spark, part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b{batch}"))
        for name in os.listdir(os.path.join(folder, f"b{batch}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"b{batch}", name), os.path.join(folder, f"batch-{batch}.parquet"))


@pytest.mark.parametrize("policy", ["first", "last"])
def test_stream_matches_batch_and_replay(spark, scratch_dir, policy):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land(spark, landing, CASE)
    allow = None if policy == "first" else ["KRW-BTC", "KRW-ETH"]
    ingest = TickIngest(os.path.join(scratch_dir, "out"), policy=policy, allowlist=allow)
    stream = file_tick_stream(spark, os.path.join(landing, "*.parquet"), max_files_per_trigger=1)
    ingest.start(stream).awaitTermination()
    assert len(ingest.batches) == 2
    valid = K.valid_ticks(messages(spark))
    expected = K.tick_table(valid if allow is None else K.allowlisted(valid, allow), policy)
    assert keyed(ingest.read_table(spark)) == keyed(expected)
    quarantined = spark.read.parquet(ingest.quarantine).select("kafka_offset").collect()
    assert [r[0] for r in quarantined] == [4]
    counts = spark.read.parquet(ingest.partition_counts).groupBy().sum("messages", "valid").first()
    assert tuple(counts) == (7, 6)
    # Replaying the last batch changes nothing.
    before = sorted(map(tuple, ingest.read_table(spark).collect()))
    [stream_name] = {r[0] for r in spark.read.parquet(ingest.table).select("stream").distinct().collect()}
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", stream_name)
    try:
        ingest.process_batch(messages(spark, [r for r in CASE if r[1] == 1]), 1)
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert sorted(map(tuple, ingest.read_table(spark).collect())) == before
    board = {r["code"]: r["trade_timestamp"] for r in ingest.read_board(spark).collect()}
    assert board["KRW-BTC"] == 1000 and board["KRW-ETH"] == 2000


def test_stream_restart_resumes(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land(spark, landing, [r for r in CASE if r[1] == 0])
    root = os.path.join(scratch_dir, "out")

    def stream():
        return file_tick_stream(spark, os.path.join(landing, "*.parquet"))

    TickIngest(root).start(stream()).awaitTermination()
    land(spark, landing, [r for r in CASE if r[1] == 1])
    resumed = TickIngest(root)
    resumed.start(stream()).awaitTermination()
    assert resumed.batches == [1]
    assert keyed(resumed.read_table(spark)) == keyed(K.tick_table(K.valid_ticks(messages(spark)), "first"))


def test_nested_keys_trailing_text_and_absent_change(spark):
    # Made-up messages: a nested price before the real one, text after the object, no change.
    good = tick("KRW-BTC", 1000, 1001, 1.0)
    rows = [(1, 0, good.replace('"trade_price": 1.0', '"inner": {"trade_price": 9e-1}, "trade_price": 5e-1')),
            (2, 0, good + good), (3, 0, good.replace('"change": "RISE"', '"other": "RISE"')),
            (4, 0, good.replace('"trade_price": 1.0', '"trade_price": 593184.0'))]
    checked = {r["kafka_offset"]: r for r in TF.validate(messages(spark, rows)).collect()}
    assert float(checked[1]["trade_price"]) == 0.5
    assert [checked[i]["reject_reason"] for i in (2, 3)] == ["not_json", "bad_change"]
    assert TF.decode(messages(spark, rows)).where("kafka_offset = 4").first()["trade_price"] == "593184.0"


def test_message_rate_and_key_estimates(spark, scratch_dir):
    # Made-up messages over two minutes; one has no code, one no price.
    rows = [(i, 0, tick("KRW-BTC", 1000 * (i % 50), i, 1.0)) for i in range(70)]
    rows += [(70, 0, "no message"), (71, 0, tick("KRW-BTC", 1, 1, 1.0).replace('"trade_price": 1.0', '"other": 1'))]
    messages(spark, rows).write.parquet(os.path.join(scratch_dir, "ticker_messages.parquet"))
    minute = datetime.timedelta(minutes=1)
    rate = {(r["code"], r["minute_start"]): (r["messages"], r["valid"]) for r in K.tick_message_rate(spark, scratch_dir).collect()}
    assert rate == {("KRW-BTC", T0): (60, 60), ("KRW-BTC", T0 + minute): (11, 10), (None, T0 + minute): (1, 0)}
    [(code, keys)] = K.tick_keys_approx(spark, scratch_dir).collect()
    assert code == "KRW-BTC" and abs(keys - 50) <= 2


def test_microseconds_and_no_valid_message(spark, scratch_dir):
    ingest = TickIngest(os.path.join(scratch_dir, "out"))
    ingest.process_batch(messages(spark, [(1, 0, "[]")]), 0)
    assert ingest.read_table(spark).count() == ingest.read_board(spark).count() == ingest.read_candles(spark).count() == 0
    late = 1_772_000_000_000_000  # microseconds where milliseconds belong
    ingest.process_batch(messages(spark, [(2, 0, tick("KRW-BTC", late, late, 1.0))]), 1)
    assert keyed(ingest.read_table(spark)) == {("KRW-BTC", late): late}


def test_an_earlier_arrival_in_a_later_batch_wins(spark, scratch_dir):
    ingest = TickIngest(os.path.join(scratch_dir, "out"))
    ingest.process_batch(messages(spark, [(9, 0, tick("KRW-BTC", 1000, 9, 1.0))]), 0)
    ingest.process_batch(messages(spark, [(2, 0, tick("KRW-BTC", 1000, 2, 1.0))]), 1)
    assert keyed(ingest.read_table(spark)) == {("KRW-BTC", 1000): 2}
    assert ingest.read_board(spark).first()["timestamp"] == 2


def test_an_ingest_keeps_no_texts_of_valid_messages_in_memory(spark, scratch_dir, monkeypatch):
    # Made-up messages, two of them corrupted on purpose.
    texts = [tick("A", 1000, 1, 100), tick("A", 2000, 1, 101), "{broken", tick("A", "soon", 1, 100)]
    messages = spark.createDataFrame([(0, i, T0, text) for i, text in enumerate(texts)], TICK_MESSAGE_SCHEMA)
    kept, frame = [], type(messages)
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self) or persist(self, *level))
    job = TickIngest(scratch_dir)
    job.process_batch(messages, 0)
    (checked,) = kept
    assert [r["value"] for r in checked.orderBy("kafka_offset").collect()] == [None, None, *texts[2:]]
    assert sorted(r["value"] for r in spark.read.parquet(job.quarantine).collect()) == sorted(texts[2:])
