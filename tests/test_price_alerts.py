"""Price alerts against a plain comparison of every tick with the ten minutes before it."""

import datetime
import json
import random
from decimal import Decimal

import pytest

from coinpulse.schemas import TICK_MESSAGE_SCHEMA
from coinpulse.streaming.price_alerts import PriceAlerts, at_least
from coinpulse.streaming.tick_ingest import file_tick_stream

T0 = datetime.datetime(2026, 3, 1)


def made_up_messages(seed, n=400):
    """Ticks of two markets over a few hours: late ones, resends, zero prices, exact 2% steps."""
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        at = offset * 30_000 + rng.choice([0, 0, 0, -600_000, -599_999, -2_000_000]) + rng.randrange(3)
        body = {"code": rng.choice(["KRW-BTC", "BTC-ETH"]), "trade_timestamp": 1_772_323_200_000 + at - at % 7, "timestamp": 1,
                "trade_price": rng.choice(["100", "102", "98", "0", "100.5", "0.000000000000000051", "99.96"]),
                "high_price": 1, "low_price": 1, "change": "RISE", "change_price": 1, "change_rate": 1}
        rows.append((0, offset, T0 + datetime.timedelta(seconds=offset), json.dumps(body)))
    return rows


def plain_alerts(rows):
    stored = {}
    for _, _, _, value in sorted(rows, key=lambda r: r[2]):
        tick = json.loads(value)
        stored.setdefault((tick["code"], tick["trade_timestamp"]), Decimal(tick["trade_price"]))
    alerts = set()
    for (code, at), price in stored.items():
        near = [p for (c, t), p in stored.items() if c == code and at - 600_000 <= t <= at and p > 0]
        if price > 0 and 100 * price >= 102 * min(near):
            alerts.add((code, at, "RISE", price, min(near)))
        if price > 0 and 100 * price <= 98 * max(near):
            alerts.add((code, at, "FALL", price, max(near)))
    return alerts


def alerts_of(job, spark):
    rows = [tuple(r) for r in job.read_alerts(spark).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("batches", [1, 5])
def test_same_alerts_for_any_split(spark, scratch_dir, batches):
    rows = made_up_messages(batches)
    job = PriceAlerts(f"{scratch_dir}/job")
    # In shuffled order an earlier arrival may come later and replace a stored tick.
    shuffled = random.Random(1).sample(rows, len(rows))
    for i in range(batches):
        job.process_batch(spark.createDataFrame(shuffled[i::batches], TICK_MESSAGE_SCHEMA), i)
        seen = [r for k in range(i + 1) for r in shuffled[k::batches]]
        assert alerts_of(job, spark) == plain_alerts(seen)


def test_replay_and_restart(spark, scratch_dir):
    rows = made_up_messages(9, 120)
    landed = f"{scratch_dir}/landed"
    for i in range(2):
        spark.createDataFrame(rows[i * 60:(i + 1) * 60], TICK_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        # A new object, as after a restart, goes on from the saved progress.
        job = PriceAlerts(f"{scratch_dir}/job")
        job.start(file_tick_stream(spark, landed)).awaitTermination()
        assert alerts_of(job, spark) == plain_alerts(rows[:(i + 1) * 60])
    direct = PriceAlerts(f"{scratch_dir}/direct")
    for batch_id in (0, 0, 1, 1):
        direct.process_batch(spark.createDataFrame(rows[batch_id * 60:(batch_id + 1) * 60], TICK_MESSAGE_SCHEMA), batch_id)
    assert alerts_of(direct, spark) == plain_alerts(rows)


def test_no_ticks(spark, scratch_dir):
    job = PriceAlerts(f"{scratch_dir}/job")
    assert job.read_alerts(spark).count() == 0
    job.process_batch(spark.createDataFrame([(0, 0, T0, "no tick")], TICK_MESSAGE_SCHEMA), 0)
    assert job.read_alerts(spark).count() == 0


def test_comparison_is_exact(spark):
    # Prices that differ in the last of 38 digits.
    cases = [("10200000000000000000.000000000000000000", "10000000000000000000.000000000000000000", True),
             ("10199999999999999999.999999999999999999", "10000000000000000000.000000000000000000", False),
             ("0.000000000000000051", "0.000000000000000050", True), ("0.000000000000000050", "0.000000000000000050", False)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b), e) for a, b, e in cases], "a decimal(38,18), b decimal(38,18), expected boolean")
    assert df.where(at_least(df["a"], 100, df["b"], 102) != df["expected"]).count() == 0
