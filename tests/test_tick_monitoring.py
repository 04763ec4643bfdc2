"""Gaps in the feed, its fields, repeated keys and text that ends in a line break."""

import datetime
import json

from coinpulse.functions import ticks as TF
from coinpulse.plans.tick_monitoring import field_profile, tick_gaps
from coinpulse.plans.ticks import minute_vwap, tick_table, valid_ticks
from coinpulse.schemas import TICK_MESSAGE_SCHEMA
from tests.test_ticks import tick

T0 = datetime.datetime(2026, 3, 1)


def at(minutes, seconds=0):
    return T0 + datetime.timedelta(minutes=minutes, seconds=seconds)


def messages(spark, rows):
    return spark.createDataFrame([(0, i, time, value) for i, (time, value) in enumerate(rows)], TICK_MESSAGE_SCHEMA)


def test_gaps(spark):
    # Made-up ticks: exactly ten minutes is no gap, a second more is, and the last message is invalid.
    a, b = tick("A", 1, 1, 1.0), tick("B", 1, 1, 1.0)
    feed = messages(spark, [(at(0), a), (at(10), a), (at(20, 1), a), (at(20, 2), a), (at(5), b), (at(33), b), (at(33), b), (at(43), "no tick")])
    found = {tuple(r) for r in tick_gaps(feed, minutes=10).collect()}
    assert found == {("A", at(10), at(20, 1), 601), ("A", at(20, 2), None, 1378), ("B", at(5), at(33), 1680)}
    assert tick_gaps(feed.limit(0)).count() == 0


def test_field_profile(spark):
    # Made-up messages: a repeated key, an escaped one, a nested one, and texts that are no objects.
    feed = messages(spark, [
        (at(0), '{"a": 1, "a": "x", "\\u0062": {"c": 1}}'), (at(1), '{"a": "y", "b": null, "A": 1.5e3, "d": [], "e": true}'),
        (at(2), '{"a": "12.5"} {'), (at(3), '[{"a": 1}]'), (at(4), '{"a": 2}'), (at(5), "{}")])
    found = {(r["field"], r["json_type"]): (r["messages"], r["first_seen"], r["last_seen"]) for r in field_profile(feed).collect()}
    assert found == {("a", "string"): (2, at(0), at(1)), ("a", "number"): (1, at(4), at(4)), ("b", "object"): (1, at(0), at(0)),
                     ("b", "null"): (1, at(1), at(1)), ("A", "number"): (1, at(1), at(1)), ("d", "array"): (1, at(1), at(1)),
                     ("e", "boolean"): (1, at(1), at(1))}


def test_repeated_keys_and_line_breaks(spark):
    # Made-up damaged messages.
    rows = [tick("KRW-BTC", 1, 2, 5.0)[:-1] + ', "code": "KRW-ETH"}', tick("A", "1700000000001\n", 2, 5.0), tick("A", 1, 2, "5.0\n"),
            tick("A", 1, 2, 5.0)]
    checked = TF.validate(messages(spark, [(T0, r) for r in rows])).orderBy("kafka_offset").collect()
    assert [(r["reject_reason"], r["code"]) for r in checked] == [(None, "KRW-ETH"), ("bad_time", "A"), ("bad_price", "A"), (None, "A")]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_numbers_keep_their_value(spark):
    texts = ["12.0", "5.1e-07", "123456789012345678.123456789012345678", "1.00000000000000001e0", "-0", "7"]
    rows = [(T0, json.dumps({"x": 0}) if t is None else tick("A", 1, 2, 1.0).replace('"trade_price": 1.0', f'"trade_price": {t}')) for t in texts]
    spelled = TF.decode(messages(spark, rows)).orderBy("kafka_offset").collect()
    assert [r["trade_price"] for r in spelled] == texts
    typed = valid_ticks(messages(spark, rows)).orderBy("kafka_offset").selectExpr("cast(trade_price as string) as p").collect()
    assert [r["p"].rstrip("0").rstrip(".") for r in typed] == [
        "12", "0.00000051", "123456789012345678.123456789012345678", "1.00000000000000001", "0", "7"]


def test_volume_comes_from_the_stored_message(spark):
    # The resend of the first tick has another volume; unusable volumes keep their key.
    rows = [tick("A", 60_000, 1, 10.0, trade_volume=1), tick("A", 60_000, 2, 99.0, trade_volume=5), tick("A", 60_001, 1, 20.0, trade_volume="3.0"),
            tick("A", 60_002, 1, 50.0, trade_volume="-"), tick("A", 60_003, 1, 50.0, trade_volume=-1), tick("A", 120_000, 1, 5.0)]
    feed = messages(spark, [(at(i), r) for i, r in enumerate(rows)])
    table = tick_table(valid_ticks(feed, ("trade_volume",)), "first", ("trade_volume",))
    found = [tuple(r)[2:] for r in minute_vwap(table).orderBy("minute_start").collect()]
    assert found == [(17.5, 4.0, 4), (None, 0.0, 1)]
