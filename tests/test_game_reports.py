"""Game reports on a hand-checked set of five records, plus edge cases."""

import math

import pytest

from coinpulse.plans import game_reports as G
from coinpulse.schemas import GAME_SCHEMA
from coinpulse.sources.tables import narrow_remaining_times


def slot(coin, time):
    return '{"coin":"%s","time":%d}' % (coin, time)


SMALL = [
    ("a", '["BTC","ETH"]', 10, 20, 30, slot("BTC", 10), slot("ETH", 20), None, 1, True, False, 100.0),
    ("b", '["BTC","BTC"]', 20, None, 10, slot("BTC", 30), None, None, 10, True, True, 900.0),
    ("c", '["XRP"]', 30, 40, None, '{"time":50}', slot("XRP", 40), None, 10, False, None, 900.0),
    ("d", None, None, None, None, "oops", None, None, None, None, False, None),
    ("e", "[]", 40, 60, 20, None, '{"coin":"SOL"}', None, 1, False, False, 100.0),
]


def as_map(df, key, value):
    return {row[key]: row[value] for row in df.collect()}


@pytest.fixture(scope="module")
def small(spark):
    clicks = narrow_remaining_times(spark.createDataFrame(SMALL, GAME_SCHEMA))
    threshold = G.cohort_threshold(clicks)
    return clicks, threshold, G.build_reports(clicks, threshold)


def test_threshold_keeps_ties(small):
    _, threshold, _ = small
    assert threshold == 900.0


def test_all_record_reports(small):
    _, _, r = small
    assert as_map(r["coin_ratio"], "coin", "count") == {"BTC": 3, "ETH": 1, "XRP": 1}
    assert as_map(r["coin_ratio"], "coin", "ratio") == {"BTC": 60.0, "ETH": 20.0, "XRP": 20.0}
    row = r["page_time_avg"].first()
    assert (row.avg_time_1, row.avg_time_2, row.avg_time_3) == (25.0, 40.0, 20.0)
    row = r["sell_time_avg"].first()
    assert (row.avg_sell_time_1, row.avg_sell_time_2, row.avg_sell_time_3) == (30.0, 30.0, None)
    assert as_map(r["coin_avg_sell_time"], "coin", "avg_sell_time") == {
        "BTC": 20.0, "ETH": 20.0, "XRP": 40.0, "SOL": None}
    assert as_map(r["leverage_ratio"], "leverage", "count") == {1: 2, 10: 2, None: 1}
    assert as_map(r["leverage_ratio"], "leverage", "ratio") == {1: 40.0, 10: 40.0, None: 20.0}
    assert as_map(r["leverage_avg_balance"], "leverage", "avg_balance") == {1: 100.0, 10: 900.0, None: None}
    assert as_map(r["ai_recommend_1_ratio"], "aiRecommend_1", "count") == {True: 2, False: 2, None: 1}
    assert as_map(r["ai_recommend_2_ratio"], "aiRecommend_2", "ratio") == {True: 20.0, False: 60.0, None: 20.0}
    assert as_map(r["ai_recommend_1_avg_balance"], "aiRecommend_1", "avg_balance") == {
        True: 500.0, False: 500.0, None: None}
    assert as_map(r["ai_recommend_2_avg_balance"], "aiRecommend_2", "avg_balance") == {
        True: 900.0, False: 100.0, None: 900.0}
    assert r["avg_balance"].first().avg_balance == 500.0


def test_cohort_reports(small):
    _, _, r = small
    assert as_map(r["top_10_percent_coin_ratio"], "coin", "ratio") == {"BTC": 66.67, "XRP": 33.33}
    row = r["top_10_percent_avg_sell_time_by_category"].first()
    assert (row.avg_sell_time_1, row.avg_sell_time_2, row.avg_sell_time_3) == (40.0, 40.0, None)
    assert as_map(r["top_10_percent_coin_avg_sell_time"], "coin", "avg_sell_time") == {"BTC": 30.0, "XRP": 40.0}
    assert as_map(r["top_10_percent_leverage_ratio"], "leverage", "ratio") == {10: 100.0}
    assert as_map(r["top_10_percent_leverage_avg_balance"], "leverage", "avg_balance") == {10: 900.0}
    assert as_map(r["top_10_percent_ai_recommend_1_ratio"], "aiRecommend_1", "ratio") == {True: 50.0, False: 50.0}
    assert as_map(r["top_10_percent_ai_recommend_2_ratio"], "aiRecommend_2", "ratio") == {True: 50.0, None: 50.0}
    assert as_map(r["top_10_percent_ai_recommend_1_avg_balance"], "aiRecommend_1", "avg_balance") == {
        True: 900.0, False: 900.0}
    assert as_map(r["top_10_percent_ai_recommend_2_avg_balance"], "aiRecommend_2", "avg_balance") == {
        True: 900.0, None: 900.0}


def odd_rows():
    big = 2 ** 31
    return [
        ("x", '["BTC",null]', big, 5, 1, '{"coin":"BTC","time":1.5}', '{"coin":"ETH","time":"7"}',
         '{"Coin":"XRP","time":3}', 2, True, True, float("nan")),
        ("y", '["BTC"', 1, 2, 3, '{"coin":"BTC","time":2147483648}', '{"coin":"ETH","time":4}',
         '{"coin":"ETH","time":6', 2, False, True, 10.0),
        ("z", '{"coin":"BTC"}', None, None, None, None, None, None, 3, None, None, 20.0),
    ]


def test_odd_rows(spark):
    clicks = narrow_remaining_times(spark.createDataFrame(odd_rows(), GAME_SCHEMA))
    threshold = G.cohort_threshold(clicks)
    assert threshold == 20.0
    r = G.build_reports(clicks, threshold)
    # A null element is a pick with a NULL coin; truncated or non-array text gives none.
    assert as_map(r["coin_ratio"], "coin", "count") == {"BTC": 1, None: 1}
    # Out-of-range remaining time becomes NULL after narrowing.
    assert r["page_time_avg"].first().avg_time_1 == 1.0
    # Fractions, quoted numbers and out-of-range times are NULL; the coin is kept.
    assert as_map(r["coin_avg_sell_time"], "coin", "avg_sell_time") == {"BTC": None, "ETH": 4.0}
    # A NaN balance makes its group's mean NaN and joins the cohort.
    lev = as_map(r["leverage_avg_balance"], "leverage", "avg_balance")
    assert math.isnan(lev[2]) and lev[3] == 20.0
    assert as_map(r["top_10_percent_leverage_ratio"], "leverage", "count") == {2: 1, 3: 1}
    assert math.isnan(r["avg_balance"].first().avg_balance)


def test_empty_and_null_balances(spark):
    empty = narrow_remaining_times(spark.createDataFrame([], GAME_SCHEMA))
    assert G.cohort_threshold(empty) is None
    r = G.build_reports(empty, None)
    assert r["avg_balance"].count() == 1 and r["avg_balance"].first().avg_balance is None
    assert r["page_time_avg"].count() == 1
    assert r["top_10_percent_avg_sell_time_by_category"].count() == 1
    assert r["coin_ratio"].count() == 0 and r["top_10_percent_leverage_ratio"].count() == 0
    nulls = narrow_remaining_times(spark.createDataFrame(
        [("a", None, None, None, None, None, None, None, 1, True, True, None)], GAME_SCHEMA))
    assert G.cohort_threshold(nulls) is None
    assert G.build_reports(nulls, None)["top_10_percent_leverage_ratio"].count() == 0


def test_trailing_text_and_large_times(spark):
    # Made-up damaged texts: each holds a complete value with more text behind it.
    big = 2 ** 63 - 1
    rows = [("a", '["BTC"] x]', 1, 1, big, slot("BTC", 1) + " junk}", None, None, 1, True, True, 1.0),
            ("b", '["ETH"]', 1, 1, big, slot("ETH", 2), None, None, 1, True, True, 2.0)]
    clicks = narrow_remaining_times(spark.createDataFrame(rows, GAME_SCHEMA))
    r = G.build_reports(clicks, G.cohort_threshold(clicks))
    assert as_map(r["coin_ratio"], "coin", "count") == {"ETH": 1}
    assert as_map(r["coin_avg_sell_time"], "coin", "avg_sell_time") == {"ETH": 2.0}
    assert r["page_time_avg"].first().avg_time_3 == float(big)


def test_a_report_reads_only_its_columns(spark, scratch_dir):
    spark.createDataFrame(SMALL, GAME_SCHEMA).write.parquet(f"{scratch_dir}/game_records.parquet")
    plan = G.avg_balance(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<balance:double>" in plan
