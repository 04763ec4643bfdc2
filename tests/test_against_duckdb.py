"""Each query, run by Spark, returns the same rows as its DuckDB statement."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from coinpulse.plans import game_records, game_reports, market_pages, markets, players, tick_monitoring, ticks
from coinpulse.plans.duckdb_sql import CHECK_SQL
from coinpulse.streaming import tick_ingest
from tests.helpers import data_root

QUERIES = {
    **{name: getattr(game_reports, name) for name in [
        "coin_ratio", "page_time_avg", "sell_time_avg", "coin_avg_sell_time", "coin_slot_avg_sell_time",
        "leverage_ratio", "leverage_avg_balance", "ai_recommend_1_ratio", "ai_recommend_2_ratio",
        "ai_recommend_1_avg_balance", "ai_recommend_2_avg_balance", "ai_recommend_combo_avg_balance",
        "avg_balance", "balance_threshold", "top_10_percent_coin_ratio",
        "top_10_percent_avg_sell_time_by_category", "top_10_percent_coin_avg_sell_time",
        "top_10_percent_leverage_ratio", "top_10_percent_leverage_avg_balance",
        "top_10_percent_ai_recommend_1_ratio", "top_10_percent_ai_recommend_2_ratio",
        "top_10_percent_ai_recommend_1_avg_balance", "top_10_percent_ai_recommend_2_avg_balance"]},
    "clickstream_scan": game_records.clickstream_scan,
    "coin_picks": game_records.coin_picks_rows,
    "sell_slots": game_records.sell_slot_rows,
    "clickstream_dedup": game_records.clickstream_dedup,
    "balance_histogram": game_records.balance_histogram,
    "player_summary": game_records.player_summary,
    "player_leaderboard": game_records.player_leaderboard,
    "coin_pick_pairs": game_records.coin_pick_pairs,
    "cohort_coin_lift": game_records.cohort_coin_lift,
    "top_decile_cohort": game_records.top_decile_cohort,
    **{name: getattr(ticks, name) for name in [
        "tick_validate", "tick_allowlist_filter", "tick_quarantine", "tick_reject_reasons",
        "tick_partition_counts", "tick_late_arrivals", "tick_latest_per_code", "tick_candles_1m",
        "tick_daily_stats", "tick_vwap_1m", "tick_duplicate_stats", "dedup_policy_diff", "tick_topic_publish"]},
    **{name: getattr(tick_ingest, name) for name in [
        "tick_ingest_first_write", "tick_ingest_allowlist_upsert", "tick_latest_stream",
        "tick_candles_stream"]},
    **{name: getattr(markets, name) for name in [
        "market_snapshot_check", "market_flatten", "market_table_load", "flagged_markets",
        "market_caution_summary", "market_listing_changes", "market_warning_episodes", "tick_market_enrich"]},
    **{name: getattr(players, name) for name in ["coin_recommendations", "player_retention", "player_cohort_share"]},
    **{name: getattr(tick_monitoring, name) for name in ["tick_gap_report", "tick_field_profile"]},
    **{name: getattr(market_pages, name) for name in ["market_daily_report", "market_code_reconcile"]},
}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value else "nan"
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def canon(rows):
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        folder = os.path.join(data_root(), scale)
        for table in ("game_records", "ticker_messages", "market_snapshots"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        cons[scale] = con
    return cons


def test_every_check_has_a_query():
    assert set(CHECK_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, duck, scale, name):
    df = QUERIES[name](spark, os.path.join(data_root(), scale))
    got = canon(df.collect())
    cur = duck[scale].execute(CHECK_SQL[name])
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    order = [cols.index(c) for c in df.columns]
    want = canon([tuple(row[i] for i in order) for row in rows])
    assert len(got) == len(want)
    assert got == want
