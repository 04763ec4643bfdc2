"""Game-record jobs checked against brute force, bounds and the published files."""

import json
import math
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coinpulse.plans import game_records as GR
from coinpulse.plans import refresh
from coinpulse.schemas import GAME_REPORTS, LANDED_GAME_SCHEMA
from coinpulse.sources import tables
from coinpulse.streaming.game_reports import run_incremental
from tests.helpers import tables_dir


@pytest.fixture(scope="module")
def records(spark):
    return tables.game_records(spark, tables_dir("sf0.01")).cache()


@pytest.fixture(scope="module")
def local_rows(records):
    return records.collect()


def parse_array(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


def test_leaderboard_matches_brute_force(records, local_rows):
    best, games = {}, Counter()
    for r in local_rows:
        b = r["balance"]
        if r["userName"] is None or b is None or math.isnan(b):
            continue
        best[r["userName"]] = max(best.get(r["userName"], b), b)
        games[r["userName"]] += 1
    ranked = {u: 1 + sum(1 for v in best.values() if v > b) for u, b in best.items()}
    want = {(u, best[u], games[u], k) for u, k in ranked.items() if k <= 100}
    got = {tuple(r) for r in GR.leaderboard(records).collect()}
    assert got == want


def test_leaderboard_ties_at_the_edge(spark):
    rows = [(i, None, f"p{i}", None, None, None, None, None, None, None, 1, True, True, 500.0)
            for i in range(5)]
    df = spark.createDataFrame(rows, LANDED_GAME_SCHEMA)
    out = GR.leaderboard(df, top=2).collect()
    assert len(out) == 5 and {r["rank"] for r in out} == {1}


def test_pairs_match_brute_force(records, local_rows):
    want = Counter()
    for r in local_rows:
        picks = parse_array(r["coins"])
        if picks is None:
            continue
        coins = sorted({c for c in picks if isinstance(c, str)})
        want.update(combinations(coins, 2))
    got = {(r["coin_a"], r["coin_b"]): r["records"] for r in GR.pick_pairs(records).collect()}
    assert got == dict(want)


def test_quality_counts_match_python(records, local_rows):
    got = {r["column_name"]: (r["nulls"], r["malformed"]) for r in GR.quality(records).collect()}
    bad_coins = sum(1 for r in local_rows if r["coins"] is not None and (
        parse_array(r["coins"]) is None or not all(c is None or isinstance(c, str) for c in parse_array(r["coins"]))))
    assert got["coins"] == (sum(r["coins"] is None for r in local_rows), bad_coins)
    big = sum(1 for r in local_rows if r["remainingTime_1"] is not None and not -2**31 <= r["remainingTime_1"] < 2**31)
    assert got["remainingTime_1"][1] == big
    assert got["userName"][1] == 0 and len(got) == 12


def test_approximations_within_bounds(spark, local_rows):
    folder = tables_dir("sf0.01")
    balances = sorted(r["balance"] for r in local_rows if r["balance"] is not None and not math.isnan(r["balance"]))
    n = len(balances)

    def positions(value):
        return [i + 1 for i, v in enumerate(balances) if v == value]

    t = GR.balance_threshold_approx(spark, folder).first()["threshold"]
    assert any(abs(p - math.ceil(0.9 * n)) <= 0.01 * n for p in positions(t))
    deciles = GR.balance_deciles_approx(spark, folder).orderBy("decile").collect()
    assert [r["decile"] for r in deciles] == list(range(1, 10))
    assert all(a["balance"] <= b["balance"] for a, b in zip(deciles, deciles[1:]))
    players = GR.distinct_players_approx(spark, folder).first()["players"]
    exact = len({r["userName"] for r in local_rows if r["userName"] is not None})
    assert abs(players - exact) <= 0.05 * exact


def auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def visible(folder):
    return sorted(name for name in os.listdir(folder) if not name.startswith("."))


def test_refresh_publishes_twenty_files(spark, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    source = tables.table_path(tables_dir("sf0.01"), "game_records")
    result = {r["report"]: r["rows"] for r in refresh.refresh_reports(spark, source, out).collect()}
    assert set(result) == set(GAME_REPORTS)
    assert visible(out) == sorted(f"{name}.json" for name in GAME_REPORTS)
    with open(os.path.join(out, "avg_balance.json")) as handle:
        assert list(json.loads(handle.readline())) == ["avg_balance"]
    # A second run replaces the files and leaves no staging behind.
    refresh.refresh_reports(spark, source, out)
    assert visible(out) == sorted(f"{name}.json" for name in GAME_REPORTS)
    empty = os.path.join(scratch_dir, "nothing-landed")
    os.makedirs(empty)
    assert refresh.refresh_reports(spark, empty, os.path.join(scratch_dir, "none")).count() == 0


def test_unreadable_file_is_skipped_only_when_asked(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    tables.game_records(spark, tables_dir("sf0.001")).write.parquet(os.path.join(landing, "good"))
    with open(os.path.join(landing, "broken.parquet"), "wb") as handle:
        handle.write(b"not parquet at all")  # deliberately corrupted file, made up for the test
    out = refresh.refresh_reports(spark, landing, os.path.join(scratch_dir, "r1"), skip_unreadable=True)
    assert out.count() == 20
    with pytest.raises(Exception):
        refresh.refresh_reports(spark, landing, os.path.join(scratch_dir, "r2"))


def test_incremental_reports_equal_refresh(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    source = tables.game_records(spark, tables_dir("sf0.01"))
    days = [r[0] for r in source.select(F.to_date("landed_at")).distinct().orderBy(1).collect()]
    for i, chunk in enumerate([days[:3], days[3:8], days[8:]]):
        source.where(F.to_date("landed_at").isin(chunk)).coalesce(1).write.parquet(
            os.path.join(landing, f"part-{i}"))
    job = run_incremental(spark, os.path.join(landing, "*", "*.parquet"), os.path.join(scratch_dir, "inc"),
                          max_files_per_trigger=1)
    batch_out = os.path.join(scratch_dir, "batch")
    refresh.refresh_reports(spark, landing, batch_out)

    def rows(folder, name):
        with open(os.path.join(folder, f"{name}.json")) as handle:
            parsed = [json.loads(line) for line in handle if line.strip()]
        return sorted((sorted((k, round(v, 6) if isinstance(v, float) else v) for k, v in row.items())
                       for row in parsed), key=repr)

    for name in GAME_REPORTS:
        assert rows(job.output_dir, name) == rows(batch_out, name), name
