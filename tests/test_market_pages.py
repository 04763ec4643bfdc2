"""Publishing market pages by day, and periods of warnings on a hand-checked case."""

import datetime
import json
import os

from coinpulse.plans.market_pages import publish_days
from coinpulse.plans.markets import history, warning_episodes
from coinpulse.plans.players import recommend_coins
from coinpulse.schemas import MARKET_SNAPSHOT_SCHEMA

DAY = datetime.date(2026, 3, 1)


def test_a_rerun_replaces_one_day_only(spark, scratch_dir):
    days = [DAY, DAY + datetime.timedelta(days=1)]
    schema = "code string, report_date date, ticks long"
    publish_days(spark.createDataFrame([("A", days[0], 1), ("B", days[0], 1), ("A", days[1], 1)], schema), scratch_dir)
    publish_days(spark.createDataFrame([("A", days[1], 2)], schema), scratch_dir)
    found = {(r["code"], r["report_date"], r["ticks"]) for r in spark.read.json(scratch_dir).collect()}
    assert found == {("A", days[0], 1), ("B", days[0], 1), ("A", days[1], 2)}
    for day in days:
        assert len([n for n in os.listdir(f"{scratch_dir}/report_date={day}") if n.endswith(".json")]) == 1


def test_warning_periods(spark):
    def body(**warnings):
        return json.dumps([{"market": m, "korean_name": "k", "english_name": f"{m} {i}", "market_event": {"warning": w}}
                           for i, (m, w) in enumerate(warnings.items())])

    def hour(n):
        return datetime.datetime(2026, 3, 1, n)

    # Made-up snapshots.  At hour 3 there are two, of which the later id counts; B is missing at hour 2.
    rows = [(1, hour(1), "x", body(A=True, B=True)), (2, hour(2), "x", body(A=True)), (4, hour(3), "x", body(A=False, B=True)),
            (3, hour(3), "x", body(A=True, B=False)), (5, hour(4), "x", body(A=True, B=False)), (6, hour(5), "x", "[")]
    snapshots = spark.createDataFrame(rows, MARKET_SNAPSHOT_SCHEMA)
    found = {tuple(r) for r in warning_episodes(snapshots).collect()}
    assert found == {("A", hour(1), hour(3)), ("A", hour(4), None), ("B", hour(1), hour(4))}
    versions = [(r["market"], r["valid_from"]) for r in history(snapshots).collect()]
    assert len(versions) == len(set(versions)) and ("A", hour(3)) in versions


def test_recommendations(spark):
    # Made-up records: A goes with B twice out of three, with C once, and ties go by name.
    rows = [("x", '["A","B"]'), ("y", '["A","B","B",null]'), ("z", '["A","C"]'), (None, '["B","D"]'), ("w", '["A"]'), ("v", "oops")]
    found = {(r["userName"], r["rank"]): (r["coin"], round(r["score"], 3)) for r in recommend_coins(
        spark.createDataFrame(rows, "userName string, coins string")).collect()}
    assert found == {("x", 1): ("D", 0.333), ("x", 2): ("C", 0.25), ("y", 1): ("D", 0.333), ("y", 2): ("C", 0.25),
                     ("z", 1): ("B", 0.5), ("w", 1): ("B", 0.5), ("w", 2): ("C", 0.25)}


def test_more_records_are_given_recommendations_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("coinpulse.plans.players.RECORDS_PER_PART", 10)
    records = spark.range(200).selectExpr("concat('player', id) as userName", """if(id % 2 = 0, '["A","B"]', '["A"]') as coins""")
    found = recommend_coins(records)
    assert found.rdd.getNumPartitions() == 20
    assert {(r["coin"], r["score"]) for r in found.collect()} == {("B", 0.5)} and found.count() == 100
