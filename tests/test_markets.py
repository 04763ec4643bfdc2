"""Market table load and views on a hand-checked case."""

import datetime
import json
import os

from coinpulse.plans import markets as M
from coinpulse.schemas import MARKET_SNAPSHOT_SCHEMA
from coinpulse.sources.tables import landed_snapshot_documents

T0 = datetime.datetime(2026, 3, 1)

# Made-up market lists.
EXISTING = [{"market": "KRW-BTC", "korean_name": "비트코인", "english_name": "Bitcoin",
             "market_event": {"warning": True}},
            {"market": "KRW-OLD", "korean_name": "옛코인", "english_name": "Old"}]
NEW = ('[{"market":"KRW-BTC","korean_name":"비트코인","english_name":"Bitcoin"},'
       '{"market":"KRW-SUI","korean_name":"수이","english_name":"Old","market_event":{"warning":true}},'
       '{"market":"KRW-SUI","korean_name":"수이","english_name":"Sui",'
       '"market_event":{"caution":{"PRICE_FLUCTUATIONS":true}}}]')
BAD = '[{"market":"KRW-BTC","english_name":"No Korean name"}]'


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(sid, T0 + datetime.timedelta(days=day), "test", body) for sid, day, body in rows],
        MARKET_SNAPSHOT_SCHEMA)


def table_map(df):
    return {r["market"]: r.asDict() for r in df.collect()}


def test_upsert_small_case(spark, scratch_dir):
    root = f"{scratch_dir}/markets"
    first = M.load_snapshots(spark, snapshots(spark, [(1, 0, json.dumps(EXISTING))]), root)
    assert table_map(first)["KRW-BTC"]["market_warning"] is True
    second = table_map(M.load_snapshots(spark, snapshots(spark, [(2, 1, NEW), (3, 2, BAD)]), root))
    assert set(second) == {"KRW-BTC", "KRW-OLD", "KRW-SUI"}
    assert not any(second["KRW-BTC"][c] for c in M.MARKET_FLAG_COLUMNS)
    sui = second["KRW-SUI"]
    assert sui["english_name"] == "Sui" and sui["price_fluctuations"] and not sui["market_warning"]
    assert second["KRW-OLD"]["english_name"] == "Old"
    # Applying the same snapshot again changes nothing.
    again = table_map(M.load_snapshots(spark, snapshots(spark, [(2, 1, NEW)]), root))
    assert again == second


def test_snapshot_check_and_flatten(spark):
    snaps = snapshots(spark, [(1, 0, json.dumps(EXISTING)), (2, 1, NEW), (3, 2, BAD), (4, 3, '[{"market":'),
                              (5, 4, '{"market":"KRW-X"}')])
    check = {r["snapshot_id"]: r for r in M.snapshot_check(snaps).collect()}
    assert (check[2]["accepted"], check[2]["elements"], check[2]["distinct_markets"], check[2]["repeated"]) == (
        True, 3, 2, 1)
    assert not check[3]["accepted"] and check[3]["elements"] == 1 and check[3]["repeated"] is None
    assert not check[4]["accepted"] and check[4]["elements"] is None
    assert not check[5]["accepted"]
    flat = M.flatten(snaps).where("snapshot_id = 2").orderBy("position").collect()
    assert [r["english_name"] for r in flat] == ["Bitcoin", "Old", "Sui"]


def test_listing_changes_and_history(spark):
    snaps = snapshots(spark, [(1, 0, json.dumps(EXISTING)), (2, 1, NEW), (3, 2, BAD)])
    changes = {(r["snapshot_id"], r["market"], r["change"]) for r in M.listing_changes(snaps).collect()}
    assert changes == {(2, "KRW-SUI", "listed"), (2, "KRW-OLD", "delisted")}
    hist = {(r["market"], r["valid_from"].day): r for r in M.history(snaps).collect()}
    assert hist[("KRW-BTC", 1)]["valid_to"] == T0 + datetime.timedelta(days=1)
    assert hist[("KRW-BTC", 2)]["valid_to"] is None
    assert hist[("KRW-OLD", 1)]["valid_to"] is None


def test_landed_documents_load(spark, scratch_dir):
    landing = f"{scratch_dir}/landed"
    os.makedirs(landing)
    with open(f"{landing}/list-1.json", "w", encoding="utf-8") as handle:
        handle.write(json.dumps(EXISTING, ensure_ascii=True, indent=2))
    docs = landed_snapshot_documents(spark, landing)
    table = table_map(M.load_snapshots(spark, docs, f"{scratch_dir}/markets"))
    assert set(table) == {"KRW-BTC", "KRW-OLD"} and table["KRW-BTC"]["korean_name"] == "비트코인"
