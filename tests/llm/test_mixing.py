"""The mix against its promise: every source less than a block from its target, at any time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinpulse.llm.mixing import OTHERS, interleave, lanes, tempered_weights


def off_target(positions, share):
    """Largest distance in rows between a source's rows so far and its share of all rows."""
    positions = np.sort(positions)
    placed = np.arange(len(positions))
    return max(np.abs(placed - share * positions).max(), np.abs(placed + 1 - share * (positions + 1)).max())


@pytest.mark.parametrize("kind", ["even", "steep", "one heavy source"])
def test_a_thousand_sources_stay_within_a_block(spark, kind):
    random = np.random.default_rng(7)
    sizes = {"even": np.ones(1000), "steep": 1 / np.arange(1, 1001), "one heavy source": np.r_[400, random.random(999)]}[kind]
    weights = {f"s{i}": float(w) for i, w in enumerate(sizes)} | {OTHERS: 1e-9}
    total, all_rows = sum(weights.values()), 300_000
    # So many rows of each source that none runs out before the mix is ``all_rows`` long.
    rows = [(s, int(w / total * all_rows) + 17) for s, w in weights.items()]
    docs = (spark.createDataFrame(rows, "source string, n int").select("source", F.explode(F.sequence(F.lit(1), "n")).alias("doc_id")))
    mixed = interleave(docs, weights).select("source", "mix.*").toPandas()
    assert mixed["position"].is_unique
    assert (np.sort(mixed["position"])[:all_rows] == np.arange(all_rows)).all()
    blocks = mixed.groupby(["source", "block"]).agg({"position": ["min", "max"], "release": "first", "deadline": "first"})
    blocks.columns = ["first", "last", "release", "deadline"]
    full = blocks[blocks["last"] < all_rows]
    assert (full["last"] >= full["release"]).all() and (full["first"] < full["deadline"]).all()
    mixed = mixed[mixed["position"] < all_rows]
    assert max(off_target(p.to_numpy(), weights[s] / total) for s, p in mixed.groupby("source")["position"]) < 16


def test_no_drift_after_billions_of_rows():
    """Places far into the mix, with the forks followed in plain whole numbers."""
    weights = {"a": 1 / 3, "b": 0.1, "c": 0.017, "d": 2.0, OTHERS: 0.3}
    for source, _, _, forks in lanes(weights):
        for piece in (10**9, 10**9 + 1, 3 * 10**9 + 7):
            at = piece
            for total, twice_own, first in forks:
                at = ((2 * at + 1) * int(total) - first) // int(twice_own)
            assert abs(piece - at * weights[source] / sum(weights.values())) < 2


def test_clashing_names_unlisted_sources_and_missing_ids(spark):
    names = ["_slot", "_quota", "spot", "part", "place", "lane", "share", "forks", "before", "row", "at", "source_", "Release", "a.b"]
    docs = spark.createDataFrame([(None, s, *range(len(names))) for s in ("x", "y", None, "x", "z")],
                                 "doc_id long, source string, " + ", ".join(f"`{n}` int" for n in names))
    mixed = interleave(docs, {"x": 2.0})
    assert mixed.columns == [*docs.columns, "mix"]
    rows = mixed.select("source", "mix.*").collect()
    assert sorted(r["lane"] for r in rows) == [OTHERS] * 3 + ["x"] * 2 and len({r["position"] for r in rows}) == 5
    assert tempered_weights(docs) == {"x": 2**0.5, "y": 1.0, "z": 1.0, OTHERS: 1.0}
