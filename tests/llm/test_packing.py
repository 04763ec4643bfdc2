"""Packing: an exact round trip of all tokens, and the mix in every stretch of windows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinpulse.llm.packing import pack, packed_documents, plan_pieces, sequences


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def test_every_token_is_in_one_piece(spark, tables, tokenizer):
    pieces = packed_documents(spark, tables).toPandas()
    texts = spark.read.parquet(tables + "/documents.parquet").toPandas().set_index("doc_id")["text"]
    assert set(pieces["doc_id"]) == set(texts.index)
    for doc_id, of_doc in pieces.sort_values("start").groupby("doc_id"):
        ids, at = expected_ids(tokenizer, texts[doc_id]), 0
        for start, length, crc, total in of_doc[["start", "length", "ids_crc32", "doc_tokens"]].itertuples(index=False):
            assert (start, total, crc) == (at, len(ids), zlib.crc32(ids[start:start + length].tobytes()))
            at += length
        assert at == len(ids)


def test_sequences_are_full_or_powers_of_two(spark, tables):
    packed = pack(spark.read.parquet(tables + "/documents.parquet")).cache()
    rows = packed.orderBy("sequence_id", "offset").select("sequence_id", "offset", "length").toPandas()
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all()
    found = sequences(packed).orderBy("sequence_id").collect()
    assert [r["sequence_id"] for r in found] == list(range(len(found)))
    assert all(len(r["ids"]) == 4 * r["length"] for r in found)
    short = [r["length"] for r in found if r["length"] < 2048]
    assert all(n & (n - 1) == 0 for n in short) and len(short) == len(set(short))


@pytest.mark.parametrize("weights", [None, {"big": 0.2, "small": 0.3}])
def test_mix_stays_within_a_packet_of_the_target(spark, weights):
    sizes = {"big": 400, "middle": 120, "small": 80}
    rows = [(i << 33 if i % 2 else i, s, 700) for s, n in sizes.items() for i in range(n)]
    queued = spark.createDataFrame(rows, "row long, source string, n long").withColumn("row", F.monotonically_increasing_id())
    placed = (plan_pieces(queued, 2048, 512, weights).join(queued, "row").select("source", F.inline("pieces"))
              .groupBy("sequence_id", "source").agg(F.sum("length").alias("n")).toPandas())
    share = {s: n / 600 for s, n in sizes.items()} | (weights or {})
    served = placed.pivot(index="sequence_id", columns="source", values="n").fillna(0).cumsum()
    # Until the first source runs out, tokens served over share are equal but for a packet.
    running = served[(served < [700 * sizes[s] for s in served.columns]).all(axis=1)]
    assert len(running) > 40
    total = running.sum(axis=1)
    for source in running.columns:
        target = total * share[source] / sum(share.values())
        assert (running[source] - target).abs().max() < 2 * 512
    assert served.iloc[-1].sum() == 600 * 700


def test_awkward_rows(spark, odd, empty, tokenizer):
    packed = pack(odd, window=64, packet=16).collect()
    tokens = {}
    for r in sorted(packed, key=lambda r: r["start"]):
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], 0) + r["length"]
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    copies = {4: 2}
    assert tokens == {d: copies.get(d, 1) * len(expected_ids(tokenizer, t)) for d, t in texts.items()}
    assert pack(empty).count() == 0
