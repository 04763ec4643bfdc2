"""Every document operator on awkward rows and on an empty table."""

import pytest
from pyspark.sql import functions as F

from coinpulse.llm.decontamination import find_passages
from coinpulse.llm.language_model import score_documents
from coinpulse.llm.mixing import OTHERS, interleave
from coinpulse.llm.near_duplicates import near_duplicates
from coinpulse.llm.pii import find_personal_data
from coinpulse.llm.quality import learn_quality, quality_score
from coinpulse.llm.secrets import find_secrets
from coinpulse.llm.sharding import shard_documents


def quality(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return docs.select("doc_id", quality_score(docs.sparkSession, learn_quality(docs, labels))("text"))


OPERATORS = {
    "passages": lambda docs: find_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "likelihood": lambda docs: score_documents(docs, docs),
    "mix": lambda docs: interleave(docs, {"a": 1.0}, into="slot"),
    "groups": near_duplicates,
    "personal data": find_personal_data,
    "quality": quality,
    "secrets": find_secrets,
    "shards": shard_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_row(odd, empty, name):
    rows = OPERATORS[name](odd).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 2, 3, 4, 4, 5, 6]
    assert OPERATORS[name](empty).count() == 0


def test_defined_results(odd):
    groups = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(odd).collect()}
    assert groups[1] == (0, 1, True) and groups[2] == (0, 2, True)
    assert groups[5] == (3, 4, False) and groups[4] == (3, 4, True)
    shards = shard_documents(odd).collect()
    assert {r["doc_id"]: r["size"] for r in shards}[2] == 1
    lanes = {r["slot"]["lane"] for r in interleave(odd, {"a": 1.0}, into="slot").collect()}
    assert lanes == {"a", OTHERS}
