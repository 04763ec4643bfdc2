"""Exact top-k search by inner product, term at a time.

Queries and candidates are cut into blocks and every query block meets every candidate
block in a task of bounded size.  There the candidates' components become posting lists,
one per dimension.  A query's nonzero components each add their weighted postings to an
array with one score per candidate; the best k of each block are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.llm.storage import corpus_table

FOUND = "query long, vec_id long, score long"


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = 1024,
          candidate_block: int = 8192) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, without its own row.

    Both inputs have vec_id and vector (array of whole numbers); NULL vectors and vectors
    with a NULL component take no part.  Vectors of different lengths are compared over
    the shorter one.  Equal scores rank the smaller vec_id first.  Rows with the query's
    vec_id count as its own.  Repeated identical queries are answered once; repeated
    candidates each count.  Returns query_id, rank, vec_id and score.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    queries = (queries.filter(usable).select(F.col("vec_id").alias("query_id"), "vector").distinct()
               .withColumn("query", F.xxhash64("query_id", "vector")))
    candidates = candidates.filter(usable).select("vec_id", "vector")
    query_blocks = max(1, -(-queries.count() // query_block))
    blocks = max(1, -(-candidates.count() // candidate_block))
    left = (queries.withColumn("q", F.pmod("query", F.lit(query_blocks)).cast("int"))
            .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    # Repeated ids spread over the blocks by the row's place in its partition.
    right = (candidates.withColumn("c", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        lambda a, b: _best_of_block(a, b, k), FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return (ranked.join(queries.select("query", "query_id"), "query")
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or rows.empty:
        return pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype="int64")
    rows = rows.sort_values("vec_id", kind="stable")
    width = max(queries["vector"].map(len).max(), rows["vector"].map(len).max())
    asked, held = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    # Floats add whole numbers exactly, and faster, while every sum stays below their precision.
    limit = float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)) * width
    kind = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64
    postings = [_posting(column) for column in held.T.astype(kind)]
    ids = rows["vec_id"].to_numpy()
    parts = [_best_of_query(query, own, _scores(vector, postings, len(ids), kind), ids, k)
             for query, own, vector in zip(queries["query"], queries["query_id"], asked.astype(kind), strict=True)]
    return pd.concat(parts, ignore_index=True)


def _posting(column: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Rows with a nonzero weight, and the weights; a list that is nearly full keeps its zeros."""
    rows = np.flatnonzero(column)
    return (slice(None), column.copy()) if 2 * len(rows) > len(column) else (rows, column[rows])


def _scores(vector: np.ndarray, postings: list, n: int, kind: type) -> np.ndarray:
    scores = np.zeros(n, kind)
    for term in np.flatnonzero(vector):
        at, weights = postings[term]
        scores[at] += vector[term] * weights
    return scores


def _best_of_query(query: int, own: int, scores: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` by score, then id; ``ids`` are sorted."""
    others = slice(None)
    first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
    if first < last:
        others = np.r_[0:first, last : len(ids)]
    scores, ids = scores[others], ids[others]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        best = np.concatenate([above, level[: k - len(above)]])
        scores, ids = scores[best], ids[best]
    return pd.DataFrame({"query": query, "vec_id": ids, "score": scores.astype(np.int64)})


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others of highest inner product, after
    components are turned into whole 64ths."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (corpus_table(spark, tables_dir, "embeddings")
               .filter(F.forall("embedding", finite))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)
