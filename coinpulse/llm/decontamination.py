"""Benchmark passages in training text, found through a positional inverted index.

The index is distributed by document: each batch of texts stores, for every benchmark
term, the sorted positions where it occurs.  A benchmark window is looked up from its
rarest term: the position lists of its terms, each shifted by the term's offset in the
window, are intersected one after another until the list is empty or all terms agree.
Allowing some slack in the positions gives proximity matches in the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.llm.storage import checkpointed, corpus_table, slices

#: Bytes of words after A-Z become lower case; every other byte becomes a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MATCHES = "n_words int, hit_words array<int>, items array<string>, near_items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Windows:
    """The distinct windows of some benchmark items, as rows of term numbers."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                owners[tuple(ids[i : i + size])].add(name)
        self.rows = list(owners)
        self.items = list(owners.values())
        # Short windows are filled with a term that counts as frequent everywhere.
        self.table = np.array([(*r, *[len(self.terms)] * (size - len(r))) for r in self.rows], np.int64).reshape(-1, size)


class Postings:
    """Sorted positions of each term in a batch of texts, laid end to end with gaps."""

    def __init__(self, texts: list[list[bytes]], terms: dict[bytes, int], gap: int):
        self.starts, ids = [], []
        for text in texts:
            self.starts.append(len(ids))
            ids += [terms.get(w, -1) for w in text]
            ids += [-1] * gap
        ids = np.array(ids, np.int64)
        known = np.flatnonzero(ids >= 0)
        self.counts = np.bincount(ids[known], minlength=len(terms))
        self.positions = np.split(known[np.argsort(ids[known], kind="stable")], np.cumsum(self.counts)[:-1])

    def find(self, window: tuple[int, ...], slack: int) -> np.ndarray:
        """Starts of ``window``, with each term at most ``slack`` words from its place."""
        first, *rest = sorted(range(len(window)), key=lambda i: self.counts[window[i]])
        found = self.positions[window[first]] - first
        for offset in rest:
            if not len(found):
                break
            listed = self.positions[window[offset]]
            at = np.searchsorted(listed, found + offset - slack)
            found = found[(at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] <= found + offset + slack)]
        return found


def _match(texts: pd.Series, windows: Windows, size: int, slack: int) -> list[tuple[int, set[int], set[str], set[str]]]:
    tokens = [words(t) for t in texts]
    out = [(len(t), set(), set(), set()) for t in tokens]
    if not windows.rows:
        return out
    index = Postings(tokens, windows.terms, gap=size + slack)
    starts = np.array(index.starts)
    possible = np.append(index.counts, 1)[windows.table].min(axis=1) > 0
    for w in np.flatnonzero(possible):
        window = windows.rows[w]
        near = index.find(window, slack)
        # A near match may begin up to ``slack`` words before its text does.
        for doc in np.unique(np.searchsorted(starts, near + slack, side="right") - 1):
            out[doc][3].update(windows.items[w])
        for at in index.find(window, 0) if len(near) else ():
            doc = int(np.searchsorted(starts, at, side="right")) - 1
            out[doc][1].update(range(at - index.starts[doc], at - index.starts[doc] + len(window)))
            out[doc][2].update(windows.items[w])
    return out


def _matcher(windows: Broadcast, size: int, slack: int) -> Callable[[pd.Series], pd.DataFrame]:
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, *map(sorted, sets)) for part in slices(texts) for n, *sets in _match(part, windows.value, size, slack)]
        return pd.DataFrame(rows, columns=["n_words", "hit_words", "items", "near_items"])
    return match


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = 10, slack: int = 2, block_bytes: int = 32_000_000) -> DataFrame:
    """Benchmark windows of ``size`` words in every text (shorter items are one window).

    Returns doc_id, text_hash, n_words, hit_words (positions of words inside an exact occurrence),
    items (ids with one) and near_items (ids of windows whose words all occur within
    ``slack`` words of their place; exact ones too).  A NULL text has no words, a NULL
    item id is listed as ``null``, and repeated rows are kept.  The benchmark is sent to
    the executors in blocks of about ``block_bytes`` of text, one pass over ``docs`` each.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").filter("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Windows([(r["item"], r["text"]) for r in part], size))

        found = found.withColumn("new", F.pandas_udf(_matcher(shared, size, slack), MATCHES)("text"))
        if block:
            both = lambda c: F.array_union(f"found.{c}", f"new.{c}").alias(c)
            found = found.withColumn("new", F.struct("new.n_words", both("hit_words"), both("items"), both("near_items")))
        found = found.select("doc_id", "text", F.col("new").alias("found"))
        if blocks > 1:
            found = checkpointed(found)
    return found.select("doc_id", F.xxhash64("text").alias("text_hash"), "found.*")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which of its items."""
    found = find_passages(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
