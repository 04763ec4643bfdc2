"""How the word use of sources differs from each other and from their language.

In a language, every source has a smoothed share for each word, in billionths.  Two shares
p and q diverge by floor((p - q)^2 / (p + q)).  All values are whole numbers, so results are
exact and don't depend on how the work is split.

*Between sources* the divergence is summed over all words of the language.  Tasks take the
counts of some words each and add up all pairs of a tile of sources at once; words that
neither source has are added by their number.

*Single words* that a source overuses are ranked by count cells.  Words with equal counts in
the source and in the language have equal divergence, so it is worked out once a cell.  Cells
of equal value are merged and ranked by how many words they hold, and only the words of the
cells that reach the wanted ranks are looked up, in UTF-8 order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.llm.storage import checkpointed, corpus_table

#: Bytes of UTF-8 text with A-Z in lower case and all else in ASCII as spaces; every character
#: beyond ASCII counts as a letter.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
PART_BYTES = 4_000_000
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """(lang, source, word, n, lang_n) of the words in at least ``min_docs`` texts of their
    language.  NULL text, lang and source are read as ''."""
    counts = (docs.select(*[_text(c).alias(c) for c in ("lang", "source", "text")])
              .mapInArrow(_count_words, "lang string, source string, word string, n long, docs long")
              .groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_word = Window.partitionBy("lang", "word")
    return (counts.withColumns({"lang_n": F.sum("n").over(of_word), "lang_docs": F.sum("docs").over(of_word)})
            .where(F.col("lang_docs") >= min_docs).select("lang", "source", "word", "n", "lang_n"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and texts that hold them, added up over as many texts as fit ``HELD_WORDS``."""
    words, texts = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            key, flat, distinct, begin = (lang.as_py(), source.as_py()), text.as_py().encode().translate(LETTERS), set(), 0
            while begin < len(flat):  # a long text in parts that end between words
                end = flat.find(b" ", begin + PART_BYTES) if begin + PART_BYTES < len(flat) else -1
                part = flat[begin:end if end > 0 else len(flat)].split()
                words[key].update(part)
                distinct.update(part)
                begin = end if end > 0 else len(flat)
            texts[key].update(distinct)
        if sum(map(len, words.values())) > HELD_WORDS:
            yield from _counted(words, texts)
            words.clear()
            texts.clear()
    yield from _counted(words, texts)


def _counted(words: dict[tuple[str, str], Counter], texts: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, source), counts in words.items():
        held = texts[lang, source]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), len(counts)), pa.repeat(pa.scalar(source, pa.string()), len(counts)),
             pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
             pa.array([held[w] for w in counts], pa.int64())], ["lang", "source", "word", "n", "docs"])


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def share(n: Column, total: Column, words: Column) -> Column:
    """Smoothed share of a word in billionths, 1 at least; NULL without words."""
    counted = (n + 2).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.when(words > 0, F.call_function("div", counted, (total + 2 * words).cast("decimal(28,0)")) + 1)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, i, total, words, lang_total) of every source that occurs, i from 0."""
    sources = docs.select(_text("lang").alias("lang"), _text("source").alias("source")).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang", "word").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("words"), F.sum("n").alias("lang_total"))
    return (sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
            .withColumn("i", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
            .fillna(0, ["total", "words", "lang_total"]))


def source_divergence(counts: DataFrame, totals: DataFrame, tile_sources: int = 256, task_counts: int = 200_000) -> DataFrame:
    """(lang, source, other, value) for every two sources of a language, both ways.  A task
    compares up to ``tile_sources`` sources with as many others, over about ``task_counts``
    word counts."""
    tasks = 1 + counts.count() // task_counts
    last_tile = F.floor(F.max("i").over(Window.partitionBy("lang")) / tile_sources)
    sides = totals.withColumn("last_tile", last_tile).select(
        "lang", "source", "i", "last_tile", "total", "words", share(F.lit(0), F.col("total"), F.col("words")).alias("none"))
    tile = F.floor(F.col("i") / tile_sources)
    tiles = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), "last_tile"), lambda t: F.struct(
        F.least(tile, t).alias("low"), F.greatest(tile, t).alias("high")))).alias("tile")
    p = share(F.col("n"), F.col("total"), F.col("words"))
    shares = (counts.join(sides, ["lang", "source"]).withColumn("word", F.xxhash64("word"))
              .select("lang", "i", "word", p.alias("p"), "none", F.pmod("word", F.lit(tasks)).alias("task"), tiles))
    # Every task also knows the sources that have none of its words: a row each, without a share.
    present = (sides.where("words > 0").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))))
               .select("lang", "i", F.lit(0).cast("long").alias("word"), F.lit(0).cast("long").alias("p"), "none", "task", tiles))
    shares = shares.unionByName(present)
    sums = (shares.groupBy("lang", "tile", "task").applyInArrow(
                lambda rows: _compare_sources(tile_sources, rows), "lang string, a long, b long, value long, seen long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    a, b = (sides.select("lang", *[F.col(c).alias(f"{side}_{c}") for c in ("source", "i", "none", "words")]) for side in "ab")
    # One row for each two sources of a language is the result itself.
    pairs = a.join(b, "lang").where("a_i < b_i")
    unseen = (F.col("a_words") - F.coalesce("seen", F.lit(0))) * divergence(F.col("a_none"), F.col("b_none"))
    valued = (pairs.join(sums.withColumnsRenamed({"a": "a_i", "b": "b_i"}), ["lang", "a_i", "b_i"], "left")
              .withColumn("value", F.coalesce("value", F.lit(0)) + F.coalesce(unseen, F.lit(0))))
    return valued.select("lang", F.inline(F.array(*[
        F.struct(F.col(f"{x}_source").alias("source"), F.col(f"{y}_source").alias("other"), F.col("value").alias("value")) for x, y in ("ab", "ba")])))


def _compare_sources(tile_sources: int, groups: pa.Table) -> pa.Table:
    """Sums over the words of one task, for each source of one tile with each of the other."""
    low, high = groups.column("tile")[0].as_py().values()
    i, p, none, word = (groups.column(c).to_numpy() for c in ("i", "p", "none", "word"))
    at, of = np.unique(i, return_index=True)
    counted = p > 0
    p, column, (held, word) = p[counted], np.searchsorted(at, i[counted]), np.unique(word[counted], return_inverse=True)
    first, second = np.flatnonzero(at // tile_sources == low), np.flatnonzero(at // tile_sources == high)
    total = np.zeros((len(first), len(second)), np.int64)
    step = max(1, 2_000_000 // len(at))
    order = np.argsort(word, kind="stable")
    for begin in range(0, len(held), step):
        rows = order[np.searchsorted(word[order], begin):np.searchsorted(word[order], begin + step)]
        dense = np.tile(none[of], (min(step, len(held) - begin), 1))
        dense[word[rows] - begin, column[rows]] = p[rows]
        for k, source in enumerate(first):
            mine, other = dense[:, source, None], dense[:, second]
            total[k] += ((mine - other) ** 2 // (mine + other)).sum(axis=0)
    a, b = np.meshgrid(at[first], at[second], indexing="ij")
    new = a < b
    n = int(new.sum())
    return pa.table({"lang": pa.repeat(groups.column("lang")[0], n), "a": a[new], "b": b[new], "value": total[new],
                     "seen": np.full(n, len(held))})


def overused_words(counts: DataFrame, totals: DataFrame, top: int = 10) -> DataFrame:
    """(lang, source, word, value, rank): the ``top`` words that a source has more of than its
    language, by divergence; equal values in UTF-8 order."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "lang_n"]
    p = share(F.col("n"), F.col("total"), F.col("words"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("words"))
    cells = (counts.groupBy(*cell).agg(F.count("*").alias("held")).join(totals, group)
             .withColumns({"p": p, "q": q}).where("p > q").withColumn("value", divergence(F.col("p"), F.col("q"))))
    # Words in cells of higher value; those of equal value share the ranks that follow.
    higher = F.sum("held").over(Window.partitionBy(*group).orderBy(F.desc("value")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.sum("held").over(Window.partitionBy(*group, "value"))
    reaching = cells.withColumn("before", higher - same).where(F.col("before") < top).select(*cell, "value")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "word"))
    return counts.join(reaching, cell).withColumn("rank", rank).where(F.col("rank") <= top).select(*group, "word", "value", "rank")


def divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and language: all other sources by divergence, and the ten most overused words."""
    docs = corpus_table(spark, tables_dir, "documents").select("lang", "source", "text")
    counts = checkpointed(word_counts(docs))
    totals = source_totals(docs, counts)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other"))
    pairs = source_divergence(counts, totals).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", rank.alias("rank"))
    return pairs.unionByName(overused_words(counts, totals).select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), "value", "rank"))
