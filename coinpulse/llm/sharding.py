"""Balanced shards by sampled splitters.

Rows are ordered by a key.  A size-weighted sample of keys gives quantile boundaries
that cut the key space into many narrow ranges of about equal bytes.  A range that
turns out overfull, because one key holds too much, is subdivided by a hash of the row.
Shards are runs of whole pieces, so a shard misses its share by one narrow piece at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.llm.storage import checkpointed, corpus_table


def shard_documents(docs: DataFrame, shards: int = 8, key: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text", ranges_per_shard: int = 256, samples_per_range: int = 32) -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards of nearly equal bytes.

    ``key`` is a long column that orders the rows; by default it is a hash of the text,
    which keeps equal texts in one shard unless they alone overfill a range.  Returns
    doc_id, size (UTF-8 bytes plus 1; 1 for a NULL text), text_crc32 (0 for a NULL text),
    law, shard, slot (gapless from 0 within the shard) and grown_shard (always NULL here).
    Repeated rows and NULL ids each keep their own slot; no rows give an empty result.
    Only the id, text and key columns are read, so other columns cannot clash.
    """
    text = F.col(text_col)
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.coalesce(F.xxhash64(text) if key is None else key.cast("long"), F.lit(0)).alias("key"),
        F.xxhash64(F.col(id_col), text).alias("tie")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard

    starts = _range_starts(rows, total / (ranges * samples_per_range), ranges)
    in_range = rows.withColumn("range", _count_at_most(starts, F.col("key")))
    sizes = {r["range"]: r["size"] for r in in_range.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    fair = total / ranges
    parts = [max(1, round(sizes.get(i, 0) / fair)) if sizes.get(i, 0) > 2 * fair else 1 for i in range(len(starts) + 1)]
    pieces = in_range.withColumn("part", F.pmod("tie", F.get(F.lit(parts), F.col("range"))).cast("int"))

    in_order = Window.orderBy("range", "part")
    placed = (
        pieces.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .withColumns({"bytes_before": F.sum("bytes").over(in_order) - F.col("bytes"),
                      "rows_before": F.sum("n").over(in_order) - F.col("n")})
        .withColumn("shard", F.least(F.floor((F.col("bytes_before") + F.col("bytes") / 2) * shards / total),
                                     F.lit(shards - 1)).cast("int"))
        .withColumn("first_slot", F.col("rows_before") - F.min("rows_before").over(Window.partitionBy("shard")))
        .select("range", "part", "shard", "first_slot"))
    in_piece = Window.partitionBy("range", "part").orderBy("key", "tie", "size")
    return (
        pieces.withColumn("place", F.row_number().over(in_piece) - 1)
        .join(F.broadcast(placed), ["range", "part"])  # one row per piece: a few thousand at any input size
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("first_slot") + F.col("place")).cast("long").alias("slot"),
                F.lit(None).cast("int").alias("grown_shard")))


def _range_starts(rows: DataFrame, step: float, ranges: int) -> list[int]:
    """First keys of the ranges: quantiles of a sample that draws each row once per
    ``step`` bytes on average.  A key that fills a whole range gets a range of its own."""
    luck = F.pmod("tie", F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = (rows.select("key", F.floor(F.col("size") / F.lit(step) + luck).alias("draws"))
             .filter("draws > 0").groupBy("key").agg(F.sum("draws").alias("draws")))
    in_order = Window.orderBy("key")
    share = F.lit(ranges) / F.sum("draws").over(Window.partitionBy())
    cut = (drawn
           .withColumns({"quantile": F.floor((F.sum("draws").over(in_order) - F.col("draws")) * share),
                         "heavy": F.col("draws") * share >= 1})
           .withColumn("last", F.lag("quantile").over(in_order))
           .filter("heavy or last is null or quantile > last"))
    return sorted(r["key"] for r in cut.select("key").collect())


def _count_at_most(starts: list[int], key: Column) -> Column:
    """How many of the sorted ``starts`` are at most ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(max(1, len(starts).bit_length())))]
    bounds = F.lit(starts) if starts else F.array().cast("array<bigint>")
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(corpus_table(spark, tables_dir, "documents"))
