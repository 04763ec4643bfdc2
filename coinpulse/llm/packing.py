"""Packing documents into training windows by deficit round-robin over their sources.

Every source is a queue of documents, cut into packets of at most ``packet`` tokens.  In
each round a source earns a quantum of tokens, its target share of one window, and sends
packets as long as it has earned them; what it has earned and not sent, its deficit, stays
for later rounds.  The rounds follow each other as one stream, cut into windows.  So every
stretch of the stream, and with it every window, has the target mix to within one packet a
source, and where a source runs out the others go on in proportion.

A packet that ends at token ``e`` of its queue is sent in round ``ceil(e / quantum)``.  That
needs no state, so Spark places all packets at once: deficits carry over windows and
partitions alike.  Sources start with an earned part of a packet, different for each, or all
small ones would send in the same round.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinpulse.llm.storage import corpus_table
from coinpulse.session import new_work_dir

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 1
#: Rounds that one task puts in order, about as many windows of tokens.
ROUNDS_PER_TASK = 1024
#: Tokens that a Python worker passes on at once.
OUTPUT_TOKENS = 4_000_000


@functools.lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)


def pack(docs: DataFrame, window: int = 2048, packet: int = 512, weights: dict[str, float] | None = None,
         vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every token of ``docs`` in exactly one piece of a sequence of at most ``window`` tokens.

    Returns the id column and source, start (the document's tokens before the piece),
    length, doc_tokens, sequence_id, offset (tokens before it in the sequence) and ids
    (little-endian unsigned 32-bit).  A document is its tokens and an end token, so a NULL or
    empty text is the end token alone.  All sequences are full except for the last few, whose
    lengths are powers of two.

    ``weights`` gives sources their share of a window; a source without one, NULL too, keeps
    its share of all tokens.  Repeated rows are packed separately; other columns of ``docs``
    are left out.  ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    # Tokens are written once: lengths are read for the plan, ids for the pieces.
    folder = new_work_dir(spark, "tokens")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), F.coalesce(text_col, F.lit("")).alias("text"))
    keys = ", ".join(f"{name} {texts.schema[name].dataType.simpleString()}" for name in ("doc", "source"))
    (texts.mapInArrow(functools.partial(_tokenize, ranks), f"{keys}, n long, ids binary")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder))
    tokens = spark.read.parquet(folder)

    pieces = plan_pieces(tokens.select("row", "source", "n"), window, packet, weights)
    return tokens.join(pieces, "row").select("doc", "source", "n", "ids", "pieces").mapInArrow(
        _cut, f"{keys}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumnsRenamed({"doc": id_col, "source": source_col})


def plan_pieces(queued: DataFrame, window: int, packet: int, weights: dict[str, float] | None = None) -> DataFrame:
    """(row, pieces): where the tokens of each row go.  ``queued`` has row, source and n (its
    tokens, at least 1); rows of a source are queued by ``row``, whose upper bits (above 33)
    name a group of rows small enough for one task."""
    total = queued.agg(F.sum("n")).first()[0] or 0
    group = F.shiftright("row", 33)
    # A large source is summed up in many groups at once, then over its groups.
    queues = (queued.groupBy("source", group.alias("group")).agg(F.sum("n").alias("tokens"))
              .select(F.col("source").alias("queue"), F.col("group").alias("queue_group"),
                      (F.sum("tokens").over(Window.partitionBy("source").orderBy("group")) - F.col("tokens")).alias("earlier"),
                      F.sum("tokens").over(Window.partitionBy("source")).alias("queue_tokens")))
    before = F.sum("n").over(Window.partitionBy("source", "group").orderBy("row")) - F.col("n")
    share = F.col("queue_tokens") / F.lit(total)
    if weights:
        share = F.coalesce(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")].cast("double"), share)
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(packet).cast("long")))
    sent = F.col("place") + F.col("start") + F.col("length")
    earned = F.pmod(F.xxhash64("source"), F.lit(packet))
    packets = (
        queued.withColumn("group", group).withColumn("before", before)
        .join(queues, F.col("source").eqNullSafe(F.col("queue")) & (F.col("group") == F.col("queue_group")))
        .select("row", "source", "n", (F.col("earlier") + F.col("before")).alias("place"), (share * window).alias("quantum"), start.alias("start"))
        .withColumn("length", F.least(F.lit(packet), F.col("n") - F.col("start")))
        .select("row", "source", "start", "length", F.ceil(F.greatest(sent - earned, F.lit(0)) / F.col("quantum")).alias("round"))
        .withColumn("task", F.floor(F.col("round") / ROUNDS_PER_TASK)))
    # Place in the stream: the tokens of earlier tasks, then of earlier packets of this one.
    tasks = packets.groupBy("task").agg(F.sum("length").alias("tokens")).select(
        "task", (F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")).alias("stream"))
    in_task = Window.partitionBy("task").orderBy("round", F.xxhash64("source"), "row", "start")
    at = F.col("stream") + F.sum("length").over(in_task) - F.col("length")
    return (packets.join(tasks, "task").withColumn("at", at)
            .select("row", F.inline(_windows(total, window)))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces")))


def _windows(total: int, window: int):
    """The parts of a packet in each sequence.  What is left after the last full window is cut
    into sequences of falling powers of two, which need no padding."""
    tail = total - total % window
    ends = [tail]
    for bit in reversed(range(window.bit_length())):
        if (total - tail) >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    tails = F.array(*[F.lit(e).cast("long") for e in ends[:-1]]) if total > tail else F.array().cast("array<long>")
    at, end = F.col("at"), F.col("at") + F.col("length")
    inside = F.transform(F.sequence(F.floor(at / window), F.floor((end - 1) / window)), lambda i: i * window)
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(at), F.filter(F.concat(inside, tails), lambda c: (c > at) & (c < end)))))

    def part(cut, i):
        following = F.coalesce(F.get(cuts, i + 1), end)
        begun = F.filter(tails, lambda t: t <= cut)
        first = F.greatest(cut - cut % window, F.coalesce(F.array_max(begun), F.lit(0)))
        return F.struct((F.col("start") + cut - at).alias("start"), (following - cut).alias("length"),
                        (F.floor(cut / window) + F.greatest(F.size(begun) - 1, F.lit(0))).alias("sequence_id"), (cut - first).alias("offset"))

    return F.transform(cuts, part)


def _tokenize(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = tokenizer(ranks).encode_to_numpy
    for batch in batches:
        first, coded, size = 0, [], 0
        for i, text in enumerate(batch.column("text")):
            coded.append(np.append(encode(text.as_py(), allowed_special="all"), END_ID).astype("<u2"))
            size += len(coded[-1])
            # Passed on in parts, so that a batch of long texts stays small.
            if size > OUTPUT_TOKENS or i + 1 == len(batch):
                rows = batch.slice(first, len(coded))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), rows.column("source"), pa.array([len(c) for c in coded], pa.int64()),
                     pa.array([c.tobytes() for c in coded], pa.binary())], ["doc", "source", "n", "ids"])
                first, coded, size = i + 1, [], 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, len(whole), 256):
            batch = whole.slice(first, 256)
            rows, places, cut = [], [], []
            for row, (ids, pieces) in enumerate(zip(batch.column("ids"), batch.column("pieces"))):
                joined = []
                for p in pieces.as_py():
                    last = joined[-1] if joined else None
                    if last and last[2] == p["sequence_id"] and last[3] + last[1] == p["offset"]:
                        last[1] += p["length"]  # the next packet of the same document followed at once
                    else:
                        joined.append([p["start"], p["length"], p["sequence_id"], p["offset"]])
                tokens = np.frombuffer(ids.as_buffer(), "<u2").astype("<u4")
                rows += [row] * len(joined)
                places += joined
                cut += [tokens[start:start + length].tobytes() for start, length, _, _ in joined]
            start, length, sequence_id, offset = (pa.array(column, pa.int64()) for column in zip(*places))
            doc, source, n = (batch.column(c).take(pa.array(rows)) for c in ("doc", "source", "n"))
            yield pa.RecordBatch.from_arrays(
                [doc, source, start, length, n, sequence_id, offset, pa.array(cut, pa.binary())],
                ["doc", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, length and ids of all their pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
            .select("sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2,048 that mix the sources evenly."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return pack(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
