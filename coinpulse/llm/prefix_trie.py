"""A trie of conversations that begin alike, for sharing the work on common openings.

Every distinct sequence of first turns is a node.  A turn's place in the trie is known by a
128-bit digest of the conversation up to it, and the turns are taken in blocks of a fixed
number:

1. Conversations are grouped by the digests at the ends of their blocks.  Whoever shares such
   a digest shares all turns before it, so a group goes on with the turns of one member.
2. Only where a group is followed by more than one block can its members part inside a block.
   There the turns of the differing blocks are compared one by one; all other blocks become
   nodes as they are.

Sums over subtrees need no walk through the trie: each node belongs to its smallest member,
and every conversation adds up what belongs to it from its end towards its start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.llm.storage import checkpointed

BLOCK_TURNS = 4
#: Conversation numbers that are joined to one text before they are hashed.
IDS_PER_TEXT = 4096


def numbered_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text, chars, h1, h2): the turns of each conversation from depth 1,
    after a start without text at depth 0.  They are in order of turn, NULL first, then of role
    and a hash of the text.  NULL role or text becomes empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(1).alias("begun"), "turn", role.alias("role"), text.alias("text"), F.length(text).cast("long").alias("chars"),
                        *[F.xxhash64(F.lit(i), role, text).alias(f"h{i}") for i in (1, 2)])
    start = turns.select("conv_id").union(conversations.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("begun"), F.lit(0).cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy("begun", F.asc_nulls_first("turn"), "role", "h1", "h2")
    return (start.unionByName(rows, allowMissingColumns=True).withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
            .drop("begun", "turn"))


def prefix_keys(numbered: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, chars, last): each conversation's way through the trie.
    ``key`` is the digest of all turns up to this one; ``last`` is 1 at the conversation's end."""
    way = Window.partitionBy("conv_id").orderBy("depth")
    # Each turn's digest holds its depth, so XOR combines those of a sequence.
    digests = [F.when(F.col("depth") > 0, F.xxhash64(F.lit(i), "depth", "h1", "h2")).otherwise(F.lit(0)) for i in (1, 2)]
    key = F.struct("depth", *[F.bit_xor(d).over(way).alias(f"k{i}") for i, d in enumerate(digests, 1)])
    return numbered.select("conv_id", "depth", "chars", key.alias("key")).select(
        "conv_id", "depth", "key", F.lag("key").over(way).alias("parent"), "chars", F.lead("depth").over(way).isNull().cast("long").alias("last"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` has conv_id, turn, role and text (see ``numbered_turns`` for order and NULLs; other
    columns are ignored); ``conversations`` may name more conv_ids, which have no turns.

    Nodes: key (its depth is ``key.depth``), parent (a key, NULL at the root), conv_id (the
    smallest member, whose turn number ``depth`` is the node's), parent_conv_id, n_convs
    (members), n_ends (those that end here), n_children, n_leaves (childless nodes in its
    subtree) and saved_chars: what its subtree saves when a shared turn is stored only once.
    Ends: conv_id and key.  Without conversations both are empty.
    """
    numbered = numbered_turns(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    way = checkpointed(prefix_keys(numbered))
    blocks = way.groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).agg(
        F.min_by("parent", "depth").alias("start"), F.max("key").alias("end"), F.sum("last").alias("n_ends"),
        F.array_sort(F.collect_list(F.struct("key", "parent", "chars"))).alias("turns"))
    # Equal ends mean equal turns, so the turns of any member stand for the group.
    groups = blocks.groupBy("end").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_ends").alias("n_ends"),
        F.first("start").alias("start"), F.first("turns").alias("turns"))
    undivided = (groups.groupBy("start").agg(F.min("end").alias("end"), F.max("end").alias("other"))
                 .where(F.col("end") == F.col("other")).select("end", F.lit(True).alias("undivided")))
    followed = groups.join(undivided, "end", "left").select("undivided", "conv_id", "n_convs", "end", F.col("n_ends").alias("ends"), F.inline("turns"))
    followed = followed.withColumn("n_ends", F.when(F.col("key") == F.col("end"), F.col("ends")).otherwise(F.lit(0)))
    node = ["key", "parent", "chars", "conv_id", "n_convs", "n_ends"]
    compared = followed.where("undivided is null").groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    nodes = checkpointed(followed.where("undivided").select(*node).unionByName(compared.select(*node)))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A node may have a large part of all nodes as children; adaptive execution splits such a join.
    linked = nodes.join(subtree_sums(way, nodes), "key").join(parents, "parent", "left")
    return (linked.select("key", "parent", "conv_id", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_chars"),
            way.where("last = 1").select("conv_id", "key"))


def subtree_sums(way: DataFrame, nodes: DataFrame) -> DataFrame:
    """(key, n_children, n_leaves, saved_chars) of every node.  A node belongs to its smallest
    member.  All nodes of a subtree belong to members of its top, so the top's sum is that of
    what its members own from there on."""
    owned = nodes.select("conv_id", F.col("key.depth").alias("depth"), F.lit(1).cast("long").alias("node"),
                         (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    steps = (way.select("conv_id", "depth", "key").unionByName(owned, allowMissingColumns=True).repartition("conv_id")
             .groupBy("conv_id", "depth").agg(F.max("key").alias("key"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("node", "leaf", "saved")]))
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return (steps.select("key", F.coalesce(F.lag("node").over(from_end), F.lit(0)).alias("child"),
                         F.sum("leaf").over(from_end).alias("leaf"), F.sum("saved").over(from_end).alias("saved"))
            .groupBy("key").agg(F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_chars")))


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """The nodes with the role and text of their turn; both are NULL at the root."""
    numbered = numbered_turns(turns, turns.select("conv_id").limit(0)).select("conv_id", "depth", "role", "text")
    return (nodes.withColumn("depth", F.col("key.depth")).join(numbered, ["conv_id", "depth"], "left")
            .select(*nodes.columns, "role", "text"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the conv_ids that end at a node, in ascending order and
    joined by commas.  Runs of ids are joined first; the texts then stream through one hash a
    node, so no list of all ids is ever held."""
    texts = ends.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return (texts.repartition("key").sortWithinPartitions("key", "run")
            .mapInArrow(_hash_runs, "key struct<depth:long,k1:long,k2:long>, ends_sha256 string"))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        done = []
        for following, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if following != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = following, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done, batch.schema.field("key").type)
    if key is not None:
        yield _digest_rows([(key, digest.hexdigest())], batch.schema.field("key").type)


def _digest_rows(done: list, key_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, with its place, members, subtree sums and the digest of
    the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(ends_digests(ends), "key", "left").select(
        "conv_id", "key.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
