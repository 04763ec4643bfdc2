r"""Chat transcripts rebuilt from event logs and rendered for training.

A chat service logs events: streamed deltas, edits and regenerations of messages.  They
are folded per message in log order, the messages of a conversation are put in order and
rendered as one text, with the character ranges that carry training loss.

Each turn is rendered as ``<s>[INST]role[/INST]text</s>``.  A text may itself hold such a
control string.  It then gets one backslash more after its first character (``</s>``
becomes ``<\/s>``, ``<\/s>`` becomes ``<\\/s>``), which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL_LIKE = r"(<|\[)(\\*)(/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\])"
TURN = r"(?s)<s>\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_LIKE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) from an event log.

    ``events`` has conv_id, turn, role, seq, kind and text.  A ``delta`` adds its text; an
    ``edit`` or ``regenerate`` puts its text in place of all before it, and later deltas
    add to that.  Events apply by seq, equal seq by kind and text; a repeated log row
    (same seq, kind and text) counts once.  NULL text adds nothing and NULL role is
    empty.  Messages are told apart by conv_id, turn and role.
    """
    kept = F.filter("log", lambda e: e["seq"] >= F.coalesce(F.col("start"), e["seq"]))
    return (
        events.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                      F.struct("seq", F.when(F.col("kind") == "delta", "delta").otherwise("").alias("kind"),
                               F.coalesce("text", F.lit("")).alias("text")).alias("event"))
        .groupBy("conv_id", "turn", "role")
        .agg(F.array_sort(F.collect_set("event")).alias("log"), F.max(F.when(F.col("event.kind") != "delta", F.col("event.seq"))).alias("start"))
        .select("conv_id", "turn", "role", F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    ``loss_spans`` are the (start, end) code point ranges of assistant texts in
    ``formatted``.  Turns are ordered by turn, then role and text.
    """
    turns = F.transform(F.array_sort("turns"), lambda t: F.struct(
        t["role"].alias("role"),
        F.concat(F.lit("<s>[INST]"), escape(t["role"]), F.lit("[/INST]")).alias("head"),
        escape(t["text"]).alias("body")))
    tail = "</s>"
    # One pass over the turns keeps the running end and adds a range per assistant turn.
    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(tail)).alias("at"),
            F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(t["head"])).alias("start"),
                (acc["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return (
        messages.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns"))
        .withColumn("turns", turns)
        .select("conv_id",
                F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "").alias("formatted"),
                spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation, as they were before rendering."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), lambda t: F.struct(
        unescape(F.regexp_extract(t, TURN, 1)).alias("role"), unescape(F.regexp_extract(t, TURN, 2)).alias("text")))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Rebuild and render an event log, then describe each conversation as read back from
    its rendered text: turns, their digest, and the digest of all text under the loss mask."""
    rendered = render_conversations(rebuild_messages(events))
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    return (
        rendered.withColumns({"turns": turns, "learned": learned})
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                .alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars")))
