"""Rebuild conversations from logs of streamed events and render them as training text.

A log has one row per event: conversation, message (its place in the conversation),
sequence number, kind, role and text. A `delta` adds text to its message, an `edit`
replaces the text so far, and `regenerate` drops it, so that later deltas start
anew. Events count by sequence number, whatever order they arrive in, and one that
arrives twice counts once.

Each message is folded on its own, so a long conversation spreads over many tasks,
and only finished messages are brought together. The template marks each turn with
control strings. Where a text holds something like a control string, a backslash
keeps it apart from a real one, and reading takes that backslash away again. The
loss mask tells for each turn whether its text is learned: that of assistants is.

A null text or role counts as empty. Conversations without events don't appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with one more backslash inside each `<|`, `<\\|`, `<\\\\|` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def folded(log: DataFrame) -> DataFrame:
    """One row per message: its role and final text."""
    restart = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("restart")
    events = F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))).alias("events")
    messages = log.groupBy("conv_id", "message").agg(F.max("role").alias("role"), restart, events)
    since = F.filter(F.array_sort("events"), lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    text = F.array_join(F.transform(since, lambda e: e["text"]), "")
    return messages.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def formatted(log: DataFrame) -> DataFrame:
    """One row per conversation: the rendered text, and for each turn whether its text is learned."""
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK))
    turn = F.concat(F.lit(START), role, F.lit("\n"), escaped(F.col("text")), F.lit(END))
    turns = folded(log).select("conv_id", F.struct("message", turn.alias("turn"), (F.col("role") == LEARNED_ROLE).alias("learned")).alias("t"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return sorted_turns.select("conv_id", F.array_join("t.turn", "").alias("formatted"), F.col("t.learned").alias("loss_mask"))


def read_back(conversations: DataFrame) -> DataFrame:
    """The turns of rendered conversations, as an array of role, text and whether the text is learned."""
    parts = F.split("formatted", END.replace("|", r"\|"))
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column, learned: Column) -> Column:
        at = F.instr(part, "\n")
        role = F.replace(F.substr(part, F.lit(len(START) + 1), at - len(START) - 1), F.lit(LINE_BREAK), F.lit("\n"))
        text = F.substr(part, at + 1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"), learned.alias("learned"))

    return conversations.withColumn("turns", F.zip_with(parts, "loss_mask", turn))


def digested(conversations: DataFrame) -> DataFrame:
    """Counts and hashes of what the rendered conversations say when they are read back."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    read = read_back(conversations).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.array_join(said, "").alias("said"),
        learned.alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
