"""Chat formatting from event logs.

A log holds what happened to each message of a conversation: ``start`` names
its role, ``delta`` appends streamed text, ``edit`` replaces the text, and
``regenerate`` discards it for the deltas that follow. Events are folded into
final messages, which are rendered in a template with a loss mask over the
assistant's words. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up ``<|`` inside texts, so that no text can hold a control string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, message, role and text.

    ``events`` has conv_id, message (its place in the conversation), seq, kind,
    role and text. The text is what was appended since the last event of
    another kind, in order of seq; null texts add nothing, and a message
    without a start has the role "". Repeated events (same seq) count once.
    """
    log = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
        .alias("_log"), F.coalesce(F.max("role"), F.lit("")).alias("role"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("_reset"))
    since = F.filter("_log", lambda e: F.col("_reset").isNull() | (e["seq"] >= F.col("_reset")))
    return log.select("conv_id", "message", "role",
                      F.array_join(F.transform(since, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss, an array of
    (start, length) in characters of ``formatted`` that training counts."""
    text, head = escape(F.col("text")), F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    parts = messages.select(
        "conv_id", "message", F.concat(head, text, F.lit(END + "\n")).alias("_part"),
        F.length(head).alias("_head"), F.length(text).alias("_text"),
        (F.col("role") == learned_role).alias("_learned"))
    before = (Window.partitionBy("conv_id").orderBy("message")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = parts.withColumn(
        "_at", F.sum(F.length("_part")).over(before) - F.length("_part") + F.col("_head"))
    span = F.when(F.col("_learned"), F.struct(F.col("_at").alias("start"),
                                              F.col("_text").cast("bigint").alias("length")))
    return (placed.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("message", "_part"))).alias("_parts"),
                 F.sort_array(F.collect_list(span)).alias("loss"))
            .select("conv_id", F.array_join(F.col("_parts._part"), "").alias("formatted"), "loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    body = F.transform(turns, lambda t: F.substring(t, len(START) + 1, F.length(t)))
    return F.transform(body, lambda t: F.struct(
        unescape(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(chats: DataFrame) -> DataFrame:
    """Checksums of rendered conversations, read back from their text."""
    read = chats.withColumn("_turns", read_turns(F.col("formatted"))).withColumn(
        "_learned", learned_text(F.col("formatted"), F.col("loss")))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("bigint").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
