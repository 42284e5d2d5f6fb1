"""Training examples from conversations, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without angle brackets, so that no text can look like the marks of a turn."""
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def alone(conversation: Column) -> Column:
    """A number of its own for each row without a conversation, and null for all others."""
    return F.when(conversation.isNull(), F.monotonically_increasing_id()).alias("alone")


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_length`` of every example.

    Each assistant turn gives an example: all turns before it as context, then its
    reply, which alone is trained on. ``loss_start`` (from 1) and ``loss_length`` count
    characters of ``formatted``. A conversation that ends in another role gives one
    more example without a loss, so that its last turns aren't lost. A turn reads
    ``<role>text</turn>`` and a line end. Null roles and texts count as empty; turns
    with one number are ordered by role and text. Each turn of a null conversation is a
    conversation of its own.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.select(F.col(conv_col).alias("id"), alone(F.col(conv_col)), turn.alias("turn")).groupBy("id", "alone").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    marked = whole.select("id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit("<"), escape(t["role"]), F.lit(">"), escape(t["text"]), F.lit(TURN_END))).alias("marked"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        F.element_at("turns", i)["role"] == ASSISTANT) | (i == F.size("turns")))
    example = marked.select("id", "turns", "marked", F.explode(places).alias("turn"))
    context = F.array_join(F.slice("marked", 1, F.col("turn") - 1), "")
    own = F.element_at("turns", F.col("turn"))
    return example.select(
        "id", "turn", F.concat(context, F.element_at("marked", F.col("turn"))).alias("formatted"),
        (F.length(context) + len(ASSISTANT) + 3).alias("loss_start"),
        F.when(own["role"] == ASSISTANT, F.length(escape(own["text"]))).otherwise(0).alias("loss_length"))


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations read back from their examples.

    ``id``, ``turns`` (role and text), ``trained`` (all text under the loss, in order)
    and ``formatted_chars`` of all examples together. Each example with a null id is a
    conversation of its own.
    """
    whole = examples.select("*", alone(F.col("id"))).groupBy("id", "alone").agg(
        F.max_by("formatted", "turn").alias("longest"), F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("turn", F.substring(
            F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text")))).alias("trained"))
    pieces = F.slice(F.split("longest", TURN_END), 1, F.size(F.split("longest", TURN_END)) - 1)
    return whole.select("id", F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, F.lit(2), F.length(p)), ">", 1)).alias("role"),
        unescape(F.substring_index(p, ">", -1)).alias("text"))).alias("turns"),
        unescape(F.array_join(F.transform("trained", lambda t: t["text"]), "")).alias("trained"), "formatted_chars")
