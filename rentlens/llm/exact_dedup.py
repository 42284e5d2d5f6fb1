"""Exact deduplication of whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import text_or_empty


def content_hash(text: Column) -> Column:
    """128 bits of ``text``."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the document with the largest id stays. Documents are grouped by
    ``hashed`` and by the text itself, so texts that share a hash are told apart by
    their bytes. Copies are counted before the shuffle, so a text that is copied very
    often sends one row per task. A null text counts as empty. Rows that repeat an id
    count as rows of the group, and all those with the kept id are marked kept; a
    group of null ids only has a null ``keep_id`` and keeps nothing.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    groups = (rows.groupBy(hashed(F.col("text")).alias("hash"), "text")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return rows.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256").select(
        "id", "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256")


def keep_distinct(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One whole row of ``docs`` per text: the one with the largest id (null ids come last).

    Rows that tie in text and id are copies of which any one stays. A null text counts
    as empty.
    """
    text = text_or_empty(text_col)
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(F.isnull(text_col).alias("no_text"), F.struct(*others).alias("others"))
    kept = docs.groupBy(hashed(text).alias("__hash"), text.alias("__text")).agg(
        F.max_by(row, F.struct(id_col)).alias("__row"))
    return kept.select(*[
        F.when(~F.col("__row.no_text"), F.col("__text")).alias(c) if c == text_col
        else F.col("__row.others")[c].alias(c) for c in docs.columns])
