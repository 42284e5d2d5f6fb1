"""The text operators over a folder of stored tables, with their production settings.

Each function takes ``(spark, folder)`` and returns one row per stored row. Results
that are long (token ids, texts, spans) are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import (
    chat, chunk_bpe, exact_dedup, hard_negatives, importance, language, merge_trees, pii, simhash, token_store,
    url_templates, warc_zip, winnowing,
)
from rentlens.session import work_dir
from rentlens.sources.tables import read_table

#: Action, host and path; the longest rule that fits an address decides.
URL_RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
]

#: How the tokenizer splits a text before it looks up ranks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = winnowing.overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return chunk_bpe.encode(read_table(spark, folder, "documents"), tokenizer_file(), decoded=True).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to token files and read them back."""
    store = work_dir(spark, "token-store")
    token_store.write_store(read_table(spark, folder, "documents"), store, tokenizer_file(), end_id=2)
    return token_store.read_store(spark, store).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses a crawl's rules and templates block."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template")


def held_out(column: str) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labelled = language.label_documents(docs, language.fit(docs.filter(~held_out("doc_id"))))
    return labelled.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"),
        "score", F.size("spans").alias("n_spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives of WARC records and read them back."""
    archives = work_dir(spark, "page-archives")
    warc_zip.write_archives(read_table(spark, folder, "pages"), archives)
    return warc_zip.read_archives(spark, archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def chat_examples(turns: DataFrame) -> DataFrame:
    """What the training examples of ``turns`` hold, read back from them."""
    found = chat.read_examples(chat.training_examples(turns))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that would disclose it."""
    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = pii.personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("entities", lambda s: s["kind"])
    counts = [(F.size("entities") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.PATTERNS]
    return found.withColumn("all", F.sort_array(F.concat("entities", "terms"))).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(joined("entities"), 256).alias("base_sha256"),
        joined("all").alias("spans"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    drawn = importance.draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def merged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by the ranks file, and the bytes decoded from them, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return merge_trees.encode(read_table(spark, folder, "documents"), ranks, SPLIT).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
