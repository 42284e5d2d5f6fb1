"""From raw documents to token ids: the stages of a training corpus.

Each stage takes what the one before it kept. All but the last return rows of
``documents`` with their columns; the last returns the kept documents' token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import chunk_bpe, exact_dedup, language, simhash, winnowing
from rentlens.llm.queries import tokenizer_file
from rentlens.session import work_dir
from rentlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    return language.keep_identified(docs, language.fit(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each text."""
    return exact_dedup.keep_distinct(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=3, max_distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return winnowing.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents left, as little-endian unsigned 32-bit integers."""
    return chunk_bpe.encode(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored before the next reads them."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}.parquet")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
