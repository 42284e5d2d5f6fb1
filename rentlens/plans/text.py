"""Word clouds and text features over listing texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import listings as L
from rentlens.operators import text as T
from rentlens.plans import common as C
from rentlens.plans.listings import COMPLETE_SNAPSHOT_SQL, LISTING_TEXT_SQL


def filter_corpus(spark: SparkSession, root: str, category: str = "Expensive",
                  exclude: str = "bedroom, garden") -> DataFrame:
    rows = C.complete_snapshot(spark, root).filter(F.col("price_category") == category)
    return T.filter_corpus(rows, exclude)


def word_frequencies(spark: SparkSession, root: str, top: int = 200) -> DataFrame:
    return T.word_frequencies(C.complete_snapshot(spark, root), "price_category", top)


def collocations(spark: SparkSession, root: str, threshold: float = 30.0) -> DataFrame:
    return T.collocations(C.complete_snapshot(spark, root), "price_category", threshold)


def word_cloud(spark: SparkSession, root: str, top: int = 200) -> DataFrame:
    """Words and two-word phrases of each price class with their relative weights."""
    return T.word_cloud(C.complete_snapshot(spark, root), "price_category", top)


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    return T.tfidf(L.listing_text(C.current(spark, root, L.TEXT_COLS)))


# Reference SQL (DuckDB dialect), used by the tests on small tables.
FILTER_CORPUS_SQL = f"""
SELECT id, array_to_string(list_filter(regexp_split_to_array(text, '\\s+'),
         lambda t: t <> '' AND lower(t) NOT IN ('bedroom', 'garden')), ' ') AS text
FROM ({COMPLETE_SNAPSHOT_SQL}) WHERE price_category = 'Expensive'
"""

TFIDF_VECTORS_SQL = f"""
WITH d AS (SELECT id, text FROM ({LISTING_TEXT_SQL}) WHERE text IS NOT NULL),
t AS (SELECT id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM d),
tf AS (SELECT id, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT id, term, tf * (ln((1 + (SELECT count(*) FROM d)) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term))
SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM w
"""
