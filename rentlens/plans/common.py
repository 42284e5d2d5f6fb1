"""Shared derived tables: each is a lazy DataFrame built from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import listings as L
from rentlens.session import cut_lineage
from rentlens.sources.tables import read_table


def docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_docs")


def current(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Current version of every listing, carrying only ``cols`` (all when None).

    Projecting before the per-id aggregation keeps the scan to those columns.
    """
    d = docs(spark, root)
    if cols is not None:
        d = d.select("id", "extraction_timestamp", *cols)
    return L.current_listings(d)


def prepared(spark: SparkSession, root: str, with_text: bool = False) -> DataFrame:
    """Prepared, trimmed listings, materialised once: most jobs read them several times."""
    cols = L.FLAT_COLS + (L.TEXT_COLS if with_text else [])
    return cut_lineage(L.prepare_listings(current(spark, root, cols), with_text=with_text))


def scores_flat(spark: SparkSession, root: str) -> DataFrame:
    return L.flatten_scores(read_table(spark, root, "walk_score_docs"))


def feature_table(spark: SparkSession, root: str, require_rows: bool = True) -> DataFrame:
    d = docs(spark, root)
    if require_rows and d.select("id").isEmpty():
        raise ValueError(f"the listing store under {root} holds no rows")
    cur = L.current_listings(d.select("id", "extraction_timestamp", *L.FLAT_COLS))
    return cut_lineage(L.build_feature_table(L.prepare_listings(cur), scores_flat(spark, root)))


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows: prepared listings with text, left-joined to stored walk scores."""
    return cut_lineage(L.dashboard_snapshot(
        L.prepare_listings(current(spark, root, L.FLAT_COLS + L.TEXT_COLS), with_text=True),
        scores_flat(spark, root)))


def complete_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with no NULL column, as every dashboard page reads them."""
    return snapshot(spark, root).na.drop(how="any")


def complete_features(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).na.drop(how="any")


def monthly(df: DataFrame, price: str = "price") -> DataFrame:
    return df.withColumn("monthly", F.col(price) / 12.0)
