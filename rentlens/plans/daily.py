"""Jobs that a scheduler runs each day: refresh the stores, monitor the model, retrain it when due."""

from __future__ import annotations

import os

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import drift as D
from rentlens.operators import listings as L
from rentlens.operators import metrics as MT
from rentlens.operators import models as MD
from rentlens.plans import common as C
from rentlens.plans import geo, ingest, ml, monitoring
from rentlens.schemas import FEATURES, LISTING_DOCS
from rentlens.session import cut_lineage, path_exists, work_dir
from rentlens.sources import sinks
from rentlens.sources.tables import read_recent, read_table


def _listing_docs(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The stored listing table and what earlier runs appended to ``store``."""
    docs = C.docs(spark, root)
    if not path_exists(spark, store):
        return docs
    return docs.unionByName(spark.read.schema(LISTING_DOCS).parquet(store).select(*docs.columns))


def daily_refresh(spark: SparkSession, root: str, listing_store: str | None = None, score_store: str | None = None,
                  out: str | None = None, at: float | None = None) -> DataFrame:
    """Take in new listings, score what has no walk score, and rebuild the dashboard table.

    Each step sees what the one before appended to ``listing_store`` and ``score_store``,
    so a second run on the same stores appends nothing. ``is_new`` marks this run's listings.
    """
    listing_store = listing_store or work_dir(spark, "listing_store")
    score_store = score_store or work_dir(spark, "walk_score_store")
    at = float(at if at is not None else time.time())
    before = cut_lineage(_listing_docs(spark, root, listing_store).select("id").distinct())
    ingest.ingest_listings(spark, root, listing_store, at)
    docs = _listing_docs(spark, root, listing_store)
    geo.score_new_listings(spark, root, score_store, at, docs=docs)
    appended = spark.read.parquet(score_store).select(
        "id", F.struct("latitude", "longitude").alias("location"), "scores", "processing_timestamp")
    scores = read_table(spark, root, "walk_score_docs").unionByName(appended)
    current = L.current_listings(docs.select("id", "extraction_timestamp", *L.FLAT_COLS, *L.TEXT_COLS))
    rows = L.dashboard_snapshot(L.prepare_listings(current, with_text=True), L.flatten_scores(scores))
    rows = (rows.join(before.withColumn("_known", F.lit(True)), "id", "left")
            .withColumn("is_new", F.col("_known").isNull()).drop("_known"))
    return spark.read.parquet(sinks.write_parquet_snapshot(rows, out or work_dir(spark, "dashboard_snapshot")))


def monitor_new_listings(spark: SparkSession, root: str, as_of: str = "2024-07-01 00:00:00", hours: float = 12,
                         seed: int = 42, registry: str | None = None, out: str | None = None,
                         metrics: str | None = None) -> DataFrame:
    """Compare the model on the newest listings with its own stored test split.

    The model is trained on the documents stored before the window, so no listing it is
    judged on was trained on. The scored rows are written under ``out`` and the 26
    monitoring metrics appended to ``metrics``. Returns one row per dataset, with zeros
    and NULLs when the window holds no listing.
    """
    registry = registry or work_dir(spark, "monitored_models")
    start = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp() - hours * 3600
    scores = cut_lineage(C.scores_flat(spark, root))
    docs = C.docs(spark, root).select("id", "extraction_timestamp", *L.FLAT_COLS)

    def features(part: DataFrame) -> DataFrame:
        return L.build_feature_table(L.prepare_listings(L.current_listings(part)), scores)

    ml.fit_production_forest(spark, root, seed, registry=registry,
                             features=features(docs.filter(F.col("extraction_timestamp") <= start)))
    recent = features(read_recent(docs, "extraction_timestamp", as_of, hours, epoch=True))
    reference = ml.stored_test_split(spark, registry, "rent_forest")
    frame = (recent.select(*FEATURES, "price").withColumn("dataset", F.lit("current"))
             .unionByName(reference.select(*FEATURES, "price").withColumn("dataset", F.lit("reference"))))
    scored = ml.score_frame(MD.load_model(spark, registry, "rent_forest"), frame)
    rows = spark.read.parquet(sinks.write_parquet_snapshot(scored, out or work_dir(spark, "scored_listings")))
    sinks.append_metrics(monitoring.monitor_frame(rows, as_of), metrics or work_dir(spark, "model_metrics"))
    counts = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"), F.count("prediction").alias("n_scored"))
    quality = D.regression_quality(rows.filter(F.col("prediction").isNotNull())).drop("n_rows")
    both = spark.createDataFrame([("reference",), ("current",)], "dataset string")
    return (both.join(counts, "dataset", "left").join(quality, "dataset", "left").fillna(0, ["n_rows", "n_scored"])
            .select("dataset", "n_rows", "n_scored", "r2", "rmse", "mean_error", "mean_abs_error"))


def retrain_when_due(spark: SparkSession, root: str, at: str = "2024-07-01 00:00:00", seed: int = 42,
                     registry: str | None = None, name: str = "rent_forest") -> DataFrame:
    """Train and register a new version if monitoring asked for it since the newest one.

    Versions are those of the stored ``model_runs`` table and of ``registry``, which
    takes the new model and by default outlives the session, so a second run finds it.
    Returns one row per version after the job.
    """
    registry = registry or os.path.join(ml.registry_dir(spark, root), "retraining")
    columns = ["version", "stage", "created_at"]
    known = read_table(spark, root, "model_runs").filter(F.col("name") == name).select(*columns)
    saved = MD.registered_versions(spark, registry)
    if saved is not None:
        known = known.unionByName(saved.filter(F.col("name") == name).select(*columns))
    known = cut_lineage(known.groupBy("version").agg(F.max_by(F.struct("stage", "created_at"), "created_at").alias("v"))
                        .select("version", "v.*"))
    newest = known.orderBy(F.col("version").desc()).first()
    calls = MT.retrain_signal(read_table(spark, root, "model_metrics")).filter("retrain")
    rows = known.select(*columns, F.lit(False).alias("is_new"), F.lit(None).cast("bigint").alias("train_rows"),
                        F.lit(None).cast("double").alias("test_rmse"))
    if newest is not None and calls.filter(F.col("created_at") > F.lit(newest["created_at"])).isEmpty():
        return rows
    _, scores, version = ml.fit_production_forest(spark, root, seed, name=name, registry=registry, at=at)
    by_split = {r["split"]: r for r in scores}
    added = spark.createDataFrame([(version, by_split["train"]["n_rows"], by_split["test"]["rmse"])],
                                  "version int, train_rows bigint, test_rmse double")
    return rows.unionByName(added.select("version", F.lit("Staging").alias("stage"),
                                         F.lit(at).cast("timestamp").alias("created_at"), F.lit(True).alias("is_new"),
                                         "train_rows", "test_rmse"))
