"""Streaming jobs run to completion over the stored tables (trigger ``availableNow``).

Each function starts its stream, waits for it, runs it once more from the same
checkpoint (a restart, which must add nothing) and returns the sink's contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import drift as D
from rentlens.operators import walkscore as W
from rentlens.plans.geo import poi_table
from rentlens.session import cut_lineage, path_exists, work_dir
from rentlens.sources.tables import read_table, table_path
from rentlens.streaming import jobs as J
from rentlens.streaming.sinks import read_sink

#: Stored bytes that a micro-batch takes in: enough to outweigh what each batch costs by itself.
BATCH_BYTES = 256 << 20


def _arriving(spark: SparkSession, path: str, schema) -> DataFrame:
    return J.read_stream(spark, path, schema, bytes_per_trigger=BATCH_BYTES)


def _run_twice(start):
    for _ in range(2):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_ingest")
    sink, ckpt = os.path.join(out, "store"), os.path.join(out, "checkpoint")
    src = table_path(root, "listing_docs")
    _run_twice(lambda: J.stream_ingest(_arriving(spark, src, schemas.LISTING_DOCS), sink, ckpt))
    return read_sink(spark, sink).select("id", "extraction_timestamp")


def stream_walk_scores(spark: SparkSession, root: str, out: str | None = None, k: int = 100) -> DataFrame:
    out = out or work_dir(spark, "stream_scores")
    sink, ckpt = os.path.join(out, "store"), os.path.join(out, "checkpoint")
    pois = cut_lineage(W.poi_side(poi_table(spark, root)))
    scored = read_table(spark, root, "walk_score_docs").select("id").distinct()
    src = table_path(root, "listing_docs")
    _run_twice(lambda: J.stream_walk_scores(_arriving(spark, src, schemas.LISTING_DOCS), pois, scored,
                                            sink, ckpt, k))
    rows = read_sink(spark, sink)
    if rows is None:
        return spark.createDataFrame([], "id bigint, walk_score double")
    return rows.select("id", F.col("scores.walk_score").alias("walk_score"))


def stream_quality_windows(spark: SparkSession, root: str, lateness: str = "400 days", width: str = "12 hours",
                           mode: str = "update", out: str | None = None) -> DataFrame:
    """Quality windows of the prediction log. With a lateness longer than the data's
    span no window ever closes, so the job runs in ``update`` mode into an upsert sink."""
    out = out or work_dir(spark, "stream_quality")
    sink, ckpt = os.path.join(out, "windows"), os.path.join(out, "checkpoint")
    src = table_path(root, "prediction_log")
    _run_twice(lambda: J.stream_quality(_arriving(spark, src, schemas.PREDICTION_LOG), sink, ckpt,
                                        lateness, width, mode))
    rows = J.latest_windows(spark, sink)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, dataset string, n_rows bigint, n_scored bigint, "
                                         "rmse double, mean_abs_error double, mean_bedrooms double, "
                                         "mean_walk_score double")
    return rows


def stream_drift_windows(spark: SparkSession, root: str, lateness: str = "400 days", width: str = "12 hours",
                         out: str | None = None) -> DataFrame:
    """Drift of newly scored rows against all reference rows, per 12-hour window and column."""
    out = out or work_dir(spark, "stream_drift")
    log = read_table(spark, root, "prediction_log").filter(F.col("dataset") == "reference")
    reference = cut_lineage(D.counted_values(log, D.MONITORED))

    def start():
        stream = _arriving(spark, table_path(root, "prediction_log"), schemas.PREDICTION_LOG)
        return J.stream_drift(stream.filter(F.col("dataset") == "current"), reference, os.path.join(out, "windows"),
                              os.path.join(out, "checkpoint"), lateness, width)

    _run_twice(start)
    columns = ("window_start timestamp, column_name string, n_current bigint, test string, score double, "
               "drift_detected boolean, window_drift boolean")
    stored = os.path.join(out, "windows", "drift")
    rows = spark.read.schema(columns).parquet(stored) if path_exists(spark, stored) else spark.createDataFrame([], columns)
    return rows.select([field.split()[0] for field in columns.split(", ")])


# Reference SQL (DuckDB dialect), used by the tests on small tables.
STREAM_QUALITY_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 12 HOUR, scored_at::TIMESTAMP) AS window_start, dataset, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction IS NOT NULL AND target IS NOT NULL) AS n_scored,
       sqrt(avg((prediction - target) ^ 2)) AS rmse, avg(abs(prediction - target)) AS mean_abs_error,
       avg(bedrooms) AS mean_bedrooms, avg(walk_score) AS mean_walk_score
FROM prediction_log GROUP BY ALL
"""
