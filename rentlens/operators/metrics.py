"""The metrics history and crawler time series behind the monitoring dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.price import nan_to_null


def runs(metrics: DataFrame) -> DataFrame:
    """One row per (created_at, metric_name): stored runs may be duplicated whole."""
    return metrics.groupBy("created_at", "metric_name").agg(
        F.first("metric_category", ignorenulls=True).alias("metric_category"),
        F.max(nan_to_null("metric_value")).alias("value"),
        F.max("metric_status").alias("status"))


def metric_series(metrics: DataFrame, name: str, limit: int | None = 50) -> DataFrame:
    """One metric over time, newest ``limit`` runs (a top-n, not a global sort)."""
    rows = runs(metrics.filter(F.col("metric_name") == name)).select("created_at", "value")
    if limit is not None:
        rows = rows.orderBy(F.col("created_at").desc()).limit(limit)
    return rows


def current_vs_reference(metrics: DataFrame, features: list[str]) -> DataFrame:
    """Current and reference means per run, pivoted on a fixed list of metric names."""
    names = [f"{f}_{k}_mean" for f in features for k in ("current", "reference")]
    quality = metrics.filter(F.col("metric_category") == "quality").select("created_at").distinct()
    wide = runs(metrics.filter(F.col("metric_name").isin(names))).groupBy("created_at").pivot(
        "metric_name", names).agg(F.max("value"))
    out = quality.join(wide, "created_at", "left")
    return out.select("created_at", *[F.col(f"{f}_{k}_mean").alias(f"{f}_{k}") for f in features
                                      for k in ("current", "reference")])


def latest_metric(metrics: DataFrame, names: list[str]) -> DataFrame:
    """Latest non-missing value of each named metric (max_by over created_at)."""
    rows = metrics.filter(F.col("metric_name").isin(names)).withColumn("value", nan_to_null("metric_value"))
    rows = rows.filter(F.col("value").isNotNull())
    return rows.groupBy("metric_name").agg(F.max("created_at").alias("created_at"),
                                           F.max_by("value", "created_at").alias("value"))


def retrain_signal(metrics: DataFrame, min_r2: float = 0.805) -> DataFrame:
    """Per run: retrain when current R² is below ``min_r2`` or the dataset drifted."""
    r = runs(metrics)
    per_run = r.groupBy("created_at").agg(
        F.max(F.when(F.col("metric_name") == "current_r2", F.col("value"))).alias("current_r2"),
        F.max(F.when(F.col("metric_name") == "dataset_drift_binary", F.col("status"))).alias("drift"))
    retrain = (F.col("current_r2").isNotNull() & (F.col("current_r2") < min_r2)) | F.coalesce(F.col("drift"), F.lit(False))
    return per_run.withColumn("retrain", retrain)


# Crawler statistics: map key -> typed column. Counts in the first group default to 0.
ZERO_COUNTS = {"item_scraped_count": "item_scraped_count", "log_count/DEBUG": "log_count_debug",
               "log_count/INFO": "log_count_info", "log_count/ERROR": "log_count_error"}
NULL_COUNTS = {"memusage/startup": "mem_usage_startup", "memusage/max": "mem_usage_max",
               "scheduler/enqueued/memory": "scheduler_enqueued_memory",
               "downloader/request_count": "downloader_request_count",
               "downloader/response_count": "downloader_response_count",
               "response_received_count": "response_received_count",
               "downloader/request_method_count/GET": "downloader_request_method_count_get",
               "downloader/request_bytes": "downloader_request_bytes"}


def _int_value(stats: str, key: str):
    raw = F.trim(F.try_element_at(F.col(stats), F.lit(key)))
    return F.when(raw.rlike(r"^[+-]?\d+$"), raw.try_cast("bigint"))


def _ts_value(stats: str, key: str):
    raw = F.trim(F.try_element_at(F.col(stats), F.lit(key)))
    return F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))


def crawl_run_stats(crawl: DataFrame, stats: str = "stats") -> DataFrame:
    """One typed row per crawl run from its statistics map."""
    return crawl.select(
        "run_id", _ts_value(stats, "start_time").alias("start_time"),
        _ts_value(stats, "finish_time").alias("finish_time"),
        F.try_element_at(F.col(stats), F.lit("elapsed_time_seconds")).try_cast("double").alias("elapsed_time_seconds"),
        F.try_element_at(F.col(stats), F.lit("finish_reason")).alias("finish_reason"),
        *[F.coalesce(_int_value(stats, k), F.lit(0).cast("bigint")).alias(v) for k, v in ZERO_COUNTS.items()],
        *[_int_value(stats, k).alias(v) for k, v in NULL_COUNTS.items()],
        F.col("saved_at").alias("created_at"))


def crawl_health(runs_df: DataFrame) -> DataFrame:
    items = F.sum("item_scraped_count")
    errors = F.sum("log_count_error")
    return runs_df.agg(items.alias("total_items"), errors.alias("total_errors")).select(
        "total_items", "total_errors",
        F.when((F.col("total_items") + F.col("total_errors")) != 0,
               100.0 * F.col("total_items") / (F.col("total_items") + F.col("total_errors"))).alias("success_pct"))


def crawl_series(runs_df: DataFrame, limit: int = 50) -> DataFrame:
    return (runs_df.orderBy(F.col("start_time").desc_nulls_last(), F.col("run_id").desc()).limit(limit)
            .select("run_id", "start_time", "item_scraped_count", "log_count_error", "downloader_request_count",
                    "mem_usage_max"))
