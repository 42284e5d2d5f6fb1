"""Model monitoring over the prediction log, the metrics history and crawler runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import drift as D
from rentlens.operators import metrics as MT
from rentlens.schemas import FEATURES
from rentlens.session import cut_lineage, path_exists, work_dir
from rentlens.sources import sinks
from rentlens.sources.tables import read_recent, read_table

QUALITY_FEATURES = ["walk_score", "bedrooms", "bathrooms"]


def _log(spark, root):
    return read_table(spark, root, "prediction_log")


def recent_predictions(spark: SparkSession, root: str, as_of: str = "2024-06-30 12:00:00",
                       hours: float = 12) -> DataFrame:
    rows = read_recent(_log(spark, root), "scored_at", as_of, hours)
    return rows.filter(F.col("dataset") == "current").select("log_id", "dataset", "prediction", "target")


def residuals(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).select("log_id", "dataset", "target", "prediction",
                                    (F.col("target") - F.col("prediction")).alias("residual"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores with the reference rows' mean and population sd (sd 0: centre only)."""
    log = _log(spark, root)
    ref = log.filter(F.col("dataset") == "reference")
    stats = ref.agg(*[F.avg(f).alias("m_" + f) for f in FEATURES], *[F.stddev_pop(f).alias("s_" + f) for f in FEATURES])
    z = [F.when(F.col("s_" + f) == 0, F.col(f) - F.col("m_" + f))
         .otherwise((F.col(f) - F.col("m_" + f)) / F.col("s_" + f)).alias(f) for f in FEATURES]
    return log.crossJoin(F.broadcast(stats)).select("log_id", *z)


def regression_quality(spark: SparkSession, root: str) -> DataFrame:
    return D.regression_quality(_log(spark, root).filter(F.col("dataset").isin("reference", "current")))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.data_quality(_log(spark, root), QUALITY_FEATURES)


def _counts(spark, root):
    return cut_lineage(D.value_counts(_log(spark, root), D.MONITORED))


def drift_ks(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_ks(_counts(spark, root))


def drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_wasserstein(_counts(spark, root))


def drift_jensen_shannon(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_jensen_shannon(_counts(spark, root))


def drift_chi_square(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_chi_square(_counts(spark, root))


def drift_z_test(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_z_test(_counts(spark, root))


def column_drift(spark: SparkSession, root: str) -> DataFrame:
    return D.column_drift(_counts(spark, root), D.MONITORED)


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    return D.dataset_drift(D.column_drift(_counts(spark, root), D.MONITORED))


def monitor_frame(frame: DataFrame, at) -> DataFrame:
    """The 26 long metric rows of one monitoring run over a scored frame."""
    frame = cut_lineage(frame.select("dataset", *FEATURES, "prediction", "target"))
    vc = cut_lineage(D.value_counts(frame, D.MONITORED))
    drifts = cut_lineage(D.column_drift(vc, D.MONITORED))
    perf = D.regression_quality(frame)
    perf_wide = perf.agg(*[F.max(F.when(F.col("dataset") == ds, F.col(m))).alias(f"{ds}_{m}")
                           for ds in ("reference", "current") for m in ("r2", "rmse", "mean_error", "mean_abs_error")])
    performance = D.to_metric_rows(perf_wide, "performance", {c: F.col(c) for c in perf_wide.columns}, {}, at)
    target = drifts.filter(F.col("column_name") == "target")
    pred_drift = D.to_metric_rows(target, "prediction_drift", {"prediction_drift_score": F.col("score")},
                                  {"prediction_drift_detected": F.col("drift_detected")}, at)
    ds = D.dataset_drift(drifts)
    drift_rows = D.to_metric_rows(ds, "drift", {"share_of_drifted_columns": F.col("share_of_drifted_columns"),
                                                "target_drift_score": F.col("target_drift_score")},
                                  {"dataset_drift_binary": F.col("dataset_drift"),
                                   "target_drift_detected": F.col("target_drift_detected")}, at)
    dq = D.data_quality(frame, QUALITY_FEATURES)
    dq_wide = dq.agg(*[F.max(F.when(F.col("feature") == f, F.col(m))).alias(f"{f}_{m}")
                       for f in QUALITY_FEATURES
                       for m in ("reference_mean", "current_mean", "current_count", "current_nulls")])
    quality = D.to_metric_rows(dq_wide, "quality", {c: F.col(c) for c in dq_wide.columns}, {}, at)
    return pred_drift.unionByName(performance).unionByName(drift_rows).unionByName(quality)


def monitor_model(spark: SparkSession, root: str, at=None, target: str | None = None) -> DataFrame:
    """Daily monitoring job: 26 metrics of the scored frame, appended to the metrics table."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    rows = monitor_frame(_log(spark, root).filter(F.col("dataset").isin("reference", "current")), at)
    target = target or work_dir(spark, "model_metrics")
    sinks.append_metrics(rows, target)
    return spark.read.parquet(target).filter(F.col("created_at") == F.lit(at).cast("timestamp"))


def _metrics(spark, root):
    return read_table(spark, root, "model_metrics")


def retrain_signal(spark: SparkSession, root: str, min_r2: float = 0.805) -> DataFrame:
    return MT.retrain_signal(_metrics(spark, root), min_r2)


def drift_share_series(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return MT.metric_series(_metrics(spark, root), "share_of_drifted_columns", limit)


def feature_mean_series(spark: SparkSession, root: str) -> DataFrame:
    return MT.current_vs_reference(_metrics(spark, root), ["bedrooms", "walk_score", "bathrooms"])


def latest_r2(spark: SparkSession, root: str) -> DataFrame:
    return MT.latest_metric(_metrics(spark, root), ["current_r2", "reference_r2"])


def crawl_run_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed crawl rows, those of new runs appended to the crawl time series table."""
    rows = MT.crawl_run_stats(read_table(spark, root, "crawl_stats"))
    target = target or work_dir(spark, "crawl_runs")
    if path_exists(spark, target):
        rows = rows.join(spark.read.parquet(target).select("run_id"), "run_id", "left_anti")
    sinks.append_metrics(rows, target)
    return spark.read.parquet(target)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    return MT.crawl_health(MT.crawl_run_stats(read_table(spark, root, "crawl_stats")))


def crawl_series(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return MT.crawl_series(MT.crawl_run_stats(read_table(spark, root, "crawl_stats")), limit)


# Reference SQL (DuckDB dialect), used by the tests on small tables.
RECENT_PREDICTIONS_SQL = """
SELECT log_id, dataset, prediction, target FROM prediction_log
WHERE scored_at > TIMESTAMPTZ '2024-06-30 12:00:00+00' - INTERVAL 12 HOUR
  AND scored_at <= TIMESTAMPTZ '2024-06-30 12:00:00+00' AND dataset = 'current'
"""

RESIDUALS_SQL = "SELECT log_id, dataset, target, prediction, target - prediction AS residual FROM prediction_log"

STANDARDIZE_FEATURES_SQL = "SELECT log_id, " + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN {f} - m_{f} ELSE ({f} - m_{f}) / s_{f} END AS {f}" for f in FEATURES) + \
    " FROM prediction_log, (SELECT " + ", ".join(
        f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES) + \
    " FROM prediction_log WHERE dataset = 'reference')"

REGRESSION_QUALITY_SQL = """
SELECT dataset, count(*) AS n_rows,
       CASE WHEN sum((target - mt) ^ 2) <> 0 THEN 1 - sum((prediction - target) ^ 2) / sum((target - mt) ^ 2) END AS r2,
       sqrt(avg((prediction - target) ^ 2)) AS rmse, avg(prediction - target) AS mean_error,
       avg(abs(prediction - target)) AS mean_abs_error
FROM (SELECT *, avg(target) OVER (PARTITION BY dataset) AS mt FROM prediction_log
      WHERE prediction IS NOT NULL AND target IS NOT NULL AND dataset IN ('reference', 'current'))
GROUP BY dataset
"""

DATA_QUALITY_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{f}' AS feature, avg({f}) FILTER (WHERE dataset = 'reference') AS reference_mean,
       avg({f}) FILTER (WHERE dataset = 'current') AS current_mean,
       count({f}) FILTER (WHERE dataset = 'current') AS current_count,
       count(*) FILTER (WHERE dataset = 'current' AND {f} IS NULL) AS current_nulls
FROM prediction_log""" for f in QUALITY_FEATURES)

_STACKED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, dataset, {c}::double AS value FROM prediction_log "
    f"WHERE {c} IS NOT NULL AND dataset IN ('reference', 'current')" for c in D.MONITORED)

_ECDF_SQL = f"""
WITH vc AS (SELECT column_name, value, count(*) FILTER (WHERE dataset = 'reference')::double AS ref,
                   count(*) FILTER (WHERE dataset = 'current')::double AS cur
            FROM ({_STACKED_SQL}) GROUP BY ALL)
SELECT column_name, value, ref, cur,
       sum(ref) OVER w / sum(ref) OVER (PARTITION BY column_name) AS f_ref,
       sum(cur) OVER w / sum(cur) OVER (PARTITION BY column_name) AS f_cur,
       sum(ref) OVER (PARTITION BY column_name) AS n, sum(cur) OVER (PARTITION BY column_name) AS m,
       lead(value) OVER (PARTITION BY column_name ORDER BY value) AS next_value
FROM vc WINDOW w AS (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DRIFT_KS_SQL = f"""
WITH d AS (SELECT column_name, max(abs(f_ref - f_cur)) AS statistic, any_value(n) AS n, any_value(m) AS m
           FROM ({_ECDF_SQL}) GROUP BY column_name)
SELECT column_name, statistic,
  CASE WHEN statistic = 0 OR statistic * sqrt(n * m / (n + m)) < 0.18 THEN 1.0
       ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
             * exp(-2 * k * k * (statistic * sqrt(n * m / (n + m))) ^ 2)) FROM range(1, 2000) r(k)))) END AS p_value
FROM d
"""

DRIFT_WASSERSTEIN_SQL = f"""
WITH a AS (SELECT column_name, coalesce(sum(abs(f_ref - f_cur) * (next_value - value)), 0) AS area
           FROM ({_ECDF_SQL}) GROUP BY column_name),
s AS (SELECT column_name, stddev_pop(value) AS sd FROM ({_STACKED_SQL}) WHERE dataset = 'reference' GROUP BY ALL)
SELECT column_name, area / greatest(sd, 0.001) AS distance FROM a JOIN s USING (column_name)
"""

DRIFT_JENSEN_SHANNON_SQL = f"""
WITH e AS (SELECT column_name, CASE WHEN ref = 0 THEN 0.0001 ELSE ref / n END AS p,
                  CASE WHEN cur = 0 THEN 0.0001 ELSE cur / m END AS q FROM ({_ECDF_SQL})),
nrm AS (SELECT column_name, p / sum(p) OVER (PARTITION BY column_name) AS p,
               q / sum(q) OVER (PARTITION BY column_name) AS q FROM e)
SELECT column_name, sqrt(greatest(sum(p * ln(p / ((p + q) / 2)) + q * ln(q / ((p + q) / 2))) / 2, 0)) AS distance
FROM nrm GROUP BY column_name
"""

RETRAIN_SIGNAL_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_metrics)
SELECT created_at, cr AS current_r2, dr AS drift,
       (cr IS NOT NULL AND cr < 0.805) OR coalesce(dr, false) AS retrain
FROM (SELECT created_at,
             max(CASE WHEN metric_name = 'current_r2' AND NOT isnan(metric_value) THEN metric_value END) AS cr,
             bool_or(CASE WHEN metric_name = 'dataset_drift_binary' THEN metric_status END) AS dr
      FROM r GROUP BY created_at)
"""

DRIFT_SHARE_SERIES_SQL = """
SELECT created_at, max(CASE WHEN isnan(metric_value) THEN NULL ELSE metric_value END) AS value
FROM model_metrics WHERE metric_name = 'share_of_drifted_columns'
GROUP BY created_at ORDER BY created_at DESC LIMIT 50
"""

FEATURE_MEAN_SERIES_SQL = "SELECT created_at, " + ", ".join(
    f"max(CASE WHEN metric_name = '{f}_{k}_mean' AND NOT isnan(metric_value) THEN metric_value END) AS {f}_{k}"
    for f in ["bedrooms", "walk_score", "bathrooms"] for k in ("current", "reference")) + \
    " FROM model_metrics WHERE created_at IN (SELECT created_at FROM model_metrics WHERE metric_category = 'quality')" \
    " GROUP BY created_at"

LATEST_R2_SQL = """
SELECT metric_name, max(created_at) AS created_at, arg_max(metric_value, created_at) AS value
FROM model_metrics WHERE metric_name IN ('current_r2', 'reference_r2') AND metric_value IS NOT NULL
  AND NOT isnan(metric_value) GROUP BY metric_name
"""

_INT_SQL = "CASE WHEN regexp_matches(trim(stats['{k}']), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stats['{k}']) AS BIGINT) END"

CRAWL_RUN_STATS_SQL = "SELECT run_id, " \
    "try_strptime(trim(stats['start_time']), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS start_time, " \
    "try_strptime(trim(stats['finish_time']), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS finish_time, " \
    "TRY_CAST(stats['elapsed_time_seconds'] AS DOUBLE) AS elapsed_time_seconds, " \
    "stats['finish_reason'] AS finish_reason, " + \
    ", ".join(f"coalesce({_INT_SQL.format(k=k)}, 0) AS {v}" for k, v in MT.ZERO_COUNTS.items()) + ", " + \
    ", ".join(f"{_INT_SQL.format(k=k)} AS {v}" for k, v in MT.NULL_COUNTS.items()) + \
    ", saved_at AS created_at FROM crawl_stats"

CRAWL_HEALTH_SQL = f"""
SELECT sum(item_scraped_count)::bigint AS total_items, sum(log_count_error)::bigint AS total_errors,
       CASE WHEN sum(item_scraped_count) + sum(log_count_error) <> 0
            THEN 100.0 * sum(item_scraped_count) / (sum(item_scraped_count) + sum(log_count_error)) END AS success_pct
FROM ({CRAWL_RUN_STATS_SQL})
"""

CRAWL_SERIES_SQL = f"""
SELECT run_id, start_time, item_scraped_count, log_count_error, downloader_request_count, mem_usage_max
FROM ({CRAWL_RUN_STATS_SQL}) ORDER BY start_time DESC NULLS LAST, run_id DESC LIMIT 50
"""
