"""Model monitoring: error metrics, per-column drift tests and data-quality summaries.

All drift tests start from one table of value counts per (column, value) with a
reference and a current count, built by a single partial aggregation over the
stacked frame. ECDF-based tests take running totals over it in value-range
sub-buckets, so no column is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.stats import chi2_sf_udf, ks_pvalue_udf, z_pvalue_udf
from rentlens.operators.quantiles import running_totals, stack_columns
from rentlens.session import cut_lineage

#: Different reference values of a column up to which each window gets a copy of them. With more, the test is Wasserstein's.
COPIED_VALUES = 1000
#: Reference rows, in order of value, among which a row of a certain rank is looked for.
RANK_BLOCK = 16
MONITORED = ["bedrooms", "bathrooms", "longitude", "latitude", "walk_score", "prediction", "target"]


def regression_quality(frame: DataFrame, by: str = "dataset") -> DataFrame:
    """n, R², RMSE, mean error (prediction - target) and MAE over rows with both values."""
    rows = frame.filter(F.col("prediction").isNotNull() & F.col("target").isNotNull())
    err = F.col("prediction") - F.col("target")
    stats = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(err).alias("mean_error"), F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_sse"),
        (F.var_pop("target") * F.count(F.lit(1))).alias("_sst"))
    return stats.select(by, "n_rows", F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                        "rmse", "mean_error", "mean_abs_error")


def value_counts(frame: DataFrame, cols: list[str], dataset: str = "dataset",
                 reference: str = "reference", current: str = "current") -> DataFrame:
    """(column_name, value, ref, cur): counts of each non-NULL value in both datasets."""
    long = stack_columns(frame.filter(F.col(dataset).isin(reference, current)), cols, [dataset])
    long = long.filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count_if(F.col(dataset) == reference).cast("double").alias("ref"),
        F.count_if(F.col(dataset) == current).cast("double").alias("cur"))


def sizes(vc: DataFrame) -> DataFrame:
    """Per column: n_ref, n_cur, n_unique and the largest value present."""
    return vc.groupBy("column_name").agg(
        F.sum("ref").alias("n_ref"), F.sum("cur").alias("n_cur"), F.count(F.lit(1)).alias("n_unique"),
        F.max("value").alias("vmax"))


def _ecdf(vc: DataFrame) -> DataFrame:
    rt = running_totals(vc, "value", ["column_name"], ["ref", "cur"])
    return rt.withColumn("f_ref", F.try_divide(F.col("ref_before") + F.col("ref"), "ref_total")) \
             .withColumn("f_cur", F.try_divide(F.col("cur_before") + F.col("cur"), "cur_total"))


def drift_ks(vc: DataFrame, ecdf: DataFrame | None = None) -> DataFrame:
    """Two-sample KS statistic (largest ECDF gap) and asymptotic p-value per column."""
    stat = (ecdf if ecdf is not None else _ecdf(vc)).groupBy("column_name").agg(
        F.max(F.abs(F.col("f_ref") - F.col("f_cur"))).alias("statistic"),
        F.first("ref_total").alias("_n"), F.first("cur_total").alias("_m"))
    return stat.select("column_name", "statistic",
                       ks_pvalue_udf("statistic", "_n", "_m").alias("p_value"))


def drift_wasserstein(vc: DataFrame, ecdf: DataFrame | None = None) -> DataFrame:
    """Area between the ECDFs over max(population sd of the reference values, 0.001)."""
    e = ecdf if ecdf is not None else _ecdf(vc)
    area = e.groupBy("column_name").agg(
        F.sum(F.when(F.col("next_value").isNotNull(),
                     F.abs(F.col("f_ref") - F.col("f_cur")) * (F.col("next_value") - F.col("value")))
              ).alias("_area"))
    return area.join(_reference_scale(vc), "column_name").select(
        "column_name", (F.coalesce("_area", F.lit(0.0)) / F.col("_scale")).alias("distance"))


def _reference_scale(vc: DataFrame) -> DataFrame:
    """Per column: the population sd of its reference values, at least 0.001."""
    mean = vc.groupBy("column_name").agg(F.try_divide(F.sum(F.col("ref") * F.col("value")), F.sum("ref")).alias("_mean"))
    sd = F.sqrt(F.try_divide(F.sum(F.col("ref") * F.pow(F.col("value") - F.col("_mean"), 2)), F.sum("ref")))
    return vc.join(F.broadcast(mean), "column_name").groupBy("column_name").agg(F.greatest(sd, F.lit(0.001)).alias("_scale"))


def drift_jensen_shannon(vc: DataFrame) -> DataFrame:
    """sqrt of the JS divergence (natural log) of value shares; zero shares become 0.0001."""
    sz = sizes(vc).select("column_name", "n_ref", "n_cur")
    s = vc.join(F.broadcast(sz), "column_name")
    s = s.withColumn("_p", F.when(F.col("ref") == 0, 0.0001).otherwise(F.try_divide("ref", "n_ref"))) \
         .withColumn("_q", F.when(F.col("cur") == 0, 0.0001).otherwise(F.try_divide("cur", "n_cur")))
    norm = s.groupBy("column_name").agg(F.sum("_p").alias("_sp"), F.sum("_q").alias("_sq"))
    s = s.join(F.broadcast(norm), "column_name") \
         .withColumn("_p", F.col("_p") / F.col("_sp")).withColumn("_q", F.col("_q") / F.col("_sq")) \
         .withColumn("_m", (F.col("_p") + F.col("_q")) / 2)
    kl = F.col("_p") * F.ln(F.col("_p") / F.col("_m")) + F.col("_q") * F.ln(F.col("_q") / F.col("_m"))
    return s.groupBy("column_name").agg(F.sqrt(F.greatest(F.sum(kl) / 2, F.lit(0.0))).alias("distance"))


def drift_chi_square(vc: DataFrame) -> DataFrame:
    """Current counts against reference shares; any zero expectation reports drift."""
    sz = sizes(vc).select("column_name", "n_ref", "n_cur")
    s = vc.join(F.broadcast(sz), "column_name").withColumn("_e", F.try_divide("ref", "n_ref") * F.col("n_cur"))
    agg = s.groupBy("column_name").agg(
        F.sum(F.when(F.col("_e") > 0, F.pow(F.col("cur") - F.col("_e"), 2) / F.col("_e"))).alias("_stat"),
        F.count_if(F.col("_e") == 0).alias("_zero"), (F.count(F.lit(1)) - 1).alias("_dof"))
    stat = F.when(F.col("_zero") == 0, F.col("_stat"))
    out = agg.select("column_name", stat.alias("statistic"), "_dof", "_zero")
    p = chi2_sf_udf(F.col("statistic"), F.col("_dof").cast("double"))
    out = out.withColumn("p_value", F.when(F.col("_zero") == 0, p))
    return out.select("column_name", "statistic", "p_value",
                      F.when(F.col("_zero") > 0, F.lit(True)).otherwise(F.col("p_value") < 0.05).alias("drift_detected"))


def drift_z_test(vc: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test on the share of rows equal to the largest value."""
    sz = sizes(vc)
    at_max = vc.join(F.broadcast(sz), "column_name").filter(F.col("value") == F.col("vmax")).select(
        "column_name", "n_ref", "n_cur", F.col("ref").alias("_x1"), F.col("cur").alias("_x2"))
    p1 = F.try_divide("_x1", "n_ref")
    p2 = F.try_divide("_x2", "n_cur")
    p = (F.col("_x1") + F.col("_x2")) / (F.col("n_ref") + F.col("n_cur"))
    z = F.when((p == 0) | (p == 1), F.lit(0.0)).otherwise(
        (p1 - p2) / F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), "n_ref") + F.try_divide(F.lit(1.0), "n_cur"))))
    out = at_max.select("column_name", z.alias("z"))
    return out.withColumn("p_value", z_pvalue_udf("z"))


def column_drift(vc: DataFrame, columns: list[str] | DataFrame) -> DataFrame:
    """Pick each column's test by reference size and distinct values; score and flag.

    n_ref <= 1000: z-test (<= 2 values, p < 0.05), chi-square (3-5, p < 0.05) or KS
    (> 5, p <= 0.05); otherwise Jensen-Shannon (<= 5 values) or Wasserstein, both
    drifting at distance >= 0.1. Every one of ``columns`` (names, or a frame with a
    ``column_name`` for each) has a row; where either side has no values there is no score
    and no drift.
    """
    names = columns if isinstance(columns, DataFrame) else vc.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    sz = names.join(sizes(vc), "column_name", "left").select("column_name", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("n_ref", "n_cur", "n_unique")])
    test = (F.when(F.col("n_ref") <= 1000, F.when(F.col("n_unique") <= 2, "drift_z_test")
                   .when(F.col("n_unique") <= 5, "drift_chi_square").otherwise("drift_ks"))
            .otherwise(F.when(F.col("n_unique") <= 5, "drift_jensen_shannon").otherwise("drift_wasserstein")))
    sz = sz.withColumn("test", test)
    ecdf = cut_lineage(_ecdf(vc))  # shared by the KS and Wasserstein tests
    scores = (drift_z_test(vc).select("column_name", F.lit("drift_z_test").alias("test"), F.col("p_value").alias("score"),
                                      (F.col("p_value") < 0.05).alias("drift_detected"))
              .unionByName(drift_chi_square(vc).select(
                  "column_name", F.lit("drift_chi_square").alias("test"), F.col("p_value").alias("score"), "drift_detected"))
              .unionByName(drift_ks(vc, ecdf).select("column_name", F.lit("drift_ks").alias("test"),
                                               F.col("p_value").alias("score"),
                                               (F.col("p_value") <= 0.05).alias("drift_detected")))
              .unionByName(drift_jensen_shannon(vc).select("column_name", F.lit("drift_jensen_shannon").alias("test"),
                                                           F.col("distance").alias("score"),
                                                           (F.col("distance") >= 0.1).alias("drift_detected")))
              .unionByName(drift_wasserstein(vc, ecdf).select("column_name", F.lit("drift_wasserstein").alias("test"),
                                                        F.col("distance").alias("score"),
                                                        (F.col("distance") >= 0.1).alias("drift_detected"))))
    both = (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    return sz.join(scores, ["column_name", "test"], "left").select(
        "column_name", "test", F.when(both, F.col("score")).alias("score"),
        F.coalesce(both & F.col("drift_detected"), F.lit(False)).alias("drift_detected"))


def counted_values(rows: DataFrame, columns: list[str], keep: list[str] | tuple = ()) -> DataFrame:
    """``keep...``, ``column_name``, ``value`` and ``n``: how often each value occurs; NaN counts as NULL."""
    long = stack_columns(rows, columns, keep).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return long.groupBy(*keep, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def window_distances(windows: DataFrame, reference: DataFrame) -> DataFrame:
    """Normalised Wasserstein distance of each window and column to the whole reference.

    ``windows`` and ``reference`` are value counts without NULLs. A window's share of rows up
    to a value is constant between two of its own values, and the reference's only grows. So
    the area between them follows from the area under the reference's shares at both values
    and at the place where the two shares cross: a few look-ups for each value of a window,
    however many values the reference has.
    """
    key = ["window_start", "column_name"]
    every = reference.select("column_name", "value", "n").unionByName(
        windows.select("column_name", "value", F.lit(0).cast("bigint").alias("n")))
    shares = running_totals(every.groupBy("column_name", "value").agg(F.sum("n").alias("n")), "value", ["column_name"], ["n"])
    steps = shares.withColumn("step", F.coalesce(
        (F.col("n_before") + F.col("n")) / F.col("n_total") * (F.col("next_value") - F.col("value")), F.lit(0.0)))
    under = cut_lineage(running_totals(cut_lineage(steps.drop("next_value", "n_total")), "value", ["column_name"], ["step"]).select(
        "column_name", "value", "n", "n_before", F.col("step_before").alias("area")))
    whole = under.filter("n > 0").groupBy("column_name").agg(F.sum("n").alias("n_ref"), F.max("value").alias("top")).join(
        _reference_scale(reference.withColumnRenamed("n", "ref")), "column_name")
    rows = running_totals(windows, "value", key, ["n"]).join(F.broadcast(whole), "column_name").select(
        *key, "value", "_scale", "n_before", F.coalesce("next_value", F.greatest("value", "top")).alias("end"),
        ((F.col("n_before") + F.col("n")) / F.col("n_total")).alias("share"),
        # The reference row, counted from 0, at which its share reaches the window's.
        F.expr("((n_before + n) * n_ref + n_total - 1) div n_total - 1").alias("row"))
    ranked = under.filter("n > 0").select(
        "column_name", F.col("value").alias("cross"), F.col("area").alias("cross_area"), F.col("n_before").alias("first"),
        (F.col("n_before") + F.col("n")).alias("last"),
        F.explode(F.expr(f"sequence(n_before div {RANK_BLOCK}, (n_before + n - 1) div {RANK_BLOCK})")).alias("block"))
    rows = rows.withColumn("block", F.expr(f"row div {RANK_BLOCK}")).join(ranked, ["column_name", "block"]).filter(
        (F.col("row") >= F.col("first")) & (F.col("row") < F.col("last")))
    rows = rows.join(under.select("column_name", "value", "area"), ["column_name", "value"]).join(
        under.select("column_name", F.col("value").alias("end"), F.col("area").alias("end_area")), ["column_name", "end"])
    before, after = F.col("cross") <= F.col("value"), F.col("cross") >= F.col("end")
    at = F.when(before, F.col("value")).when(after, F.col("end")).otherwise(F.col("cross"))
    at_area = F.when(before, F.col("area")).when(after, F.col("end_area")).otherwise(F.col("cross_area"))
    between = (F.col("share") * ((at - F.col("value")) - (F.col("end") - at))
               + (F.col("end_area") - at_area) - (at_area - F.col("area")))
    ahead = F.when(F.col("n_before") == 0, F.col("area")).otherwise(0.0)
    return rows.groupBy(*key).agg((F.sum(between + ahead) / F.first("_scale")).alias("score"))


def window_drift(windows: DataFrame, reference: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drift of every column in each window against the whole reference.

    ``windows`` has ``window_start``, ``column_name``, ``value`` and its count ``n``, with a
    row for NULL where a window's column has no other; ``reference`` has the last three.
    The tests are those of ``column_drift``. Only columns with few different reference
    values are compared with a copy of them for each window; see ``window_distances``.
    """
    own = F.concat_ws("|", F.col("window_start").cast("string"), "column_name")
    sizes = cut_lineage(windows.groupBy("window_start", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_current")).withColumn("own", own))
    windows, reference = (side.filter(F.col("value").isNotNull()) for side in (windows, reference))
    many = [r[0] for r in reference.groupBy("column_name").count().filter(F.col("count") > COPIED_VALUES).collect()]
    varied = F.col("column_name").isin(many)
    none, few = F.lit(0.0), sizes.filter(~varied)
    both = few.select("own", "column_name").join(reference, "column_name").select(
        F.col("own").alias("column_name"), "value", F.col("n").cast("double").alias("ref"), none.alias("cur"))
    both = both.unionByName(windows.filter(~varied).select(
        own.alias("column_name"), "value", none.alias("ref"), F.col("n").cast("double").alias("cur")))
    counts = cut_lineage(both.groupBy("column_name", "value").agg(F.sum("ref").alias("ref"), F.sum("cur").alias("cur")))
    drifts = column_drift(counts, few.select(F.col("own").alias("column_name"))).withColumnRenamed("column_name", "own")
    found = few.join(drifts, "own").select("window_start", "column_name", "n_current", "test", "score", "drift_detected")
    if many:
        distances = window_distances(windows.filter(varied), reference.filter(varied))
        found = found.unionByName(sizes.filter(varied).join(distances, ["window_start", "column_name"], "left").select(
            "window_start", "column_name", "n_current", F.lit("drift_wasserstein").alias("test"), "score",
            F.coalesce(F.col("score") >= 0.1, F.lit(False)).alias("drift_detected")))
    found = cut_lineage(found.withColumn("test", F.when(F.col("score").isNotNull(), F.col("test"))))
    shares = found.groupBy("window_start").agg(
        (F.count_if("drift_detected") >= threshold * F.count(F.lit(1))).alias("window_drift"))
    return found.join(shares, "window_start")


def dataset_drift(drifts: DataFrame, target: str = "target", threshold: float = 0.5) -> DataFrame:
    """Share of drifted columns, dataset flag (share >= threshold) and the target's test result."""
    return drifts.agg(
        (F.count_if("drift_detected") / F.count(F.lit(1))).alias("share_of_drifted_columns"),
        F.max(F.when(F.col("column_name") == target, F.col("score"))).alias("target_drift_score"),
        F.max(F.when(F.col("column_name") == target, F.col("drift_detected"))).alias("target_drift_detected"),
    ).select("share_of_drifted_columns", (F.col("share_of_drifted_columns") >= threshold).alias("dataset_drift"),
             "target_drift_score", "target_drift_detected")


def data_quality(frame: DataFrame, cols: list[str], dataset: str = "dataset") -> DataFrame:
    """Reference and current means, current non-NULL and NULL counts per feature."""
    long = stack_columns(frame, cols, [dataset])
    ref = F.col(dataset) == "reference"
    cur = F.col(dataset) == "current"
    return long.groupBy("column_name").agg(
        F.avg(F.when(ref, F.col("value"))).alias("reference_mean"),
        F.avg(F.when(cur, F.col("value"))).alias("current_mean"),
        F.count_if(cur & F.col("value").isNotNull()).alias("current_count"),
        F.count_if(cur & F.col("value").isNull()).alias("current_nulls"),
    ).withColumnRenamed("column_name", "feature")


def to_metric_rows(wide: DataFrame, category: str, values: dict, flags: dict, at) -> DataFrame:
    """Long metric rows from a one-row frame: numbers to metric_value, flags to metric_status."""
    ts = F.lit(at).cast("timestamp")
    items = [F.struct(F.lit(category).alias("metric_category"), F.lit(name).alias("metric_name"),
                      expr.cast("double").alias("metric_value"), F.lit(None).cast("boolean").alias("metric_status"))
             for name, expr in values.items()]
    items += [F.struct(F.lit(category).alias("metric_category"), F.lit(name).alias("metric_name"),
                       F.lit(None).cast("double").alias("metric_value"), expr.cast("boolean").alias("metric_status"))
              for name, expr in flags.items()]
    return wide.select(F.inline(F.array(*items))).withColumn("created_at", ts)
