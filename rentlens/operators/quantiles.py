"""Exact order statistics without funnelling a column through one task.

Spark's ``percentile`` merges every distinct value of a group into a single
buffer. Here distinct values are first counted (partial aggregation), then cut
into value-range sub-buckets by an approximate sketch, so each task ranks only
one sub-bucket; bucket offsets come from a table of bucket totals, which is
small (groups x buckets). The result is the exact 0-based rank of every
distinct value, from which quantiles, ECDFs and quotas follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUB_BUCKETS = 64


def running_totals(vc: DataFrame, value: str, by: list[str] | tuple, weights: list[str],
                   buckets: int = SUB_BUCKETS, accuracy: int = 10000) -> DataFrame:
    """Cumulative weights in value order within each group, computed in range sub-buckets.

    ``vc`` has one row per group and distinct ``value`` with weight columns. Adds, for
    each weight ``w``: ``w_before`` (sum over smaller values of the group) and
    ``w_total`` (group sum); also ``next_value``, the next larger value of the group
    (NULL for the largest). Each task sorts only one sub-bucket of one group.
    """
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = vc.groupBy(*by).agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    vcb = vc.join(bounds, by, "inner") if by else vc.crossJoin(F.broadcast(bounds))
    vcb = vcb.withColumn("_b", F.size(F.filter("_bounds", lambda x: x < F.col(value)))).drop("_bounds")
    totals = vcb.groupBy(*by, "_b").agg(*[F.sum(w).alias("_bt_" + w) for w in weights],
                                         F.min(value).alias("_bmin"))
    wb = Window.partitionBy(*by).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        totals = (totals.withColumn("_off_" + w, F.coalesce(F.sum("_bt_" + w).over(before), F.lit(0)))
                  .withColumn(w + "_total", F.sum("_bt_" + w).over(Window.partitionBy(*by))))
    totals = totals.withColumn("_next_bmin", F.lead("_bmin").over(wb)).drop(*["_bt_" + w for w in weights], "_bmin")
    wv = Window.partitionBy(*by, "_b").orderBy(value)
    out = vcb.join(totals, by + ["_b"], "inner")
    for w in weights:
        out = out.withColumn(w + "_before", F.col("_off_" + w) + F.coalesce(
            F.sum(w).over(wv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = out.withColumn("next_value", F.coalesce(F.lead(value).over(wv), F.col("_next_bmin")))
    return out.drop("_b", "_next_bmin", *["_off_" + w for w in weights])


def value_ranks(df: DataFrame, value: str, by: list[str] | tuple = (), buckets: int = SUB_BUCKETS,
                accuracy: int = 10000) -> DataFrame:
    """One row per group and distinct non-NULL ``value``.

    Columns: ``by...``, ``value``, ``cnt`` (rows with that value), ``before`` (rows of
    the group with a smaller value) and ``n`` (non-NULL rows of the group).
    """
    by = list(by)
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(vc, value, by, ["cnt"], buckets, accuracy)
    return ranked.select(*by, value, "cnt", F.col("cnt_before").alias("before"), F.col("cnt_total").alias("n"))


def _quantile_rows(ranked: DataFrame, value: str, by: list[str], probs: list[float]) -> DataFrame:
    targets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"),
                 ((F.col("n") - 1) * float(p)).alias("h"))
        for i, p in enumerate(probs)])
    hits = F.filter(
        targets,
        lambda t: ((F.floor(t["h"]) >= F.col("before")) & (F.floor(t["h"]) < F.col("before") + F.col("cnt")))
        | ((F.ceil(t["h"]) >= F.col("before")) & (F.ceil(t["h"]) < F.col("before") + F.col("cnt"))))
    covered = ranked.select(*by, value, "cnt", "before", "n", F.explode(hits).alias("t"))
    lo_hit = (F.floor("t.h") >= F.col("before")) & (F.floor("t.h") < F.col("before") + F.col("cnt"))
    hi_hit = (F.ceil("t.h") >= F.col("before")) & (F.ceil("t.h") < F.col("before") + F.col("cnt"))
    agg = covered.groupBy(*by, F.col("t.i").alias("i"), F.col("t.p").alias("p"), F.col("t.h").alias("h")).agg(
        F.max(F.when(lo_hit, F.col(value).cast("double"))).alias("_lo"),
        F.max(F.when(hi_hit, F.col(value).cast("double"))).alias("_hi"),
        F.first("n").alias("n"))
    return agg.withColumn(
        "quantile", F.col("_lo") + (F.col("h") - F.floor("h")) * (F.col("_hi") - F.col("_lo"))
    ).select(*by, "i", "p", "n", "quantile")


def quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | tuple = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Long form: ``by...``, ``i`` (index into ``probs``), ``p``, ``n`` and ``quantile``,
    one row per group and probability (groups with no non-NULL value are absent).
    """
    by = list(by)
    return _quantile_rows(value_ranks(df, value, by), value, by, probs)


def quantile_columns(df: DataFrame, value: str, probs: list[float], names: list[str],
                     by: list[str] | tuple = ()) -> DataFrame:
    """As :func:`quantiles`, pivoted to one column per probability."""
    by = list(by)
    long = quantiles(df, value, probs, by)
    return long.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, F.col("quantile"))).alias(nm)
                                   for i, nm in enumerate(names)])


def stack_columns(df: DataFrame, cols: list[str], keep: list[str] | tuple = ()) -> DataFrame:
    """Long form of numeric columns: ``keep...``, ``column_name``, ``value`` (double)."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keep), cols, "column_name", "value")


def cutoffs(df: DataFrame, cols: list[str], prob: float, prefix: str = "c_") -> DataFrame:
    """One-row frame of the exact ``prob`` quantile of each column, computed in one pass."""
    q = quantiles(stack_columns(df, cols), "value", [prob], by=["column_name"])
    return q.agg(*[F.max(F.when(F.col("column_name") == c, F.col("quantile"))).alias(prefix + c)
                   for c in cols])
