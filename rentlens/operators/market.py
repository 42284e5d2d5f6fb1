"""Market summaries behind the dashboard charts, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.geo import hex_cell
from rentlens.operators.quantiles import quantiles, stack_columns, value_ranks


def listing_counts(df: DataFrame, as_of: str, days=(8, 2), reason: str = "new",
                   ts: str = "first_visible") -> DataFrame:
    """New listings first seen within each look-back window ending at ``as_of``, and the total."""
    end = F.lit(as_of).cast("timestamp")
    aggs = []
    for d in days:
        start = end - F.make_dt_interval(F.lit(int(d)))
        aggs.append(F.count_if((F.col("update_reason") == reason) & (F.col(ts) > start)
                               & (F.col(ts) <= end)).alias(f"new_{d}d"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return df.agg(*aggs)


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(dimension, value as text, n) for each column, in one pass over the rows."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in cols])).alias("d"))
    return stacked.groupBy("d.dimension", "d.value").agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed; empty bins count 0.

    Bin edges come from a one-row min/max aggregate that is broadcast; the bin
    index is arithmetic on each row, so counting is a partial aggregation.
    """
    spark = df.sparkSession
    rng = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    rng = rng.select(F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    idx = F.least(F.floor((F.col(col) - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
    counts = (df.select(col).filter(F.col(col).isNotNull()).crossJoin(F.broadcast(rng))
              .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("lo"),
                    F.when(F.col("bin") == bins - 1, F.col("_hi"))
                    .otherwise(F.col("_lo") + (F.col("bin") + 1) * (F.col("_hi") - F.col("_lo")) / bins).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts per group."""
    qs = quantiles(df, value, [0.25, 0.5, 0.75], [by])
    wide = qs.groupBy(by).agg(
        F.max(F.when(F.col("i") == 0, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("i") == 1, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("i") == 2, F.col("quantile"))).alias("q3"))
    wide = wide.withColumn("iqr", F.col("q3") - F.col("q1"))
    rows = df.select(by, value).filter(F.col(value).isNotNull()).join(wide, by, "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # Rows beyond a whisker are exactly the rows beyond its fence, so one pass counts them.
    stats = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("whisker_lo"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("whisker_hi"),
        F.count_if((F.col(value) < lo_fence) | (F.col(value) > hi_fence)).alias("n_outliers"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"))
    return stats.select(by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def hex_density(df: DataFrame, radius_m: float = 1000.0, value: str | None = None) -> DataFrame:
    """Listings (and mean ``value``) per pointy-top hexagon of circumradius ``radius_m``."""
    q, r = hex_cell("latitude", "longitude", radius_m)
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        aggs.append(F.avg(value).alias("mean_" + value))
    return df.groupBy(q.alias("q"), r.alias("r_axial")).agg(*aggs)


def calendar_counts(df: DataFrame, ts: str, period: str, value: str | None = None) -> DataFrame:
    """Counts (and mean ``value``) per calendar month or Monday-to-Sunday week.

    Periods are labelled by their last day. Every period between the first and
    last present appears, empty ones with n = 0, from a calendar the engine
    generates with ``sequence`` (its size is the span in periods, not the rows).
    """
    if period == "month":
        label = F.last_day(F.to_date(F.col(ts)))
        step = F.expr("INTERVAL 1 MONTH")
    else:
        label = F.date_add(F.to_date(F.date_trunc("week", F.col(ts))), 6)
        step = F.expr("INTERVAL 7 DAYS")
    name = "month_end" if period == "month" else "week_end"
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        aggs.append(F.avg(value).alias("mean_" + value))
    counts = df.filter(F.col(ts).isNotNull()).groupBy(label.alias(name)).agg(*aggs)
    span = counts.agg(F.min(name).alias("_a"), F.max(name).alias("_b"))
    if period == "month":
        cal = span.select(F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), step)).alias("_m")) \
            .select(F.last_day("_m").alias(name))
    else:
        cal = span.select(F.explode(F.sequence("_a", "_b", step)).alias(name))
    out = cal.join(counts, name, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return out


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, sample sd, min, quartiles and max of every column, stacked in one pass."""
    long = stack_columns(df, cols).filter(F.col("value").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("i") == i, F.col("quantile"))).alias(nm) for i, nm in enumerate(["q25", "q50", "q75"])])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(basic, "column_name", "left").join(qs, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min",
                    "q25", "q50", "q75", "max"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, zero counts included, from one aggregate pass."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "nulls")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL."""
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            ok = (F.count(x) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
            aggs.append(F.when(ok, F.corr(x, y)).alias(f"{a}|{b}"))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [f"{a}|{b}" for a in cols for b in cols], "pair", "corr")
    return long.select(F.split("pair", r"\|")[0].alias("col_a"), F.split("pair", r"\|")[1].alias("col_b"), "corr")


def trend_lines(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Least-squares y = intercept + slope x for each (y, x) pair over complete rows."""
    aggs = []
    for y, x in pairs:
        yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
        ok = F.var_pop(F.when(yy.isNotNull(), xx)) > 0
        aggs += [F.struct(F.lit(y).alias("y"), F.lit(x).alias("x"), F.regr_count(yy, xx).alias("n"),
                          F.when(ok, F.regr_slope(yy, xx)).alias("slope"),
                          F.when(ok, F.regr_intercept(yy, xx)).alias("intercept")).alias(f"{y}|{x}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f"`{y}|{x}`") for y, x in pairs])).alias("t")).select("t.*")


def decile_edges(df: DataFrame, value: str, q: int = 10) -> DataFrame:
    """One-row frame with ``edges``: the merged interpolated quantiles 0, 1/q, ..., 1."""
    qs = quantiles(df, value, [i / q for i in range(q + 1)])
    return qs.agg(F.array_distinct(F.array_sort(F.collect_list("quantile"))).alias("edges"))


def quantile_bins(df: DataFrame, value: str, q: int = 10, out: str = "bin") -> DataFrame:
    """Bin = number of inner edges strictly below the value (bins closed on the right)."""
    edges = decile_edges(df, value, q)
    inner = F.slice("edges", 2, F.size("edges"))
    below = F.size(F.filter(inner, lambda e: e < F.col(value)))
    return (df.crossJoin(F.broadcast(edges))
            .withColumn(out, below.cast("int")).drop("edges"))


def approx_deciles(df: DataFrame, value: str, accuracy: int = 10000, q: int = 10) -> DataFrame:
    """Approximate decile edges from Spark's quantile sketch (rank error <= N / accuracy)."""
    probs = [i / q for i in range(q + 1)]
    row = df.agg(F.percentile_approx(value, probs, accuracy).alias("e"))
    return row.select(F.posexplode("e").alias("decile", "edge")).select(
        F.col("decile").cast("int"), "edge")
