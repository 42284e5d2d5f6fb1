"""Market, map and feature-table summaries read by the dashboard and research notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.time import parse_iso_utc
from rentlens.operators import listings as L
from rentlens.operators import market as M
from rentlens.plans import common as C
from rentlens.plans.listings import COMPLETE_FEATURES_SQL, COMPLETE_SNAPSHOT_SQL, CURRENT_LISTINGS_SQL, \
    FEATURE_TABLE_SQL, PREPARED_SQL

FEATURE_COLUMNS = ["price", "bedrooms", "bathrooms", "longitude", "latitude", "walk_score"]


def recent_listing_counts(spark: SparkSession, root: str, as_of: str = "2024-06-30 00:00:00") -> DataFrame:
    return M.listing_counts(C.complete_snapshot(spark, root), as_of, (8, 2))


def market_averages(spark: SparkSession, root: str) -> DataFrame:
    rows = C.complete_snapshot(spark, root)
    return rows.agg(F.avg(F.col("price") / 12.0).alias("mean_monthly"), F.avg("bedrooms").alias("mean_bedrooms"),
                    F.avg("bathrooms").alias("mean_bathrooms"))


def listing_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.value_counts(C.complete_snapshot(spark, root), ["bedrooms", "bathrooms", "update_reason"])


def price_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return M.histogram(C.monthly(C.complete_snapshot(spark, root)), "monthly", bins)


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.box_stats(C.monthly(C.complete_snapshot(spark, root)), "monthly", "bedrooms")


def hex_listing_density(spark: SparkSession, root: str, radius_m: float = 1000.0) -> DataFrame:
    return M.hex_density(C.complete_snapshot(spark, root), radius_m)


def hex_mean_price(spark: SparkSession, root: str, radius_m: float = 200.0) -> DataFrame:
    return M.hex_density(C.monthly(C.complete_snapshot(spark, root)), radius_m, "monthly")


def monthly_mean_price(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    kept = L.trim_zscore(C.prepared(spark, root).select("id", "price"), "price", threshold)
    dates = C.current(spark, root, ["listingUpdate"]).select(
        "id", parse_iso_utc("listingUpdate.listingUpdateDate", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$").alias("ts"))
    rows = kept.join(dates, "id").filter(F.col("ts").isNotNull())
    return M.calendar_counts(rows, "ts", "month", "price").select("month_end", "n", F.col("mean_price"))


def _reason_series(spark, root, reason, period):
    cur = C.current(spark, root, ["listingUpdate"])
    rows = cur.filter(F.col("listingUpdate.listingUpdateReason") == reason).select(
        parse_iso_utc("listingUpdate.listingUpdateDate", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$").alias("ts"))
    return M.calendar_counts(rows, "ts", period)


def monthly_new_listings(spark: SparkSession, root: str) -> DataFrame:
    return _reason_series(spark, root, "new", "month")


def weekly_price_reductions(spark: SparkSession, root: str) -> DataFrame:
    return _reason_series(spark, root, "price_reduced", "week")


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return M.describe(C.feature_table(spark, root), FEATURE_COLUMNS)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.null_counts(C.feature_table(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.correlation_matrix(C.feature_table(spark, root), FEATURE_COLUMNS)


def trend_lines(spark: SparkSession, root: str) -> DataFrame:
    pairs = [("price", "bathrooms"), ("price", "bedrooms"), ("price", "walk_score"), ("bathrooms", "bedrooms")]
    return M.trend_lines(C.feature_table(spark, root), pairs)


def price_deciles(spark: SparkSession, root: str) -> DataFrame:
    rows = C.complete_features(spark, root).select("id", "price")
    return M.quantile_bins(rows, "price", 10, "bin")


def approx_price_deciles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    return M.approx_deciles(C.complete_features(spark, root), "price", accuracy)


# Reference SQL (DuckDB dialect), used by the tests on small tables.
RECENT_LISTING_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE update_reason = 'new' AND first_visible > TIMESTAMP '2024-06-30' - INTERVAL 8 DAY
                              AND first_visible <= TIMESTAMP '2024-06-30') AS new_8d,
       count(*) FILTER (WHERE update_reason = 'new' AND first_visible > TIMESTAMP '2024-06-30' - INTERVAL 2 DAY
                              AND first_visible <= TIMESTAMP '2024-06-30') AS new_2d,
       count(*) AS total
FROM ({COMPLETE_SNAPSHOT_SQL})
"""

MARKET_AVERAGES_SQL = f"""
SELECT avg(price / 12.0) AS mean_monthly, avg(bedrooms) AS mean_bedrooms, avg(bathrooms) AS mean_bathrooms
FROM ({COMPLETE_SNAPSHOT_SQL})
"""

LISTING_VALUE_COUNTS_SQL = f"""
SELECT 'bedrooms' AS dimension, bedrooms::varchar AS value, count(*) AS n FROM ({COMPLETE_SNAPSHOT_SQL}) GROUP BY 1, 2
UNION ALL SELECT 'bathrooms', bathrooms::varchar, count(*) FROM ({COMPLETE_SNAPSHOT_SQL}) GROUP BY 1, 2
UNION ALL SELECT 'update_reason', update_reason, count(*) FROM ({COMPLETE_SNAPSHOT_SQL}) GROUP BY 1, 2
"""

PRICE_HISTOGRAM_SQL = f"""
WITH x AS (SELECT price / 12.0 AS x FROM ({COMPLETE_SNAPSHOT_SQL})),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
b AS (SELECT least(floor((x - lo) / ((hi - lo) / 20)), 19)::int AS bin, count(*) AS n FROM x, r GROUP BY 1)
SELECT g.bin::int AS bin, lo + g.bin * (hi - lo) / 20 AS lo,
       CASE WHEN g.bin = 19 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 20 END AS hi, coalesce(n, 0) AS n
FROM range(20) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
"""

PRICE_BOX_STATS_SQL = f"""
WITH x AS (SELECT bedrooms, price / 12.0 AS x FROM ({COMPLETE_SNAPSHOT_SQL})),
q AS (SELECT bedrooms, count(*) n, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) median,
             quantile_cont(x, 0.75) q3 FROM x GROUP BY 1),
w AS (SELECT q.*, (SELECT min(x) FROM x WHERE x.bedrooms = q.bedrooms AND x >= q1 - 1.5 * (q3 - q1)) wl,
             (SELECT max(x) FROM x WHERE x.bedrooms = q.bedrooms AND x <= q3 + 1.5 * (q3 - q1)) wh FROM q)
SELECT bedrooms, n, q1, median, q3, wl AS whisker_lo, wh AS whisker_hi,
       (SELECT count(*) FROM x WHERE x.bedrooms = w.bedrooms AND (x < wl OR x > wh)) AS n_outliers
FROM w
"""


def _hex_sql(radius: float, mean: bool) -> str:
    return f"""
WITH p AS (SELECT price / 12.0 AS monthly,
                  6378137.0 * radians(longitude) AS x,
                  6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y FROM ({COMPLETE_SNAPSHOT_SQL})),
f AS (SELECT monthly, (sqrt(3) / 3 * x - y / 3) / {radius} AS fq, (2.0 / 3 * y) / {radius} AS fr FROM p),
c AS (SELECT monthly, fq, fr, -fq - fr AS fs, round(fq) rq, round(fr) rr, round(-fq - fr) rs FROM f),
h AS (SELECT monthly,
        CASE WHEN abs(rq - fq) > abs(rr - fr) AND abs(rq - fq) > abs(rs - fs) THEN -rr - rs ELSE rq END AS q,
        CASE WHEN abs(rq - fq) > abs(rr - fr) AND abs(rq - fq) > abs(rs - fs) THEN rr
             WHEN abs(rr - fr) > abs(rs - fs) THEN -rq - rs ELSE rr END AS r FROM c)
SELECT q::bigint AS q, r::bigint AS r_axial, count(*) AS n{', avg(monthly) AS mean_monthly' if mean else ''}
FROM h GROUP BY 1, 2
"""


HEX_LISTING_DENSITY_SQL = _hex_sql(1000.0, False)
HEX_MEAN_PRICE_SQL = _hex_sql(200.0, True)

_UPDATE_TS = """CASE WHEN regexp_matches(listingUpdate.listingUpdateDate, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$')
  THEN try_strptime(listingUpdate.listingUpdateDate, '%Y-%m-%dT%H:%M:%SZ') END"""


def _calendar_sql(rows: str, period: str, mean: bool) -> str:
    if period == "month":
        label = "last_day(ts)"
        cal = "SELECT last_day(unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)))::date AS d FROM span"
    else:
        label = "(date_trunc('week', ts) + INTERVAL 6 DAY)::date"
        cal = "SELECT unnest(generate_series(a, b, INTERVAL 7 DAY))::date AS d FROM span"
    return f"""
WITH r AS (SELECT *, {label}::date AS d FROM ({rows}) WHERE ts IS NOT NULL),
g AS (SELECT d, count(*) n{', avg(price) m' if mean else ''} FROM r GROUP BY d),
span AS (SELECT min(d) a, max(d) b FROM g)
SELECT c.d AS {'month_end' if period == 'month' else 'week_end'}, coalesce(n, 0) AS n{', m AS mean_price' if mean else ''}
FROM ({cal}) c LEFT JOIN g USING (d)
"""


MONTHLY_MEAN_PRICE_SQL = _calendar_sql(f"""
SELECT p.price, {_UPDATE_TS} AS ts FROM ({PREPARED_SQL}) p,
  (SELECT avg(price) m, stddev_pop(price) s FROM ({PREPARED_SQL})) st, ({CURRENT_LISTINGS_SQL}) c
WHERE c.id = p.id AND (s = 0 OR abs(p.price - m) / s <= 3)""", "month", True)

MONTHLY_NEW_LISTINGS_SQL = _calendar_sql(f"""
SELECT {_UPDATE_TS} AS ts FROM ({CURRENT_LISTINGS_SQL}) WHERE listingUpdate.listingUpdateReason = 'new'""",
                                         "month", False)

WEEKLY_PRICE_REDUCTIONS_SQL = _calendar_sql(f"""
SELECT {_UPDATE_TS} AS ts FROM ({CURRENT_LISTINGS_SQL}) WHERE listingUpdate.listingUpdateReason = 'price_reduced'""",
                                            "week", False)

DESCRIBE_FEATURES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::double AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       max({c})::double AS max FROM ({FEATURE_TABLE_SQL})""" for c in FEATURE_COLUMNS)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM ({FEATURE_TABLE_SQL})"
    for c in ["id", "bedrooms", "bathrooms", "longitude", "latitude", "walk_score", "price", "price_category"])

CORRELATION_MATRIX_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS corr
FROM ({FEATURE_TABLE_SQL}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a in FEATURE_COLUMNS for b in FEATURE_COLUMNS)

TREND_LINES_SQL = " UNION ALL ".join(f"""
SELECT '{y}' AS y, '{x}' AS x, count(*) AS n,
       CASE WHEN var_pop({x}) > 0 THEN regr_slope({y}, {x}) END AS slope,
       CASE WHEN var_pop({x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept
FROM ({FEATURE_TABLE_SQL}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for y, x in [("price", "bathrooms"), ("price", "bedrooms"), ("price", "walk_score"), ("bathrooms", "bedrooms")])

PRICE_DECILES_SQL = f"""
WITH r AS (SELECT id, price FROM ({COMPLETE_FEATURES_SQL})),
e AS (SELECT list_sort(list_distinct([quantile_cont(price, 0.0), quantile_cont(price, 0.1), quantile_cont(price, 0.2),
        quantile_cont(price, 0.3), quantile_cont(price, 0.4), quantile_cont(price, 0.5), quantile_cont(price, 0.6),
        quantile_cont(price, 0.7), quantile_cont(price, 0.8), quantile_cont(price, 0.9),
        quantile_cont(price, 1.0)])) AS edges FROM r)
SELECT id, price, len(list_filter(edges[2:], lambda x: x < price))::int AS bin FROM r, e
"""
