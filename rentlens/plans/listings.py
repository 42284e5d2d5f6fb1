"""Listing-store queries: current versions, prices, text, trims and feature tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import listings as L
from rentlens.operators import upkeep
from rentlens.plans import common as C
from rentlens.sources import sinks
from rentlens.sources.tables import read_table
from rentlens.session import work_dir


def latest_listing_per_id(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_summary(C.current(spark, root, ["bedrooms", "bathrooms", "price", "listingUpdate"]))


def distinct_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    # A stored write is identified by (id, extraction_timestamp): equal pairs are copies.
    return L.dedupe_rows(C.docs(spark, root).select("id", "extraction_timestamp"),
                         key=["id", "extraction_timestamp"])


def annual_rent(spark: SparkSession, root: str) -> DataFrame:
    return L.annual_rent(C.current(spark, root, ["price"]))


def listing_text(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_text(C.current(spark, root, L.TEXT_COLS))


def prepare_listings(spark: SparkSession, root: str) -> DataFrame:
    return C.prepared(spark, root)


def trim_fixed_limits(spark: SparkSession, root: str, max_bedrooms: float = 50,
                      max_bathrooms: float = 18, max_price: float = 1_000_000) -> DataFrame:
    cur = C.current(spark, root, ["bedrooms", "bathrooms", "price"])
    flat = L.with_annual_price(cur, "price").select("id", "bedrooms", "bathrooms", "price")
    return L.trim_fixed(flat, max_bedrooms, max_bathrooms, max_price)


def trim_price_zscore(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    return L.trim_zscore(C.prepared(spark, root).select("id", "price"), "price", threshold)


def latest_walk_scores(spark: SparkSession, root: str) -> DataFrame:
    return C.scores_flat(spark, root)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return C.feature_table(spark, root, require_rows=True)


def research_table(spark: SparkSession, root: str) -> DataFrame:
    cur = C.current(spark, root, L.FLAT_COLS + L.TEXT_COLS)
    return L.research_table(cur, read_table(spark, root, "walk_score_docs"))


def listings_in_rent_range(spark: SparkSession, root: str, lo: float | None = 500,
                           hi: float | None = 2500) -> DataFrame:
    rows = C.monthly(C.complete_features(spark, root))
    return L.filter_price_range(rows, lo, hi, "monthly").select("id", "monthly")


def price_colour_scale(spark: SparkSession, root: str, top: int = 255) -> DataFrame:
    rows = C.monthly(C.complete_features(spark, root)).select("id", "monthly")
    return L.scale_to_max(rows, "monthly", top, "colour")


def sample_listings(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return L.sample_rows(C.docs(spark, root).select("id").distinct(), "id", n, seed)


def recent_listings(spark: SparkSession, root: str, as_of: str = "2024-06-30 12:00:00",
                    hours: float = 12) -> DataFrame:
    return L.recent_rows(C.docs(spark, root).select("id", "extraction_timestamp"),
                         "extraction_timestamp", as_of, hours, epoch=True)


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price history: each change of a listing's advertised rent, over all stored documents."""
    return L.price_changes(C.docs(spark, root))


def update_current_listings(spark: SparkSession, root: str, table: str | None = None, first: str = "2024-06-24",
                            last: str = "2024-07-01") -> DataFrame:
    """Keep the stored table of current listings by one run for each midnight from ``first`` to ``last``."""
    table = table or work_dir(spark, "current_listings")
    day, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    while day <= end:
        upkeep.merge_new_documents(spark, C.docs(spark, root), table, f"{day} 00:00:00")
        day += dt.timedelta(days=1)
    return upkeep.current_table(spark, table)


def write_dashboard_snapshot(spark: SparkSession, root: str, out_root: str | None = None,
                             at=None) -> DataFrame:
    """Write the dashboard snapshot under a timestamped folder and read it back."""
    out_root = out_root or work_dir(spark, "dashboard_snapshot")
    path = sinks.write_parquet_snapshot(C.snapshot(spark, root), out_root, at)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests to check
# the queries above on small data. Each statement states what its query returns.
CURRENT_LISTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_timestamp DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_versions
  FROM listing_docs) WHERE rn = 1
"""

ANNUAL_EXPR_SQL = """
CASE WHEN price.frequency = 'monthly' THEN amt * 12.0
     WHEN price.frequency = 'weekly' THEN (amt / 7.0) * 365.0
     WHEN price.frequency = 'daily' THEN amt * 365.0
     WHEN price.frequency = 'quarterly' THEN amt * 4.0
     ELSE amt END
"""

LATEST_LISTING_PER_ID_SQL = f"""
SELECT id, extraction_timestamp, bedrooms, bathrooms,
       CASE WHEN isnan(price.amount) THEN NULL ELSE price.amount END AS price_amount,
       price.frequency AS price_frequency, listingUpdate.listingUpdateReason AS update_reason,
       n_versions
FROM ({CURRENT_LISTINGS_SQL})
"""

DISTINCT_LISTING_ROWS_SQL = """
SELECT id, extraction_timestamp, count(*) AS copies FROM listing_docs GROUP BY ALL
"""

ANNUAL_RENT_SQL = f"""
SELECT id, amt AS amount, price.frequency AS frequency, {ANNUAL_EXPR_SQL} AS annual
FROM (SELECT *, CASE WHEN isnan(price.amount) THEN NULL ELSE price.amount END AS amt
      FROM ({CURRENT_LISTINGS_SQL}))
"""

LISTING_TEXT_SQL = f"""
SELECT id, coalesce(array_to_string(list_filter(feature_list, lambda x: x IS NOT NULL), ', '), '')
           || ' , ' || summary AS text
FROM ({CURRENT_LISTINGS_SQL})
"""

FLAT_LISTINGS_SQL = f"""
SELECT id, bedrooms, bathrooms, location.longitude AS longitude, location.latitude AS latitude,
       {ANNUAL_EXPR_SQL} AS price,
       coalesce(commercial::int, 0) AS commercial, coalesce(development::int, 0) AS development,
       coalesce(students::int, 0) AS students,
       listingUpdate.listingUpdateReason AS update_reason,
       CASE WHEN regexp_matches(firstVisibleDate, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z$')
            THEN try_strptime(replace(firstVisibleDate, 'Z', ''), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
       END AS first_visible,
       coalesce(array_to_string(list_filter(feature_list, lambda x: x IS NOT NULL), ', '), '')
           || ' , ' || summary AS text
FROM (SELECT *, CASE WHEN isnan(price.amount) THEN NULL ELSE price.amount END AS amt
      FROM ({CURRENT_LISTINGS_SQL}))
"""

PREPARED_SQL = f"""
SELECT f.*, CASE WHEN price < 8000 THEN 'Cheap' WHEN price < 20000 THEN 'Average'
                 WHEN price IS NOT NULL THEN 'Expensive' END AS price_category
FROM ({FLAT_LISTINGS_SQL}) f,
     (SELECT quantile_cont(price, 0.99) cp, quantile_cont(bedrooms, 0.99) cb,
             quantile_cont(bathrooms, 0.99) cba FROM ({FLAT_LISTINGS_SQL})) q
WHERE price <= cp AND bedrooms <= cb AND bathrooms <= cba
"""

PREPARE_LISTINGS_SQL = f"""
SELECT id, bedrooms, bathrooms, longitude, latitude, price, price_category, commercial,
       development, students, update_reason, first_visible FROM ({PREPARED_SQL})
"""

TRIM_FIXED_LIMITS_SQL = f"""
SELECT id, bedrooms, bathrooms, annual AS price FROM ({ANNUAL_RENT_SQL}) a
JOIN ({CURRENT_LISTINGS_SQL}) c USING (id)
WHERE bedrooms < 50 AND bathrooms < 18 AND annual < 1000000
"""

TRIM_PRICE_ZSCORE_SQL = f"""
SELECT id, price FROM ({PREPARED_SQL}),
     (SELECT avg(price) m, stddev_pop(price) s FROM ({PREPARED_SQL}))
WHERE s = 0 OR abs(price - m) / s <= 3
"""

LATEST_SCORES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC,
                               scores.walk_score DESC NULLS LAST) rn
  FROM walk_score_docs) WHERE rn = 1
"""

LATEST_WALK_SCORES_SQL = f"""
SELECT id, trunc(scores.walk_score)::int AS walk_score, scores.walk_score AS walk_score_raw
FROM ({LATEST_SCORES_SQL})
"""

FEATURE_TABLE_SQL = f"""
SELECT p.id, bedrooms, bathrooms, longitude, latitude, s.walk_score, price, price_category
FROM ({PREPARED_SQL}) p LEFT JOIN ({LATEST_WALK_SCORES_SQL}) s USING (id)
"""

BUILD_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL

RESEARCH_TABLE_SQL = f"""
SELECT f.id, bedrooms, bathrooms, latitude, longitude, price, text, commercial, development,
       students, s.scores.grocery AS grocery, s.scores.restaurants AS restaurants,
       s.scores.shopping AS shopping, s.scores.coffee AS coffee, s.scores.banks AS banks,
       s.scores.parks AS parks, s.scores.schools AS schools, s.scores.books AS books,
       s.scores.entertainment AS entertainment, s.scores.walk_score AS walk_score
FROM ({FLAT_LISTINGS_SQL}) f JOIN ({LATEST_SCORES_SQL}) s USING (id)
WHERE s.scores IS NOT NULL
"""

COMPLETE_FEATURES_SQL = f"""
SELECT * FROM ({FEATURE_TABLE_SQL})
WHERE COLUMNS(*) IS NOT NULL
"""

LISTINGS_IN_RENT_RANGE_SQL = f"""
SELECT id, price / 12.0 AS monthly FROM ({COMPLETE_FEATURES_SQL})
WHERE price / 12.0 BETWEEN 500 AND 2500
"""

PRICE_COLOUR_SCALE_SQL = f"""
SELECT id, price / 12.0 AS monthly, trunc(price / 12.0 / max(price / 12.0) OVER () * 255)::int AS colour
FROM ({COMPLETE_FEATURES_SQL})
"""

RECENT_LISTINGS_SQL = """
SELECT id, extraction_timestamp FROM listing_docs
WHERE extraction_timestamp > epoch(TIMESTAMP '2024-06-30 12:00:00') - 12 * 3600
  AND extraction_timestamp <= epoch(TIMESTAMP '2024-06-30 12:00:00')
"""

SNAPSHOT_SQL = f"""
SELECT p.id, price, first_visible, bedrooms, bathrooms, text, longitude, latitude, price_category,
       update_reason, s.walk_score
FROM ({PREPARED_SQL}) p LEFT JOIN ({LATEST_WALK_SCORES_SQL}) s USING (id)
"""

WRITE_DASHBOARD_SNAPSHOT_SQL = SNAPSHOT_SQL

COMPLETE_SNAPSHOT_SQL = f"""
SELECT * FROM ({SNAPSHOT_SQL}) WHERE COLUMNS(*) IS NOT NULL
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT id, extraction_timestamp AS ts, {ANNUAL_EXPR_SQL} AS price
           FROM (SELECT *, CASE WHEN isnan(price.amount) THEN NULL ELSE price.amount END AS amt FROM listing_docs)),
p AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY ts) AS prev FROM d WHERE price IS NOT NULL),
r AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS since FROM p WHERE prev IS DISTINCT FROM price)
SELECT id, ts AS changed_at, prev AS old_price, price AS new_price,
       CASE WHEN prev <> 0 THEN 100 * (price - prev) / prev END AS change_pct, (ts - since) / 86400.0 AS days_held
FROM r WHERE prev IS NOT NULL
"""

UPDATE_CURRENT_LISTINGS_SQL = f"""
SELECT id, arg_max(r, ts).bedrooms AS bedrooms, arg_max(r, ts).bathrooms AS bathrooms, arg_max(r, ts).rent AS annual_rent,
       arg_min(r, ts).rent AS first_annual_rent, min(ts) AS first_stored, max(ts) AS last_stored,
       count(DISTINCT ts) AS n_documents,
       greatest(TIMESTAMP '2024-06-24', date_trunc('day', make_timestamp((max(ts) * 1e6)::bigint - 1)) + INTERVAL 1 DAY)
         AS written_at
FROM (SELECT id, extraction_timestamp AS ts, {{'bedrooms': bedrooms, 'bathrooms': bathrooms, 'rent': {ANNUAL_EXPR_SQL}}} AS r
      FROM (SELECT *, CASE WHEN isnan(price.amount) THEN NULL ELSE price.amount END AS amt FROM listing_docs)
      WHERE extraction_timestamp <= epoch(TIMESTAMP '2024-07-01'))
GROUP BY id
"""
