"""Points of interest, nearest neighbours and walk scores of current listings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import comparables
from rentlens.operators import listings as L
from rentlens.operators import spatial as S
from rentlens.operators import walkscore as W
from rentlens.plans import common as C
from rentlens.schemas import CATEGORIES
from rentlens.session import path_exists, work_dir
from rentlens.sources.tables import read_table
from rentlens.plans.listings import PREPARED_SQL as _PREPARED_SQL


def poi_table(spark: SparkSession, root: str) -> DataFrame:
    return W.build_poi_table(read_table(spark, root, "map_features"))


def build_poi_table(spark: SparkSession, root: str) -> DataFrame:
    return poi_table(spark, root)


def _located(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Current listings with both coordinates, of ``docs`` or else the stored table."""
    docs = C.docs(spark, root) if docs is None else docs
    cur = L.current_listings(docs.select("id", "extraction_timestamp", "location"))
    return (cur.select("id", F.col("location.latitude").alias("latitude"),
                       F.col("location.longitude").alias("longitude"))
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def _knn_for_listings(spark, root, k, by=None, swap_axes=False):
    lat, lon = ("longitude", "latitude") if swap_axes else ("latitude", "longitude")
    points = _located(spark, root).select("id", F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    pois = W.poi_side(poi_table(spark, root), swap_axes)
    return S.knn_join(points, pois, ["id"], k, order=["poi_id", "region"], by=by)


def nearest_pois(spark: SparkSession, root: str, k: int = 100, swap_axes: bool = False) -> DataFrame:
    """The k nearest POIs of each current listing (exact, ties by poi_id then region)."""
    nn = _knn_for_listings(spark, root, k, swap_axes=swap_axes)
    return nn.select("id", F.col("rank").cast("int").alias("rank"), "poi_id", "category", "distance_m")


def nearest_pois_by_category(spark: SparkSession, root: str, swap_axes: bool = False) -> DataFrame:
    """Per listing and category, the nearest POIs up to that category's weight count."""
    ks = {c: len(w) for c, w in W.RANK_WEIGHTS.items()}
    nn = _knn_for_listings(spark, root, ks, by="category", swap_axes=swap_axes)
    return nn.select("id", "category", F.col("rank").cast("int").alias("rank"), "poi_id", "distance_m")


def comparable_rents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each current listing's monthly rent against its k nearest others with as many bedrooms."""
    rows = C.monthly(C.prepared(spark, root)).withColumnRenamed("monthly", "monthly_rent").select(
        "id", "bedrooms", "latitude", "longitude", "monthly_rent")
    return comparables.comparable_rents(rows.na.drop(subset=["latitude", "longitude"]), k)


def _scores(spark, root, k, swap_axes=False):
    located = _located(spark, root)
    points = W.point_side(located, swap_axes=swap_axes)
    pois = W.poi_side(poi_table(spark, root), swap_axes)
    scored = W.score_points(points, pois, k)
    return W.attach_scores(located, scored, swap_axes=swap_axes).select("id", *CATEGORIES, "walk_score")


def walk_scores(spark: SparkSession, root: str, k: int = 100, swap_axes: bool = False) -> DataFrame:
    """Walk score of every current listing with coordinates, from its k nearest POIs."""
    return _scores(spark, root, k, swap_axes)


def walk_scores_by_category(spark: SparkSession, root: str, swap_axes: bool = False) -> DataFrame:
    """Walk score with each category searched on its own (no overall neighbour cap)."""
    return _scores(spark, root, None, swap_axes)


def walk_score_nearest(spark: SparkSession, root: str, swap_axes: bool = False) -> DataFrame:
    located = _located(spark, root)
    points = W.point_side(located, swap_axes=swap_axes)
    pois = W.poi_side(poi_table(spark, root), swap_axes)
    scored = W.score_nearest(points, pois)
    return W.attach_scores(located, scored, swap_axes=swap_axes).select("id", "walk_score")


def rent_by_class_and_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly rent and computed walk score by price class and bedrooms."""
    prepared = C.prepared(spark, root)
    points = W.point_side(prepared)
    scored = W.score_points(points, W.poi_side(poi_table(spark, root)), 100)
    rows = prepared.join(scored.select("lat", "lon", "walk_score"),
                         (prepared["latitude"] == scored["lat"]) & (prepared["longitude"] == scored["lon"]),
                         "left")
    return rows.groupBy("price_category", "bedrooms").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("price") / 12.0).alias("mean_monthly"),
        F.avg("walk_score").alias("mean_walk_score"))


def score_new_listings(spark: SparkSession, root: str, store: str | None = None, at: float | None = None,
                       k: int = 100, docs: DataFrame | None = None) -> DataFrame:
    """Incremental scoring job: score listings the score store lacks and append them.

    ``store`` is an append-only folder of new score documents kept beside the stored
    ``walk_score_docs`` table; ids in either are never rescored, so a second run
    with the same inputs appends nothing. Returns the documents appended by this run.
    """
    store = store or work_dir(spark, "walk_score_store")
    at = float(at if at is not None else time.time())
    existing = read_table(spark, root, "walk_score_docs").select("id")
    appended = _appended_scores(spark, store)
    if appended is not None:
        existing = existing.unionByName(appended.select("id"))
    scored = W.score_new(_located(spark, root, docs), existing, W.poi_side(poi_table(spark, root)), k)
    scored = scored.withColumn("processing_timestamp", F.lit(at))
    scored.write.mode("append").parquet(store)
    return spark.read.parquet(store).filter(F.col("processing_timestamp") == at)


def _appended_scores(spark, store):
    return spark.read.parquet(store) if path_exists(spark, store) else None


# Reference SQL (DuckDB dialect): brute-force forms of the queries above, over all
# listing/POI pairs, used by the tests on small tables.
POI_TABLE_SQL = r"""
WITH tagged AS (
  SELECT poi_id, region, geometry,
         regexp_replace(coalesce(amenity, ' ') || coalesce(shop, ' ') || coalesce(leisure, ' '),
                        '^\s+|\s+$', '', 'g') AS poi_type
  FROM map_features
  WHERE shop IN ('convenience', 'clothes', 'supermarket', 'books', 'gift', 'shoes', 'toys',
                 'greengrocer', 'grocery')
     OR amenity IN ('bank', 'school', 'restaurant', 'cafe', 'library', 'bar', 'cinema', 'park',
                    'arts_center', 'theatre')
     OR leisure = 'park'),
kept AS (
  SELECT * FROM tagged WHERE poi_type IN ('convenience', 'clothes', 'supermarket', 'books', 'gift',
      'shoes', 'toys', 'greengrocer', 'grocery', 'bank', 'school', 'restaurant', 'cafe', 'library',
      'bar', 'cinema', 'park', 'arts_center', 'theatre')),
verts AS (
  SELECT poi_id, region, r.k, v.i, 6378137.0 * radians(v.p[1]) AS x,
         6378137.0 * ln(tan(pi() / 4 + radians(v.p[2]) / 2)) AS y
  FROM kept, unnest(geometry.rings) WITH ORDINALITY AS r(ring, k),
       unnest(r.ring) WITH ORDINALITY AS v(p, i)),
edges AS (
  SELECT poi_id, region, k, x, y,
         first_value(x) OVER w AS x0, first_value(y) OVER w AS y0,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS nx,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS ny,
         lead(x) OVER w IS NULL AS is_last
  FROM verts WINDOW w AS (PARTITION BY poi_id, region, k ORDER BY i)),
rings AS (
  SELECT poi_id, region, k, any_value(x0) x0, any_value(y0) y0,
         sum(((x - x0) * (ny - y0) - (nx - x0) * (y - y0))) AS a2,
         sum((x + nx - 2 * x0) * ((x - x0) * (ny - y0) - (nx - x0) * (y - y0))) AS sx,
         sum((y + ny - 2 * y0) * ((x - x0) * (ny - y0) - (nx - x0) * (y - y0))) AS sy,
         sum(CASE WHEN is_last THEN 0 ELSE sqrt((nx - x) ^ 2 + (ny - y) ^ 2) END) AS len,
         sum(CASE WHEN is_last THEN 0 ELSE sqrt((nx - x) ^ 2 + (ny - y) ^ 2) * (x + nx) / 2 END) AS lx,
         sum(CASE WHEN is_last THEN 0 ELSE sqrt((nx - x) ^ 2 + (ny - y) ^ 2) * (y + ny) / 2 END) AS ly
  FROM edges GROUP BY ALL),
shapes AS (
  SELECT poi_id, region,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * abs(a2) / 2) AS pa,
         sum(CASE WHEN a2 = 0 THEN 0 ELSE CASE WHEN k = 1 THEN 1 ELSE -1 END * abs(a2) / 2 * (x0 + sx / (3 * a2)) END) AS pcx,
         sum(CASE WHEN a2 = 0 THEN 0 ELSE CASE WHEN k = 1 THEN 1 ELSE -1 END * abs(a2) / 2 * (y0 + sy / (3 * a2)) END) AS pcy,
         max(CASE WHEN k = 1 THEN len END) AS len, max(CASE WHEN k = 1 THEN lx END) AS lx,
         max(CASE WHEN k = 1 THEN ly END) AS ly
  FROM rings GROUP BY ALL),
placed AS (
  SELECT kept.poi_id, kept.region, poi_type, geometry.type AS t, geometry.rings[1][1][1] AS lon1,
         geometry.rings[1][1][2] AS lat1, pa, pcx, pcy, len, lx, ly
  FROM kept JOIN shapes USING (poi_id, region)),
located AS (
  SELECT poi_id, region, poi_type,
    CASE WHEN t = 'Polygon' AND pa > 0 THEN degrees(pcx / pa / 6378137.0)
         WHEN t <> 'Point' AND len > 0 THEN degrees(lx / len / 6378137.0) ELSE lon1 END AS lon,
    CASE WHEN t = 'Polygon' AND pa > 0 THEN degrees(2 * atan(exp(pcy / pa / 6378137.0)) - pi() / 2)
         WHEN t <> 'Point' AND len > 0 THEN degrees(2 * atan(exp(ly / len / 6378137.0)) - pi() / 2)
         ELSE lat1 END AS lat
  FROM placed)
SELECT poi_id, region, poi_type,
  CASE WHEN poi_type IN ('convenience', 'supermarket', 'greengrocer', 'grocery') THEN 'grocery'
       WHEN poi_type IN ('restaurant', 'bar', 'clothes') THEN 'restaurants'
       WHEN poi_type IN ('toys', 'shoes', 'gift') THEN 'shopping'
       WHEN poi_type = 'cafe' THEN 'coffee' WHEN poi_type = 'bank' THEN 'banks'
       WHEN poi_type = 'park' THEN 'parks' WHEN poi_type = 'school' THEN 'schools'
       WHEN poi_type IN ('books', 'library') THEN 'books'
       WHEN poi_type IN ('cinema', 'theatre') THEN 'entertainment' END AS category,
  lon, lat, radians(lon) AS lon_rad, radians(lat) AS lat_rad
FROM located
"""

BUILD_POI_TABLE_SQL = POI_TABLE_SQL

LOCATED_SQL = """
SELECT id, location.latitude AS latitude, location.longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_timestamp DESC) AS rn
  FROM listing_docs) WHERE rn = 1 AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
"""

PAIRS_SQL = f"""
SELECT l.id, p.poi_id, p.region, p.category,
       2 * 6371000.0 * asin(sqrt(least(1.0,
         sin(radians(p.lat - l.latitude) / 2) ^ 2
         + cos(radians(l.latitude)) * cos(radians(p.lat)) * sin(radians(p.lon - l.longitude) / 2) ^ 2))) AS distance_m
FROM ({LOCATED_SQL}) l, ({POI_TABLE_SQL}) p
"""

NEAREST_POIS_SQL = f"""
SELECT id, rank::int AS rank, poi_id, category, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_m, poi_id, region) AS rank
  FROM ({PAIRS_SQL})) WHERE rank <= 100
"""

COMPARABLE_RENTS_SQL = f"""
WITH l AS (SELECT id, bedrooms, latitude AS lat, longitude AS lon, price / 12 AS rent FROM ({_PREPARED_SQL})
           WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
near AS (
  SELECT a.id, b.rent, 2 * 6371000.0 * asin(sqrt(least(1.0,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_m
  FROM l a JOIN l b ON a.bedrooms = b.bedrooms AND a.id <> b.id
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.id) <= 10),
c AS (SELECT id, count(*) AS n, max(distance_m) AS radius_m, median(rent) AS comparable_rent FROM near GROUP BY id)
SELECT id, bedrooms, rent AS monthly_rent, coalesce(n, 0)::int AS n_comparables, radius_m, comparable_rent,
       CASE WHEN comparable_rent <> 0 THEN 100 * (rent - comparable_rent) / comparable_rent END AS gap_pct
FROM l LEFT JOIN c USING (id)
"""

WEIGHTS_SQL = """
SELECT * FROM (VALUES ('grocery', 1, 3.0),
  ('restaurants', 1, .75), ('restaurants', 2, .45), ('restaurants', 3, .25), ('restaurants', 4, .25),
  ('restaurants', 5, .225), ('restaurants', 6, .225), ('restaurants', 7, .225), ('restaurants', 8, .225),
  ('restaurants', 9, .2), ('restaurants', 10, .2),
  ('shopping', 1, .5), ('shopping', 2, .45), ('shopping', 3, .4), ('shopping', 4, .35), ('shopping', 5, .3),
  ('coffee', 1, 1.25), ('coffee', 2, .75), ('banks', 1, 1.0), ('parks', 1, 1.0), ('schools', 1, 1.0),
  ('books', 1, 1.0), ('entertainment', 1, 1.0)) AS w(category, crank, weight)
"""


def _score_sql(neighbours: str) -> str:
    cats = ["grocery", "restaurants", "shopping", "coffee", "banks", "parks", "schools", "books",
            "entertainment"]
    sums = ", ".join(f"coalesce(sum(CASE WHEN n.category = '{c}' THEN weight * exp(-((distance_m / 800) ^ 5)) END), 0) AS {c}"
                     for c in cats)
    return f"""
SELECT l.id, {', '.join(cats)}, 6.67 * ({' + '.join(cats)}) AS walk_score FROM ({LOCATED_SQL}) l
LEFT JOIN (
  SELECT n.id, {sums}
  FROM (SELECT *, row_number() OVER (PARTITION BY id, category ORDER BY distance_m, poi_id, region) AS crank
        FROM ({neighbours}) WHERE category IS NOT NULL) n
  JOIN ({WEIGHTS_SQL}) w ON n.category = w.category AND n.crank = w.crank
  GROUP BY n.id) s USING (id)
""".replace("SELECT l.id, " + ", ".join(cats), "SELECT l.id, " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in cats)) \
   .replace(f"6.67 * ({' + '.join(cats)})", "6.67 * (" + " + ".join(f"coalesce({c}, 0)" for c in cats) + ")")


WALK_SCORES_SQL = _score_sql(f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_m, poi_id, region) AS rank
               FROM ({PAIRS_SQL})) WHERE rank <= 100""")

WALK_SCORES_BY_CATEGORY_SQL = _score_sql(PAIRS_SQL)

NEAREST_POIS_BY_CATEGORY_SQL = f"""
SELECT id, n.category, crank::int AS rank, poi_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY id, category ORDER BY distance_m, poi_id, region) AS crank
  FROM ({PAIRS_SQL}) WHERE category IS NOT NULL) n
JOIN (SELECT category, max(crank) AS k FROM ({WEIGHTS_SQL}) GROUP BY category) w
  ON n.category = w.category AND n.crank <= w.k
"""

WALK_SCORE_NEAREST_SQL = f"""
SELECT l.id, coalesce(6.67 * sum(w * exp(-((d / 800) ^ 5))), 0) AS walk_score
FROM ({LOCATED_SQL}) l LEFT JOIN (
  SELECT id, category, min(distance_m) AS d,
         CASE category WHEN 'grocery' THEN 3.0 WHEN 'restaurants' THEN 3.0 WHEN 'shopping' THEN 2.0
                       WHEN 'coffee' THEN 2.0 ELSE 1.0 END AS w
  FROM ({PAIRS_SQL}) WHERE category IS NOT NULL GROUP BY id, category) n USING (id)
GROUP BY l.id
"""

RENT_BY_CLASS_AND_BEDROOMS_SQL = f"""
SELECT p.price_category, p.bedrooms, count(*) AS n, avg(p.price / 12.0) AS mean_monthly,
       avg(s.walk_score) AS mean_walk_score
FROM ({_PREPARED_SQL}) p LEFT JOIN ({WALK_SCORES_SQL}) s USING (id)
GROUP BY p.price_category, p.bedrooms
"""
