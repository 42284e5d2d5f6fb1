"""District boundaries: normalisation, listing assignment and per-district statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import regions as G
from rentlens.plans import common as C
from rentlens.session import work_dir
from rentlens.sources import sinks
from rentlens.sources.tables import read_table
from rentlens.plans.listings import FEATURE_TABLE_SQL as _FEATURE_TABLE_SQL


def districts(spark: SparkSession, root: str) -> DataFrame:
    return G.parse_geojson(read_table(spark, root, "boundaries"))


def normalize_boundaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalise every district to a MultiPolygon, write one GeoJSON Feature per line."""
    norm = G.normalize(districts(spark, root))
    out = out or work_dir(spark, "boundaries_geojson")
    sinks.write_geojson_lines(G.to_geometry(norm), out)
    return norm.drop("polygons")


def listing_regions(spark: SparkSession, root: str) -> DataFrame:
    cur = C.current(spark, root, ["location"])
    points = (cur.select("id", F.col("location.latitude").alias("lat"), F.col("location.longitude").alias("lon"))
              .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return G.assign_region(points, districts(spark, root).select("boundary_id", "polygons"))


def region_stats(spark: SparkSession, root: str) -> DataFrame:
    rows = C.feature_table(spark, root)
    points = rows.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    regions = G.assign_region(points, districts(spark, root).select("boundary_id", "polygons"))
    return rows.join(regions, "id").groupBy("boundary_id").agg(
        F.avg("price").alias("avg_price"), F.avg("walk_score").alias("mean_walk_score"),
        F.count(F.lit(1)).alias("property_count"))


# Reference SQL (DuckDB dialect), used by the tests on small tables.
_POLYGONS_SQL = """
SELECT boundary_id, name,
       CASE json_extract_string(geojson, '$.geometry.type')
            WHEN 'Polygon' THEN [json_extract(geojson, '$.geometry.coordinates')::DOUBLE[][][]]
            WHEN 'MultiPolygon' THEN json_extract(geojson, '$.geometry.coordinates')::DOUBLE[][][][] END AS polygons
FROM boundaries
"""

_RINGS_SQL = f"""
SELECT boundary_id, name, pg.k AS poly, rg.j AS ring, rg.r AS coords
FROM ({_POLYGONS_SQL}) b, unnest(b.polygons) WITH ORDINALITY AS pg(p, k), unnest(pg.p) WITH ORDINALITY AS rg(r, j)
"""

_EDGES_SQL = f"""
SELECT boundary_id, name, poly, ring, v.i, coords[v.i][1] AS x1, coords[v.i][2] AS y1,
       coords[(v.i % len(coords)) + 1][1] AS x2, coords[(v.i % len(coords)) + 1][2] AS y2,
       coords[1][1] AS x0, coords[1][2] AS y0
FROM ({_RINGS_SQL}), unnest(range(1, len(coords) + 1)) AS v(i)
"""

NORMALIZE_BOUNDARIES_SQL = f"""
WITH ra AS (SELECT boundary_id, name, poly, ring,
                   abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) / 2 AS a
            FROM ({_EDGES_SQL}) GROUP BY ALL)
SELECT b.boundary_id, b.name, len(b.polygons)::int AS n_polygons,
       list_sum(list_transform(b.polygons, lambda p: len(p)))::int AS n_rings,
       (SELECT sum(CASE WHEN ring = 1 THEN a ELSE -a END) FROM ra WHERE ra.boundary_id = b.boundary_id) AS area
FROM ({_POLYGONS_SQL}) b
"""

LISTING_REGIONS_SQL = f"""
WITH pts AS (SELECT id, location.latitude AS lat, location.longitude AS lon FROM (
               SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_timestamp DESC) AS rn
               FROM listing_docs) WHERE rn = 1 AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL),
inside AS (
  SELECT p.id, e.boundary_id, e.poly, e.ring,
         sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
                   AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1 AS hit
  FROM pts p JOIN ({_EDGES_SQL}) e ON true
  GROUP BY p.id, e.boundary_id, e.poly, e.ring),
poly AS (SELECT id, boundary_id, poly FROM inside GROUP BY ALL
         HAVING bool_or(ring = 1 AND hit) AND NOT bool_or(ring > 1 AND hit))
SELECT id, min(boundary_id) AS boundary_id FROM poly GROUP BY id
"""

REGION_STATS_SQL = f"""
SELECT r.boundary_id, avg(f.price) AS avg_price, avg(f.walk_score) AS mean_walk_score, count(*) AS property_count
FROM ({_FEATURE_TABLE_SQL}) f JOIN ({LISTING_REGIONS_SQL}) r USING (id)
GROUP BY r.boundary_id
"""
