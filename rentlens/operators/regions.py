"""District polygons: GeoJSON parsing, normalisation and point-in-polygon assignment.

Geometry is kept as nested arrays of [lon, lat] pairs (no geometry type is needed):
``polygons`` is an array of polygons, each an array of rings, outer ring first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

RING = ArrayType(ArrayType(DoubleType()))
POLYGON = ArrayType(RING)
MULTIPOLYGON = ArrayType(POLYGON)
# Cell size (degrees) of the grid that pairs points with candidate district boxes.
CELL_DEG = 0.05


def parse_geojson(df: DataFrame, col: str = "geojson") -> DataFrame:
    """Adds ``geometry_type`` and ``polygons``: a Polygon becomes a one-element list."""
    gtype = F.get_json_object(col, "$.geometry.type")
    coords = F.get_json_object(col, "$.geometry.coordinates")
    polygons = (F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON)))
                .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON)))
    return df.withColumn("geometry_type", gtype).withColumn("polygons", polygons)


def _ring_area_sql(ring: str) -> str:
    """Absolute planar shoelace area of a ring, vertices taken relative to the first."""
    return (f"abs(aggregate(sequence(0, size({ring}) - 1), 0D, (acc, i) -> acc + "
            f"(({ring}[i][0] - {ring}[0][0]) * ({ring}[(i + 1) % size({ring})][1] - {ring}[0][1]) - "
            f"({ring}[(i + 1) % size({ring})][0] - {ring}[0][0]) * ({ring}[i][1] - {ring}[0][1]))) / 2)")


def normalize(df: DataFrame) -> DataFrame:
    """Counts of polygons and rings, and planar area (outer rings minus holes)."""
    area = F.expr(f"""aggregate(polygons, 0D, (acc, poly) -> acc + {_ring_area_sql('poly[0]')}
        - aggregate(slice(poly, 2, size(poly)), 0D, (h, ring) -> h + {_ring_area_sql('ring')}))""")
    return df.select("boundary_id", "name", F.size("polygons").cast("int").alias("n_polygons"),
                     F.expr("aggregate(polygons, 0, (acc, p) -> acc + size(p))").cast("int").alias("n_rings"),
                     area.alias("area"), "polygons")


def to_geometry(df: DataFrame) -> DataFrame:
    """GeoJSON geometry struct of a normalised row: always a MultiPolygon."""
    return df.withColumn("geometry", F.struct(F.lit("MultiPolygon").alias("type"),
                                              F.col("polygons").alias("coordinates")))


def _inside_ring_sql(ring: str, x: str, y: str) -> str:
    """Even-odd ray casting: an edge toggles when it straddles y left of x... to the right."""
    a = f"{ring}[i]"
    b = f"{ring}[(i + 1) % size({ring})]"
    return (f"aggregate(sequence(0, size({ring}) - 1), false, (acc, i) -> acc != "
            f"((({a}[1] > {y}) != ({b}[1] > {y})) AND "
            f"({x} < ({b}[0] - {a}[0]) * ({y} - {a}[1]) / ({b}[1] - {a}[1]) + {a}[0])))")


def contains_sql(polygons: str = "polygons", x: str = "lon", y: str = "lat") -> str:
    return (f"exists({polygons}, poly -> {_inside_ring_sql('poly[0]', x, y)} AND NOT "
            f"exists(slice(poly, 2, size(poly)), hole -> {_inside_ring_sql('hole', x, y)}))")


def assign_region(points: DataFrame, districts: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """Smallest ``boundary_id`` of the districts containing each point.

    ``points``: ``id``, ``lat``, ``lon``. ``districts``: ``boundary_id``, ``polygons``.
    Each district's bounding box is expanded into the grid cells it covers and the
    points join on their own cell, so the exact test runs only on nearby shapes; the
    shapes themselves join last, one copy each.
    """
    box = districts.withColumn("_pts", F.flatten(F.flatten("polygons")))
    box = box.select("boundary_id",
                     F.floor(F.array_min(F.transform("_pts", lambda p: p[0])) / cell).cast("long").alias("_x0"),
                     F.floor(F.array_max(F.transform("_pts", lambda p: p[0])) / cell).cast("long").alias("_x1"),
                     F.floor(F.array_min(F.transform("_pts", lambda p: p[1])) / cell).cast("long").alias("_y0"),
                     F.floor(F.array_max(F.transform("_pts", lambda p: p[1])) / cell).cast("long").alias("_y1"))
    cells = (box.withColumn("_cx", F.explode(F.sequence("_x0", "_x1")))
             .withColumn("_cy", F.explode(F.sequence("_y0", "_y1"))).select("boundary_id", "_cx", "_cy"))
    pts = points.select("id", "lat", "lon", F.floor(F.col("lon") / cell).cast("long").alias("_cx"),
                        F.floor(F.col("lat") / cell).cast("long").alias("_cy"))
    near = pts.join(cells, ["_cx", "_cy"]).join(districts.select("boundary_id", "polygons"), "boundary_id")
    return near.filter(F.expr(contains_sql())).groupBy("id").agg(F.min("boundary_id").alias("boundary_id"))
