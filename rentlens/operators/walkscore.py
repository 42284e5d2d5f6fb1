"""Points of interest and walkability scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geo import MERCATOR_RADIUS_M, distance_decay
from rentlens.operators.spatial import nearest
from rentlens.schemas import CATEGORIES

# Accepted map tags (exact, case-sensitive).
SHOP_TAGS = ["convenience", "clothes", "supermarket", "books", "gift", "shoes", "toys",
             "greengrocer", "grocery"]
AMENITY_TAGS = ["bank", "school", "restaurant", "cafe", "library", "bar", "cinema", "park",
                "arts_center", "theatre"]
LEISURE_TAGS = ["park"]

# POI type -> walk-score category; arts_center is kept as a POI without a category.
POI_CATEGORIES = {
    "convenience": "grocery", "supermarket": "grocery", "greengrocer": "grocery", "grocery": "grocery",
    "restaurant": "restaurants", "bar": "restaurants", "clothes": "restaurants",
    "toys": "shopping", "shoes": "shopping", "gift": "shopping",
    "cafe": "coffee",
    "bank": "banks",
    "park": "parks",
    "school": "schools",
    "books": "books", "library": "books",
    "cinema": "entertainment", "theatre": "entertainment",
}
POI_TYPES = sorted(set(SHOP_TAGS) | set(AMENITY_TAGS) | set(LEISURE_TAGS))

# Weight of the i-th nearest POI of each category; the 23 weights sum to 15.
RANK_WEIGHTS = {
    "grocery": [3.0],
    "restaurants": [0.75, 0.45, 0.25, 0.25, 0.225, 0.225, 0.225, 0.225, 0.2, 0.2],
    "shopping": [0.5, 0.45, 0.4, 0.35, 0.3],
    "coffee": [1.25, 0.75],
    "banks": [1.0], "parks": [1.0], "schools": [1.0], "books": [1.0], "entertainment": [1.0],
}
# Weights of the simplified score that uses only the nearest POI per category.
NEAREST_WEIGHTS = {"grocery": 3.0, "restaurants": 3.0, "shopping": 2.0, "coffee": 2.0, "banks": 1.0,
                   "parks": 1.0, "schools": 1.0, "books": 1.0, "entertainment": 1.0}
SCORE_SCALE = 6.67
# From this distance on the decay is exactly 0 in double precision.
SCORE_RADIUS_M = 3003.0


def _lit_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else F.lit(v)]
    return F.create_map(*items)


def select_pois(features: DataFrame) -> DataFrame:
    """Features with an accepted tag; ``poi_type`` joins the three tags (NULL as a space)."""
    tagged = features.filter(F.col("shop").isin(SHOP_TAGS) | F.col("amenity").isin(AMENITY_TAGS)
                             | F.col("leisure").isin(LEISURE_TAGS))
    joined = F.concat(F.coalesce("amenity", F.lit(" ")), F.coalesce("shop", F.lit(" ")),
                      F.coalesce("leisure", F.lit(" ")))
    typed = tagged.withColumn("poi_type", F.regexp_replace(joined, r"^\s+|\s+$", ""))
    return typed.filter(F.col("poi_type").isin(POI_TYPES))


def group_amenities(poi_type) -> Column:
    c = F.col(poi_type) if isinstance(poi_type, str) else poi_type
    return F.try_element_at(_lit_map(POI_CATEGORIES), c)


def poi_centroid(features: DataFrame) -> DataFrame:
    """Adds ``lon``, ``lat``: points as they are; polygon area centroids (holes
    subtracted) and line length-weighted centroids computed in spherical Web
    Mercator and projected back. Degenerate shapes fall back to their first vertex.
    """
    R = MERCATOR_RADIUS_M
    g = features.withColumn("_rings", F.col("geometry.rings"))
    g = g.withColumn("_xy", F.expr(f"""transform(_rings, ring -> transform(ring, p -> named_struct(
        'x', {R} * radians(p[0]), 'y', {R} * ln(tan(pi() / 4 + radians(p[1]) / 2)))))"""))
    # Per ring, with vertices taken relative to the first one: twice the signed area (a2),
    # first moments (sx, sy), and the length and length-weighted midpoint sums of its path.
    cross = "((r[i].x - r[0].x) * (r[(i + 1) % size(r)].y - r[0].y) - (r[(i + 1) % size(r)].x - r[0].x) * (r[i].y - r[0].y))"
    seg = "IF(i = size(r) - 1, 0D, sqrt(pow(r[i + 1].x - r[i].x, 2) + pow(r[i + 1].y - r[i].y, 2)))"
    g = g.withColumn("_rs", F.expr(f"""transform(_xy, (r, k) -> named_struct(
        'k', k, 'x0', r[0].x, 'y0', r[0].y,
        'm', aggregate(sequence(0, size(r) - 1),
            named_struct('a2', 0D, 'sx', 0D, 'sy', 0D, 'len', 0D, 'lx', 0D, 'ly', 0D),
            (acc, i) -> named_struct(
                'a2', acc.a2 + {cross},
                'sx', acc.sx + (r[i].x + r[(i + 1) % size(r)].x - 2 * r[0].x) * {cross},
                'sy', acc.sy + (r[i].y + r[(i + 1) % size(r)].y - 2 * r[0].y) * {cross},
                'len', acc.len + {seg},
                'lx', acc.lx + {seg} * IF(i = size(r) - 1, 0D, (r[i].x + r[i + 1].x) / 2),
                'ly', acc.ly + {seg} * IF(i = size(r) - 1, 0D, (r[i].y + r[i + 1].y) / 2)))))"""))
    # Polygon: sum over rings of sign * |A| * C, C = first vertex + s / (3 a2); holes negative.
    g = g.withColumn("_poly", F.expr("""aggregate(_rs, named_struct('a', 0D, 'cx', 0D, 'cy', 0D), (acc, q) -> named_struct(
        'a', acc.a + IF(q.k = 0, 1D, -1D) * abs(q.m.a2) / 2,
        'cx', acc.cx + IF(q.m.a2 = 0, 0D, IF(q.k = 0, 1D, -1D) * abs(q.m.a2) / 2 * (q.x0 + q.m.sx / (3 * q.m.a2))),
        'cy', acc.cy + IF(q.m.a2 = 0, 0D, IF(q.k = 0, 1D, -1D) * abs(q.m.a2) / 2 * (q.y0 + q.m.sy / (3 * q.m.a2)))))"""))
    g = g.withColumn("_line", F.expr("_rs[0]"))
    first_lon = F.col("_rings")[0][0][0]
    first_lat = F.col("_rings")[0][0][1]
    t = F.col("geometry.type")
    use_poly = (t == "Polygon") & (F.col("_poly.a") > 0)
    use_line = (t != "Point") & ~use_poly & (F.col("_line.m.len") > 0)
    x = (F.when(use_poly, F.col("_poly.cx") / F.col("_poly.a"))
         .when(use_line, F.col("_line.m.lx") / F.col("_line.m.len")))
    y = (F.when(use_poly, F.col("_poly.cy") / F.col("_poly.a"))
         .when(use_line, F.col("_line.m.ly") / F.col("_line.m.len")))
    lon = F.when(x.isNotNull(), F.degrees(x / R)).otherwise(first_lon)
    lat = F.when(y.isNotNull(), F.degrees(2 * F.atan(F.exp(y / R)) - math.pi / 2)).otherwise(first_lat)
    return g.withColumn("lon", lon).withColumn("lat", lat).drop("_rings", "_xy", "_rs", "_poly", "_line")


def build_poi_table(features: DataFrame) -> DataFrame:
    """Tag filter, centroid, category and radians: one row per (poi_id, region)."""
    pois = poi_centroid(select_pois(features))
    return pois.select("poi_id", "region", "poi_type", group_amenities("poi_type").alias("category"),
                       "lon", "lat", F.radians("lon").alias("lon_rad"), F.radians("lat").alias("lat_rad"))


def poi_side(pois: DataFrame, swap_axes: bool = False) -> DataFrame:
    """POI table in the shape the distance joins expect (``poi_lat``, ``poi_lon``)."""
    lat, lon = ("lon", "lat") if swap_axes else ("lat", "lon")
    return pois.select("poi_id", "region", "category", F.col(lat).alias("poi_lat"), F.col(lon).alias("poi_lon"))


def point_side(points: DataFrame, lat: str = "latitude", lon: str = "longitude",
               swap_axes: bool = False) -> DataFrame:
    """Coordinates with both parts present; the scoring operators keep one row per
    coordinate, so each is scored once."""
    if swap_axes:
        lat, lon = lon, lat
    return (points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def _weighted(near: Column, weights: list[float]) -> Column:
    """Sum over POIs in order of distance: the i-th gets the i-th weight times the distance decay."""
    parts = F.zip_with(near, F.array(*map(F.lit, weights)), lambda poi, weight: weight * distance_decay(poi["distance_m"]))
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + F.coalesce(part, F.lit(0.0)))


def _with_total(scores: DataFrame, key: list[str]) -> DataFrame:
    total = sum((F.col(c) for c in CATEGORIES[1:]), F.col(CATEGORIES[0]))
    return scores.select(*key, *CATEGORIES, (total * SCORE_SCALE).alias("walk_score"))


def _category_scores(near: DataFrame, weights: dict) -> DataFrame:
    """Points with their ``near`` POIs: the weighted sum over each category's nearest, and the total."""
    def score(category: str) -> Column:
        mine = F.filter("near", lambda poi: poi["category"] == category)
        return _weighted(F.slice(mine, 1, len(weights[category])), weights[category]).alias(category)

    return _with_total(near.select("lat", "lon", *map(score, weights)), ["lat", "lon"])


def _near_by_category(points: DataFrame, pois: DataFrame, weights: dict, radius_m: float) -> DataFrame:
    """Distinct points with the nearest POIs of each category, as many as it has weights."""
    return nearest(points.dropDuplicates(["lat", "lon"]), pois, ["lat", "lon"], {c: len(w) for c, w in weights.items()},
                   ["poi_id", "region"], "category", radius_m, [])


def score_points(points: DataFrame, pois: DataFrame, k: int | None = 100,
                 radius_m: float = SCORE_RADIUS_M) -> DataFrame:
    """Walk score per distinct (lat, lon) of ``points`` from ``pois`` (``poi_side`` shape).

    Neighbours within ``radius_m`` are ranked by distance (ties by poi_id, region);
    with ``k`` only the k nearest count, otherwise each category is ranked on its
    own with no overall cap. The i-th nearest of a category gets that category's
    i-th weight times the distance decay; scores are 6.67 x the category sum.
    """
    if k is None:
        return _category_scores(_near_by_category(points, pois, RANK_WEIGHTS, radius_m), RANK_WEIGHTS)
    key = ["lat", "lon"]
    return _category_scores(nearest(points.dropDuplicates(key), pois, key, k, ["poi_id", "region"], radius_m=radius_m,
                                    keep=["category"]), RANK_WEIGHTS)


def score_nearest(points: DataFrame, pois: DataFrame, radius_m: float = SCORE_RADIUS_M) -> DataFrame:
    """Simplified score from the nearest POI of each category (weights 3,3,2,2,1,...)."""
    weights = {c: [w] for c, w in NEAREST_WEIGHTS.items()}
    return _category_scores(_near_by_category(points, pois, weights, radius_m), weights).select("lat", "lon", "walk_score")


def attach_scores(listings: DataFrame, scores: DataFrame, lat: str = "latitude", lon: str = "longitude",
                  swap_axes: bool = False) -> DataFrame:
    """Join coordinate scores back to every listing at that coordinate."""
    if swap_axes:
        lat, lon = lon, lat
    return listings.join(scores, (F.col(lat) == scores["lat"]) & (F.col(lon) == scores["lon"]), "inner") \
        .drop("lat", "lon")


def score_new(located: DataFrame, scored_ids: DataFrame, pois: DataFrame, k: int = 100) -> DataFrame:
    """Score documents for located listings whose id has no score yet.

    Returns ``id``, ``latitude``, ``longitude`` and a ``scores`` struct of the nine
    category scores and ``walk_score``.
    """
    todo = located.join(scored_ids, "id", "left_anti")
    scores = score_points(point_side(todo), pois, k)
    out = attach_scores(todo, scores)
    return out.select("id", "latitude", "longitude",
                      F.struct(*CATEGORIES, "walk_score").alias("scores"))
