"""The nearest-neighbour search over many areas, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators import spatial as S
from rentlens.operators import walkscore as W


def _places(rng, n):
    """Made-up places: most in one dense town, some spread over two countries, a few far off."""
    town = rng.normal([51.5, -0.1], [0.02, 0.03], (n * 7 // 10, 2))
    country = rng.uniform([50.0, -5.0], [56.0, 2.0], (n * 29 // 100, 2))
    far = rng.uniform([-80.0, -180.0], [80.0, 180.0], (n - len(town) - len(country), 2))
    return np.concatenate([town, country, far]).tolist()


def _distances(lat, lon, poi_lat, poi_lon):
    p, q = np.radians(lat), np.radians(poi_lat)
    a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(poi_lon - lon) / 2) ** 2
    return 2 * 6371000.0 * np.arcsin(np.sqrt(np.minimum(a, 1)))


@pytest.mark.parametrize("radius", [None, 3000.0])
def test_nearest_over_many_areas(spark, monkeypatch, radius):
    monkeypatch.setattr(S, "AREA_ROWS", 20)
    monkeypatch.setattr(S, "PART_ROWS", 30)
    rng = np.random.default_rng(5)
    pois = [(i, *p) for i, p in enumerate(_places(rng, 1500))]
    pois += [(2000 + i, *pois[7][1:]) for i in range(60)]  # many at one place
    points = [(i, *p) for i, p in enumerate(_places(rng, 300) + [pois[7][1:]])]
    found = S.nearest(spark.createDataFrame(points, "pid long, lat double, lon double"),
                      spark.createDataFrame(pois, "poi_id long, poi_lat double, poi_lon double"), ["pid"], 4, radius_m=radius)
    near = {r["pid"]: [x["poi_id"] for x in r["near"]] for r in found.collect()}
    ids, lat, lon = np.array(pois).T
    for pid, *place in points:
        apart = _distances(*place, lat, lon)
        best = [int(ids[i]) for i in np.lexsort((ids, apart))[:4] if radius is None or apart[i] <= radius]
        assert near[pid] == best


def test_one_search_serves_every_category(spark, monkeypatch):
    monkeypatch.setattr(S, "AREA_ROWS", 20)
    rng = np.random.default_rng(6)
    kinds = {"park": 1, "shop": 5, "bank": 2}
    pois = [(i, ["park", "shop", "shop", "shop", None][i % 5] if i > 2 else "bank", *p) for i, p in enumerate(_places(rng, 900))]
    points = [(i, *p) for i, p in enumerate(_places(rng, 200))]
    found = S.nearest(spark.createDataFrame(points, "pid long, lat double, lon double"),
                      spark.createDataFrame(pois, "poi_id long, kind string, poi_lat double, poi_lon double"), ["pid"], kinds, by="kind")
    near = {r["pid"]: [(x["kind"], x["poi_id"]) for x in r["near"]] for r in found.collect()}
    assert found.count() == len(points)  # a point isn't copied for each category
    for pid, *place in points:
        best = []
        for kind in sorted(kinds):
            ids, lat, lon = np.array([(i, *p) for i, k, *p in pois if k == kind]).T
            best += [(kind, int(ids[i])) for i in np.lexsort((ids, _distances(*place, lat, lon)))[:kinds[kind]]]
        assert near[pid] == best


def test_dense_places_are_scored_without_a_row_for_each_pair(spark):
    # Made-up town with 3,000 shops within reach of every point.
    pois = spark.range(3000).select(F.col("id").alias("poi_id"), F.lit("r").alias("region"), F.lit("grocery").alias("category"),
                                    (51.5 + F.col("id") * 1e-6).alias("poi_lat"), F.lit(0.0).alias("poi_lon"))
    points = spark.range(50).select((51.5 + F.col("id") * 1e-5).alias("lat"), F.lit(0.0).alias("lon"))
    for k in (100, None):
        scores = W.score_points(points, pois, k)
        plan = scores._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "SortMergeJoin [_cy" not in plan
        assert [round(r["grocery"], 6) for r in scores.collect()] == [3.0] * 50


def test_neighbouring_areas_share_a_task():
    # Four areas of 10 points and 10 POIs each: two fit a task, all four don't. One with too many points stays alone.
    assert S._tasks(np.full(4, 10), np.full(4, 10), 50).tolist() == [0, 0, 2, 2]
    assert S._tasks(np.array([90, 1, 1, 1]), np.zeros(4, int), 50).tolist() == [0, 1, 2, 2]
