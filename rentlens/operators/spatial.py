"""Distance joins without cross products: a latitude/longitude grid equi-join.

Latitude is cut into rows at least ``r`` high, and every row into longitude cells
at least as wide as ``r`` reaches there, so a place near a pole widens only its own
row. The points of interest are copied into the cells around their own in the three
rows they can reach: any pair within ``r`` shares a cell key and meets in an ordinary
equi-join. Longitude cells wrap at 180 degrees.

The exact k-nearest-neighbour search cuts the POIs into small areas of about equally many.
A task gets the points of as many neighbouring areas as it can take, with the POIs they
can reach: small areas tell closely which POIs those are, and the more of them share a
task, the fewer POIs are copied to several. Only a bounded sample, and the counts and
extent of each area, reach the driver.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.geo import EARTH_RADIUS_M, haversine_m
from rentlens.session import cut_lineage, ship_by_value

#: POIs in an area of the nearest-neighbour search, and neighbours that a task looks for at once.
AREA_ROWS = 400
PART_ROWS = 800_000
#: Rounding errors allowed between straight distances on the unit sphere: less than 0.01 mm.
SLACK = 1e-12


def _row_cells(row: Column, dlat: float, radius_m: float) -> Column:
    """Number of longitude cells in a latitude row: each at least as wide as the radius reaches."""
    angle = radius_m / EARTH_RADIUS_M
    edge = F.radians(F.greatest(F.abs(row * dlat - 90.0), F.abs((row + 1) * dlat - 90.0)))
    reach = F.degrees(F.asin(math.sin(min(angle, math.pi / 2)) / F.cos(edge)))
    cells = F.floor(360.0 / (reach * (1 + 1e-9)))
    # Where the radius spans the pole, or fewer than three cells fit, the row is one cell.
    return F.when((edge + angle < math.pi / 2 - 1e-9) & (cells >= 3), cells).otherwise(F.lit(1)).cast("bigint")


def _lon_cell(lon: str, n: Column) -> Column:
    return F.pmod(F.floor((F.col(lon) + 180.0) / 360.0 * n), n)


def radius_join(points: DataFrame, pois: DataFrame, radius_m: float, on: list[str] | tuple = (),
                lat: str = "lat", lon: str = "lon") -> DataFrame:
    """All (point, POI) pairs within ``radius_m`` metres, with ``distance_m``.

    ``points`` has ``lat``, ``lon`` and its key columns; ``pois`` has ``poi_lat``,
    ``poi_lon`` and its own columns. ``on`` adds equality keys (e.g. category).
    Coordinates off the globe are legal and simply find nothing near them.
    """
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9)
    n = _row_cells(F.col("_cy"), dlat, radius_m)
    p = points.withColumn("_cy", F.floor((F.col(lat) + 90.0) / dlat)).withColumn("_cx", _lon_cell(lon, n))
    own = F.floor((F.col("poi_lat") + 90.0) / dlat)
    q = pois.withColumn("_cy", F.explode(F.array(own - 1, own, own + 1))).withColumn("_n", n)
    cell = _lon_cell("poi_lon", F.col("_n"))
    around = F.array(*[F.pmod(cell + shift, F.col("_n")) for shift in (-1, 0, 1)])
    q = q.withColumn("_cx", F.explode(F.array_distinct(around))).drop("_n")
    d = haversine_m(lat, lon, "poi_lat", "poi_lon")
    return (p.join(q, ["_cy", "_cx", *on], "inner").withColumn("distance_m", d)
            .filter(F.col("distance_m") <= radius_m).drop("_cy", "_cx"))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition the point side on its key over all cores (a few tasks per core).

    A small distinct point set would otherwise sit in one partition after its
    deduplication, leaving the whole candidate join and sort to a single task.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


def _unit(lat, lon) -> np.ndarray:
    """Places in degrees as points on the unit sphere; those off the globe become NaN."""
    lat, lon = (np.asarray(part, float) for part in (lat, lon))
    p, q = np.radians(np.where(np.abs(lat) <= 90, lat, np.nan)), np.radians(np.where(np.isfinite(lon), lon, np.nan))
    return np.stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)], axis=1)


def _halve(places: np.ndarray, depth: int, node: int, axes: np.ndarray, cuts: np.ndarray) -> None:
    """Cut ``places`` in two along their longest side, ``depth`` times over, into the heap ``axes``, ``cuts``."""
    if depth == 0 or len(places) == 0:
        return
    axis = int(np.argmax(np.ptp(places, axis=0)))
    values = np.sort(places[:, axis])
    cut = values[len(values) // 2]
    if cut == values[-1]:
        lower = values[values < cut]
        cut = lower[-1] if len(lower) else np.inf
    axes[node], cuts[node] = axis, cut
    for side, part in enumerate([places[:, axis] <= cut, places[:, axis] > cut]):
        _halve(places[part], depth - 1, 2 * node + 1 + side, axes, cuts)


def _areas(sample: pd.DataFrame, count: int, area_rows: int) -> tuple:
    """Cuts that give areas of about ``area_rows`` of ``count`` POIs: their depth, axes and values."""
    places = _unit(sample["poi_lat"], sample["poi_lon"])
    depth = max(0, math.ceil(math.log2(max(1, min(count / area_rows, len(places) / 8)))))
    axes, cuts = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
    _halve(places, depth, 0, axes, cuts)
    return depth, axes, cuts


def _area_of(depth: int, axes: np.ndarray, cuts: np.ndarray):
    """A column function: the area in which a place lies."""
    def area(lat: pd.Series, lon: pd.Series) -> pd.Series:
        places, node = _unit(lat, lon), np.zeros(len(lat), int)
        for _ in range(depth):
            node = 2 * node + 1 + (places[np.arange(len(node)), axes[node]] > cuts[node])
        return pd.Series(node - (2 ** depth - 1))
    return F.pandas_udf(area, "int")


def _gap(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Straight distance from each place to each box."""
    off = np.maximum(np.maximum(low - places[:, None], places[:, None] - high), 0)
    return np.sqrt((off ** 2).sum(axis=2))


def _tasks(points: np.ndarray, pois: np.ndarray, most: int) -> np.ndarray:
    """The first of the areas that share a task with each: neighbours with up to ``most`` points and POIs together."""
    rows, task, width = points + pois, np.arange(len(points)), 2
    while width <= len(task):
        shared = np.repeat(rows.reshape(-1, width).sum(axis=1) <= most, width)
        task, width = np.where(shared, np.arange(len(task)) // width * width, task), 2 * width
    return task


def _of_group(points: pa.Table, places: np.ndarray, group: int) -> np.ndarray:
    """Which points look for POIs of a group: those of the same group, or all where points have none. None off the globe."""
    wanted = np.isfinite(places).all(axis=1)
    return np.flatnonzero(wanted & (np.asarray(points["_group"]) == group) if "_group" in points.column_names else wanted)


def _close_together(area: np.ndarray) -> list[np.ndarray]:
    """The places of points, up to 500 of one area at a time."""
    order = np.argsort(area, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(area[order])) + 1)
    return [part[start:start + 500] for part in parts for start in range(0, len(part), 500)]


def _enough(some: np.ndarray, low: np.ndarray, high: np.ndarray, n: np.ndarray, need: int) -> np.ndarray:
    """The closest boxes that together hold ``need`` POIs, or all."""
    middle = some.mean(axis=0)
    farthest = (np.maximum(np.abs(low - middle), np.abs(high - middle)) ** 2).sum(axis=1)
    order = np.argsort(farthest)
    return order[:np.searchsorted(np.cumsum(n[order]), need) + 1]


def _reached(boxes: dict, radius: float):
    """For the points of one task: the areas that can hold some of their nearest POIs, group by group."""
    def reached(points: pa.Table) -> pa.Table:
        task, part = points["_task"][0].as_py(), points["_part"][0].as_py()
        every, own, found = _unit(points["_lat"], points["_lon"]), np.asarray(points["_area"]), []
        for group, (areas, low, high, n, need) in boxes.items():
            mine, hit = _of_group(points, every, group), np.zeros(len(areas), bool)
            for near in _close_together(own[mine]):
                some = every[mine[near]]
                enough = _enough(some, low, high, n, need)
                sides = np.maximum(np.abs(some[:, None] - low[enough]), np.abs(some[:, None] - high[enough]))
                bound = np.minimum(np.sqrt((sides ** 2).sum(axis=2)).max(axis=1), radius) + SLACK
                off = np.maximum(np.maximum(low - some.max(axis=0), some.min(axis=0) - high), 0)
                close = np.flatnonzero(~hit & ((off ** 2).sum(axis=1) <= bound.max() ** 2))  # can be near to any of them
                hit[close] = (_gap(some, low[close], high[close]) <= bound[:, None]).any(axis=0)
            found.append((np.full(hit.sum(), group), areas[hit]))
        groups, hits = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        return pa.table({"_task": pa.array(np.full(len(hits), task), pa.int32()), "_part": pa.array(np.full(len(hits), part), pa.int32()),
                         "_group": pa.array(groups, pa.int32()), "_from": pa.array(hits, pa.int32())})
    return reached


def _search(key: list[str], order: list[str], kept: list[str], names: dict, limits: dict, radius_m: float | None):
    """For the points of one task and all POIs they can reach: each point with its nearest POIs, in order.

    ``names`` maps the column that tells the groups, if it is wanted, to their names.
    """
    radius = _straight(radius_m)

    def of_group(places: np.ndarray, own: np.ndarray, others: np.ndarray, area: np.ndarray, limit: int) -> tuple:
        """Pairs that include each place's ``limit`` nearest."""
        members = np.argsort(area, kind="stable")
        first = np.flatnonzero(np.diff(area[members], prepend=-1))
        n, low, high = np.diff([*first, len(area)]), *(f.reduceat(others[members], first) for f in (np.minimum, np.maximum))
        picked = [(np.empty(0, int), np.empty(0, int))]

        def of_areas(chosen: np.ndarray) -> np.ndarray:
            return np.concatenate([members[first[c]:first[c] + n[c]] for c in chosen] or [np.empty(0, int)])

        def farther(some: np.ndarray, m: np.ndarray, bound: np.ndarray) -> tuple:
            """Squared distances to some POIs, and how far the nearest can be now that these are known."""
            apart = sum((some[:, axis, None] - others[m, axis]) ** 2 for axis in range(3))
            if len(m) >= limit:
                bound = np.minimum(bound, np.sqrt(np.partition(apart, limit - 1, axis=1)[:, limit - 1]) + SLACK)
            return apart, bound

        for near in _close_together(own):
            some, bound = places[near], np.full(len(near), radius + SLACK)
            _, bound = farther(some, of_areas(_enough(some, low, high, n, limit)), bound)
            m = of_areas(np.flatnonzero((_gap(some, low, high) <= bound[:, None]).any(axis=0)))
            step = max(1, 2_000_000 // max(1, len(m)))
            for start in range(0, len(some), step):
                apart, least = farther(some[start:start + step], m, bound[start:start + step])
                i, j = np.nonzero(apart <= least[:, None] ** 2)
                picked.append((near[start + i], m[j]))
        return tuple(np.concatenate([p[side] for p in picked]) for side in (0, 1))

    def search(points: pa.Table, pois: pa.Table) -> pa.Table:
        pois = pois.take(pc.sort_indices(pois, sort_keys=[(c, "ascending") for c in order], null_placement="at_start"))
        lat, lon = (np.asarray(points[c], float) for c in ("_lat", "_lon"))
        poi_lat, poi_lon = (np.asarray(pois[c], float) for c in ("poi_lat", "poi_lon"))
        places, others = _unit(lat, lon), _unit(poi_lat, poi_lon)
        area, group, own = np.asarray(pois["_from"]), np.asarray(pois["_group"]), np.asarray(points["_area"])
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for g in np.unique(group).tolist():
            mine, theirs = _of_group(points, places, g), np.flatnonzero(group == g)
            i, j = of_group(places[mine], own[mine], others[theirs], area[theirs], limits[g])
            i, j = mine[i], theirs[j]
            p, q = np.radians(lat[i]), np.radians(poi_lat[j])
            a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin((np.radians(poi_lon[j]) - np.radians(lon[i])) / 2) ** 2
            distance = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
            if radius_m is not None:
                i, j, distance = (part[distance <= radius_m] for part in (i, j, distance))
            ranked = np.lexsort((j, distance, i))
            i, j, distance = i[ranked], j[ranked], distance[ranked]
            first = np.arange(len(i)) - np.searchsorted(i, i) < limits[g]
            found.append((i[first], j[first], distance[first]))
        i, j, distance = (np.concatenate([f[part] for f in found]) for part in range(3))
        by_point = np.argsort(i, kind="stable")
        i, j, distance = i[by_point], j[by_point], distance[by_point]
        ends = np.searchsorted(i, np.arange(len(places) + 1))
        near = pois.select(kept).take(pa.array(j))
        columns = {"distance_m": pa.array(distance), **{c: near[c].combine_chunks() for c in kept},
                   **{c: pa.array(known).take(pa.array(group[j])) for c, known in names.items()}}
        near = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))
        return pa.table({**{c: points[c] for c in key}, "near": near})
    return search


def _straight(radius_m: float | None) -> float:
    """The straight distance on the unit sphere that a great-circle distance spans."""
    return 2.0 if radius_m is None else 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)


def nearest(points: DataFrame, pois: DataFrame, key: list[str], k: int | dict, order: list[str] = ("poi_id",),
            by: str | None = None, radius_m: float | None = None, keep: list[str] | None = None) -> DataFrame:
    """Every point with ``near``: its exact k nearest POIs, by distance then ``order``, as an array.

    ``points``: ``key...``, ``lat``, ``lon``, one row per key. ``pois``: ``poi_lat``, ``poi_lon``
    and the columns that ``near`` gets beside ``distance_m`` (of these only ``keep``, if given).
    With ``by`` (a POI column such as category) ``near`` holds the nearest POIs of each value, one
    value after the other and named in ``by``; ``k`` may map each value to its own k. With
    ``by`` among the keys, a point meets only POIs of its own value. ``radius_m`` leaves out
    farther POIs.

    The POIs are cut into areas of about equally many, small where they lie densely. What lies
    in and around a point's own area bounds how far its nearest POIs can be, and so which other
    areas to search. Points are shuffled once for all values of ``by``, and POIs copied, to a task
    for several neighbouring areas: what moves grows with the points and POIs, not with the pairs
    of them that lie near each other.
    """
    spark, order, apart = points.sparkSession, list(order), by is not None and by in key
    payload = [c for c in (pois.columns if keep is None else keep) if c not in ("poi_lat", "poi_lon", by)]
    group = F.lit("") if by is None else F.col(by).cast("string")
    k_of = F.lit(k)
    if isinstance(k, dict):
        k_of = F.try_element_at(F.create_map(*[F.lit(x) for pair in k.items() for x in pair]), group)
    # Of the POIs at one place, only the first k can be near to anyone.
    place = Window.partitionBy("_name", "poi_lat", "poi_lon").orderBy(*order)
    pois = cut_lineage(pois.withColumn("_name", group).filter(
        F.col("_name").isNotNull() & (F.abs("poi_lat") <= 90) & (F.abs("poi_lon") < math.inf))
        .withColumn("_r", F.row_number().over(place)).filter(F.col("_r") <= k_of)
        .select("_name", "poi_lat", "poi_lon", *dict.fromkeys([*order, *payload])))
    counts = {r[0]: r[1] for r in pois.groupBy("_name").count().orderBy("_name").collect()}
    names, total = list(counts), sum(counts.values())
    limits = {g: int(k[name] if isinstance(k, dict) else k) for g, name in enumerate(names)}

    def numbered(name: Column) -> Column:
        return (F.array_position(F.array(*map(F.lit, names)), name) - 1).cast("int")

    fields = [T.StructField("distance_m", T.DoubleType()), *[T.StructField(c, pois.schema[c].dataType) for c in payload]]
    labels = {} if by is None or apart else {by: names}
    near = T.ArrayType(T.StructType(fields + [T.StructField(c, T.StringType()) for c in labels]))
    points = points.select(*key, F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    if not counts:
        return points.select(*key, F.array().cast(near).alias("near"))
    sample, share = pois.select("poi_lat", "poi_lon"), min(1.0, max(16 / AREA_ROWS, 20_000 / total))
    depth, *cuts = _areas((sample if share == 1 else sample.sample(share, 1)).toPandas(), total, AREA_ROWS)
    area = _area_of(depth, *cuts)
    pois = pois.withColumn("_group", numbered(F.col("_name"))).withColumn("_from", area("poi_lat", "poi_lon")).drop("_name")
    lat, lon = F.radians("poi_lat"), F.radians("poi_lon")
    sides = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    stats = pois.groupBy("_group", "_from").agg(F.count(F.lit(1)).alias("n"), *[
        f(s).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i, s in enumerate(sides)]).toPandas().sort_values(["_group", "_from"])
    boxes = {g: (rows["_from"].to_numpy(), rows.iloc[:, 3:6].to_numpy(), rows.iloc[:, 6:9].to_numpy(), rows["n"].to_numpy(),
                 min(limits[g], int(rows["n"].sum()))) for g, rows in stats.groupby("_group")}

    known = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    if apart:
        points, known = points.withColumn("_group", numbered(group)), known & (F.coalesce(numbered(group), F.lit(-1)) >= 0)
    points = cut_lineage(points.withColumn("_area", F.when(known, area("_lat", "_lon"))))
    alone = points.filter("_area IS NULL").select(*key, F.array().cast(near).alias("near"))
    counted = points.filter("_area IS NOT NULL").groupBy("_area").count().toPandas()
    rows = np.bincount(counted["_area"], counted["count"], 2 ** depth)
    most = min(max(1, PART_ROWS // sum(limits.values() if by and not apart else [max(limits.values())])),
               max(AREA_ROWS, int(rows.sum() + total) // (3 * spark.sparkContext.defaultParallelism)))
    tasks = spark.createDataFrame(pd.DataFrame({
        "_area": np.arange(2 ** depth), "_task": _tasks(rows, np.bincount(stats["_from"], stats["n"], 2 ** depth), most),
        "_parts": np.ceil(rows / most).astype(int)}), "_area int, _task int, _parts int")
    points = points.join(F.broadcast(tasks), "_area").withColumn("_part", F.pmod(F.xxhash64(*key), F.col("_parts")).cast("int")).drop("_parts")
    at = ["_task", "_part"]
    reach = spread(points.select(*at, "_area", "_lat", "_lon", *(["_group"] if apart else [])), at).groupBy(*at).applyInArrow(
        _reached(boxes, _straight(radius_m)), "_task int, _part int, _group int, _from int")
    copies = spread(reach.join(pois, ["_group", "_from"]), at)
    schema = T.StructType([*[T.StructField(c, points.schema[c].dataType) for c in key], T.StructField("near", near)])
    return spread(points, at).groupBy(*at).cogroup(copies.groupBy(*at)).applyInArrow(
        _search(key, order, payload, labels, limits, radius_m), schema).unionByName(alone)


def knn_join(points: DataFrame, pois: DataFrame, key: list[str], k: int | dict, order: list[str] = ("poi_id",),
             by: str | None = None, start_radius_m: float | None = None) -> DataFrame:
    """``nearest`` with a row for each neighbour: ``key...``, [``by``], ``rank``, the POI columns and ``distance_m``.

    Repeated keys count once. ``start_radius_m`` is accepted for earlier callers; no result depends on it.
    """
    found = nearest(points.dropDuplicates(list(key)), pois, list(key), k, order, by)
    rows = found.select(*key, F.posexplode("near").alias("_at", "_near"), *([] if by is None or by in key else [
        F.transform("near", lambda poi: poi[by]).alias("_groups")]))
    rank = F.col("_at") + 1
    if "_groups" in rows.columns:
        rank = (rank + 1 - F.array_position("_groups", F.col("_near")[by])).cast("int")
        return rows.select(*key, F.col("_near")[by].alias(by), rank.alias("rank"), F.col("_near").dropFields(by).alias("_near")).select(
            *key, by, "rank", "_near.*")
    return rows.select(*key, rank.alias("rank"), "_near.*")


ship_by_value(sys.modules[__name__])
