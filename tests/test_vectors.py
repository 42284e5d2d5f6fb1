"""Hand-computed vectors for boundaries, NULLs and the walk-score formula."""

import math

import pytest
from pyspark.sql import functions as F

from rentlens.functions import geo as G
from rentlens.functions import price as P
from rentlens.functions.stats import chi2_sf, ks_pvalue, z_pvalue
from rentlens.operators import drift as D
from rentlens.operators import listings as L
from rentlens.operators import market as M
from rentlens.operators import walkscore as W

PROBE = (51.602032, -0.193503)


def test_annualize(spark):
    df = spark.createDataFrame([(673.0, "weekly"), (100.0, "daily"), (3000.0, "quarterly"), (9000.0, "other"),
                                (9000.0, None), (None, "monthly"), (50.0, "Monthly")], "a double, f string")
    got = [r[0] for r in df.select(P.annualize_price("a", "f")).collect()]
    assert got[0] == pytest.approx(35092.142857, abs=1e-6)
    assert got[1:5] == [36500.0, 12000.0, 9000.0, 9000.0]
    assert got[5] is None and got[6] == 50.0  # frequency matches exactly


def test_price_classes(spark):
    df = spark.createDataFrame([(7999.99,), (8000.0,), (19999.99,), (20000.0,), (None,)], "p double")
    assert [r[0] for r in df.select(P.label_price("p")).collect()] == ["Cheap", "Average", "Average", "Expensive",
                                                                      None]


def test_merge_text(spark):
    df = spark.createDataFrame([(["a", "b"], "s"), (None, "s"), ([], "s"), (["a", None], "s"), (["a"], None)],
                               "feature_list array<string>, summary string")
    got = [r[0] for r in df.select(L.merge_text()).collect()]
    assert got == ["a, b , s", " , s", " , s", "a , s", None]


def test_trim_percentile(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "x double")
    from rentlens.operators.quantiles import cutoffs
    assert cutoffs(df, ["x"], 0.99).first()[0] == pytest.approx(96.16)
    assert sorted(r[0] for r in L.trim_percentile(df, ["x"]).collect()) == [1.0, 2.0, 3.0, 4.0]


def test_quantile_bins_merge_repeated_edges(spark):
    vals = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id int, price double")
    edges = M.decile_edges(df, "price").first()[0]
    assert edges == pytest.approx([1, 1.6, 2.5, 3.4, 4.3, 5.2, 6.1, 7])
    bins = [r["bin"] for r in M.quantile_bins(df, "price").orderBy("id").collect()]
    assert bins == [0, 0, 0, 0, 1, 2, 3, 4, 5, 6]


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    got = {r["bin"]: r["n"] for r in M.histogram(df, "x", 2).collect()}
    assert got == {0: 2, 1: 3}


def test_weekly_labels(spark):
    ts = ["2024-01-07 23:00:00", "2024-01-08 00:00:00", "2024-01-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in ts], "t string").select(F.col("t").cast("timestamp").alias("t"))
    got = {str(r[0]): r[1] for r in M.calendar_counts(df, "t", "week").collect()}
    assert got == {"2024-01-07": 1, "2024-01-14": 1, "2024-01-21": 0, "2024-01-28": 0, "2024-02-04": 1}


def test_haversine_and_axes(spark):
    df = spark.createDataFrame([PROBE + (PROBE[0], PROBE[1] + 0.01)], "a double, b double, c double, d double")
    true_m = df.select(G.haversine_m("a", "b", "c", "d")).first()[0]
    swapped = df.select(G.haversine_m("b", "a", "d", "c")).first()[0]
    assert true_m == pytest.approx(690.653912, abs=1e-5)
    assert swapped == pytest.approx(1111.949266, abs=1e-5)


def test_decay(spark):
    df = spark.createDataFrame([(float(m),) for m in [0, 400, 500, 800, 1000, 1200]], "m double")
    got = [r[0] for r in df.select(G.distance_decay("m")).collect()]
    assert got == pytest.approx([1, 0.969233, 0.909039, 0.367879, 0.047276, 0.000504], abs=1e-6)


def _pois(spark, rows):
    return spark.createDataFrame(rows, "poi_id long, region string, category string, lat double, lon double")


def _probe(spark):
    return spark.createDataFrame([PROBE], "latitude double, longitude double")


def test_walk_score_vector(spark):
    pois = _pois(spark, [(1, "r", "grocery", PROBE[0], PROBE[1]),
                         (2, "r", "coffee", PROBE[0] + 0.005, PROBE[1]),
                         (3, "r", "coffee", PROBE[0], PROBE[1] + 0.01)])
    for swap, want in [(False, 30.196527), (True, 27.127704)]:
        got = W.score_points(W.point_side(_probe(spark), swap_axes=swap), W.poi_side(pois, swap), 100)
        assert got.first()["walk_score"] == pytest.approx(want, abs=1e-6)


def test_walk_score_bounds(spark):
    rows, pid = [], 0
    for cat, weights in W.RANK_WEIGHTS.items():
        for _ in weights:
            pid += 1
            rows.append((pid, "r", cat, PROBE[0], PROBE[1]))
    full = W.score_points(W.point_side(_probe(spark)), W.poi_side(_pois(spark, rows)), 100).first()
    assert full["walk_score"] == pytest.approx(100.05)
    far = _pois(spark, [(1, "r", "grocery", PROBE[0] + 1.0, PROBE[1])])
    assert W.score_points(W.point_side(_probe(spark)), W.poi_side(far), 100).first()["walk_score"] == 0.0


def test_neighbour_cap_crowds_out(spark):
    rows = [(i, "r", "banks", PROBE[0], PROBE[1]) for i in range(100)]
    rows.append((1000, "r", "grocery", PROBE[0] + 400 / G.METRES_PER_DEGREE, PROBE[1]))
    pois = W.poi_side(_pois(spark, rows))
    capped = W.score_points(W.point_side(_probe(spark)), pois, 100).first()["walk_score"]
    uncapped = W.score_points(W.point_side(_probe(spark)), pois, None).first()["walk_score"]
    assert capped == pytest.approx(6.67)
    assert uncapped == pytest.approx(26.064357, abs=1e-5)


def test_nearest_score(spark):
    rows = [(i, "r", c, PROBE[0] + 500 / G.METRES_PER_DEGREE, PROBE[1]) for i, c in enumerate(W.NEAREST_WEIGHTS)]
    got = W.score_nearest(W.point_side(_probe(spark)), W.poi_side(_pois(spark, rows))).first()["walk_score"]
    assert got == pytest.approx(90.949338, abs=1e-5)


def test_poi_selection(spark):
    # Made-up map features for the test.
    feats = spark.createDataFrame(
        [(1, None, "clothes", None, "r", ("Point", [[[0.0, 51.0]]])),
         (2, "arts_center", None, None, "r", ("Point", [[[0.0, 51.0]]])),
         (3, "cafe", "books", None, "r", ("Point", [[[0.0, 51.0]]])),
         (4, None, "Supermarket", None, "r", ("Point", [[[0.0, 51.0]]])),
         (5, None, None, "park", "r", ("Polygon", [[[0.0, 51.0], [0.02, 51.0], [0.02, 51.02], [0.0, 51.02], [0.0, 51.0]]])),
         (6, "school", None, None, "r", ("LineString", [[[0.0, 51.0], [0.02, 51.0]]]))],
        "poi_id long, amenity string, shop string, leisure string, region string, "
        "geometry struct<type: string, rings: array<array<array<double>>>>")
    got = {r["poi_id"]: r for r in W.build_poi_table(feats.withColumn("name", F.lit(None).cast("string"))).collect()}
    assert set(got) == {1, 2, 5, 6}
    assert got[1]["category"] == "restaurants" and got[2]["category"] is None
    assert got[5]["lon"] == pytest.approx(0.01) and 51.0 < got[5]["lat"] < 51.02
    assert got[6]["lon"] == pytest.approx(0.01) and got[6]["lat"] == pytest.approx(51.0)


def test_regression_quality(spark):
    df = spark.createDataFrame([("current", 1.0, 2.0), ("current", 2.0, 2.0), ("current", 3.0, 4.0)],
                               "dataset string, target double, prediction double")
    r = D.regression_quality(df).first()
    assert r["mean_error"] == pytest.approx(2 / 3) and r["mean_abs_error"] == pytest.approx(2 / 3)
    assert r["rmse"] == pytest.approx(0.816497, abs=1e-6) and r["r2"] == pytest.approx(0.0)


def test_ks_and_wasserstein(spark):
    rows = [("reference", float(v)) for v in [1, 2, 3, 4]] + [("current", float(v)) for v in [3, 4, 5, 6]]
    df = spark.createDataFrame(rows, "dataset string, x double")
    vc = D.value_counts(df, ["x"])
    assert D.drift_ks(vc).first()["statistic"] == pytest.approx(0.5)
    assert D.drift_wasserstein(vc).first()["distance"] == pytest.approx(1.788854, abs=1e-6)
    same = spark.createDataFrame([("reference", 1.0), ("current", 1.0), ("reference", 2.0), ("current", 2.0)],
                                 "dataset string, x double")
    vc2 = D.value_counts(same, ["x"])
    assert D.drift_ks(vc2).first()["p_value"] == 1.0
    assert D.drift_jensen_shannon(vc2).first()["distance"] == pytest.approx(0.0, abs=1e-9)


def test_tail_functions():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert z_pvalue(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert ks_pvalue(0.0, 10, 10) == 1.0
    x = 1.3580986393225505  # the 5% point of the Kolmogorov distribution
    assert ks_pvalue(x / math.sqrt(50 * 50 / 100), 50, 50) == pytest.approx(0.05, abs=1e-9)
