"""Properties checked against brute force: kNN, point-in-polygon, splits, parsing, streams, models."""

import json
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import drift as D
from rentlens.operators import regions as RG
from rentlens.operators import spatial as S
from rentlens.plans import monitoring
from rentlens.sources.html import parse_detail


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("lat0,lon0,spread", [(51.5, -0.1, 0.5), (78.0, 179.5, 2.0), (-33.9, -179.8, 1.0)])
def test_knn_matches_brute_force(spark, lat0, lon0, spread):
    rng = random.Random(7)
    def wrap(x):
        return (x + 180) % 360 - 180
    pts = [(i, lat0 + rng.uniform(-spread, spread), wrap(lon0 + rng.uniform(-spread, spread))) for i in range(40)]
    pts.append((99, pts[0][1], pts[0][2]))  # a repeated coordinate
    pois = [(j, "r" + str(j % 2), ["a", "b", None][j % 3], lat0 + rng.uniform(-spread, spread),
             wrap(lon0 + rng.uniform(-spread, spread))) for j in range(150)]
    pdf = spark.createDataFrame(pts, "pid long, lat double, lon double")
    qdf = spark.createDataFrame(pois, "poi_id long, region string, category string, poi_lat double, poi_lon double")
    k = 7
    got = S.knn_join(pdf, qdf, ["pid"], k, order=["poi_id", "region"], start_radius_m=200.0).collect()
    got = {(r["pid"], r["rank"]): r["poi_id"] for r in got}
    for pid, a, b in pts:
        ranked = sorted(pois, key=lambda q: (_haversine(a, b, q[3], q[4]), q[0], q[1]))[:k]
        for i, q in enumerate(ranked, 1):
            assert got[(pid, i)] == q[0]
    by_cat = S.knn_join(pdf, qdf, ["pid"], {"a": 2, "b": 3}, order=["poi_id", "region"], by="category").collect()
    assert len(by_cat) == len(pts) * 5


def test_point_in_polygon(spark):
    # Made-up districts: a square with a square hole, and the hole as its own district.
    outer = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]
    docs = [(1, "ring", json.dumps({"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [outer, hole]}})),
            (2, "hole", json.dumps({"type": "Feature", "geometry": {"type": "MultiPolygon",
                                                                     "coordinates": [[hole]]}}))]
    districts = RG.parse_geojson(spark.createDataFrame(docs, "boundary_id long, name string, geojson string"))
    norm = {r["boundary_id"]: r for r in RG.normalize(districts).collect()}
    assert norm[1]["area"] == pytest.approx(12.0) and norm[2]["area"] == pytest.approx(4.0)
    assert norm[1]["n_rings"] == 2 and norm[2]["n_polygons"] == 1
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.0, 2.0), (3, 5.0, 5.0), (4, 3.5, 2.0)],
                                "id long, lat double, lon double")
    got = {r["id"]: r["boundary_id"] for r in RG.assign_region(pts, districts).collect()}
    assert got == {1: 1, 2: 2, 4: 1}


def test_detail_parser():
    # Made-up detail pages for the test.
    page = ('<div class="ad">Sponsored</div><nav><ul class="menu"><li>Home</li></ul></nav>'
            '<ul class="lf-features x"><li>Garden &amp; patio</li><li>Lift<b> access</b></li></ul>'
            '<ul class="lf-features"><li>Other</li></ul>'
            '<div class="ds-summary"><div>Bright flat<br/><b>Letting</b> <div>inner</div> end</div>'
            '<div>not this</div></div>')
    assert parse_detail(page, "lf-features", "ds-summary") == (["Garden & patio", "Lift access"],
                                                                "Bright flatLetting inner end")
    assert parse_detail("<p>nothing</p>", "lf-features", "ds-summary") == (None, None)
    assert parse_detail('<ul class="lf-features"></ul>', "lf-features", "ds-summary") == ([], None)


def test_stream_restart_adds_nothing(spark, sf0001):
    from rentlens.plans import streaming
    rows = streaming.stream_ingest_listings(spark, sf0001)
    ids = [r["id"] for r in rows.collect()]
    assert len(ids) == len(set(ids))
    stored = spark.read.parquet(os.path.join(sf0001, "listing_docs.parquet")).select("id").distinct().count()
    assert len(ids) == stored


def test_incremental_scoring_second_run_adds_nothing(spark, sf0001, tmp_path):
    from rentlens.plans import geo
    store = str(tmp_path / "scores")
    first = geo.score_new_listings(spark, sf0001, store=store, at=1.0).count()
    second = geo.score_new_listings(spark, sf0001, store=store, at=2.0).count()
    assert first > 0 and second == 0


def test_ingest_second_run_adds_nothing(spark, sf0001, tmp_path):
    from rentlens.plans import ingest
    store = str(tmp_path / "store")
    first = ingest.ingest_listings(spark, sf0001, store=store, at=1.0).count()
    second = ingest.ingest_listings(spark, sf0001, store=store, at=2.0).count()
    assert second == 0 and first >= 0


def test_linear_matches_least_squares(spark, sf001):
    from rentlens.plans import common as C, ml
    from rentlens.schemas import FEATURES
    got = {r["term"]: r["coefficient"] for r in ml.train_linear_rent(spark, sf001).collect()}
    rows = C.feature_table(spark, sf001).na.drop(subset=FEATURES + ["price"]).select(*FEATURES, "price").collect()
    x = np.array([[1.0] + [float(r[f]) for f in FEATURES] for r in rows])
    y = np.array([r["price"] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    for name, b in zip(["intercept"] + FEATURES, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_geojson_round_trip(spark, sf0001, tmp_path):
    from rentlens.operators import regions as RG
    from rentlens.plans import regions
    from rentlens.sources.tables import read_boundaries
    out = str(tmp_path / "districts")
    norm = {r["boundary_id"]: r for r in regions.normalize_boundaries(spark, sf0001, out=out).collect()}
    back = RG.normalize(RG.parse_geojson(read_boundaries(spark, out, "boundary_id")))
    again = {r["boundary_id"]: r for r in back.collect()}
    assert set(again) == set(norm)
    for k, r in norm.items():
        assert again[k]["area"] == pytest.approx(r["area"]) and again[k]["n_rings"] == r["n_rings"]


def test_approx_deciles_rank_error(spark, sf001):
    from rentlens.plans import common as C, market
    prices = sorted(r[0] for r in C.complete_features(spark, sf001).select("price").collect())
    n = len(prices)
    edges = [r["edge"] for r in market.approx_price_deciles(spark, sf001).orderBy("decile").collect()]
    assert len(edges) == 11 and edges == sorted(edges)
    for d, e in enumerate(edges):
        target = max(1, math.ceil(d / 10 * n))
        ranks = [i + 1 for i, v in enumerate(prices) if v == e]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, n / 10000)


def test_sample_is_reproducible(spark, sf001):
    from rentlens.plans import listings
    a = sorted(r[0] for r in listings.sample_listings(spark, sf001).collect())
    b = sorted(r[0] for r in listings.sample_listings(spark, sf001).collect())
    assert a == b and len(a) == len(set(a)) == 1000


def test_chi_square_and_z_test(spark):
    from rentlens.operators import drift as D
    rows = ([("reference", 1.0)] * 50 + [("reference", 2.0)] * 50 + [("current", 1.0)] * 70 + [("current", 2.0)] * 30)
    vc = D.value_counts(spark.createDataFrame(rows, "dataset string, x double"), ["x"])
    chi = D.drift_chi_square(vc).first()
    # 70/30 observed against 50/50 expected: (20^2 / 50) x 2; one degree of freedom.
    assert chi["statistic"] == pytest.approx(16.0)
    assert chi["p_value"] == pytest.approx(math.erfc(math.sqrt(16.0 / 2)), rel=1e-9)
    z = D.drift_z_test(vc).first()
    p1, p2, p = 0.5, 0.3, 0.4
    want = (p1 - p2) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert z["z"] == pytest.approx(want) and z["p_value"] == pytest.approx(math.erfc(want / math.sqrt(2)))
    new_value = rows + [("current", 3.0)]
    vc2 = D.value_counts(spark.createDataFrame(new_value, "dataset string, x double"), ["x"])
    r = D.drift_chi_square(vc2).first()
    assert r["statistic"] is None and r["drift_detected"] is True


def test_monitoring_run_rows(spark, sf001):
    from rentlens.plans import monitoring
    rows = monitoring.monitor_model(spark, sf001, at="2024-06-30 12:00:00").collect()
    assert len(rows) == 26 and len({r["metric_name"] for r in rows}) == 26
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r["metric_category"], []).append(r)
        is_flag = r["metric_name"].endswith("_detected") or r["metric_name"] == "dataset_drift_binary"
        assert (r["metric_status"] is not None) == is_flag and (r["metric_value"] is None) == is_flag
    assert {k: len(v) for k, v in by_cat.items()} == {"prediction_drift": 2, "performance": 8, "drift": 4,
                                                     "quality": 12}
    drifts = {r["column_name"]: r for r in monitoring.column_drift(spark, sf001).collect()}
    share = sum(r["drift_detected"] for r in drifts.values()) / 7
    value = {r["metric_name"]: r["metric_value"] for r in rows}
    assert value["share_of_drifted_columns"] == pytest.approx(share)
    assert value["prediction_drift_score"] == pytest.approx(drifts["target"]["score"])


def test_streamed_scores_equal_batch_scores(spark, sf0001):
    from rentlens.plans import geo, streaming
    streamed = {r["id"]: r["walk_score"] for r in streaming.stream_walk_scores(spark, sf0001).collect()}
    batch = {r["id"]: r["walk_score"] for r in geo.walk_scores(spark, sf0001).collect()}
    docs = spark.read.parquet(os.path.join(sf0001, "listing_docs.parquet"))
    one_place = {r["id"] for r in docs.filter(F.col("location.latitude").isNotNull()).groupBy("id")
                 .agg(F.countDistinct("location").alias("k")).filter("k = 1").collect()}
    scored_before = {r["id"] for r in spark.read.parquet(os.path.join(sf0001, "walk_score_docs.parquet"))
                     .select("id").collect()}
    assert not (set(streamed) & scored_before)
    checked = [i for i in streamed if i in one_place and i in batch]
    assert checked
    for i in checked:
        assert streamed[i] == pytest.approx(batch[i], abs=1e-9)
    assert all(0.0 <= v <= 100.05 + 1e-9 for v in batch.values())


def test_quality_windows_append_once(spark, sf0001, tmp_path):
    from rentlens import schemas
    from rentlens.sources.tables import table_path
    from rentlens.streaming import jobs as J
    from rentlens.streaming.sinks import read_sink
    sink, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    src = table_path(sf0001, "prediction_log")
    for _ in range(2):  # the second start resumes from the checkpoint and must add nothing
        q = J.stream_quality(J.read_stream(spark, src, schemas.PREDICTION_LOG), sink, ckpt, "0 seconds",
                             "12 hours", "append")
        q.awaitTermination()
    rows = read_sink(spark, sink).collect()
    keys = [(r["window_start"], r["dataset"]) for r in rows]
    assert len(keys) == len(set(keys)) and keys
    log = spark.read.parquet(src)
    latest = log.agg(F.max("scored_at")).first()[0]
    closed = (log.withColumn("w", F.window("scored_at", "12 hours"))
              .filter(F.col("w.end") <= F.lit(latest)).select("w.start", "dataset").distinct().count())
    assert len(keys) == closed


def test_word_frequencies_brute_force(spark, sf001):
    import re
    from collections import Counter
    from rentlens.operators.text import STOP_WORDS
    from rentlens.plans import common as C, text
    rows = C.complete_snapshot(spark, sf001).select("price_category", "text").collect()
    got = {}
    for r in text.word_frequencies(spark, sf001).collect():
        got.setdefault(r["price_category"], {})[r["word"]] = r["count"]
    stop = set(STOP_WORDS)
    for cat in {r["price_category"] for r in rows}:
        forms = Counter()
        for r in rows:
            if r["price_category"] != cat:
                continue
            for tok in re.findall(r"\w[\w']*", r["text"]):
                if tok.lower().endswith("'s"):
                    tok = tok[:-2]
                if tok and not tok.isdigit() and tok.lower() not in stop:
                    forms[tok] += 1
        by_key = {}
        for tok, n in forms.items():
            by_key.setdefault(tok.lower(), []).append((n, tok))
        counts = {k: sum(n for n, _ in v) for k, v in by_key.items()}
        shown = {k: sorted(v, key=lambda t: (-t[0], t[1]))[0][1] for k, v in by_key.items()}
        merged = Counter()
        for k, n in counts.items():
            target = k[:-1] if k.endswith("s") and not k.endswith("ss") and k[:-1] in counts else k
            merged[target] += n
        top = sorted(merged.items(), key=lambda kv: (-kv[1], shown[kv[0]]))[:200]
        want = {shown[k]: n for k, n in top}
        assert got[cat] == want


def test_column_drift_has_a_row_for_every_column(spark):
    frame = spark.createDataFrame(
        [("reference", 1.0, None), ("reference", 2.0, None), ("current", 2.0, None)], "dataset string, a double, b double")
    for rows, scored in ((frame, True), (frame.filter("dataset = 'reference'"), False)):
        found = {r["column_name"]: r for r in D.column_drift(D.value_counts(rows, ["a", "b"]), ["a", "b"]).collect()}
        assert found.keys() == {"a", "b"}
        assert (found["a"]["score"] is not None) is scored
        assert (found["b"]["score"], found["b"]["drift_detected"]) == (None, False)


def test_a_second_stream_adds_only_new_ids(spark, sf0001, tmp_path):
    from rentlens.streaming import jobs
    source, sink = str(tmp_path / "in"), str(tmp_path / "sink")
    docs = spark.read.schema(schemas.LISTING_DOCS).parquet(f"{sf0001}/listing_docs.parquet")
    docs.repartition(4).write.parquet(source)
    for files in (1, 2):
        stream = jobs.read_stream(spark, source, schemas.LISTING_DOCS, files_per_trigger=files)
        jobs.stream_ingest(stream, sink, str(tmp_path / f"checkpoint-{files}")).awaitTermination()
        ids = [r["id"] for r in spark.read.parquet(sink).select("id").collect()]
        assert sorted(ids) == sorted(r["id"] for r in docs.select("id").distinct().collect())


def test_a_stream_takes_many_small_files_at_once(spark, tmp_path):
    from rentlens.streaming import jobs
    source, sizes = str(tmp_path / "source"), []
    spark.range(60).repartition(6).write.parquet(source)
    for most in (None, 1 << 20):
        stream = jobs.read_stream(spark, source, "id long", bytes_per_trigger=most)
        query = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option(
            "checkpointLocation", str(tmp_path / f"checkpoint-{most}")).trigger(availableNow=True).start()
        query.awaitTermination()
    assert len(sizes) == 7 and sum(sizes[:6]) == sizes[6] == 60


def test_a_stream_that_comes_back_knows_what_others_added(spark, tmp_path):
    from rentlens.streaming import jobs
    source, other, sink = (str(tmp_path / n) for n in ("in", "other", "sink"))

    def arrive(folder, ids):
        rows = spark.createDataFrame([(i, float(i)) for i in ids], "id long, extraction_timestamp double")
        rows.coalesce(1).write.mode("append").parquet(folder)

    def take_in(folder, checkpoint):
        query = jobs.stream_ingest(jobs.read_stream(spark, folder, "id long, extraction_timestamp double"), sink,
                                   str(tmp_path / checkpoint))
        query.awaitTermination()
        return sorted(r["id"] for r in spark.read.parquet(sink).select("id").collect()), query

    arrive(source, [1, 2, 2])
    arrive(source, [2, 3])
    assert take_in(source, "a")[0] == [1, 2, 3]
    arrive(other, [3, 4, 5])
    assert take_in(other, "b")[0] == [1, 2, 3, 4, 5]
    arrive(source, [1, 4, 6])
    arrive(source, [5, 6, 7])
    found, query = take_in(source, "a")
    assert found == [1, 2, 3, 4, 5, 6, 7]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 7
    assert take_in(source, "a")[0] == found


def test_a_second_crawl_import_adds_nothing(spark, sf0001, tmp_path):
    first = monitoring.crawl_run_stats(spark, sf0001, str(tmp_path / "runs")).count()
    assert monitoring.crawl_run_stats(spark, sf0001, str(tmp_path / "runs")).count() == first > 0
