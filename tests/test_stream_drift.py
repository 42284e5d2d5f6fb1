"""Drift per window of a stream: equal to the batch tests, whatever the order and after a restart."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import drift as D
from rentlens.plans.streaming import stream_drift_windows
from rentlens.session import work_dir
from rentlens.streaming import jobs as J


def log(spark, n=400):
    random.seed(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        current = i % 2 == 1
        value = [float(random.choice([1, 2, 3])), 1.0, random.random() + current, 51.0, float("nan") if i % 5 else None,
                 random.gauss(20, 3), random.gauss(20 + 9 * current, 3)]
        rows.append((i, "current" if current else "reference", *value, 1, start + dt.timedelta(hours=random.randrange(48))))
    columns = "log_id long, dataset string, " + ", ".join(
        f"{c} double" for c in D.MONITORED) + ", model_version int, scored_at timestamp"
    return spark.createDataFrame(rows, columns).select([f.name for f in schemas.PREDICTION_LOG.fields])


def test_windows_equal_the_batch_tests_after_each_arrival(spark):
    rows, out = log(spark), work_dir(spark, "drift-test")
    reference = D.counted_values(rows.filter("dataset = 'reference'"), D.MONITORED)
    for part in range(2):  # each arrival is taken in by a run of its own, from the same checkpoint
        rows.filter("dataset = 'current'").filter(F.col("log_id") % 4 == 2 * part + 1).coalesce(2).write.mode("append").parquet(
            os.path.join(out, "log"))
        J.stream_drift(J.read_stream(spark, os.path.join(out, "log"), schemas.PREDICTION_LOG), reference,
                       os.path.join(out, "sink"), os.path.join(out, "checkpoint"), "30 days").awaitTermination()
    found = spark.read.parquet(os.path.join(out, "sink", "drift")).collect()
    windows = {r["window_start"] for r in found}
    current = [r for r in rows.collect() if r["dataset"] == "current"]
    assert len(windows) == 4 and len(found) == 4 * len(D.MONITORED)
    for start in windows:
        inside = (F.col("scored_at") >= start) & (F.col("scored_at") < start + dt.timedelta(hours=12))
        clean = rows.filter((F.col("dataset") == "reference") | inside).replace(float("nan"), None)
        plain = {r["column_name"]: r for r in D.column_drift(D.value_counts(clean, D.MONITORED), D.MONITORED).collect()}
        own = {r["column_name"]: r for r in found if r["window_start"] == start}
        for name, r in own.items():
            held = [x[name] for x in current if start <= x["scored_at"] < start + dt.timedelta(hours=12)]
            assert r["n_current"] == sum(v is not None and v == v for v in held)
            assert r["drift_detected"] == plain[name]["drift_detected"]
            assert (r["score"] is None and r["test"] is None) if plain[name]["score"] is None else (
                r["test"] == plain[name]["test"] and abs(r["score"] - plain[name]["score"]) < 1e-9)
            assert r["window_drift"] == (sum(x["drift_detected"] for x in own.values()) >= 3.5)
        assert own["walk_score"]["n_current"] == 0 and own["target"]["drift_detected"]


def test_windows_against_many_reference_values(spark, monkeypatch):
    # Made-up values; windows lie below, within and above the reference, share values with it, or have only one row.
    random.seed(12)
    reference = [("price", round(random.gauss(20, 3), 2 + i % 3)) for i in range(3000)] + [("rooms", float(i % 3)) for i in range(3000)]
    values = {0: [5.0, 6.0], 1: [reference[7][1]], 2: [v for _, v in reference[:40]], 3: [random.gauss(21, 5) for _ in range(90)], 4: [90.0, 20.0, 20.0]}
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(days=w), "price", v) for w, held in values.items() for v in held]
    rows += [(start + dt.timedelta(days=w), "rooms", 1.0) for w in values] + [(start + dt.timedelta(days=5), "price", None)]
    windows = spark.createDataFrame(rows, "window_start timestamp, column_name string, value double").groupBy(
        "window_start", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = spark.createDataFrame(reference, "column_name string, value double").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def drifts():
        return {(r["window_start"], r["column_name"]): r for r in D.window_drift(windows, counts).collect()}

    found = drifts()
    monkeypatch.setattr(D, "COPIED_VALUES", 10_000)  # every window gets a copy of the reference
    plain = drifts()
    assert len(found) == 11 and found.keys() == plain.keys()
    for key, r in plain.items():
        assert (found[key]["score"] is None) == (r["score"] is None) and abs((found[key]["score"] or 0) - (r["score"] or 0)) < 1e-9
        assert found[key].asDict() | {"score": 0} == r.asDict() | {"score": 0}


def test_windows_of_the_stored_log(spark, sf0001):
    found = stream_drift_windows(spark, sf0001)
    assert found.groupBy("window_start").count().filter(f"count != {len(D.MONITORED)}").count() == 0
    assert found.count() > 0
