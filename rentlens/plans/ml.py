"""Rent-model jobs: splits, training, searches, registry, batch prediction and quotes."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import forests as FO
from rentlens.operators import listings as L
from rentlens.operators import market as M
from rentlens.operators import models as MD
from rentlens.operators import splits as SP
from rentlens.operators import walkscore as W
from rentlens.plans import common as C
from rentlens.plans.geo import poi_table
from rentlens.schemas import FEATURES
from rentlens.session import cut_lineage, lasting_dir, work_dir
from rentlens.sources import sinks
from rentlens.sources.tables import read_csv_dataset, read_recent, read_table

GRID = {"num_trees": [100, 200, 300], "max_depth": [0, 10, 20, 30], "min_split": [2, 5, 10],
        "min_leaf": [1, 2, 4]}


def registry_dir(spark: SparkSession, root: str) -> str:
    """Model registry folder for one table folder; it outlives the session."""
    base = spark.conf.get("rentlens.registry.dir", None) or lasting_dir(spark, "rentlens-registry")
    return os.path.join(base, hashlib.md5(os.path.abspath(root).encode()).hexdigest()[:12])


def split_rows(spark: SparkSession, root: str, seed: int = 42, features: DataFrame | None = None) -> DataFrame:
    """Complete feature rows with ``price_bin`` (price deciles) and a stratified ``split``.

    ``features`` replaces the feature table of the whole listing store.
    """
    rows = C.feature_table(spark, root) if features is None else features
    binned = M.quantile_bins(rows.na.drop(subset=FEATURES + ["price"]), "price", 10, "price_bin")
    return cut_lineage(SP.stratified_split(binned, "price_bin", "id", 0.1, 0.2, seed))


SPLIT_COLUMNS = ("id bigint, bedrooms int, bathrooms int, longitude double, latitude double, walk_score int, "
                 "price double, price_bin int, split string")


def write_splits(rows: DataFrame, out: str) -> str:
    return sinks.write_csv_snapshot(rows.select("id", *FEATURES, "price", "price_bin", "split"), out, partition="split")


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_dataset(spark, path, SPLIT_COLUMNS)


def stratified_split(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Stratified split; train, validation and test are written under a timestamped folder."""
    rows = split_rows(spark, root, seed)
    write_splits(rows, out or work_dir(spark, "splits"))
    return rows.select("id", "price_bin", "split")


def random_split(spark: SparkSession, root: str, test: float = 0.1, val: float = 0.2, seed: int = 42) -> DataFrame:
    rows = C.feature_table(spark, root).na.drop(subset=FEATURES + ["price"])
    return SP.random_split(rows.select("id"), "id", test, val, seed)


def _frames(spark, root, seed=42):
    rows = split_rows(spark, root, seed)
    return rows, rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "validation")


def _split_inputs(path: str, roles=("train", "validation", "test")) -> list[dict]:
    return [{"context": role, "uri": os.path.join(path, f"split={role}")} for role in roles]


def fit_production_forest(spark: SparkSession, root: str, seed: int = 42, name: str = "rent_forest",
                          registry: str | None = None, features: DataFrame | None = None, at=None):
    """Fit, evaluate, log and register the production forest. Returns (model, metrics, version).

    The splits are written into the registry first and training reads them back, so
    the logged paths hold exactly the rows the model was and was not trained on.
    """
    registry = registry or registry_dir(spark, root)
    path = write_splits(split_rows(spark, root, seed, features), os.path.join(registry, "splits", uuid.uuid4().hex))
    rows = read_splits(spark, path)
    nodes = os.path.join(registry, "forests", uuid.uuid4().hex)  # the registered model reads them there
    model = FO.fit_forest(rows.filter(F.col("split") == "train"), nodes, seed=seed)
    metrics = MD.split_metrics(model, rows).collect()
    params = {"num_trees": 100, "feature_subset": "all", "seed": seed}
    scores = {f"{r['split']}_{k}": r[k] for r in metrics for k in ("rmse", "r2")}
    run_id = MD.log_run(spark, registry, params, scores, _split_inputs(path))
    versions = read_table(spark, root, "model_runs").select("name", "version")
    version = MD.register_model(spark, model, registry, name, run_id, "Staging", versions, at)
    return model, metrics, version


def train_rent_forest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    _, metrics, _ = fit_production_forest(spark, root, seed)
    return spark.createDataFrame([(r["split"], r["n_rows"], r["rmse"], r["r2"]) for r in metrics],
                                 "split string, n_rows bigint, rmse double, r2 double")


def feature_importances(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    _, train, _ = _frames(spark, root, seed)
    model = FO.fit_forest(train, work_dir(spark, "forests"), seed=seed)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(FEATURES, [float(v) for v in imp])), "feature string, importance double")
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")))


def train_linear_rent(spark: SparkSession, root: str) -> DataFrame:
    rows = C.feature_table(spark, root).na.drop(subset=FEATURES + ["price"])
    lr = MD.linear().fit(rows).stages[-1]
    terms = [("intercept", float(lr.intercept))] + list(zip(FEATURES, [float(c) for c in lr.coefficients]))
    return spark.createDataFrame(terms, "term string, coefficient double")


def train_boosted_rent(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    rows, train, val = _frames(spark, root, seed)
    kept, _, model = MD.early_stopped_boosting(train, val, seed=seed)
    out = [(s, n, r, q, kept) for s, n, r, q in MD.boosted_split_metrics(model, kept, rows)]
    return spark.createDataFrame(out, "split string, n_rows bigint, rmse double, r2 double, rounds int")


def _grid_errors(spark: SparkSession, train: DataFrame, evals: DataFrame, seed: int, min_leaf: int) -> dict:
    """Validation RMSE by (trees, depth, minimum to split, minimum in a leaf) for one leaf minimum."""
    stops = {(d, s): (d or MD.MAX_DEPTH, s) for d in GRID["max_depth"] for s in GRID["min_split"]}
    model = MD.deep_forest(max(GRID["num_trees"]), min_leaf, seed).fit(MD.training_rows(train, MD.SEARCH_PARTITIONS))
    found = MD.stopped_errors(model, evals, sorted(set(stops.values())), GRID["num_trees"], work_dir(spark, "forests"))
    return {(t, d, s, min_leaf): found[t, stop] for t in GRID["num_trees"] for (d, s), stop in stops.items()}


def _best_flag(rows: list[tuple], score_index: int) -> list[tuple]:
    best = min(range(len(rows)), key=lambda i: (rows[i][score_index], rows[i][:score_index]))
    return [r + (i == best,) for i, r in enumerate(rows)]


def grid_search_forest(spark: SparkSession, root: str, seed: int = 42, parallelism: int = MD.PARALLELISM) -> DataFrame:
    """Validation error of every forest setting; one deep forest per leaf minimum serves all others.

    Depth 0 means unlimited, which MLlib takes as 30.
    """
    _, train, val = _frames(spark, root, seed)
    found = MD.run_parallel(lambda leaf: _grid_errors(spark, train, val, seed, leaf), GRID["min_leaf"], parallelism)
    out = [(*point, rmse) for errors in found for point, rmse in errors.items()]
    return spark.createDataFrame(_best_flag(sorted(out), 4), "num_trees int, max_depth int, min_split int, min_leaf int, "
                                                             "rmse double, best boolean")


def cross_validate_forest(spark: SparkSession, root: str, folds: int = 5, seed: int = 42,
                          parallelism: int = MD.PARALLELISM) -> DataFrame:
    """Mean error over ``folds`` of every forest setting, read off deep forests like the grid search."""
    rows = split_rows(spark, root, seed).filter(F.col("split").isin("train", "validation"))
    rows = cut_lineage(SP.fold_of(rows, "id", folds, seed))
    jobs = [(leaf, k) for leaf in GRID["min_leaf"] for k in range(folds)]
    found = MD.run_parallel(lambda job: _grid_errors(
        spark, rows.filter(F.col("fold") != job[1]), rows.filter(F.col("fold") == job[1]), seed, job[0]), jobs, parallelism)
    sums: dict = {}
    for errors in found:
        for point, rmse in errors.items():
            sums[point] = sums.get(point, 0.0) + rmse
    out = [(*point, total / folds) for point, total in sums.items()]
    return spark.createDataFrame(_best_flag(sorted(out), 4), "num_trees int, max_depth int, min_split int, min_leaf int, "
                                                             "mean_rmse double, best boolean")


def compare_models(spark: SparkSession, root: str, seed: int = 42, parallelism: int = MD.PARALLELISM) -> DataFrame:
    rows, train, val = _frames(spark, root, seed)
    train = cut_lineage(MD.training_rows(train, MD.SEARCH_PARTITIONS))
    specs = [(m, w, s) for m in ("linear", "forest", "boosted") for w in (True, False) for s in (True, False)]
    registry = registry_dir(spark, root)
    inputs = _split_inputs(write_splits(rows, os.path.join(registry, "splits", uuid.uuid4().hex)),
                           ("train", "validation"))

    def run(spec):
        model, with_ws, scaled = spec
        feats = FEATURES if with_ws else [f for f in FEATURES if f != "walk_score"]
        tr, va = train, val
        if scaled:
            stats = train.agg(*[F.avg(f).alias("m_" + f) for f in feats],
                              *[F.stddev_pop(f).alias("s_" + f) for f in feats])
            def standardised(df):
                return df.crossJoin(F.broadcast(stats)).select("id", "price", *[
                    ((F.col(f) - F.col("m_" + f)) / F.when(F.col("s_" + f) == 0, 1.0).otherwise(F.col("s_" + f))).alias(f)
                    for f in feats])
            tr, va = standardised(train), standardised(val)
        if model == "linear":
            fitted = MD.linear(feats).fit(tr)
        elif model == "forest":
            fitted = MD.forest(100, MD.FOREST_DEPTH, 1, seed, feats).fit(tr)
        else:
            kept, _, _ = MD.early_stopped_boosting(tr, va, seed=seed, features=feats)
            fitted = MD.boosted(kept, seed=seed, features=feats).fit(tr)
        e = MD.errors(fitted.transform(va)).first()
        MD.log_run(spark, registry, {"model": model, "with_walk_score": with_ws, "scaled": scaled},
                   {"rmse": e["rmse"], "r2": e["r2"]}, inputs)
        return e["rmse"], e["r2"]
    res = MD.run_parallel(run, specs, parallelism)
    order = {"linear": 0, "forest": 1, "boosted": 2}
    ranked = sorted(range(len(specs)), key=lambda i: (res[i][0], order[specs[i][0]], not specs[i][1], not specs[i][2]))
    rank = {i: r + 1 for r, i in enumerate(ranked)}
    out = [(m, w, s, res[i][0], res[i][1], rank[i]) for i, (m, w, s) in enumerate(specs)]
    return spark.createDataFrame(out, "model string, with_walk_score boolean, scaled boolean, rmse double, "
                                      "r2 double, rank int")


def current_model_version(spark: SparkSession, root: str, stage: str = "Staging") -> DataFrame:
    return MD.latest_version(read_table(spark, root, "model_runs"), stage)


def latest_test_dataset(spark: SparkSession, root: str, name: str = "rent_forest") -> DataFrame:
    runs = read_table(spark, root, "model_runs").filter(F.col("name") == name)
    top = runs.groupBy("name").agg(F.max_by(F.struct("version", "run_id", "inputs"), "version").alias("r"))
    inputs = top.select("name", "r.version", "r.run_id", F.explode("r.inputs").alias("i")).filter(
        F.col("i.source_type") == "DATASET")
    pick = inputs.groupBy("name", "version", "run_id").agg(
        F.min_by("i", F.struct(F.coalesce(F.col("i.context") != "test", F.lit(True)).alias("_not_test"),
                               F.col("i.dataset_uuid"))).alias("i"))
    uri = F.get_json_object("i.dataset_source", "$.uri")
    return pick.select("name", "version", "run_id", F.col("i.dataset_uuid").alias("dataset_uuid"),
                       F.regexp_replace(uri, "/[^/]*$", "/test.csv").alias("uri"))


def _current_model(spark, root, name="rent_forest"):
    """The highest Staging version of ``name`` in this folder's registry, trained if absent."""
    model = MD.load_model(spark, registry_dir(spark, root), name, "Staging")
    if model is None:
        fit_production_forest(spark, root, name=name)
        model = MD.load_model(spark, registry_dir(spark, root), name, "Staging")
    return model


# Request validation: a finite decimal number after trimming white space.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def validate_requests(requests: DataFrame) -> DataFrame:
    cols = []
    errs = []
    for f in FEATURES:
        txt = F.regexp_replace(F.col(f), r"(?U)^\s+|\s+$", "")
        num = F.when(txt.rlike(NUMBER), txt.try_cast("double"))
        ok = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != float("inf"))
        cols.append(F.when(ok, num).alias(f))
        errs.append(F.when(~ok | num.isNull(), F.lit(f)))
    cat_ok = F.col("price_category").isNull() | F.col("price_category").isin("Cheap", "Average", "Expensive")
    errs.append(F.when(~cat_ok, F.lit("price_category")))
    errors = F.filter(F.array(*errs), lambda e: e.isNotNull())
    out = requests.select("request_id", "received_at", *cols, errors.alias("errors"))
    return out.select("request_id", "received_at", *FEATURES, (F.size("errors") == 0).alias("valid"), "errors")


def validate_quote_requests(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    checked = cut_lineage(validate_requests(read_table(spark, root, "quote_requests")))
    checked.filter(~F.col("valid")).write.mode("append").parquet(quarantine or work_dir(spark, "quote_quarantine"))
    return checked


def batch_predict_rent(spark: SparkSession, root: str, name: str = "rent_forest", out: str | None = None) -> DataFrame:
    """One prediction per valid request from the current Staging model, written under a timestamped folder."""
    checked = validate_quote_requests(spark, root)
    valid = checked.filter("valid").select("request_id", *FEATURES)
    model = _current_model(spark, root, name)
    scored = model.transform(valid).select("request_id", *FEATURES, "prediction")
    path = sinks.write_parquet_snapshot(scored, out or work_dir(spark, "predictions"))
    return spark.read.parquet(path)


def quote_rent(spark: SparkSession, root: str, name: str = "rent_forest") -> DataFrame:
    """Monthly rent quotes; the walk score is computed from the coordinates (2 decimals)
    and the request's own score is used only when none can be computed."""
    checked = validate_requests(read_table(spark, root, "quote_requests"))
    rows = checked.filter(F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull()
                          & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    points = W.point_side(rows)
    scored = W.score_points(points, W.poi_side(poi_table(spark, root)), 100)
    rows = rows.join(scored.select("lat", "lon", F.col("walk_score").alias("_computed")),
                     (rows["latitude"] == scored["lat"]) & (rows["longitude"] == scored["lon"]), "left")
    rows = rows.withColumn("walk_score", F.coalesce(F.round("_computed", 2), F.col("walk_score")))
    model = _current_model(spark, root, name)
    quoted = model.transform(rows.select("request_id", *FEATURES))
    return quoted.select("request_id", F.col("walk_score").alias("walk_score_used"),
                         (F.col("prediction") / 12.0).alias("monthly_rent"))


def monitoring_frame(spark: SparkSession, root: str, as_of: str = "2024-06-30 12:00:00", hours: float = 12,
                     name: str = "rent_forest") -> DataFrame:
    """Recent listings (current batch) and the test split (reference), scored by the current model."""
    docs = read_recent(C.docs(spark, root), "extraction_timestamp", as_of, hours, epoch=True)
    cur = L.current_listings(docs.select("id", "extraction_timestamp", *L.FLAT_COLS))
    recent = L.build_feature_table(L.prepare_listings(cur), C.scores_flat(spark, root))
    model = _current_model(spark, root, name)
    reference = stored_test_split(spark, registry_dir(spark, root), name)
    frame = (recent.select(*FEATURES, "price").withColumn("dataset", F.lit("current"))
             .unionByName(reference.select(*FEATURES, "price").withColumn("dataset", F.lit("reference"))))
    return score_frame(model, frame)


def stored_test_split(spark: SparkSession, registry: str, name: str) -> DataFrame:
    """The test rows that the training of the current model of ``name`` set aside."""
    run_id = MD.latest_saved(spark, registry, name)["run_id"]
    return read_csv_dataset(spark, MD.logged_inputs(spark, registry, run_id)["test"],
                            SPLIT_COLUMNS.replace(", split string", ""))


def score_frame(model, frame: DataFrame) -> DataFrame:
    """Monitoring rows: predictions only where no feature is NULL."""
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    scored = model.transform(frame).withColumn("prediction", F.when(complete, F.col("prediction")))
    return scored.select("dataset", *[F.col(f).cast("double") for f in FEATURES], "prediction",
                         F.col("price").alias("target"))


# Reference SQL (DuckDB dialect), used by the tests on small tables.
CURRENT_MODEL_VERSION_SQL = """
SELECT name, max(version) AS version, arg_max(run_id, version) AS run_id
FROM model_runs WHERE stage = 'Staging' GROUP BY name
"""

LATEST_TEST_DATASET_SQL = """
WITH top AS (SELECT * FROM model_runs WHERE name = 'rent_forest' ORDER BY version DESC LIMIT 1),
i AS (SELECT name, version, run_id, unnest(inputs) AS i FROM top),
d AS (SELECT * FROM i WHERE i.source_type = 'DATASET'
      ORDER BY (i.context <> 'test') NULLS LAST, i.dataset_uuid LIMIT 1)
SELECT name, version, run_id, i.dataset_uuid AS dataset_uuid,
       regexp_replace(json_extract_string(i.dataset_source, '$.uri'), '/[^/]*$', '/test.csv') AS uri FROM d
"""

VALIDATE_QUOTE_REQUESTS_SQL = "SELECT request_id, received_at, " + ", ".join(
    f"CASE WHEN regexp_matches(trim({f}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    f"AND isfinite(TRY_CAST(trim({f}) AS DOUBLE)) THEN TRY_CAST(trim({f}) AS DOUBLE) END AS {f}" for f in FEATURES) + \
    ", len(errors) = 0 AS valid, errors FROM (SELECT *, list_filter([" + ", ".join(
        f"CASE WHEN NOT coalesce(regexp_matches(trim({f}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND isfinite(TRY_CAST(trim({f}) AS DOUBLE)), false) THEN '{f}' END" for f in FEATURES) + \
    ", CASE WHEN price_category IS NOT NULL AND price_category NOT IN ('Cheap', 'Average', 'Expensive') " \
    "THEN 'price_category' END], lambda e: e IS NOT NULL) AS errors FROM quote_requests)"
