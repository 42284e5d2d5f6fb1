"""Daily jobs over stores they leave behind, and the word cloud against a direct count."""

import math
import re
from collections import Counter

from rentlens.operators import text as T
from rentlens.plans import daily


def test_refresh_marks_new_listings_once(spark, sf0001, tmp_path):
    stores = [str(tmp_path / n) for n in ("listings", "scores")]
    first = daily.daily_refresh(spark, sf0001, *stores, str(tmp_path / "a")).collect()
    again = daily.daily_refresh(spark, sf0001, *stores, str(tmp_path / "b")).collect()
    assert len({r["id"] for r in first}) == len(first) and any(r["is_new"] for r in first)
    assert not any(r["is_new"] for r in again)
    assert {r["id"]: tuple(r)[:-1] for r in first} == {r["id"]: tuple(r)[:-1] for r in again}


def test_monitoring_of_an_empty_window(spark, sf0001, tmp_path):
    rows = daily.monitor_new_listings(spark, sf0001, as_of="2031-01-01 00:00:00", metrics=str(tmp_path / "m")).collect()
    got = {r["dataset"]: r for r in rows}
    assert tuple(got["current"])[1:] == (0, 0, None, None, None, None)
    assert got["reference"]["n_rows"] == got["reference"]["n_scored"] > 0
    assert spark.read.parquet(str(tmp_path / "m")).count() == 26


def test_retraining_registers_one_version(spark, sf0001, tmp_path):
    registry = str(tmp_path / "registry")
    at = "2035-01-01 00:00:00"  # later than every monitoring run
    run = lambda: daily.retrain_when_due(spark, sf0001, at, registry=registry, name="untrained").collect()
    first, again = run(), run()
    assert [(r["version"], r["stage"], r["is_new"]) for r in first] == [(1, "Staging", True)]
    assert first[-1]["train_rows"] > 0 and math.isfinite(first[-1]["test_rmse"])
    assert [tuple(r)[:3] for r in again] == [tuple(r)[:3] for r in first] and not any(r["is_new"] for r in again)


def test_word_cloud_matches_a_direct_count(spark):
    # Made-up listing texts.
    texts = ["Garden flat 12 in London's park view"] * 9 + ["garden flats near the park"] * 8 + \
        ["Park view park, view"] * 5 + ["quiet road"] * 30 + ["the sunny sunny sunny room", "", "7"] * 6
    df = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "id long, g string, text string")
    got = {r["term"]: (r["count"], r["weight"]) for r in T.word_cloud(df, "g").collect()}

    tokens = [[re.sub("'s$", "", w) for w in re.findall(r"\w[\w']*", t) if not w.isdigit()] for t in texts]
    lower = {w.lower() for t in tokens for w in t}
    fold = lambda w: w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in lower else w
    keys = [[fold(w.lower()) for w in t] for t in tokens]
    words = Counter(w for t in keys for w in t if w not in T.CLOUD_STOP_WORDS)
    pairs = Counter((a, b) for t in keys for a, b in zip(t, t[1:]) if not {a, b} & set(T.CLOUD_STOP_WORDS))
    n, log = sum(words.values()), lambda x: math.log(max(x, 1e-10))
    part = lambda k, m, x: k * log(x) + (m - k) * log(1 - x)
    cloud = Counter(words)
    for (a, b), k in pairs.items():
        c1, c2 = words[a], words[b]
        score = 2 * (part(k, c1, k / c1) + part(c2 - k, n - c1, (c2 - k) / (n - c1))
                     - part(k, c1, c2 / n) - part(c2 - k, n - c1, c2 / n))
        if score > 30:
            cloud[a] -= k
            cloud[b] -= k
            cloud[a + " " + b] = k
    want = {w: c for w, c in cloud.items() if c > 0}
    assert any(" " in w for w in want)
    assert {t.lower(): c for t, (c, _) in got.items()} == want
    assert max(w for _, w in got.values()) == 1.0
