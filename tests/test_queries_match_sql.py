"""Each query with a reference SQL statement returns the same rows as DuckDB does."""

import importlib
import os

import pytest

import oracle

CASES = [
    ("listings", n) for n in [
        "latest_listing_per_id", "distinct_listing_rows", "annual_rent", "listing_text", "prepare_listings",
        "trim_fixed_limits", "trim_price_zscore", "latest_walk_scores", "build_feature_table", "research_table",
        "listings_in_rent_range", "price_colour_scale", "recent_listings", "write_dashboard_snapshot", "listing_price_changes",
        "update_current_listings"]
] + [
    ("geo", n) for n in ["build_poi_table", "nearest_pois", "nearest_pois_by_category", "walk_scores",
                         "walk_scores_by_category", "walk_score_nearest", "comparable_rents"]
] + [
    ("market", n) for n in [
        "recent_listing_counts", "market_averages", "listing_value_counts", "price_histogram", "price_box_stats",
        "hex_listing_density", "hex_mean_price", "monthly_mean_price", "monthly_new_listings",
        "weekly_price_reductions", "describe_features", "null_counts", "correlation_matrix", "trend_lines",
        "price_deciles"]
] + [
    ("monitoring", n) for n in [
        "recent_predictions", "residuals", "standardize_features", "regression_quality", "data_quality_summary",
        "drift_ks", "drift_wasserstein", "drift_jensen_shannon", "retrain_signal", "drift_share_series",
        "feature_mean_series", "latest_r2", "crawl_run_stats", "crawl_health", "crawl_series"]
] + [
    ("text", n) for n in ["filter_corpus", "tfidf_vectors"]
] + [
    ("ml", n) for n in ["current_model_version", "latest_test_dataset", "validate_quote_requests"]
] + [("streaming", "stream_quality_windows"), ("ingest", "explode_search_pages"), ("ingest", "resolve_outcodes"),
      ("ingest", "search_frontier"), ("ingest", "listing_images"), ("geo", "rent_by_class_and_bedrooms"),
      ("regions", "normalize_boundaries"), ("regions", "listing_regions"), ("regions", "region_stats")]

ODD = {"latest_listing_per_id", "prepare_listings", "build_feature_table", "research_table", "walk_scores", "listing_price_changes",
       "update_current_listings", "comparable_rents",
       "price_box_stats", "monthly_mean_price", "describe_features", "drift_ks", "retrain_signal",
       "crawl_run_stats", "validate_quote_requests", "tfidf_vectors", "explode_search_pages", "listing_regions"}


def _run(spark, root, module, name):
    mod = importlib.import_module("rentlens.plans." + module)
    sql = getattr(mod, name.upper() + "_SQL")
    return oracle.check(getattr(mod, name)(spark, root), root, sql)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name):
    problems = _run(spark, sf001, module, name)
    assert not problems, problems


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] in ODD], ids=sorted(
    [c[1] for c in CASES if c[1] in ODD], key=[c[1] for c in CASES if c[1] in ODD].index))
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale-factor folders")
    problems = _run(spark, odd, module, name)
    assert not problems, problems
