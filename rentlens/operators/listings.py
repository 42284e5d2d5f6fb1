"""Cleaning the listing store: current versions, prices, flags, text, trims, feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.price import annualize_price, flag_to_int, label_price, nan_to_null
from rentlens.functions.time import parse_iso_utc
from rentlens.operators.quantiles import cutoffs
from rentlens.schemas import CATEGORIES

FLAGS = ["commercial", "development", "students"]
# Stored fields read by the flat listing columns and by the merged text.
FLAT_COLS = ["bedrooms", "bathrooms", "location", "price", *FLAGS, "listingUpdate", "firstVisibleDate"]
TEXT_COLS = ["summary", "feature_list"]


def latest_per_id(df: DataFrame, key: str = "id", order: str = "extraction_timestamp",
                  count_as: str | None = "n_versions") -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (documents are append-only).

    ``max_by`` over a struct of the row aggregates partially on the map side, so a
    listing stored many times never ships all its versions to one reducer.
    """
    cols = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*cols), F.col(order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs).select(key, "_row.*", *([count_as] if count_as else []))
    return out


def current_listings(docs: DataFrame) -> DataFrame:
    """Current version of every listing, with ``n_versions`` stored rows per id."""
    return latest_per_id(docs, "id", "extraction_timestamp", "n_versions")


def listing_summary(current: DataFrame) -> DataFrame:
    return current.select(
        "id", "extraction_timestamp", "bedrooms", "bathrooms",
        nan_to_null("price.amount").alias("price_amount"),
        F.col("price.frequency").alias("price_frequency"),
        F.col("listingUpdate.listingUpdateReason").alias("update_reason"),
        "n_versions")


def dedupe_rows(df: DataFrame, key: list[str] | None = None, count_as: str = "copies") -> DataFrame:
    """Collapse identical rows, counting the copies.

    When ``key`` identifies a stored write (as ``id`` plus ``extraction_timestamp``
    does in the listing store), grouping on it is equivalent and ships only the key
    through the shuffle; without a key every column is compared (NaN equals NaN).
    """
    cols = key or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_as))


def with_annual_price(df: DataFrame, out: str = "annual") -> DataFrame:
    amount = nan_to_null("price.amount")
    return df.withColumn(out, annualize_price(amount, F.col("price.frequency")))


def annual_rent(current: DataFrame) -> DataFrame:
    amount = nan_to_null("price.amount")
    return current.select("id", amount.alias("amount"), F.col("price.frequency").alias("frequency"),
                          annualize_price(amount, F.col("price.frequency")).alias("annual"))


def price_changes(docs: DataFrame) -> DataFrame:
    """Every change of a listing's annual rent between stored documents.

    Documents are read in order of extraction. ``days_held`` runs from the first
    document of the unbroken run with the old price to the one with the new price.
    """
    order = Window.partitionBy("id").orderBy("changed_at", "new_price")
    rows = (with_annual_price(docs, "new_price").select("id", F.col("extraction_timestamp").alias("changed_at"), "new_price")
            .filter(F.col("new_price").isNotNull()).distinct())
    runs = (rows.withColumn("_before", F.lag("new_price").over(order))
            .filter(F.col("_before").isNull() | (F.col("_before") != F.col("new_price"))))
    old, new = F.col("old_price"), F.col("new_price")
    return (runs.withColumn("old_price", F.col("_before")).withColumn("_since", F.lag("changed_at").over(order))
            .filter(old.isNotNull())
            .select("id", "changed_at", "old_price", "new_price", F.try_divide(100 * (new - old), old).alias("change_pct"),
                    ((F.col("changed_at") - F.col("_since")) / 86400.0).alias("days_held")))


def merge_text(summary="summary", features="feature_list"):
    """Features joined by ', ', then ' , ', then the summary; NULL summary gives NULL."""
    f = F.col(features) if isinstance(features, str) else features
    s = F.col(summary) if isinstance(summary, str) else summary
    return F.concat(F.coalesce(F.array_join(f, ", "), F.lit("")), F.lit(" , "), s)


def listing_text(current: DataFrame) -> DataFrame:
    return current.select("id", merge_text().alias("text"))


def flatten_listing(current: DataFrame, with_text: bool = False) -> DataFrame:
    """Flat typed columns of a listing document (before trimming)."""
    price = annualize_price(nan_to_null("price.amount"), F.col("price.frequency"))
    out = current.select(
        "id", "bedrooms", "bathrooms",
        F.col("location.longitude").alias("longitude"), F.col("location.latitude").alias("latitude"),
        price.alias("price"), label_price(price).alias("price_category"),
        *[flag_to_int(f).alias(f) for f in FLAGS],
        F.col("listingUpdate.listingUpdateReason").alias("update_reason"),
        parse_iso_utc("firstVisibleDate").alias("first_visible"),
        *([merge_text().alias("text")] if with_text else []))
    return out


def trim_percentile(df: DataFrame, cols: list[str], q: float = 0.99) -> DataFrame:
    """Keep rows at or below the exact ``q`` quantile of every column in ``cols``.

    All cut-offs come from the untrimmed input, in one distributed pass; a NULL in
    any of the columns drops the row. The one-row cut-off frame is broadcast.
    """
    cut = cutoffs(df, cols, q)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) <= F.col("c_" + c))
    return df.crossJoin(F.broadcast(cut)).filter(cond).drop(*["c_" + c for c in cols])


def prepare_listings(current: DataFrame, with_text: bool = False, q: float = 0.99) -> DataFrame:
    """Flat, typed current listings trimmed at the ``q`` quantiles of price and rooms."""
    return trim_percentile(flatten_listing(current, with_text), ["price", "bedrooms", "bathrooms"], q)


def trim_fixed(df: DataFrame, max_bedrooms: float = 50, max_bathrooms: float = 18,
               max_price: float = 1_000_000) -> DataFrame:
    """Strict upper limits on rooms and annual price; a NULL in any drops the row."""
    return df.filter((F.col("bedrooms") < max_bedrooms) & (F.col("bathrooms") < max_bathrooms)
                     & (F.col("price") < max_price))


def trim_zscore(df: DataFrame, col: str = "price", threshold: float = 3.0) -> DataFrame:
    """Keep |x - mean| / population sd <= threshold; a zero deviation keeps all rows."""
    stats = df.agg(F.avg(col).alias("_m"), F.stddev_pop(col).alias("_s"))
    z = F.abs(F.col(col) - F.col("_m")) / F.col("_s")
    return (df.crossJoin(F.broadcast(stats))
            .filter(F.when(F.col("_s") == 0, F.lit(True)).otherwise(z <= threshold))
            .drop("_m", "_s"))


def latest_scores(score_docs: DataFrame) -> DataFrame:
    """The latest score document per id (ties: larger walk score), all scores kept."""
    order = F.struct(F.col("processing_timestamp"), F.col("scores.walk_score"))
    return (score_docs.groupBy("id")
            .agg(F.max_by(F.struct("location", "scores", "processing_timestamp"), order).alias("_d"))
            .select("id", "_d.*"))


def flatten_scores(score_docs: DataFrame) -> DataFrame:
    """Latest stored walk score per id: integer (truncated) and raw double."""
    latest = latest_scores(score_docs)
    raw = F.col("scores.walk_score")
    return latest.select("id", raw.cast("int").alias("walk_score"), raw.alias("walk_score_raw"))


def build_feature_table(prepared: DataFrame, scores_flat: DataFrame) -> DataFrame:
    """Prepared listings left-joined to their stored (integer) walk score."""
    return (prepared.join(scores_flat.select("id", "walk_score"), "id", "left")
            .select("id", "bedrooms", "bathrooms", "longitude", "latitude", "walk_score", "price",
                    "price_category"))


def complete_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=cols)


def research_table(current: DataFrame, score_docs: DataFrame) -> DataFrame:
    """Untrimmed listings with text, flags and all ten stored scores, for scored ids."""
    listings = current.select(
        "id", "bedrooms", "bathrooms", F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        annualize_price(nan_to_null("price.amount"), F.col("price.frequency")).alias("price"),
        merge_text().alias("text"), *[flag_to_int(f).alias(f) for f in FLAGS])
    scores = latest_scores(score_docs).filter(F.col("scores").isNotNull()).select(
        "id", *[F.col("scores." + c).alias(c) for c in CATEGORIES + ["walk_score"]])
    return listings.join(scores, "id", "inner")


def dashboard_snapshot(prepared_with_text: DataFrame, scores_flat: DataFrame) -> DataFrame:
    return (prepared_with_text.join(scores_flat.select("id", "walk_score"), "id", "left")
            .select("id", "price", "first_visible", "bedrooms", "bathrooms", "text", "longitude",
                    "latitude", "price_category", "update_reason", "walk_score"))


def filter_price_range(df: DataFrame, lo: float | None = None, hi: float | None = None,
                       col: str = "monthly") -> DataFrame:
    """Inclusive range; an omitted bound is unbounded."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.filter(cond)


def scale_to_max(df: DataFrame, col: str, top: int = 255, out: str = "colour") -> DataFrame:
    """int(value / max x top) with the maximum over the whole input (broadcast scalar)."""
    mx = df.agg(F.max(col).alias("_max"))
    return (df.crossJoin(F.broadcast(mx))
            .withColumn(out, (F.col(col) / F.col("_max") * top).cast("int")).drop("_max"))


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` keys: the smallest seeded hashes of the key.

    The hash depends only on key and seed, so the sample does not change with
    partitioning or row order; ``orderBy().limit()`` plans as a per-partition top-n.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    return df.select(key).withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def recent_rows(df: DataFrame, ts_col: str, as_of: str, hours: float, epoch: bool) -> DataFrame:
    from rentlens.sources.tables import read_recent
    return read_recent(df, ts_col, as_of, hours, epoch)


def new_rows(df: DataFrame, seen: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """Rows whose key is not in ``seen`` (left anti join)."""
    keys = [key] if isinstance(key, str) else key
    return df.join(seen.select(*keys), keys, "left_anti")
