"""Explicit schemas of every stored table. Readers never infer a schema."""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


LOCATION = _s(("latitude", DoubleType()), ("longitude", DoubleType()))
PRICE = _s(("amount", DoubleType()), ("frequency", StringType()), ("currencyCode", StringType()))
LISTING_UPDATE = _s(("listingUpdateReason", StringType()), ("listingUpdateDate", StringType()))
IMAGE = _s(("srcUrl", StringType()), ("url", StringType()), ("caption", StringType()))
CUSTOMER = _s(("branchId", LongType()), ("brandTradingName", StringType()),
              ("branchDisplayName", StringType()))

# The nine walk-score categories, in the order scores are stored.
CATEGORIES = ["grocery", "restaurants", "shopping", "coffee", "banks", "parks", "schools",
              "books", "entertainment"]
SCORES = _s(*[(c, DoubleType()) for c in CATEGORIES], ("walk_score", DoubleType()))

# One document of the listing store.
LISTING_FIELDS = [
    ("id", LongType()), ("bedrooms", IntegerType()), ("bathrooms", IntegerType()),
    ("summary", StringType()), ("feature_list", ArrayType(StringType())),
    ("location", LOCATION), ("price", PRICE), ("listingUpdate", LISTING_UPDATE),
    ("firstVisibleDate", StringType()), ("commercial", BooleanType()),
    ("development", BooleanType()), ("students", BooleanType()),
    ("propertyImages", _s(("images", ArrayType(IMAGE)))), ("customer", CUSTOMER),
    ("displayAddress", StringType()), ("propertySubType", StringType()),
    ("propertyUrl", StringType()),
]
LISTING_DOCS = _s(*LISTING_FIELDS, ("extraction_timestamp", DoubleType()))
# A listing as it appears inside a search response (no extraction stamp).
SEARCH_LISTING = _s(*LISTING_FIELDS)

SEARCH_PAGES = _s(("page_id", LongType()), ("outcode", StringType()), ("page_index", IntegerType()),
                  ("fetched_at", TimestampType()), ("http_status", IntegerType()),
                  ("body", StringType()))
DETAIL_PAGES = _s(("id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
                  ("html", StringType()))
GEOMETRY = _s(("type", StringType()), ("rings", ArrayType(ArrayType(ArrayType(DoubleType())))))
MAP_FEATURES = _s(("poi_id", LongType()), ("amenity", StringType()), ("shop", StringType()),
                  ("leisure", StringType()), ("name", StringType()), ("region", StringType()),
                  ("geometry", GEOMETRY))
WALK_SCORE_DOCS = _s(("id", LongType()), ("location", LOCATION), ("scores", SCORES),
                     ("processing_timestamp", DoubleType()))
CRAWL_STATS = _s(("run_id", LongType()), ("spider", StringType()),
                 ("stats", MapType(StringType(), StringType())), ("saved_at", TimestampType()))
MODEL_METRICS = _s(("metric_category", StringType()), ("metric_name", StringType()),
                   ("metric_value", DoubleType()), ("metric_status", BooleanType()),
                   ("created_at", TimestampType()))
FEATURES = ["bedrooms", "bathrooms", "longitude", "latitude", "walk_score"]
PREDICTION_LOG = _s(("log_id", LongType()), ("dataset", StringType()),
                    *[(f, DoubleType()) for f in FEATURES], ("prediction", DoubleType()),
                    ("target", DoubleType()), ("model_version", IntegerType()),
                    ("scored_at", TimestampType()))
QUOTE_REQUESTS = _s(("request_id", LongType()), ("received_at", TimestampType()),
                    *[(f, StringType()) for f in FEATURES], ("price_category", StringType()))
OUTCODE_URLS = _s(("outcode", StringType()), ("resolved_url", StringType()),
                  ("checked_at", TimestampType()))
BOUNDARIES = _s(("boundary_id", LongType()), ("name", StringType()), ("geojson", StringType()))
RUN_INPUT = _s(("source_type", StringType()), ("dataset_uuid", StringType()),
               ("dataset_source", StringType()), ("context", StringType()))
MODEL_RUNS = _s(("run_id", StringType()), ("name", StringType()), ("version", IntegerType()),
                ("stage", StringType()), ("created_at", TimestampType()),
                ("inputs", ArrayType(RUN_INPUT)))

IMAGE_FILES = _s(("id", LongType()), ("pos", IntegerType()), ("file_name", StringType()), ("fetched_at", TimestampType()),
                 ("http_status", IntegerType()), ("content", BinaryType()))
IMAGE_ENCODER = _s(("encoder", StringType()), ("bias", ArrayType(DoubleType())),
                   ("weights", ArrayType(ArrayType(DoubleType()))))
ROOM_LABELS = _s(("label", StringType()), ("prompt", StringType()), ("vector", ArrayType(DoubleType())))

TABLES = {
    "listing_docs": LISTING_DOCS, "search_pages": SEARCH_PAGES, "detail_pages": DETAIL_PAGES,
    "map_features": MAP_FEATURES, "walk_score_docs": WALK_SCORE_DOCS, "crawl_stats": CRAWL_STATS,
    "model_metrics": MODEL_METRICS, "prediction_log": PREDICTION_LOG,
    "quote_requests": QUOTE_REQUESTS, "outcode_urls": OUTCODE_URLS, "boundaries": BOUNDARIES,
    "model_runs": MODEL_RUNS, "image_files": IMAGE_FILES, "image_encoder": IMAGE_ENCODER, "room_labels": ROOM_LABELS,
}
