"""Daily ingest over stored crawler responses: outcodes, search pages, detail pages."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.price import nan_to_null
from rentlens.operators import extract as E
from rentlens.operators import listings as L
from rentlens.plans import common as C
from rentlens.schemas import LISTING_DOCS
from rentlens.session import path_exists, work_dir
from rentlens.sources.tables import read_table

SEARCH_TEMPLATE = ("https://www.lettings.example/api/_search?locationIdentifier=OUTCODE%5E{code}"
                   "&numberOfPropertiesPerPage=24&radius=10.0&sortType=6&index={index}&channel=RENT"
                   "&currencyCode=GBP")
DETAIL_BASE = "https://www.lettings.example/properties/"


def resolve_outcodes(spark: SparkSession, root: str) -> DataFrame:
    return E.resolve_location_codes(read_table(spark, root, "outcode_urls"))


def search_frontier(spark: SparkSession, root: str, template: str = SEARCH_TEMPLATE, stop: int = 100,
                    step: int = 25) -> DataFrame:
    return E.search_frontier(resolve_outcodes(spark, root), template, stop, step)


def explode_search_pages(spark: SparkSession, root: str, detail_base: str = DETAIL_BASE) -> DataFrame:
    parsed = E.parse_search_pages(read_table(spark, root, "search_pages"))
    return E.search_listing_rows(E.explode_search_results(parsed), detail_base)


def extract_detail_fields(spark: SparkSession, root: str, list_class: str = "lf-features",
                          summary_class: str = "ds-summary") -> DataFrame:
    pages = read_table(spark, root, "detail_pages").select("id", "fetched_at", "html")
    return E.extract_page_fields(pages, list_class, summary_class)


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per postal district, where the crawl loses listings on their way to the store."""
    pages, details, stored = (read_table(spark, root, t) for t in ("search_pages", "detail_pages", "listing_docs"))
    return E.crawl_coverage(resolve_outcodes(spark, root), pages, details, stored)


def listing_images(spark: SparkSession, root: str) -> DataFrame:
    return E.explode_images(C.current(spark, root, ["propertyImages"]))


def _existing_ids(spark, root, store):
    ids = read_table(spark, root, "listing_docs").select("id")
    if not path_exists(spark, store):
        return ids
    return ids.unionByName(spark.read.schema(LISTING_DOCS).parquet(store).select("id"))


def ingest_listings(spark: SparkSession, root: str, store: str | None = None, at: float | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Turn stored search and detail pages into new listing documents and append them.

    ``store`` is the append-only folder new documents go to, partitioned by
    extraction date; ids already in the stored listing table or in ``store`` are
    skipped, so running again with the same inputs appends nothing. Unparseable
    search bodies go to ``quarantine``. Returns the rows this run appended.
    """
    store = store or work_dir(spark, "listing_store")
    quarantine = quarantine or work_dir(spark, "search_quarantine")
    at = float(at if at is not None else time.time())
    parsed = E.parse_search_pages(read_table(spark, root, "search_pages"))
    parsed.filter(F.col("parsed").isNull()).drop("parsed").write.mode("append").parquet(quarantine)
    cands = E.explode_search_results(parsed.filter(F.col("parsed").isNotNull()))
    cands = cands.filter(F.col("listing.id").isNotNull()).select(
        F.col("listing.id").alias("id"), "listing", "fetched_at", "page_id", "pos")
    first = cands.groupBy("id").agg(F.min_by("listing", F.struct("fetched_at", "page_id", "pos")).alias("listing"))
    new = L.new_rows(first, _existing_ids(spark, root, store), "id")
    pages = read_table(spark, root, "detail_pages").join(new.select("id"), "id", "left_semi")
    latest = pages.groupBy("id").agg(F.max_by(F.struct("fetched_at", "html"), "fetched_at").alias("p")) \
        .select("id", "p.fetched_at", "p.html")
    details = E.extract_page_fields(latest).filter(F.col("summary").isNotNull())
    docs = new.join(details.select("id", F.col("feature_list").alias("_features"), F.col("summary").alias("_summary")),
                    "id", "inner")
    doc_cols = [f.name for f in LISTING_DOCS.fields if f.name not in ("id", "extraction_timestamp")]
    docs = docs.select("id", *[F.col("listing." + c).alias(c) for c in doc_cols], "_features", "_summary")
    docs = (docs.withColumn("summary", F.col("_summary")).withColumn("feature_list", F.col("_features"))
            .drop("_features", "_summary")
            .withColumn("extraction_timestamp", F.lit(at))
            .withColumn("extraction_date", F.to_date(F.timestamp_seconds(F.lit(at)))))
    docs.write.mode("append").partitionBy("extraction_date").parquet(store)
    stored = spark.read.schema(LISTING_DOCS).parquet(store).filter(F.col("extraction_timestamp") == at)
    return stored.select("id", "bedrooms", "bathrooms", "summary", "feature_list",
                         nan_to_null("price.amount").alias("price_amount"),
                         F.col("price.frequency").alias("price_frequency"),
                         F.col("location.latitude").alias("latitude"), F.col("location.longitude").alias("longitude"),
                         "extraction_timestamp")


# Reference SQL (DuckDB dialect), used by the tests on small tables.
EXPLODE_SEARCH_PAGES_SQL = """
WITH p AS (SELECT page_id, body FROM search_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT page_id, unnest(range(json_array_length(body, '$.properties')::bigint)) AS pos, body FROM p
      WHERE json_type(body, '$.properties') = 'ARRAY')
SELECT page_id, pos::int AS pos,
       json_extract(body, '$.properties[' || pos || '].id')::bigint AS id,
       TRY_CAST(json_extract(body, '$.properties[' || pos || '].bedrooms') AS INTEGER) AS bedrooms,
       TRY_CAST(json_extract(body, '$.properties[' || pos || '].bathrooms') AS INTEGER) AS bathrooms,
       CASE WHEN isnan(TRY_CAST(json_extract_string(body, '$.properties[' || pos || '].price.amount') AS DOUBLE))
            THEN NULL ELSE TRY_CAST(json_extract_string(body, '$.properties[' || pos || '].price.amount') AS DOUBLE)
       END AS price_amount,
       json_extract_string(body, '$.properties[' || pos || '].price.frequency') AS price_frequency,
       'https://www.lettings.example/properties/' || json_extract(body, '$.properties[' || pos || '].id')::bigint
         AS detail_url
FROM e
"""

RESOLVE_OUTCODES_SQL = r"""
SELECT outcode, location_code FROM (
  SELECT upper(trim(outcode)) AS outcode,
         regexp_extract(resolved_url, 'locationIdentifier=OUTCODE%5E(.*?)&insId', 1) AS location_code,
         row_number() OVER (PARTITION BY upper(trim(outcode))
                            ORDER BY checked_at DESC,
                                     regexp_extract(resolved_url, 'locationIdentifier=OUTCODE%5E(.*?)&insId', 1)) AS rn
  FROM outcode_urls WHERE regexp_matches(resolved_url, 'locationIdentifier=OUTCODE%5E(.*?)&insId'))
WHERE rn = 1
"""

SEARCH_FRONTIER_SQL = f"""
SELECT outcode, location_code, i::int AS page_index,
       replace(replace('{SEARCH_TEMPLATE}', '{{code}}', location_code), '{{index}}', i::varchar) AS url
FROM ({RESOLVE_OUTCODES_SQL}), range(0, 100, 25) t(i)
"""

LISTING_IMAGES_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extraction_timestamp DESC) rn
                            FROM listing_docs) WHERE rn = 1),
e AS (SELECT id, unnest(range(len(propertyImages.images))) AS pos, propertyImages.images AS imgs FROM cur
      WHERE len(propertyImages.images) > 0)
SELECT id, pos::int AS pos, imgs[pos + 1].srcUrl AS src_url,
       CASE WHEN imgs[pos + 1].srcUrl IS NOT NULL THEN regexp_extract(imgs[pos + 1].srcUrl, '[^/]*$') END AS file_name
FROM e
"""
