"""Extraction over stored crawler responses: search pages, detail pages, outcode lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from rentlens.functions.price import nan_to_null
from rentlens.schemas import SEARCH_LISTING
from rentlens.session import cut_lineage
from rentlens.sources.html import detail_batches

OUTCODE_START = "locationIdentifier=OUTCODE%5E"
OUTCODE_END = "&insId"


def clean_outcode(outcode: str) -> Column:
    return F.upper(F.regexp_replace(outcode, r"^\s+|\s+$", ""))


def resolve_location_codes(lookups: DataFrame) -> DataFrame:
    """Site location code per outcode, from the URL its lookup resolved to.

    Latest lookup wins (ties: smaller code). Lookups without the code are dropped.
    """
    pattern = r"locationIdentifier=OUTCODE%5E(.*?)&insId"
    rows = (lookups.filter(F.col("resolved_url").rlike(pattern))
            .select(clean_outcode("outcode").alias("outcode"),
                    F.regexp_extract("resolved_url", pattern, 1).alias("location_code"), "checked_at"))
    w = Window.partitionBy("outcode").orderBy(F.col("checked_at").desc(), F.col("location_code"))
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("outcode", "location_code")


def search_frontier(codes: DataFrame, template: str, stop: int = 100, step: int = 25) -> DataFrame:
    """One search request per outcode and result offset 0, step, ... below stop."""
    page = F.explode(F.sequence(F.lit(0), F.lit(stop - 1), F.lit(step))).alias("page_index")
    rows = codes.select("outcode", "location_code", page)
    url = F.replace(F.replace(F.lit(template), F.lit("{code}"), F.col("location_code")),
                    F.lit("{index}"), F.col("page_index").cast("string"))
    return rows.select("outcode", "location_code", F.col("page_index").cast("int"), url.alias("url"))


def _text_leaves(kind: DataType) -> DataType:
    """The same nesting with every plain value read as text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _text_leaves(f.dataType), True) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_text_leaves(kind.elementType))
    return StringType()


def _typed(value: Column, kind: DataType) -> Column:
    """Text values cast to ``kind``, field by field; a value that does not fit is NULL."""
    if isinstance(kind, StructType):
        fields = F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda v: _typed(v, kind.elementType))
    if isinstance(kind, (IntegerType, LongType)):
        number = value.try_cast("double")  # whole numbers may be written as 2.0
        return F.coalesce(value.try_cast(kind), F.when(number == F.floor(number), F.floor(number).try_cast(kind)))
    return value.try_cast(kind)


def parse_search_pages(pages: DataFrame, listing: StructType = SEARCH_LISTING) -> DataFrame:
    """Adds ``parsed`` to search pages: NULL when the body is not a well-formed JSON object.

    It holds the listings on the page, with the fields of ``listing``, and the site's own
    count of all results as text.
    Only the syntax decides that. Listings are read as text and typed one field at a
    time, so a mistyped field is NULL and costs neither its listing nor the page.
    """
    raw = F.from_json("body", "properties string, resultCount string, _corrupt string",
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    ok = raw.isNotNull() & raw["_corrupt"].isNull() & F.rlike("body", F.lit(r"^\s*\{"))
    listings = F.from_json(raw["properties"], ArrayType(StringType()))
    listings = F.transform(listings, lambda text: _typed(F.from_json(text, _text_leaves(listing)), listing))
    return pages.withColumn("parsed", F.when(ok, F.struct(
        listings.alias("properties"), raw["resultCount"].alias("result_count"))))


def explode_search_results(parsed: DataFrame) -> DataFrame:
    """One row per listing of each parsed page: ``page_id``, ``pos``, ``listing``."""
    return parsed.select("page_id", "fetched_at", F.posexplode("parsed.properties").alias("pos", "listing"))


def search_listing_rows(exploded: DataFrame, detail_base: str) -> DataFrame:
    l = F.col("listing")
    return exploded.select(
        "page_id", F.col("pos").cast("int"), l["id"].alias("id"), l["bedrooms"].alias("bedrooms"),
        l["bathrooms"].alias("bathrooms"), nan_to_null(l["price"]["amount"]).alias("price_amount"),
        l["price"]["frequency"].alias("price_frequency"),
        F.concat(F.lit(detail_base), l["id"].cast("string")).alias("detail_url"))


DETAIL_SCHEMA = StructType([StructField("feature_list", ArrayType(StringType()), True),
                            StructField("summary", StringType(), True)])


def extract_page_fields(pages: DataFrame, list_class: str = "lf-features",
                        summary_class: str = "ds-summary") -> DataFrame:
    """Feature list and summary text of each detail page (NULL when absent)."""
    keep = [f for f in pages.schema.fields if f.name != "html"]
    out_schema = StructType(keep + list(DETAIL_SCHEMA.fields))
    return pages.mapInPandas(detail_batches(list_class, summary_class), out_schema)


def crawl_coverage(outcodes: DataFrame, pages: DataFrame, details: DataFrame, stored: DataFrame,
                   offsets: tuple[int, ...] = (0, 25, 50, 75)) -> DataFrame:
    """Per postal district, how many listings each step of the crawl still has.

    ``outcodes`` are the resolved districts, ``pages`` the search pages, ``details`` the
    detail pages and ``stored`` the listing store. A page is usable when its body is well
    formed and lists properties, even none; a detail page when it has a summary. A listing
    found for several districts counts for each, and one found twice for a district once.
    """
    usable = parse_search_pages(pages.withColumn("outcode", clean_outcode("outcode")), StructType(
        [StructField("id", LongType())])).filter(F.col("parsed.properties").isNotNull())
    usable = cut_lineage(usable.select("outcode", "page_index", "page_id", "fetched_at", "parsed.result_count",
                                       F.array_distinct("parsed.properties.id").alias("ids")))
    announced = F.max_by(F.struct("result_count"), F.struct("fetched_at", "page_id"))["result_count"]
    seen = usable.groupBy("outcode").agg(
        F.count_distinct(F.when(F.col("page_index").isin(*offsets), F.col("page_index"))).alias("_pages"),
        announced.alias("_announced"))
    found = cut_lineage(usable.select("outcode", F.explode("ids").alias("id")).filter("id IS NOT NULL").distinct())
    described = extract_page_fields(details.select("id", "html").join(found.select("id"), "id", "left_semi"))
    described = described.filter(F.col("summary").isNotNull()).select("id").distinct().withColumn("_detailed", F.lit(True))
    kept = stored.select("id").distinct().withColumn("_stored", F.lit(True))
    counts = found.join(described, "id", "left").join(kept, "id", "left").groupBy("outcode").agg(
        F.count(F.lit(1)).alias("found"), F.count("_detailed").alias("detailed"), F.count("_stored").alias("stored"))
    every = outcodes.select("outcode").union(pages.select(clean_outcode("outcode"))).distinct()
    return every.join(seen, "outcode", "left").join(counts, "outcode", "left").select(
        "outcode", (F.lit(len(offsets)) - F.coalesce("_pages", F.lit(0))).cast("int").alias("pages_missing"),
        F.when(F.col("_announced").rlike(r"^[0-9]+\z"), F.col("_announced").try_cast("bigint")).alias("announced"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("found", "detailed", "stored")])


def explode_images(listings: DataFrame) -> DataFrame:
    """One row per listing image with its 0-based position and file name."""
    rows = listings.select("id", F.posexplode("propertyImages.images").alias("pos", "image"))
    src = F.col("image.srcUrl")
    return rows.select("id", F.col("pos").cast("int"), src.alias("src_url"),
                       F.substring_index(src, "/", -1).alias("file_name"))
