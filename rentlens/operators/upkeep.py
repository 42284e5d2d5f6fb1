"""A stored table of current listings that daily runs keep up to date.

Rows lie in buckets by listing id. A run reads the documents stored since the last one and
writes anew only the buckets that hold one of their ids; a list beside the rows names the
newest folder of each bucket. A run counts once its lines are in that list, so one that
fails half-way leaves the table as it was, and its folder is never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.listings import with_annual_price
from rentlens.session import cut_lineage, path_exists

KEPT = ("id bigint, bedrooms int, bathrooms int, annual_rent double, first_annual_rent double, first_stored double, "
        "last_stored double, n_documents bigint, written_at timestamp")
RUNS = "until double, buckets int, bucket int, folder string"


def _merged(rows: DataFrame, by: list[str], n_documents: Column) -> DataFrame:
    """One row per id: rent and rooms of its latest row, first rent of its earliest."""
    latest = F.max_by(F.struct("bedrooms", "bathrooms", "annual_rent"), "last_stored")
    first = F.min_by(F.struct("first_annual_rent"), "first_stored")
    return (rows.groupBy(*by, "id").agg(
        latest.alias("latest"), first.alias("first"), F.min("first_stored").alias("first_stored"),
        F.max("last_stored").alias("last_stored"), n_documents.alias("n_documents"), F.max("written_at").alias("written_at"))
        .select(*by, "id", "latest.*", "first.*", "first_stored", "last_stored", "n_documents", "written_at"))


def stored_buckets(spark: SparkSession, table: str) -> tuple[float | None, int | None, dict[int, str]]:
    """Cut-off of the last run, number of buckets, and the newest folder of every bucket."""
    if not path_exists(spark, os.path.join(table, "runs")):
        return None, None, {}
    runs = spark.read.schema(RUNS).parquet(os.path.join(table, "runs"))
    until, buckets = runs.agg(F.max("until"), F.max("buckets")).first()
    newest = runs.filter("bucket IS NOT NULL").groupBy("bucket").agg(F.max_by("folder", "until").alias("folder"))
    return until, buckets, {r["bucket"]: r["folder"] for r in newest.collect()}


def read_kept(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(KEPT).parquet(*folders) if folders else spark.createDataFrame([], KEPT)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored table after its last finished run."""
    return read_kept(spark, list(stored_buckets(spark, table)[2].values()))


def merge_new_documents(spark: SparkSession, docs: DataFrame, table: str, until: str, buckets: int = 64) -> int:
    """Bring ``table`` up to the documents stored by ``until`` (UTC); return the number of buckets written.

    Documents are told apart by id and time of extraction. ``buckets`` counts for a new
    table only; each is written by one task, so a large store needs more of them. A run
    up to an earlier time, or the same, changes nothing. One run at a time.
    """
    done, known, folders = stored_buckets(spark, table)
    buckets = known or buckets
    at = dt.datetime.fromisoformat(until).replace(tzinfo=dt.timezone.utc).timestamp()
    if done is not None and at <= done:
        return 0
    stored = F.col("extraction_timestamp")
    fresh = docs.filter(stored <= at) if done is None else docs.filter((stored > done) & (stored <= at))
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")
    rows = with_annual_price(fresh, "annual_rent").select(
        "id", "bedrooms", "bathrooms", "annual_rent", F.col("annual_rent").alias("first_annual_rent"),
        stored.alias("first_stored"), stored.alias("last_stored"), F.timestamp_seconds(F.lit(at)).alias("written_at"))
    new = cut_lineage(_merged(rows, [], F.count_distinct("last_stored")).select("*", bucket))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    folder = os.path.join(table, "rows", uuid.uuid4().hex)
    if touched:
        old = read_kept(spark, [folders[b] for b in touched if b in folders]).select("*", bucket)
        both = old.unionByName(new).repartition(min(buckets, len(touched)), "bucket")
        _merged(both, ["bucket"], F.sum("n_documents")).write.partitionBy("bucket").parquet(folder)
    lines = [(at, buckets, b, os.path.join(folder, f"bucket={b}")) for b in touched] or [(at, buckets, None, None)]
    spark.createDataFrame(lines, RUNS).coalesce(1).write.mode("append").parquet(os.path.join(table, "runs"))
    return len(touched)
