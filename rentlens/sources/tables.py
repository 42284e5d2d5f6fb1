"""Reading stored tables with explicit schemas."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Stored times are UTC: dates, months and weeks are cut in UTC whatever the session default."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema (columns are pruned lazily)."""
    use_utc(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(root, name) if fmt == "parquet" else os.path.join(root, name))


def read_recent(df: DataFrame, ts_col: str, as_of, hours: float = 12, epoch: bool = False) -> DataFrame:
    """Rows whose timestamp lies in ``(as_of - hours, as_of]``.

    ``epoch`` marks a column of epoch seconds; the bounds are then compared as
    doubles so the predicate reaches the Parquet scan unchanged.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
    col = F.col(ts_col)
    if epoch:
        return df.filter((col > F.unix_micros(start) / 1e6) & (col <= F.unix_micros(end) / 1e6))
    return df.filter((col > start) & (col <= end))


def read_csv_dataset(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV snapshot with its header; ``schema`` also names the partition column, if any."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def read_outcodes(spark: SparkSession, path: str) -> DataFrame:
    """``outcode`` and ``location_code`` from a CSV with a header and a row number first."""
    schema = "row string, outcode string, location_code string"
    return spark.read.schema(schema).option("header", True).csv(path).select("outcode", "location_code")


def read_images(spark: SparkSession, path: str, pattern: str = "*.{jpeg,png}*") -> DataFrame:
    """``path`` and ``content`` of the picture files under ``path`` whose name matches ``pattern``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", True).load(path).select("path", "content"))


def read_boundaries(spark: SparkSession, path: str, id_field: str = "id") -> DataFrame:
    """District GeoJSON: a FeatureCollection file, or one Feature per line.

    Returns ``boundary_id``, ``name`` and ``geojson`` (each Feature as text), the
    shape of the stored boundaries table, so the same operators apply.
    """
    text = spark.read.option("wholetext", False).text(path)
    first = text.select(F.get_json_object("value", "$.type").alias("t")).filter(F.col("t").isNotNull()).first()
    if first is not None and first["t"] == "FeatureCollection":
        whole = spark.read.option("wholetext", True).text(path)
        feats = whole.select(F.explode(F.from_json(
            F.get_json_object("value", "$.features"), "array<string>")).alias("geojson"))
    else:
        feats = text.filter(F.get_json_object("value", "$.type") == "Feature").select(F.col("value").alias("geojson"))
    return feats.select(
        F.coalesce(F.get_json_object("geojson", f"$.properties.{id_field}"),
                   F.get_json_object("geojson", "$.properties.boundary_id"),
                   F.get_json_object("geojson", "$.id")).cast("bigint").alias("boundary_id"),
        F.get_json_object("geojson", "$.properties.name").alias("name"), "geojson")


def read_many(spark: SparkSession, roots: list[str], name: str) -> DataFrame:
    """Table ``name`` of several folders (one per region, say) as one, keeping repeated rows."""
    return reduce(DataFrame.unionByName, [read_table(spark, root, name) for root in roots])
