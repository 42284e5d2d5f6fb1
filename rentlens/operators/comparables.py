"""Rents of the nearest similar listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.spatial import nearest


def comparable_rents(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's monthly rent against its ``k`` nearest others with as many bedrooms.

    ``listings`` has one row per ``id`` with ``bedrooms``, ``latitude``, ``longitude`` and
    ``monthly_rent``. Ties go to the lower id, so of all listings at one place only the
    ``k + 1`` lowest ids can be near to anyone. The search runs once per place and group,
    and its short list, less the listing itself, serves every listing there: a tower of
    thousands of flats costs no more than a house.
    """
    place = ["rooms", "lat", "lon"]
    rows = listings.select("id", "bedrooms", "monthly_rent", F.col("bedrooms").cast("string").alias("rooms"),
                           F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    lowest = Window.partitionBy(*place).orderBy("id")
    others = (rows.withColumn("_r", F.row_number().over(lowest)).filter(F.col("_r") <= k + 1)
              .select(F.col("id").alias("other"), F.col("monthly_rent").alias("rent"), "rooms",
                      F.col("lat").alias("poi_lat"), F.col("lon").alias("poi_lon")))
    near = nearest(rows.select(*place).distinct(), others, place, k + 1, order=["other"], by="rooms")
    found = rows.join(near, place, "left").withColumn("near", F.slice(F.filter(
        F.coalesce("near", F.array().cast(near.schema["near"].dataType)), lambda x: x["other"] != F.col("id")), 1, k))
    n, rents = F.size("near"), F.sort_array(F.transform("near", lambda x: x["rent"]))
    middle = (F.get(rents, F.floor((n - 1) / 2).cast("int")) + F.get(rents, F.floor(n / 2).cast("int"))) / 2
    return found.select("id", "bedrooms", "monthly_rent", n.alias("n_comparables"),
                        F.get("near", n - 1)["distance_m"].alias("radius_m"), middle.alias("comparable_rent")).withColumn(
        "gap_pct", F.try_divide(100 * (F.col("monthly_rent") - F.col("comparable_rent")), F.col("comparable_rent")))
