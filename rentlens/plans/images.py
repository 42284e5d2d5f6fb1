"""Jobs over the downloaded pictures of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import images as I
from rentlens.sources.tables import read_table


def embed_listing_images(spark: SparkSession, root: str, batch_size: int = 32) -> DataFrame:
    """One embedding per listing picture, by the stored encoder.

    Pictures are known by listing ``id`` and position ``pos``; one stored twice counts
    once. Failed downloads, error pages and broken files have a null ``embedding``.
    """
    encoder = read_table(spark, root, "image_encoder").first()
    files = read_table(spark, root, "image_files").select("id", "pos", "file_name", "content")
    return I.embed_images(files, encoder["weights"], encoder["bias"], batch_size).dropDuplicates(["id", "pos"])


def zero_shot_room_labels(spark: SparkSession, root: str) -> DataFrame:
    """The room that each listing picture shows, by similarity to the text vectors of the room labels.

    Files that aren't pictures have no label.
    """
    labelled = I.zero_shot_label(embed_listing_images(spark, root), read_table(spark, root, "room_labels"))
    return labelled.select("id", "pos", "file_name", "label", "probability")
