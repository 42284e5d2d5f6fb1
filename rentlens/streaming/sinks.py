"""Idempotent micro-batch sinks."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from rentlens.session import path_exists


def batch_path(sink: str, batch_id: int | str) -> str:
    return os.path.join(sink, f"batch_id={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema=None) -> DataFrame | None:
    """The sink's rows with their ``batch_id``, or None before the first batch."""
    if not path_exists(spark, sink):
        return None
    return spark.read.parquet(sink)


def write_batch(df: DataFrame, sink: str, batch_id: int | str, by: list[str] | tuple = ()) -> None:
    """Write one micro-batch, in folders for each value of ``by``; a replay of the same batch overwrites its own folder."""
    df = df.repartition(*by) if by else df  # one file for each folder
    df.write.mode("overwrite").partitionBy(*by).parquet(batch_path(sink, batch_id))


def own_batch(checkpoint: str, batch_id: int | str) -> str:
    """A batch's name in a sink that several streams write to: each checkpoint counts its own batches."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"
