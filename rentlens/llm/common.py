"""Helpers shared by the text operators."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rentlens
from rentlens.session import checkpoint_dir

PACKAGE = "rentlens_package.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per Spark context.

    Workers then import it by name, so what a module keeps in memory (a loaded
    tokenizer, encoded words) lasts from one task to the next.
    """
    context = spark.sparkContext
    if any(os.path.basename(p) == PACKAGE for p in context._python_includes):
        return
    root = os.path.dirname(os.path.abspath(rentlens.__file__))
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(root)))
    path = os.path.join(tempfile.mkdtemp(prefix="rentlens-package-"), PACKAGE)
    with open(path, "wb") as f:
        f.write(data.getvalue())
    context.addPyFile(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised once in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the columns of ``schema``.

    Batches are cut to about 8 MB of text first, so that many long texts in one
    batch don't add up in a worker's memory.
    """
    ship_package(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                columns = function(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(apply, schema)


def small_batches(batch: pa.RecordBatch, most_bytes: int = 8 << 20, most_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most_bytes`` and at most ``most_rows`` each, and one row at least."""
    rows = min(most_rows, max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes))))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


class HashFilter:
    """A fixed-size bitmap of 64-bit hashes: says "absent" or "perhaps present".

    Its size is ``2 ** bits / 8`` bytes whatever the number of hashes, so it may be
    sent to every task. A crowded bitmap lets more rows through to the exact join
    that follows; it never loses one.
    """

    def __init__(self, bits: int, bitmap: np.ndarray):
        self.bits, self.bitmap = bits, bitmap

    @classmethod
    def build(cls, hashes: DataFrame, column: str, bits: int) -> HashFilter:
        """``hashes`` holds the values as signed longs in ``column``."""
        position = F.shiftrightunsigned(F.col(column), 64 - bits) + 1  # Spark's bitmaps count from 1
        rows = (hashes.filter(F.col(column).isNotNull()).select(position.alias("p"))
                .groupBy(F.bitmap_bucket_number("p").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bitmap")).collect())
        bitmap = np.zeros(max((1 << bits) // 8, 4096), np.uint8)
        for row in rows:
            start = (row["bucket"] - 1) * 4096
            bitmap[start:start + 4096] = np.frombuffer(bytes(row["bitmap"]), np.uint8)
        return cls(bits, bitmap)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """A boolean for each unsigned 64-bit hash."""
        p = hashes >> np.uint64(64 - self.bits)
        return (self.bitmap[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 == 1
