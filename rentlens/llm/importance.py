"""Drawing documents that resemble a target text collection.

Words and short phrases fall into buckets. A bucket's gain is the log ratio of its share
in the target to its share in all documents, and a document's weight the mean gain of
what it holds. Sums of gains are taken bit by bit: bit planes of a document's bucket
counts meet bit planes of the gains, and each pair adds its number of common bits times
a power of two. Documents are drawn without replacement, likelier the higher their weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.common import checkpointed, map_rows, ship_package, small_batches

#: Lower-cases A-Z, keeps digits and all bytes outside ASCII, and turns the rest into spaces.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))
#: Documents whose planes are in memory at once.
TOGETHER = 64


def features(text: bytes | None, most_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words in UTF-8 ``text``, and the bucket of every run of 1 to ``most_words`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(words)
    for n in range(2, most_words + 1):
        runs += map(b" ".join, zip(*[words[i:] for i in range(n)], strict=False))
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(docs: DataFrame, text_col: str, most_words: int, buckets: int) -> np.ndarray:
    """How many features of ``docs`` fall into each bucket. The driver gets a number for each bucket only."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(features(text.as_py(), most_words, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    found = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares of each bucket, rounded down."""
    docs, target, buckets = docs.astype(float), target.astype(float), len(docs)
    ratio = (target + 1) * (docs.sum() + buckets) / ((docs + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def planes(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The ``bits`` lowest bits of integers (the last axis), each plane packed into 64-bit words."""
    room = [(0, 0)] * (values.ndim - 1) + [(0, -values.shape[-1] % 64)]
    values = np.pad(values, room)
    for bit in range(bits):
        yield np.packbits((values >> bit & 1).astype(bool), axis=-1).view(np.uint64)


class GainPlanes:
    """Bit planes of signed gains in two's complement: the highest one counts negative."""

    def __init__(self, gain: np.ndarray):
        bits = int(np.abs(gain).max(initial=0)).bit_length() + 1
        self.planes = list(planes(gain, bits))
        self.value = [1 << bit for bit in range(bits - 1)] + [-1 << (bits - 1)]

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """The sum of count times gain in each row of ``counts``."""
        total = np.zeros(len(counts), np.int64)
        for bit, held in enumerate(planes(counts, int(counts.max(initial=0)).bit_length())):
            for value, plane in zip(self.value, self.planes, strict=True):
                total += np.bitwise_count(held & plane).sum(axis=-1, dtype=np.int64) * (value << bit)
        return total


def weigh(docs: DataFrame, gain: np.ndarray, most_words: int = 1, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    gain_planes, buckets = GainPlanes(gain), len(gain)

    def apply(batch: pa.RecordBatch) -> dict:
        n_words, n_features, sums = [], [], []
        for part in small_batches(batch, most_rows=TOGETHER):
            found = [features(text, most_words, buckets) for text in part["text"].to_pylist()]
            n_words += [n for n, _ in found]
            n_features += [len(own) for _, own in found]
            sums.append(gain_planes.sums(np.stack([np.bincount(own, minlength=buckets) for _, own in found])))
        n = np.array(n_features, np.int64)
        return {"id": batch["id"], "n_words": n_words, "n_features": n, "weight": np.concatenate(sums) // np.maximum(n, 1)}

    return map_rows(rows, apply, f"id {rows.dtypes[0][1]}, n_words long, n_features long, weight long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
         buckets: int = 10_000, seed: str = "2024", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn:
    those with the highest scores, the smaller id first. Others have no rank. A score is
    the weight plus noise that depends on ``seed`` and id only. Null texts have no words;
    ids that repeat or are null stay separate rows, and tie in any order.
    """
    gain = gains(*[bucket_counts(df, text_col, most_words, buckets) for df in (docs, target)])
    key = F.sha2(F.concat(F.lit(seed + ":"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = checkpointed(weigh(docs, gain, most_words, id_col, text_col).withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= least_words
    return ranked(scored.filter(able), percent).unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the best ``percent`` in a hundred.

    Rows are dealt to tasks by ranges of score and id and numbered there; a row's rank
    is its number plus the rows of all ranges before, so no task sees them all.
    """
    order = [F.col("score").desc(), F.col("id").asc_nulls_first()]
    placed = checkpointed(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()))  # the range's number, then 33 bits of the row's
    ranges = placed.groupBy(F.shiftright("place", 33).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    ranges = ranges.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                           F.floor(F.sum("rows").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("range", F.shiftright("place", 33)).join(F.broadcast(ranges), "range").select(
        *scored.columns, F.when(rank <= F.col("drawn"), rank).alias("rank"))
