"""Hard negatives: vectors of another label that score almost as high as a positive.

Anchors and candidates meet in tiles. A tile's integer scores come from Strassen's
recursive multiplication, which needs seven half-size products instead of eight. Every
tile keeps its best few for each anchor, and merging those of all tiles gives the best
of all. Positives are found first; their scores set the windows for the negatives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.common import checkpointed, ship_package

#: Sides at which blocks are multiplied directly.
LEAF = 32
#: Anchors and candidates of one tile at most, and those whose scores are in memory at once.
TILE_ANCHORS, TILE_ROWS, AT_ONCE = 16_384, 65_536, 2048
#: Candidates of a tile at least: every tile gives its own best few, so small ones give too many.
LEAST_ROWS = 512
LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of 64-bit integers, exact where it fits 64 bits."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return leaf_product(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = [np.hsplit(half, 2) for half in np.vsplit(a, 2)]
    (b11, b12), (b21, b22) = [np.hsplit(half, 2) for half in np.vsplit(b, 2)]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Through floating point, which is far faster, where every sum is exact in it."""
    largest = [max(abs(int(x.min(initial=0))), int(x.max(initial=0))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, the smaller id first among equals."""
    order = np.lexsort((ids, ~scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def tile_best(anchors: pa.Table, rows: pa.Table, most: int, window: tuple[int, int] | None) -> pa.Table:
    """``anchor``, ``number``, ``id`` and ``score`` of a tile's best candidates.

    Without ``window``, those of the anchor's own label. With it, for each of the anchor's
    ``positives`` (their scores), those of other labels whose score lies within so many
    percent of it; ``number`` says of which positive.
    """
    sides = [side["vector"].combine_chunks() for side in (anchors, rows)]
    width = max(int(np.diff(side.offsets.to_numpy()).max(initial=0)) for side in sides)
    a, b = (matrix(side, width) for side in sides)
    anchor, label, own_id = (anchors[name].to_numpy() for name in ("anchor", "label", "id"))
    other, row_id = rows["label"].to_numpy(), rows["id"].to_numpy()
    positives = anchors["positives"].combine_chunks()
    n_positives = np.diff(positives.offsets.to_numpy())
    positives = matrix(positives, int(n_positives.max(initial=0)))

    def fitting(scores: np.ndarray, some: slice, these: slice):
        same = label[some, None] == other[these]
        if not window:
            yield 0, same & (own_id[some, None] != row_id[these])
            return
        for number in range(positives.shape[1]):
            low, high = (positives[some, number, None] * share for share in window)
            yield number, ~same & (n_positives[some, None] > number) & (low <= 100 * scores) & (100 * scores <= high)

    numbers = max(1, positives.shape[1])
    group = score = ids = np.zeros(0, np.int64)
    for i in range(0, len(a), AT_ONCE):
        for j in range(0, len(b), AT_ONCE):
            some, these = slice(i, i + AT_ONCE), slice(j, j + AT_ONCE)
            scores = strassen(a[some], b[these].T)
            for number, fits in fitting(scores, some, these):
                if scores.shape[1] > most:
                    least = np.partition(np.where(fits, scores, LOWEST), -most, axis=1)[:, -most, None]
                    fits &= scores >= least
                row, column = np.nonzero(fits)
                group = np.concatenate([group, (row + i) * numbers + number])
                score = np.concatenate([score, scores[row, column]])
                ids = np.concatenate([ids, row_id[these][column]])
            kept = best(group, score, ids, most)
            group, score, ids = group[kept], score[kept], ids[kept]
    return pa.table({"anchor": anchor[group // numbers], "number": group % numbers, "id": ids, "score": score})


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores of every hard negative.

    Components are multiplied by ``scale`` and rounded down, and scores are inner
    products, which must fit 64 bits with two digits to spare; higher ones come first,
    then smaller ids. Rows that ``is_anchor`` names are compared with all rows: the
    first ``positives`` of the same label, and for each of them the first ``negatives``
    of other labels with a score within ``window`` percent of its own. Rows without an
    id, label or vector, or with a component that is null or not finite, take no part.
    Rows that repeat an id each count, but never as positives of their own id. Shorter
    vectors are filled up with zeros.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = checkpointed(vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("vector"), is_anchor.alias("is_anchor")))
    anchors = rows.filter("is_anchor").select(F.col("row").alias("anchor"), "id", "label", "vector")

    def first(found: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("anchor", "number").orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    found = first(tiles(anchors.withColumn("positives", F.array().cast("array<bigint>")), rows, positives, None), positives)
    found = checkpointed(found.select("anchor", (F.col("rank") - 1).cast("long").alias("number"), F.col("id").alias("positive_id"),
                                      F.col("score").alias("positive_score")))
    scores = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("number", "positive_score"))).alias("all"))
    scores = scores.select("anchor", F.col("all.positive_score").alias("positives"))
    mined = first(tiles(anchors.join(scores, "anchor"), rows, negatives, window), negatives)
    return mined.select("anchor", "number", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        found, ["anchor", "number"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def tiles(anchors: DataFrame, rows: DataFrame, most: int, window: tuple[int, int] | None) -> DataFrame:
    """The best candidates of every tile of ``anchors`` and ``rows``; each tile is one group of one task."""
    spark = rows.sparkSession
    ship_package(spark)
    across = max(1, math.ceil(anchors.count() / TILE_ANCHORS))
    n, tasks = rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.ceil(n / min(TILE_ROWS, max(LEAST_ROWS, n / tasks))))

    def dealt(side: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).groupBy("across", "down")

    left = dealt(anchors, "anchor", "across", across, "down", down)
    columns = ["row", "id", "label", "vector"]
    right = dealt(rows.select(*columns).toDF(*columns), "row", "down", down, "across", across)
    return left.cogroup(right).applyInArrow(
        lambda a, b: tile_best(a, b, most, window), "anchor long, number long, id long, score long")
