"""Near-duplicate detection by SimHash fingerprints.

A document's fingerprint has a bit set where over half the hashes of its word
shingles have it. Documents are near-duplicates when a chain of fingerprints leads
from one to the other in steps of at most ``max_distance`` differing bits.

Fingerprints that close are found without comparing all pairs: with
``max_distance // 2 + 1`` segments, at least one segment differs by one bit or none,
so the two agree on that segment either whole or with one bit left out.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import checkpointed, map_rows
from rentlens.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Shingles counted at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of ``text`` as a signed 64-bit integer; 0 without words.

    Only A-Z are lower-cased; words are split at ASCII white space. Repeated shingles
    count each time. A text with fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for start in range(0, total, BLOCK):
        part = words[start:min(start + BLOCK, total) + shingle - 1]
        if len(part) < shingle:
            grams = [b" ".join(part)]
        else:
            grams = map(b" ".join, zip(*[part[i:] for i in range(shingle)], strict=False))
        hashes = np.frombuffer(b"".join([digest(g, HASH_SEED) for g in grams]), np.uint8).reshape(-1, 8)
        counts += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every document."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, lambda batch: {
        "id": batch["id"],
        "fingerprint": [fingerprint(t, shingle) for t in batch["text"].to_pylist()],
    }, "id long, fingerprint long")


def close_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ by 1 to ``max_distance`` bits.

    ``nodes`` has one row per distinct ``fingerprint`` and its ``node``. Every
    fingerprint is indexed once per segment as it is, and once per bit with that bit
    left out of its segment; only rows with different values of the bit meet.
    """
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        segment = (1 << high) - (1 << low)
        keys.append((BITS + k, _signed(segment), 0))
        keys += [(bit, _signed(segment & ~(1 << bit)), _signed(1 << bit)) for bit in range(low, high)]
    slots = F.explode(F.array(*[F.struct(
        F.lit(slot).alias("slot"), F.lit(mask).cast("long").alias("mask"), F.lit(bit).cast("long").alias("bit"),
    ) for slot, mask, bit in keys])).alias("s")
    index = nodes.select("node", "fingerprint", slots).select(
        "s.slot", F.col("fingerprint").bitwiseAND(F.col("s.mask")).alias("value"), "node", "fingerprint",
        (F.col("fingerprint").bitwiseAND(F.col("s.bit")) != 0).alias("set"))
    with_bit = index.filter((F.col("slot") >= BITS) | F.col("set")).drop("set")
    without = index.filter((F.col("slot") >= BITS) | ~F.col("set")).drop("set").toDF(
        "slot", "value", "node2", "fingerprint2")
    return with_bit.join(without, ["slot", "value"]).filter(
        ((F.col("slot") < BITS) | (F.col("fingerprint") < F.col("fingerprint2")))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= max_distance)
    ).select(F.col("node").alias("a"), F.col("node2").alias("b"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component`` of every document.

    ``component`` is the smallest id that a chain of links reaches, the document's own
    included. Copies share a fingerprint and are linked through it, so their number
    adds nothing to the search for pairs. Null and empty texts have fingerprint 0.
    Rows that repeat an id count as one document. A row with a null id has no
    component of its own: it gets that of its fingerprint, or null.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    same_id = (prints.groupBy("id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
               .filter("low <> high and id is not null").select("id"))
    shared = prints.join(same_id, "id").join(nodes, "fingerprint").select(F.col("id").alias("a"), F.col("node").alias("b"))
    found = connected_components(close_pairs(nodes.filter("node is not null"), max_distance).union(shared))
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component")


def keep_one(docs: DataFrame, shingle: int = 3, max_distance: int = 3,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of near-duplicates, the document with the smallest id.

    Rows with a null id can't be told apart and stay as they are.
    """
    found = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    gone = found.filter("id <> component").select(F.col("id").alias("__gone")).distinct()
    return docs.join(gone, F.col(id_col).cast("long") == F.col("__gone"), "left_anti")
