"""Finding benchmark passages in training documents by winnowing.

Of every ``SPAN - GRAM + 1`` consecutive word grams the one with the smallest hash is
kept, on both sides alike. Two texts that share ``SPAN`` words in a row therefore keep
a gram in common there. Grams in common are joined and extended word by word, which
finds exactly the shared spans.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.common import HashFilter, checkpointed, map_rows

#: Words that a shared span has at least, and words of a gram.
SPAN, GRAM = 10, 5
#: Bits of position in the filter of benchmark grams that every task gets: 2 MB.
FILTER_BITS = 24
#: ASCII digits, lower-cased letters and all bytes of other characters make words.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256))
#: A kept gram: ``whole`` is 0, or the length of a short item that the gram is.
GRAMS = "array<struct<hash: long, whole: int, at: int, gram: string, before: array<string>, after: array<string>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def gram_hashes(word_hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` words."""
    total = len(word_hashes) - length + 1
    if total < 1:
        return np.zeros(0, np.uint64)
    mixed = np.full(total, seed, np.uint64)
    for k in range(length):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k:k + total]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each run of ``window`` hashes (the first, if some are equal)."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def grams_of(words: list[bytes], whole: list[int], present: HashFilter | None = None) -> list[dict]:
    """The kept grams of a text, with the words on either side (nearest first).

    For each length in ``whole``, every gram of that length is kept as well. Only
    grams that may be in ``present`` are returned.
    """
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    found = []
    for length, seed, around in [(GRAM, 0, SPAN - GRAM), *((n, n, 0) for n in whole)]:
        grams = gram_hashes(hashes, length, seed)
        at = np.arange(len(grams)) if seed else winnow(grams, SPAN - GRAM + 1)
        if present is not None:
            at = at[present.may_hold(grams[at])]
        for i, value in zip(at.tolist(), grams[at].astype(np.int64).tolist(), strict=True):
            found.append({
                "hash": value, "whole": seed, "at": i, "gram": b" ".join(words[i:i + length]).decode(),
                "before": [w.decode() for w in words[max(0, i - around):i][::-1]],
                "after": [w.decode() for w in words[i + length:i + length + around]]})
    return found


def _same(a: str, b: str) -> Column:
    """How many words two lists have in common from their start."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.concat(equal, F.array(F.lit(False))), False) - 1


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_hit`` and sorted ``items`` (strings) of every document.

    A document word is hit if it lies in ``SPAN`` words that an item has in a row too;
    an item with fewer words must occur whole. Null and empty texts have no words. An
    item id that repeats counts once; items with a null id hit words but aren't listed.
    Every row of ``docs`` gives a row, ids that repeat or are null included.
    """
    def item_grams(batch):
        texts = [words_of(t) for t in batch["text"].to_pylist()]
        return {"id": batch["id"], "grams": [grams_of(w, [len(w)] if 0 < len(w) < SPAN else []) for w in texts]}

    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    items = checkpointed(map_rows(items, item_grams, f"id string, grams {GRAMS}").select(
        F.col("id").alias("item"), F.inline("grams")))
    whole = sorted(r[0] for r in items.select("whole").distinct().collect() if r[0])
    present = HashFilter.build(items, "hash", FILTER_BITS)

    def doc_grams(batch):
        texts = [words_of(t) for t in batch["text"].to_pylist()]
        return {"id": batch["id"], "n_words": [len(w) for w in texts],
                "grams": [grams_of(w, whole, present) for w in texts]}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = checkpointed(map_rows(rows, doc_grams, f"id {rows.dtypes[0][1]}, n_words long, grams {GRAMS}")
                        .withColumn("row", F.monotonically_increasing_id()))
    spans = rows.select("row", F.inline("grams")).alias("d").join(
        items.alias("i"), ["hash", "whole", "gram"]).select(
        "row", "item", "whole", F.col("d.at").alias("at"),
        _same("d.before", "i.before").alias("before"), _same("d.after", "i.after").alias("after")).select(
        "row", "item", (F.col("at") - F.col("before")).alias("start"),
        (F.col("at") + F.when(F.col("whole") > 0, F.col("whole")).otherwise(GRAM) + F.col("after")).alias("end"),
        "whole").filter((F.col("whole") > 0) | (F.col("end") - F.col("start") >= SPAN))
    spans = checkpointed(spans)
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hit = (spans.select("row", "start", "end").distinct()
           .withColumn("covered", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
           .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("covered"))).alias("n_hit")))
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return rows.select("row", "id", "n_words").join(hit.join(listed, "row"), "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage; rows with a null id stay."""
    hit = overlaps(docs, benchmark, id_col, text_col).filter("n_hit > 0").select(F.col("id").alias("__hit")).distinct()
    return docs.join(hit, F.col(id_col) == F.col("__hit"), "left_anti")
