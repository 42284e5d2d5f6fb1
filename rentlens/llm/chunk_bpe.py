"""BPE encoding that encodes text shared by several documents once.

Documents are cut where a rolling hash of the last bytes says so, hence equal passages
are cut alike wherever they stand. Chunks that occur more than once are encoded once
for the whole corpus. Where a document joins such a chunk to other text, the words
round the join are encoded again, over a wider and wider stretch, until the new tokens
agree with the chunk's own on either side.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import HashFilter, checkpointed, map_rows
from rentlens.llm.tokens import PieceEncoder

#: A cut comes after one byte in ``2 ** CUT_BITS``, seen by the hash of the last ``WINDOW`` bytes.
CUT_BITS, WINDOW = 10, 32
#: Shorter chunks aren't worth sharing.
LEAST_BYTES = 256
#: Bits of position in the filter of shared chunks that every task gets: 8 MB.
FILTER_BITS = 26
#: Spaces after a visible ASCII character: a new word begins there whatever comes before.
WORD_START = re.compile(rb"(?<=[!-~]) ")


def chunks(data: bytes) -> list[tuple[int, int]]:
    """Start and end of each content-defined chunk of UTF-8 ``data``."""
    if not data:
        return []
    values = np.frombuffer(data, np.uint8)
    hashes = (values.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    factor, width = 0x01000193, 1
    while width < WINDOW:
        later = hashes.copy()
        later[width:] += hashes[:-width] * np.uint32(factor)
        hashes, factor, width = later, factor * factor % (1 << 32), 2 * width
    ends = np.flatnonzero(hashes >> np.uint32(32 - CUT_BITS) == 0) + 1
    inside = np.append(values & 0xC0 == 0x80, False)  # the text's own end is within no character
    while inside[ends].any():
        ends += inside[ends]
    bounds = np.unique(np.concatenate([[0], ends, [len(data)]])).tolist()
    return list(zip(bounds, bounds[1:], strict=False))


def keyed_chunks(text: str | None) -> list[tuple[bytes, int, int]]:
    """128-bit key, start and end of the chunks that are long enough to share."""
    data = (text or "").encode("utf-8", "replace")
    return [(xxhash.xxh3_128_digest(data[a:b]), a, b) for a, b in chunks(data) if b - a >= LEAST_BYTES]


class Chunk:
    """Tokens of a chunk at its place in a document."""

    def __init__(self, data: bytes, start: int, end: int, ids: np.ndarray, lengths: np.ndarray):
        self.words = [m.start() for m in WORD_START.finditer(data, start + 1, end)]
        self.ids, self.ends = ids, start + np.cumsum(lengths[ids])

    def between(self, start: int, end: int) -> np.ndarray:
        """The tokens from byte ``start`` to ``end`` of the document."""
        a, b = np.searchsorted(self.ends, (start, end), "right")
        return self.ids[a:b]


def stitch(data: bytes, shared: list[Chunk], encoder: PieceEncoder) -> np.ndarray:
    """Token ids of ``data``, taking over those of its ``shared`` chunks."""
    shared = [c for c in shared if len(c.words) >= 4]
    parts: list[np.ndarray] = []
    for left, right in zip([None, *shared], [*shared, None], strict=True):
        room = min([(len(c.words) - 1) // 2 for c in (left, right) if c], default=1)
        for words in range(1, room + 1):
            start = left.words[-1 - words] if left else 0
            end = right.words[words] if right else len(data)
            ids = encoder.encode(data[start:end].decode())
            before = left.between(start, left.words[-1]) if left else ids[:0]
            after = right.between(right.words[0], end) if right else ids[:0]
            stop = len(ids) - len(after)
            if stop >= len(before) and (ids[:len(before)] == before).all() and (ids[stop:] == after).all():
                break
        else:
            return encoder.encode(data.decode())
        parts.append(ids[len(before):stop])
        if right:
            parts.append(right.between(right.words[0], right.words[-1]))
    return np.concatenate(parts)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """``id`` and ``ids`` of every document, as the tokenizer file at ``tokenizer`` encodes it.

    ``ids`` holds little-endian unsigned 32-bit integers. No special tokens are added,
    texts are neither cut nor padded, and a null text counts as empty. The tokenizer
    must be a byte-level BPE with the usual word pattern, readable on every executor.
    Ids of documents may repeat or be null. With ``decoded``, the text that the ids
    stand for is returned as ``text``. Only documents with shared chunks are shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.dtypes[0][1]

    def keys(batch):
        return {"id": batch["id"], "keys": [
            list({key for key, _, _ in keyed_chunks(t)}) for t in batch["text"].to_pylist()]}

    uses = checkpointed(map_rows(rows, keys, f"id {id_type}, keys array<binary>")
                        .select("id", F.explode("keys").alias("key")))
    often = uses.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    often = HashFilter.build(often.select(_first_long("key").alias("hash")), "hash", FILTER_BITS)

    def perhaps_shared(found: list[tuple[bytes, int, int]]) -> list[tuple[bytes, int, int]]:
        hashes = np.array([int.from_bytes(key[:8], "big") for key, _, _ in found], np.uint64)
        return [c for c, is_shared in zip(found, often.may_hold(hashes), strict=True) if is_shared]

    def texts(batch):
        found = {}
        for text in batch["text"].to_pylist():
            data = (text or "").encode("utf-8", "replace")
            found |= {key: data[a:b].decode() for key, a, b in perhaps_shared(keyed_chunks(text))}
        return {"key": list(found), "text": list(found.values())}

    def encode_chunks(batch):
        encoder = PieceEncoder.load(tokenizer)
        width = stored_width(encoder)
        return {"key": batch["key"], "ids": [encoder.encode(t).astype(width).tobytes() for t in batch["text"].to_pylist()]}

    once = map_rows(rows, texts, "key binary, text string").groupBy("key").agg(F.first("text").alias("text"))
    encoded = map_rows(once, encode_chunks, "key binary, ids binary")
    shared = uses.join(encoded, "key").groupBy("id").agg(F.collect_list(F.struct("key", "ids")).alias("chunks"))

    def result(kept_ids: list, ids: list[np.ndarray]) -> dict:
        out = {"id": kept_ids, "ids": [i.tobytes() for i in ids]}
        return out | {"text": [PieceEncoder.load(tokenizer).decode(i) for i in ids]} if decoded else out

    def split(batch) -> tuple[list, list]:
        """Rows without chunks that may be shared, and the others."""
        sides = [], []
        for row in batch.select(["id", "text"]).to_pylist():
            sides[bool(perhaps_shared(keyed_chunks(row["text"])))].append(row)
        return sides

    def encode_alone(batch):
        alone, _ = split(batch)
        encoder = PieceEncoder.load(tokenizer)
        return result([r["id"] for r in alone], [encoder.encode(r["text"] or "") for r in alone])

    def with_others(batch):
        _, others = split(batch)
        return {"id": [r["id"] for r in others], "text": [r["text"] for r in others]}

    def join_chunks(batch):
        encoder = PieceEncoder.load(tokenizer)
        width = stored_width(encoder)
        ids = []
        for text, known in zip(batch["text"].to_pylist(), batch["chunks"].to_pylist(), strict=True):
            known = {c["key"]: np.frombuffer(c["ids"], width).astype("<u4") for c in known or []}
            data = text.encode("utf-8", "replace")
            found = [Chunk(data, a, b, known[key], encoder.token_length)
                     for key, a, b in keyed_chunks(text) if key in known]
            ids.append(stitch(data, found, encoder))
        return result(batch["id"], ids)

    schema = f"id {id_type}, ids binary" + ", text string" * decoded
    others = map_rows(rows, with_others, f"id {id_type}, text string")
    return map_rows(rows, encode_alone, schema).union(map_rows(others.join(shared, "id", "left"), join_chunks, schema))


def stored_width(encoder: PieceEncoder) -> str:
    """Two bytes an id where the vocabulary allows it."""
    return "<u2" if len(encoder.token_bytes) <= 1 << 16 else "<u4"


def _first_long(column: str):
    return F.conv(F.hex(F.substring(column, 1, 8)), 16, -10).cast("long")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``id``, ``ids``) with the ``text`` that the ids stand for, special tokens included."""

    def texts(batch):
        encoder = PieceEncoder.load(tokenizer)
        return {"id": batch["id"], "ids": batch["ids"],
                "text": [encoder.decode(np.frombuffer(i, "<u4")) for i in batch["ids"].to_pylist()]}

    return map_rows(encoded.select("id", "ids"), texts, f"id {encoded.schema['id'].dataType.simpleString()}, ids binary, text string")
