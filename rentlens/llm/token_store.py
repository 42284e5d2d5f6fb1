"""Token ids in files that give any token without decoding its neighbours.

An id is split into bytes, lowest first. Level 0 holds the lowest byte of every id,
level 1 the next byte of those ids that have more, and so on. A bitmap beside each
level marks the ids that go on, and a directory of running counts finds an id's place
on the next level: it is the number of marked ids before it.

File: the magic bytes, then the header's length and the header (JSON with the number
of documents, of tokens, and the offset of each part), then the parts. All numbers are
little-endian.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.common import map_rows, ship_package, small_batches
from rentlens.llm.tokens import PieceEncoder

MAGIC = b"TOKENS01"
#: Tokens whose marks one entry of the directory counts.
BLOCK = 512
#: A task begins a new file after so many tokens, which bounds what it keeps in memory.
FILE_TOKENS = 4_000_000


def write_tokens(stream, documents: list[np.ndarray]) -> None:
    """Write the ids of some documents, in order, to a binary stream."""
    ids = np.concatenate([np.zeros(0, np.uint32), *documents]).astype(np.uint32)
    parts = {"starts": np.cumsum([0, *map(len, documents)]).astype("<u8").tobytes()}
    total, level = len(ids), 0
    while level == 0 or len(ids):
        more = ids > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(ids), BLOCK), dtype=np.uint64) if len(ids) else []
        parts[f"codes{level}"] = ids.astype(np.uint8).tobytes()
        parts[f"marks{level}"] = np.packbits(more, bitorder="little").tobytes()
        parts[f"ranks{level}"] = np.cumsum([0, *counts]).astype("<u8").tobytes()
        ids, level = ids[more] >> np.uint32(8), level + 1
    offsets, at = {}, 0
    for name, data in parts.items():
        offsets[name], at = at, at + len(data)
    header = json.dumps({"documents": len(documents), "tokens": total, "levels": level, "offsets": offsets}).encode()
    stream.write(MAGIC + np.array(len(header), "<u8").tobytes() + header)
    for data in parts.values():
        stream.write(data)


class TokenFile:
    """Reads single tokens or stretches of them by their place in the file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic = file.read_at(16, 0)
        if magic[:8] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(magic[8:], "little")
        header = json.loads(file.read_at(length, 16))
        self.documents, self.tokens, self.levels = header["documents"], header["tokens"], header["levels"]
        self.offsets = {name: 16 + length + at for name, at in header["offsets"].items()}

    def starts(self) -> np.ndarray:
        """Where each document begins, and where the last one ends."""
        return np.frombuffer(self._part("starts", 0, 8 * (self.documents + 1)), "<u8").astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids of the tokens from ``start`` to ``stop``."""
        ids = np.zeros(stop - start, np.uint32)
        places = np.arange(stop - start)
        for level in range(self.levels):
            if not len(places):
                break
            codes = np.frombuffer(self._part(f"codes{level}", start, stop - start), np.uint8)
            ids[places] |= codes.astype(np.uint32) << np.uint32(8 * level)
            first = start // BLOCK * BLOCK
            marks = np.unpackbits(np.frombuffer(
                self._part(f"marks{level}", first // 8, (stop + 7) // 8 - first // 8), np.uint8), bitorder="little")
            before = int.from_bytes(self._part(f"ranks{level}", first // BLOCK * 8, 8), "little")
            before += int(marks[:start - first].sum())
            more = marks[start - first:stop - first].astype(bool)
            places, start = places[more], before
            stop = start + len(places)
        return ids

    def _part(self, name: str, start: int, length: int) -> bytes:
        return self.file.read_at(length, self.offsets[name] + start)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and write the ids, ``end_id`` after each, in order of document ids.

    Token files and an index (``index.parquet``: ``file``, ``ids`` of its documents,
    ``tokens`` and the number of tokens ``before`` the file) go to ``folder``, which all
    executors must reach. The index is returned. It lists each file once, also when a
    lost task was run again. A null text counts as empty; documents with a null id come
    first, and those that repeat an id follow each other in any order.
    """
    ship_package(docs.sparkSession)
    target, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    target.create_dir(root, recursive=True)
    id_type = docs.schema[id_col].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.load(tokenizer)
        end = np.array([end_id], np.uint32)
        ids: list = []
        tokens: list[np.ndarray] = []

        def save() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            with target.open_output_stream(f"{root}/{name}") as stream:
                write_tokens(stream, tokens)
            return pa.RecordBatch.from_pydict({
                "file": [name], "ids": pa.array([ids], pa.list_(rows_type)), "tokens": [sum(map(len, tokens))]})

        for batch in batches:
            rows_type = batch.schema.field("id").type
            for part in small_batches(batch):
                for key, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids.append(key)
                    tokens.append(np.concatenate([encoder.encode(text or ""), end]))
                if sum(map(len, tokens)) >= FILE_TOKENS:
                    yield save()
                    ids, tokens = [], []
        if ids:
            yield save()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, f"file string, ids array<{id_type.simpleString()}>, tokens long")
    spark = docs.sparkSession
    files.write.parquet(os.path.join(folder, "files.parquet"))
    files = spark.read.parquet(os.path.join(folder, "files.parquet"))
    # One row per file: few enough to number in one task.
    order = Window.orderBy(F.col("ids")[0].asc_nulls_first(), F.col("ids")[F.size("ids") - 1].asc_nulls_first(), "file")
    before = files.select("file", F.coalesce(
        F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    files.join(before, "file").write.parquet(os.path.join(folder, "index.parquet"))
    return spark.read.parquet(os.path.join(folder, "index.parquet"))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (tokens before it in the store) and token ``ids`` of every stored document.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    index = spark.read.parquet(os.path.join(folder, "index.parquet"))
    source, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    documents = index.repartition(max(1, index.count()), "file").select(
        "file", "before", F.posexplode("ids").alias("place", "id"))
    id_type = documents.schema["id"].dataType.simpleString()

    def read(batch: pa.RecordBatch) -> dict:
        rows = batch.select(["file", "before", "place"]).to_pylist()
        found = {"id": batch["id"], "start": [], "ids": []}
        for name, own in groupby(rows, key=itemgetter("file")):
            own = list(own)  # neighbours in the file, hence read in one stretch
            with source.open_input_file(f"{root}/{name}") as opened:
                file = TokenFile(opened)
                starts = file.starts()
                low = int(starts[min(r["place"] for r in own)])
                ids = file.read(low, int(starts[max(r["place"] for r in own) + 1])).astype("<u4")
            for row in own:
                start, stop = starts[row["place"]:row["place"] + 2].tolist()
                found["start"].append(row["before"] + start)
                found["ids"].append(ids[start - low:stop - low].tobytes())
        return found

    return map_rows(documents, read, f"id {id_type}, start long, ids binary")
