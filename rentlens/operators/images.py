"""Listing pictures: embedding with a stored patch encoder, and room labels without training."""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import ship_by_value

#: Pictures are scaled to ``SIDE`` x ``SIDE`` pixels and cut into patches of ``PATCH`` x ``PATCH``.
SIDE, PATCH = 224, 16
SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Bytes of a pixel by PNG colour type: grey, colour, grey with alpha, colour with alpha.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
#: Pixels of the largest picture that is decoded; a small file can claim to be any size.
MOST_PIXELS = 100_000_000


def read_png(data: bytes | None) -> np.ndarray | None:
    """Height x width x 3 colours (0 to 255) of a PNG file with 8 bits a channel.

    None for anything else: missing or empty content, other formats, and files that
    end early. Transparency is ignored.
    """
    if not data or not data.startswith(SIGNATURE) or len(data) < 33:
        return None
    width, height, depth, colour, _, _, interlaced = struct.unpack_from(">IIBBBBB", data, 16)
    channels = CHANNELS.get(colour)
    if depth != 8 or interlaced or channels is None or not 0 < width * height <= MOST_PIXELS:
        return None
    at, packed = len(SIGNATURE), []
    while at + 12 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, at)
        if kind == b"IDAT":
            packed.append(data[at + 8:at + 8 + length])
        at += 12 + length
    row = width * channels + 1
    try:
        plain = zlib.decompressobj().decompress(b"".join(packed), row * height)
    except zlib.error:
        return None
    if len(plain) < row * height:
        return None
    lines = np.frombuffer(plain, np.uint8).reshape(height, row)
    pixels = unfiltered(lines[:, 0], lines[:, 1:].reshape(height, width, channels))
    return None if pixels is None else pixels[:, :, :3] if channels > 2 else pixels[:, :, :1].repeat(3, axis=2)


def unfiltered(filters: np.ndarray, lines: np.ndarray) -> np.ndarray | None:
    """Pixels from lines that store differences to their neighbours, or None for an unknown filter."""
    if filters.max() > 4:
        return None
    pixels = np.zeros_like(lines)
    above = np.zeros_like(lines[0])
    for y, (kind, line) in enumerate(zip(filters.tolist(), lines, strict=True)):
        if kind == 0:
            pixels[y] = line
        elif kind == 1:
            pixels[y] = np.cumsum(line, axis=0, dtype=np.uint8)
        elif kind == 2:
            pixels[y] = line + above
        else:
            predict = mean_of_neighbours if kind == 3 else nearest_neighbour
            for c in range(lines.shape[2]):
                left = corner = 0
                values = []
                for value, up in zip(line[:, c].tolist(), above[:, c].tolist(), strict=True):
                    left = (value + predict(left, up, corner)) & 0xFF
                    corner = up
                    values.append(left)
                pixels[y, :, c] = values
        above = pixels[y]
    return pixels


def mean_of_neighbours(left: int, up: int, corner: int) -> int:
    return (left + up) // 2


def nearest_neighbour(left: int, up: int, corner: int) -> int:
    """The neighbour closest to ``left + up - corner``; ties go to the left, then the upper one."""
    guess = left + up - corner
    return min((left, up, corner), key=lambda value: abs(guess - value))


def scaled(pixels: np.ndarray, side: int = SIDE) -> np.ndarray:
    """``pixels`` as ``side`` x ``side``, each a weighted mean of the four nearest."""
    for axis in (0, 1):
        length = pixels.shape[axis]
        place = np.clip((np.arange(side) + 0.5) * length / side - 0.5, 0, length - 1)
        low = place.astype(int)
        share = (place - low).reshape((-1, 1, 1) if axis == 0 else (1, -1, 1)).astype(np.float32)
        pixels = (pixels.take(low, axis) * (1 - share)
                  + pixels.take(np.minimum(low + 1, length - 1), axis) * share)
    return pixels


def encoded(pictures: list[np.ndarray], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """A vector per picture: the mean over its patches of each output, negative ones as 0.

    A patch holds its pixels colour by colour, each from 0 to 1.
    """
    count = SIDE // PATCH
    pixels = np.stack([scaled(p) for p in pictures]) / np.float32(255)
    patches = pixels.reshape(-1, count, PATCH, count, PATCH, 3).transpose(0, 1, 3, 5, 2, 4)
    patches = patches.reshape(len(pictures), count * count, -1)
    return np.maximum(patches @ weights.T + bias, 0).mean(axis=1)


def embed_images(images: DataFrame, weights: list[list[float]], bias: list[float], batch_size: int = 32,
                 content: str = "content") -> DataFrame:
    """``images`` with an ``embedding`` in place of their ``content``.

    Pictures are encoded in batches of ``batch_size`` where they are read, so their
    bytes are never shuffled. Content that isn't a whole picture has a null embedding.
    """
    kept = images.drop(content)
    names = kept.columns
    weights, bias = np.array(weights, np.float32), np.array(bias, np.float32)

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                pictures = [read_png(data) for data in part[content].to_pylist()]
                good = [p for p in pictures if p is not None]
                vectors = iter(encoded(good, weights, bias).tolist() if good else [])
                embedding = pa.array([None if p is None else next(vectors) for p in pictures], pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(
                    [part[name] for name in names] + [embedding], [*names, "embedding"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return images.mapInArrow(embed, f"{columns}, embedding array<float>")


def zero_shot_label(embeddings: DataFrame, labels: DataFrame, scale: float = 100.0,
                    embedding: str = "embedding") -> DataFrame:
    """``embeddings`` with the ``label`` whose text vector is most similar, and its ``probability``.

    ``labels`` has one row per ``label`` with its ``vector``. Probabilities are the softmax
    of the cosine similarities times ``scale``; labels that tie go by name. A null or
    all-zero embedding has neither.
    """
    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    known = labels.agg(F.sort_array(F.collect_list(F.struct("label", "vector"))).alias("__labels"))
    e = F.col(embedding)
    logits = F.transform("__labels", lambda known: F.struct(
        F.try_divide(scale * dot(e, known["vector"]), F.sqrt(dot(e, e)) * F.sqrt(dot(known["vector"], known["vector"])))
        .alias("logit"), known["label"].alias("label")))
    scored = embeddings.join(F.broadcast(known)).withColumn("__logits", logits)
    best = F.array_max(F.transform("__logits", lambda x: x["logit"]))
    total = F.aggregate("__logits", F.lit(0.0), lambda s, x: s + F.exp(x["logit"] - best))
    return scored.select(
        *[F.col(c) for c in embeddings.columns],
        F.get(F.filter("__logits", lambda x: x["logit"] == best), F.lit(0))["label"].alias("label"),
        (1 / total).alias("probability"))


ship_by_value(sys.modules[__name__])
