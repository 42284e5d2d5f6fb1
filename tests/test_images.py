"""Pictures are decoded, embedded and labelled; whatever isn't a picture is passed over."""

import struct
import zlib

import numpy as np
import pytest

from rentlens.operators import images as I
from rentlens.plans import images


def chunk(kind, data):
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def png(pixels, filters):
    """A PNG file of ``pixels`` whose lines use ``filters`` in turn, by the format's own definition."""
    height, width, channels = pixels.shape
    old, lines = np.zeros((height + 1, width + 1, channels), int), []
    old[1:, 1:] = pixels
    for y in range(1, height + 1):
        line = [filters[y % len(filters)]]
        for x in range(1, width + 1):
            for c in range(channels):
                a, b, d = old[y, x - 1, c], old[y - 1, x, c], old[y - 1, x - 1, c]
                pa, pb, pd = abs(b - d), abs(a - d), abs(a + b - 2 * d)
                paeth = a if pa <= pb and pa <= pd else b if pb <= pd else d
                line.append((old[y, x, c] - [0, a, b, (a + b) // 2, paeth][line[0]]) % 256)
        lines.append(bytes(int(v) for v in line))
    head = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0)
    return I.SIGNATURE + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(b"".join(lines))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_png_round_trip(channels):
    pixels = np.random.default_rng(channels).integers(0, 256, (11, 7, channels))
    colours = pixels[:, :, :3] if channels > 2 else pixels[:, :, :1].repeat(3, axis=2)
    assert (I.read_png(png(pixels, [0, 1, 2, 3, 4])) == colours).all()


def test_what_is_no_picture():
    whole = png(np.random.default_rng(0).integers(0, 256, (30, 30, 3)), [1])
    # Made up: missing, empty and foreign content, and a file cut off half-way.
    for data in (None, b"", b"<html>Too many requests</html>", whole[:len(whole) // 2], I.SIGNATURE, whole[:40]):
        assert I.read_png(data) is None


def test_embedding_of_even_pictures(spark):
    """In an even picture every patch is the same, so the expected vector is easy to state."""
    rng = np.random.default_rng(1)
    weights, bias = rng.normal(0, 0.1, (4, 3 * I.PATCH ** 2)), rng.normal(0, 1, 4)
    colours = rng.integers(0, 256, (70, 3))
    rows = [(i, png(np.tile(c, (5, 9, 1)), [4]) if i % 7 else None) for i, c in enumerate(colours)]
    table = spark.createDataFrame(rows, "id long, content binary")
    found = {r["id"]: r["embedding"] for r in I.embed_images(table, weights.tolist(), bias.tolist()).collect()}
    assert len(found) == 70
    for i, colour in enumerate(colours):
        if i % 7 == 0:
            assert found[i] is None
        else:
            expected = np.maximum(weights @ np.repeat(colour / 255, I.PATCH ** 2) + bias, 0)
            assert found[i] == pytest.approx(expected.tolist(), abs=1e-4)


def test_labels_by_similarity(spark):
    labels = spark.createDataFrame([("kitchen", [2.0, 0.0]), ("bedroom", [0.0, 1.0])], "label string, vector array<double>")
    rows = [(1, [3.0, 1.0]), (2, [1.0, 3.0]), (3, [1.0, 1.0]), (4, None), (5, [0.0, 0.0])]
    found = {r["id"]: (r["label"], r["probability"]) for r in I.zero_shot_label(
        spark.createDataFrame(rows, "id int, embedding array<float>"), labels, scale=1.0).collect()}
    assert found[1][0] == "kitchen" and found[2][0] == "bedroom"
    assert found[1][1] == pytest.approx(1 / (1 + np.exp(-2 / 10 ** 0.5)))
    assert found[3] == ("bedroom", pytest.approx(0.5))
    assert found[4] == found[5] == (None, None)


def test_every_stored_picture_once(spark, sf001):
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    rows = images.zero_shot_room_labels(spark, sf001).collect()
    assert len(rows) == files.select("id", "pos").distinct().count() == len({(r["id"], r["pos"]) for r in rows})
    assert {r["label"] for r in rows} <= {"bathroom", "bedroom", "living room", "kitchen", None}
    assert all((r["label"] is None) == (r["probability"] is None) for r in rows)
