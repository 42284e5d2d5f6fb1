"""Readers give back what was written."""

import numpy as np
from test_images import png

from rentlens.operators.images import embed_images
from rentlens.sources import tables


def test_outcode_file(spark, tmp_path):
    (tmp_path / "outcodes.csv").write_text(",outcode,code\n0,AB10,1\n1,AB11,\n")
    assert [tuple(r) for r in tables.read_outcodes(spark, str(tmp_path)).collect()] == [("AB10", "1"), ("AB11", None)]


def test_picture_folder(spark, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "a.png").write_bytes(png(np.zeros((4, 4, 3), int), [0]))
    (tmp_path / "b.jpeg").write_bytes(b"none")
    (tmp_path / "notes.txt").write_text("none")
    found = embed_images(tables.read_images(spark, str(tmp_path)), [[0.0] * 768], [0.5]).collect()
    assert sorted((r["path"].rsplit("/", 1)[1], r["embedding"]) for r in found) == [("a.png", [0.5]), ("b.jpeg", None)]


def test_tables_of_several_regions(spark, sf0001, odd):
    both = tables.read_many(spark, [sf0001, odd], "map_features")
    assert both.count() == sum(tables.read_table(spark, root, "map_features").count() for root in (sf0001, odd))
