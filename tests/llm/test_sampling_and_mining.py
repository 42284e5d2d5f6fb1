"""Merged words, drawn documents and hard negatives against plain versions of what they compute."""

import base64
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rentlens.llm import hard_negatives, importance, merge_trees
from rentlens.llm.queries import SPLIT

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = "ash Birch cedar elm fir oak pine rowan willow yew été ñandú 42 don't a@b.cc".split()


def texts():
    random.seed(8)
    plain = [" ".join(random.choices(WORDS, k=random.randint(15, 60))) for _ in range(60)]
    return [None, "", " \n ", "one", "Two  words", plain[0], *plain, "x" * 5000, "語" * 3000, "".join(random.choices("abc", k=4000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies, a repeated row and columns named like the operators' own."""
    rows = [(i, t, "w", "s", "r", "n") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, weight string, score string, rank string, id string")


def plain_encoding():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_merged_tokens_equal_the_usual_encoder(docs):
    plain = plain_encoding()
    found = merge_trees.encode(docs, RANKS, SPLIT).collect()
    assert len(found) == docs.count()
    for row in found:
        text = texts()[row["id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
    assert merge_trees.encode(docs.limit(0), RANKS, SPLIT).count() == 0


def test_both_ways_of_merging_agree_on_random_bytes():
    random.seed(6)
    encoder = merge_trees.RankEncoder.load(RANKS, SPLIT)
    words = [bytes(random.choices(b"aethin \xc3\xa9", k=random.randint(2, 64))) for _ in range(3000)]
    for word, ids in zip(words, encoder.merge_short(words, 64), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == encoder.merge_long(word)


def test_a_full_memory_changes_nothing():
    small = merge_trees.RankEncoder(RANKS, SPLIT, most_pieces=5)
    plain = plain_encoding()
    for text in filter(None, texts()):
        assert small.encode([text, text])[1].tolist() == plain.encode_ordinary(text)


def test_drawn_documents_equal_a_plain_draw(spark, docs):
    target = spark.createDataFrame([("oak oak ASH",), (None,), ("yew, 42",)], "text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(run).encode()) % 50 for n in (1, 2) for run in zip(*[words[i:] for i in range(n)])]

    def counts(texts):
        return np.bincount([b for t in texts for b in features(t)[1]], minlength=50)

    rows = [*enumerate(texts()), (9, texts()[9])]
    s, t = counts([text for _, text in rows]), counts([r[0] for r in target.collect()])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 50) / ((s[b] + 1) * (t.sum() + 50)))) for b in range(50)]
    expected = []
    for i, text in rows:
        words, held = features(text)
        weight = sum(gain[b] for b in held) // len(held) if held else 0
        noise = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / (1 << 32))))
        expected.append((i, len(words), len(held), weight, score))
    able = sorted([r for r in expected if r[1] >= 20], key=lambda r: (-r[4], r[0]))
    found = importance.draw(docs, target, percent=30, most_words=2, buckets=50, seed="7").collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 30 * len(able) // 100 + 1))
    assert [r["id"] for r in drawn] == [r[0] for r in able[:len(drawn)]]
    assert importance.draw(docs.limit(0), target).count() == 0


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    gain, counts = rng.integers(-9000, 9000, 130), rng.integers(0, 3000, (5, 130))
    assert (importance.GainPlanes(gain).sums(counts) == counts @ gain).all()


@pytest.mark.parametrize("most", [50, 1 << 40])
def test_recursive_products_are_exact(most):
    rng = np.random.default_rng(2)
    for m, k, n in [(1, 5, 3), (33, 64, 71), (130, 67, 99), (0, 4, 2)]:
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-50, 50, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_parts_of_a_tile_merge_to_the_whole(monkeypatch):
    rng = np.random.default_rng(3)

    def side(n, **more):
        vectors = pa.array(rng.integers(-3, 9, (n, 4)).tolist(), pa.list_(pa.int64()))
        return pa.table({"id": np.arange(n), "label": rng.integers(0, 3, n), "vector": vectors, **more})

    anchors = side(30, anchor=np.arange(30), positives=pa.array([[90, 40]] * 29 + [[]], pa.list_(pa.int64())))
    rows = side(200)
    for window in (None, (20, 95)):
        whole = hard_negatives.tile_best(anchors, rows, 5, window).to_pylist()
        with monkeypatch.context() as patch:
            patch.setattr(hard_negatives, "AT_ONCE", 7)
            assert hard_negatives.tile_best(anchors, rows, 5, window).to_pylist() == whole


def test_hard_negatives_equal_a_full_search(spark):
    random.seed(9)
    rows = [(i, random.randrange(3), [random.gauss(0.4, 1) for _ in range(5)]) for i in range(90)]
    rows += [(100 + i, i % 3, rows[4][2]) for i in range(40)]  # one very common vector
    odd = [(200, None, [1.0]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [math.nan]), (204, 1, [math.inf]), (None, 1, [1.0])]
    rows += [(205, 1, [2.0]), (206, 2, []), (207, 9, [3.0, 1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("row", F.lit("x"))
    whole = [(i, label, [math.floor(8 * x) for x in v] + [0] * (5 - len(v))) for i, label, v in rows]
    expected = set()
    for anchor in [r for r in whole if r[0] % 10 == 0]:
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2], strict=True)), r[0], r[1]) for r in whole)
        for p, positive, _ in [s for s in scored if s[2] == anchor[1] and s[1] != anchor[0]][:3]:
            fits = [s for s in scored if s[2] != anchor[1] and 20 * -p <= 100 * -s[0] <= 95 * -p][:4]
            expected |= {(anchor[0], positive, k, s[1], -p, -s[0]) for k, s in enumerate(fits, 1)}
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, 3, 4, (20, 95), scale=8).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
