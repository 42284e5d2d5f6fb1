"""Byte-level BPE from a file of ranks, merging each word over a segment tree.

The tree's leaves are the byte positions of a word. A leaf holds the rank of the token
that the pair beginning there would make, and every node the leftmost least rank below
it, so the root names the next merge. A merge changes the pairs of the two neighbours
still alive, which are put right in the tree on their way up to the root. Short words
are merged together, one merge of each at a time; long ones alone.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import map_rows
from rentlens.llm.tokens import CUT, UNCUT

#: Words of more bytes are merged one by one.
SHORT = 64
#: Short words merged together: few enough for a processor's cache.
TREES = 4096
#: Above every rank and place: no pair begins at this leaf.
NO_PAIR = 1 << 62

_LOADED: dict[tuple[str, str], RankEncoder] = {}


class RankEncoder:
    """Encodes words by the ranks in a file of base64 tokens and their ranks; a token's id is its rank."""

    def __init__(self, path: str, pattern: str, most_pieces: int = 250_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pattern, self.most_pieces = regex.compile(pattern), most_pieces
        self.end = max(self.ranks.values()) + 1  # stands behind a word's last byte
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((self._pair(self.ranks[token[:i]], self.ranks[token[i:]]), rank)
                       for token, rank in self.ranks.items() for i in range(1, len(token))
                       if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pairs, self.made = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str, pattern: str) -> RankEncoder:
        """The encoder for ``path``, loaded once per worker process."""
        if (path, pattern) not in _LOADED:
            _LOADED[path, pattern] = cls(path, pattern)
        return _LOADED[path, pattern]

    def _pair(self, left, right):
        return left * (self.end + 1) + right

    @cached_property
    def made_by(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.made.tolist(), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; what the pattern doesn't match is left out."""
        cut = [CUT.split(text) if UNCUT.search(text) else text.split(" ") for text in texts]
        heads = {pieces[0] for pieces in cut}  # the only pieces without a space before them
        new = set().union(*[pieces[1:] for pieces in cut])
        if len(self.known) + len(new) > self.most_pieces:
            self.known = {piece: self.known[piece] for piece in new if piece in self.known}
        new.difference_update(self.known)
        words = [[word.encode() for word in self.pattern.findall(piece)] for piece in heads]
        words += [[word.encode() for word in self.pattern.findall(" " + piece)] for piece in new]
        ids = self.encode_words({word for found in words for word in found})
        joined = [b"".join([ids[word] for word in found]) for found in words]
        first = dict(zip(heads, joined, strict=False))
        self.known |= zip(new, joined[len(heads):], strict=True)
        return [np.frombuffer(first[pieces[0]] + b"".join(map(self.known.__getitem__, pieces[1:])), "<i4") for pieces in cut]

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        found, by_width = {}, defaultdict(list)
        for word in words:
            if word in self.ranks:
                found[word] = self.ranks[word].to_bytes(4, "little")
            elif len(word) > SHORT:
                found[word] = np.array(self.merge_long(word), "<i4").tobytes()
            else:
                by_width[1 << (len(word) - 1).bit_length()].append(word)
        for width, some in by_width.items():
            for i in range(0, len(some), TREES):
                part = some[i:i + TREES]
                found |= zip(part, self.merge_short(part, width), strict=True)
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place, as one number, of the pairs that begin at ``place``."""
        keys = self._pair(left, right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.made[at] * width + place, NO_PAIR)

    def merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes (a power of two), in a tree for each."""
        n, places, row = len(words), np.arange(width), width + 1
        lengths = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join([word.ljust(width, b"\0") for word in words]), np.uint8).reshape(n, width)
        tokens = np.full((n, row), self.end)
        tokens[:, :width] = np.where(places < lengths[:, None], self.of_byte[data], self.end)
        after = np.tile(np.arange(1, width + 2), n)
        before = np.tile(np.arange(-1, width), n)
        alive = tokens < self.end
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:] = self.leaves(tokens[:, :-1], tokens[:, 1:], places, width)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        roots, tree, tokens, lives = tree[:, 1], tree.reshape(-1), tokens.reshape(-1), alive.reshape(-1)

        def put(trees: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
            start, node = trees * (2 * width), place + width
            tree[start + node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                below = start + 2 * node
                tree[start + node] = np.minimum(tree[below], tree[below + 1])

        while len(trees := np.flatnonzero(roots < NO_PAIR)):
            made, place = roots[trees] // width, roots[trees] % width
            start = trees * row
            gone = after[start + place]
            then = after[start + gone]
            tokens[start + place], lives[start + gone] = made, False
            after[start + place], before[start + then] = then, place
            put(trees, gone, NO_PAIR)
            put(trees, place, self.leaves(made, tokens[start + then], place, width))
            earlier = before[start + place]
            follows = earlier >= 0
            trees, made, place, start = trees[follows], made[follows], earlier[follows], start[follows]
            put(trees, place, self.leaves(tokens[start + place], made, place, width))
        ids, ends = tokens[lives].astype("<i4").tobytes(), 4 * np.cumsum(alive.sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def merge_long(self, word: bytes) -> list[int]:
        """Ids of one word of any length."""
        n, made_by = len(word), self.made_by
        width = 1 << (n - 1).bit_length()
        tokens = [*self.of_byte[np.frombuffer(word, np.uint8)].tolist(), self.end]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        tree = [NO_PAIR] * (2 * width)
        pairs = np.array(tokens)
        tree[width:width + n] = self.leaves(pairs[:-1], pairs[1:], np.arange(n), width).tolist()
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(place: int, value: int) -> None:
            node = place + width
            while node and tree[node] != value:
                tree[node] = value
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])

        def pair(place: int) -> int:
            made = made_by.get(self._pair(tokens[place], tokens[after[place]]))
            return NO_PAIR if made is None else made * width + place

        while tree[1] < NO_PAIR:
            made, place = divmod(tree[1], width)
            gone = after[place]
            tokens[place], tokens[gone] = made, -1
            after[place], before[after[gone]] = after[gone], place
            put(gone, NO_PAIR)
            put(place, pair(place))
            if before[place] >= 0:
                put(before[place], pair(before[place]))
        return [token for token in tokens[:n] if token >= 0]


def encode(docs: DataFrame, ranks: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, token ``ids`` (array of int) and the bytes they stand for (``decoded``) of every document.

    ``ranks`` is a file of base64 tokens and their ranks, readable on every executor.
    Each match of ``pattern`` is encoded by itself and there are no special tokens. A null
    text counts as empty. Every row gives a row, ids that repeat or are null included.
    Which characters are letters or numbers follows the installed ``regex`` package.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def apply(batch):
        encoder = RankEncoder.load(ranks, pattern)
        ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
        return {"id": batch["id"], "ids": ids, "decoded": [encoder.decode(i) for i in ids]}

    return map_rows(rows, apply, f"id {rows.dtypes[0][1]}, ids array<int>, decoded binary")
