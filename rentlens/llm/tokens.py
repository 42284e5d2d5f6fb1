"""Encoding whole texts with a byte-level BPE tokenizer file, reusing words already encoded."""

from __future__ import annotations

import re
import struct

import numpy as np
from tokenizers import Tokenizer

#: Spaces after a character that isn't white space. The tokenizer's split pattern
#: always begins a new match there and never looks back, so text may be cut at them.
CUT = re.compile(r"(?<=\S) ")
#: A space that isn't: texts without one are split at every space, without a pattern.
UNCUT = re.compile(r" (?<=\s )")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A space and text in which every character's class is beyond doubt and no special token begins.
PLAIN = re.compile(f" [{LETTERS}0-9\n!\"#$%&()*+,./:;=>?@\\[\\]^_{{|}}~-]+")
#: Matches of the tokenizer's split pattern in such text.
WORDS = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[^\\s{LETTERS}0-9]+|\\s+(?!\\S)|\\s+")

_LOADED: dict[str, PieceEncoder] = {}


class Pieces(dict):
    """Token ids of pieces of text, encoded when first asked for.

    It has two halves of ``most`` pieces at most: when the new half is full it becomes
    the old one, and pieces still in use move on.
    """

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        ids = self[piece] = self.older.get(piece) or self.encode(piece)
        return ids


class PieceEncoder:
    """Encodes text as the tokenizer itself does, one distinct piece at a time.

    A piece runs from one cut to the next. Natural text repeats its words, so most
    pieces come from memory. New ones of plain letters and signs go straight to the
    tokenizer's model, word by word; the tokenizer splits all others itself.
    """

    def __init__(self, path: str, most_pieces: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.pieces = Pieces(self._piece_ids, most_pieces)
        self.words = Pieces(self._word_ids, most_pieces // 4)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        letters = byte_letters()
        self.letters = {byte: letter for letter, byte in letters.items()}
        self.token_bytes = [
            added[i].encode() if i in added else bytes(letters[c] for c in name) for i, name in enumerate(names)]
        self.token_length = np.array([len(b) for b in self.token_bytes], np.int64)

    @classmethod
    def load(cls, path: str) -> PieceEncoder:
        """The encoder for ``path``, loaded once per worker process."""
        if path not in _LOADED:
            _LOADED[path] = cls(path)
        return _LOADED[path]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return np.frombuffer(self.encode_bytes(text), "<u4")

    def encode_bytes(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = CUT.split(text) if UNCUT.search(text) else text.split(" ")
        # The first piece has no space before it; the memory holds the others without theirs.
        return (self._ids(first) if first else b"") + b"".join(map(self.pieces.__getitem__, rest))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        piece = " " + piece
        if not PLAIN.fullmatch(piece):
            return self._ids(piece)
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def _word_ids(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``, special tokens included; incomplete characters become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, turned round.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}
