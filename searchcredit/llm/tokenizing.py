"""Token ids of whole texts, at the speed that a corpus needs.

A byte-level BPE tokenizer with the usual split pattern always starts a new piece
at a space that is followed by something else than white space. Texts are cut
there, and each distinct stretch is encoded only once per task; the rest is
dictionary lookups. Other tokenizers encode each text as it is.
"""

from __future__ import annotations

import json
import re
import string
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Split pattern of byte-level BPE tokenizers.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" \s")
#: Marks that often follow a word; a run of them is one piece.
MARKS = string.punctuation
#: Distinct stretches that a worker process keeps: up to twice so many.
CACHED = 100_000
#: Distinct pieces of other stretches that it keeps.
CACHED_PIECES = 50_000


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class _Stretches(dict):
    """From a stretch without its leading space to the packed ids of it with the space.

    When it is full, it starts anew and takes over from the last generation what is asked for again.
    """

    def __init__(self, encode):
        self.encode, self.last = encode, {}

    def __missing__(self, stretch: str) -> bytes:
        packed = self.last.get(stretch) or self.encode(stretch)
        if len(self) >= CACHED:
            self.last = dict(self)
            self.clear()
        self[stretch] = packed
        return packed


class Encoder:
    """Encodes texts to packed little-endian ids, without special tokens; the strings of
    special tokens are ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        split = json.loads(definition)
        pre = split.get("pre_tokenizer") or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.cuts = not split.get("normalizer") and plain.items() <= pre.items()
        letter = "H" if self.width == 2 else "I"
        self.short = [struct.Struct(f"<{n}{letter}").pack for n in range(32)]
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.space = self.letters[0x20]
        self.pieces: dict[str, bytes] = {}
        self.stretches = _Stretches(self._stretch)

    def pack(self, ids: list[int]) -> bytes:
        if len(ids) < len(self.short):
            return self.short[len(ids)](*ids)
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _ids(self, piece: str) -> bytes:
        written = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return self.pack([t.id for t in self.model.tokenize(written)])

    def _piece(self, piece: str) -> bytes:
        packed = self._ids(piece)
        if len(self.pieces) >= CACHED_PIECES:
            self.pieces.clear()
        self.pieces[piece] = packed
        return packed

    def _text(self, text: str) -> bytes:
        return b"".join([self.pieces.get(p) or self._piece(p) for p in PIECES.findall(text)])

    def _stretch(self, stretch: str) -> bytes:
        """A stretch after a space. One word is one piece, and so are the marks after it."""
        if stretch.isalpha():
            if stretch.isascii():
                return self.pack([t.id for t in self.model.tokenize(self.space + stretch)])
            return self._ids(" " + stretch)
        word = stretch.rstrip(MARKS)
        if word.isalpha() and word != stretch:
            marks = stretch[len(word) :]
            return self.stretches[word] + (self.pieces.get(marks) or self._piece(marks))
        return self._text(" " + stretch)

    def after_space(self, text: str) -> bytes:
        """The ids of a space and the text."""
        return self._stretch(text) if self.cuts else self.encode(" " + text)

    def encode(self, text: str) -> bytes:
        if not self.cuts:
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        return self._text(first) + b"".join(map(self.stretches.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer's JSON definition."""
    return Encoder(definition)
