"""Token ids of whole texts from a public tokenizer file, a word at a time.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its words one after the other. Prose repeats its
words: each batch looks its words up in a table of those already encoded and
encodes only the new ones.
"""

from __future__ import annotations

import gc
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.text import WORD_BYTES, SliceHashes, flat_ranges, runs, text_bytes

# Entries of the table of encoded words, and ids kept before it starts anew.
TABLE_BITS = 22
POOL_IDS = 8_000_000

# Runs that a lower-casing splitter makes of a word without apostrophes, if it
# holds ASCII and Latin letters only; other words go through the tokenizer whole.
_PIECES = re.compile("[a-z\u00df-\u00f6\u00f8-\u024f]+|[0-9]|[!-/:-@\\[-`{-~]+|\n")
# Some capitals, such as the schwa, have small letters outside the ranges of the pieces.
_LATIN = "".join(c for c in map(chr, range(0xC0, 0x250)) if len(c.lower()) == 1 and _PIECES.fullmatch(c.lower()))
_PLAIN = re.compile(f"(?!.*(?:'|<\\|))[!-~{_LATIN}]+")

# How byte-level models write bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = dict(zip(sorted(set(range(256)) - set(_PRINTABLE)), range(0x100, 0x200)))
_PROBE = "Ab1,,c2!xÉß"


class WordEncoder:
    """Encodes batches of texts; the ids equal those of encoding each text whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._reset()
        self.by_piece = True
        self.by_piece = self._encode([_PROBE])[0] == self.tokenizer.encode(_PROBE, add_special_tokens=False).ids

    def _reset(self) -> None:
        self.pieces: dict[str, list[int]] = {}
        self.keys = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self.values = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        self.begin = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _piece(self, piece: str) -> list[int]:
        mapped = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
        ids = self.pieces[piece] = [t.id for t in self.tokenizer.model.tokenize(mapped)]
        return ids

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Plain words skip the tokenizer's own normaliser and splitter."""
        is_plain = [self.by_piece and _PLAIN.fullmatch(word) is not None for word in words]
        known = self.pieces
        plain: list[list[int]] = []
        ids: list[int] = []
        # all plain words are split at once; a line feed ends each
        for piece in _PIECES.findall("\n".join([*compress(words, is_plain), ""]).lower()):
            if piece == "\n":
                plain.append(ids)
                ids = []
            else:
                ids += known.get(piece) or self._piece(piece)
        others = [word for word, skip in zip(words, is_plain) if not skip]
        rest = iter(self.tokenizer.encode_batch(others, add_special_tokens=False))
        quick = iter(plain)
        return [next(quick) if skip else next(rest).ids for skip in is_plain]

    def _word_numbers(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each word its place among the encoded words, which gain the new ones."""
        hashes = SliceHashes(data)(begin, end)
        slot = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        number = self.values[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            raw = data.tobytes()
            at = missing[first]
            ids = self._encode([raw[b:e].decode() for b, e in zip(begin[at].tolist(), end[at].tolist())])
            count = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            added = np.array(list(chain.from_iterable(ids)), dtype=np.uint32)
            base = len(self.begin)
            self.begin = np.concatenate([self.begin, len(self.pool) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.pool = np.concatenate([self.pool, added])
            number[missing] = base + inverse
            self.keys[slot[at]] = new
            self.values[slot[at]] = base + np.arange(len(new))
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and how many each text has. NULL has none."""
        if len(self.pool) > POOL_IDS:
            self._reset()
        data, starts = text_bytes(texts)
        begin, end = runs(WORD_BYTES[data], starts)
        # new words make many small lists and no cycles; collections would only scan them again and again
        collects = gc.isenabled()
        gc.disable()
        try:
            number = self._word_numbers(data, begin, end)
        finally:
            if collects:
                gc.enable()
        count = self.count[number] if len(number) else np.zeros(0, dtype=np.int64)
        upto = np.concatenate([[0], np.cumsum(count)])
        of_text = np.diff(upto[np.searchsorted(begin, starts)])
        return self.pool[flat_ranges(self.begin[number], count)], of_text
