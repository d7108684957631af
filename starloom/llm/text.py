"""Batches of texts as arrays of UTF-8 bytes, and the words in them.

Text operators handle a batch as one byte array with the texts end to end.
Words, hashes of words and windows of words are then found for the whole
batch at once; nothing crosses from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 4 << 20

# ASCII white space separates words; every other byte belongs to one.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(*members: int) -> np.ndarray:
    """A table of 256 flags that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WORD_BYTES = ~byte_class(*SPACES)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``limit`` bytes in each part, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins, with the end of the last. NULL is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(member: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of True in ``member``; a run ends where a text ends."""
    if not len(member):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    edges = starts[(starts > 0) & (starts < len(member))]
    opens = member.copy()
    opens[1:] &= ~member[:-1]
    opens[edges] = member[edges]
    closes = member.copy()
    closes[:-1] &= ~member[1:]
    closes[edges - 1] = member[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        both = []
        for base in (_BASE, inverse):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


class SliceHashes:
    """64-bit hashes of any slices of an array of bytes or of hashes, each in constant time."""

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        powers, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(data)], out=self.sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive values; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def flat_ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``[begin, begin + length)``, one range after the other."""
    total = int(length.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    shift = begin - (np.cumsum(length) - length)
    return np.repeat(shift, length) + np.arange(total, dtype=np.int64)


def sum_by_row(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of whole numbers for each of ``n`` rows."""
    return np.bincount(rows, weights=values, minlength=n).astype(np.int64)


def repeated(values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes occur at least twice."""
    order = np.sort(values)
    twice = order[1:][order[1:] == order[:-1]]
    out = np.zeros(len(values), dtype=bool)
    if len(twice):
        shift = np.uint64(42)
        near = np.zeros(1 << 22, dtype=bool)
        near[twice >> shift] = True
        at = np.flatnonzero(near[values >> shift])
        place = np.minimum(np.searchsorted(twice, values[at]), len(twice) - 1)
        out[at] = twice[place] == values[at]
    return out


def row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return mix(hashes + (rows.astype(np.uint64) + np.uint64(1)) * _BASE)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct windows of ``size`` words, their rows, and a hash of its words.

    Rows come in order. A text of fewer words has one window, all of them; a
    text without words has none.
    """
    data, starts = text_bytes(texts)
    begin, end = runs(WORD_BYTES[data], starts)
    words = SliceHashes(data)(begin, end)
    first = np.searchsorted(begin, starts)
    n_words = np.diff(first)
    whole = SliceHashes(words)(first[:-1], first[1:])
    row = np.repeat(np.arange(len(texts)), np.maximum(n_words - size + 1, 0))
    windows = window_hashes(words, size)[flat_ranges(first[:-1], np.maximum(n_words - size + 1, 0))]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    row, values = np.concatenate([row, short]), np.concatenate([windows, whole[short]])
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[new], row[new], whole
