"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

Texts become their lower-case words with one space after each. A test
string is ten such words, or a whole item that has fewer. The search looks at
one block of bytes per position: a shift table tells how far the nearest
test string that holds the block can begin, and most positions are skipped.
Where the shift is zero, the block selects the few test strings that end
their shortest common length with it, and comparing them settles the matter.
Numpy moves through many stretches of a batch at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import stored
from starloom.llm.text import byte_class, runs, text_blocks, text_bytes

WINDOW_WORDS = 10

# Benchmark items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

_IS_WORD = ~byte_class(*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_LANE_BYTES = 2048

# The shift table has two places for each block of the test strings, within these powers of two.
_LEAST_BITS, _MOST_BITS = 18, 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The lower-case words of a batch of texts, each followed by one space."""

    def __init__(self, texts: pa.Array):
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), space, nothing)
        data, starts = text_bytes(spaced)
        in_word = _IS_WORD[data]
        begin, end = runs(in_word, starts)
        keep = in_word.copy()
        keep[end] = True
        self.stream = np.where(in_word, _LOWER[data], np.uint8(0x20))[keep]
        length = end - begin + 1
        self.begin = np.cumsum(length) - length
        self.row = np.searchsorted(starts, begin, side="right") - 1
        self.n_rows = len(texts)


class StringSearch:
    """Occurrences of test strings of similar length, shift tables first."""

    def __init__(self, strings: list[bytes]):
        self.shortest = min(map(len, strings))
        self.block = min(8, self.shortest)
        self.mask = np.uint64((1 << (8 * self.block)) - 1)
        self.bits = min(max((len(strings) * self.shortest).bit_length() + 1, _LEAST_BITS), _MOST_BITS)
        self.shifts = np.full(1 << self.bits, self.shortest - self.block + 1, dtype=np.int32)
        starts = np.frombuffer(b"".join(s[: self.shortest] for s in strings) + bytes(8), dtype=np.uint8)
        for at in range(self.block, self.shortest + 1):
            # the block that ends here in every string; a later one overwrites the shift with a smaller one
            here = np.ndarray(len(strings), dtype="<u8", buffer=starts, offset=at - self.block, strides=(self.shortest,))
            self.shifts[self._slot(here & self.mask)] = self.shortest - at
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for value, s in zip((here & self.mask).tolist(), strings):
            self.buckets[value].append(s)

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return ((values * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, stream: np.ndarray, is_begin: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Where a test string begins, for all that begin at a word."""
        padded = np.concatenate([stream, np.zeros(8, dtype=np.uint8)])
        blocks = np.ndarray(len(stream), dtype="<u8", buffer=padded, strides=(1,))
        # a position is the last place where the block can begin in a test string that starts at or after a lane
        lead = self.shortest - self.block
        at = np.arange(0, len(stream), _LANE_BYTES, dtype=np.int64) + lead
        last = np.minimum(at + _LANE_BYTES, len(stream) - self.block + 1)
        hits = []
        while True:
            going = at < last
            at, last = at[going], last[going]
            if not len(at):
                break
            values = blocks[at] & self.mask
            shift = self.shifts[self._slot(values)]
            zero = shift == 0
            if zero.any():
                begin = at[zero] - lead
                real = is_begin[begin]
                hits.append((begin[real], values[zero][real]))
            at = at + np.maximum(shift, 1)
        raw = stream.tobytes()
        for begin, value in zip(*(np.concatenate(x).tolist() for x in zip(*hits))) if hits else ():
            for s in self.buckets.get(value, ()):
                if raw.startswith(s, begin):
                    yield begin, s


def test_strings(items: list[tuple[str, str | None]]) -> dict[bytes, tuple[int, set[str]]]:
    """Each test string's number of words and the ids of the items that hold it."""
    out: dict[bytes, tuple[int, set[str]]] = {}
    words = Words(pa.array([text for _, text in items], pa.string()))
    raw = words.stream.tobytes()
    edges = np.append(words.begin, len(raw)).tolist()
    first = np.searchsorted(words.row, np.arange(len(items) + 1)).tolist()
    for k, (item, _) in enumerate(items):
        size = min(WINDOW_WORDS, first[k + 1] - first[k])
        for w in range(first[k], first[k + 1] - size + 1) if size else ():
            out.setdefault(raw[edges[w] : edges[w + size]], (size, set()))[1].add(item)
    return out


def _search(strings: dict[bytes, tuple[int, set[str]]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = defaultdict(list)
        for s in strings:
            classes[len(s).bit_length()].append(s)
        searches = [StringSearch(c) for c in classes.values()]
        for block in text_blocks(batches, "text"):
            words = Words(block.column("text"))
            n_words = np.bincount(words.row, minlength=words.n_rows)
            is_begin = np.zeros(len(words.stream) + 1, dtype=bool)
            is_begin[words.begin] = True
            hit = np.zeros(len(words.begin), dtype=bool)
            items: dict[int, set[str]] = defaultdict(set)
            for one in searches:
                for begin, s in one.find(words.stream, is_begin):
                    size, ids = strings[s]
                    w = int(np.searchsorted(words.begin, begin))
                    if words.row[w] == words.row[w + size - 1]:
                        hit[w : w + size] = True
                        items[int(words.row[w])] |= ids
            first = np.cumsum(n_words) - n_words
            earlier = block.column("hits").to_pylist()
            found = block.column("items").to_pylist()
            hits: list[list[int]] = []
            for r in range(words.n_rows):
                mine: set[int] = set(earlier[r])
                if r in items:
                    mine.update(np.flatnonzero(hit[first[r] : first[r] + n_words[r]]).tolist())
                hits.append(sorted(mine))
                found[r] = sorted(items.get(r, set()).union(found[r]))
            out = block.drop_columns(["n_words", "hits", "items"])
            out = out.append_column("n_words", pa.array(n_words.astype(np.int64)))
            out = out.append_column("hits", pa.array(hits, pa.list_(pa.int32())))
            yield out.append_column("items", pa.array(found, pa.list_(pa.string())))

    return search


def find_benchmark_passages(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the numbers of the words in test strings ``hits``, and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. It is the query set: its items
    are taken to the executors in passes of about ``ITEMS_PER_PASS``, and each
    pass reads all texts. NULL texts have no words on either side; an item id
    that is NULL counts as the empty string.
    """
    n_passes = 1 + benchmark.count() // ITEMS_PER_PASS
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    found = texts.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = "doc_id long, text string, n_words long, hits array<int>, items array<string>"
    for k in range(n_passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == k).collect()
        found = found.mapInArrow(_search(test_strings([tuple(r) for r in part])), schema)
        if k + 1 < n_passes:
            found = stored(found, "benchmark-passages")
    return found.select("doc_id", "n_words", "hits", "items")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of the ``documents`` stands in ``benchmark`` items, and in which."""
    texts = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_benchmark_passages(texts, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
