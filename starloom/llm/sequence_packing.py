"""Pack tokenised documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so the plan is made for the
histogram of lengths, which has at most ``capacity`` entries however large
the corpus is. First the Martello-Toth reduction fixes sets that dominate
every alternative for their largest piece; best-fit packs the rest. Pieces
then take the places of their length in order.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import stored
from starloom.llm.text import text_blocks
from starloom.llm.tokens import WordEncoder

SEQUENCE_TOKENS = 2048
END_ID = 0

# Pieces of one length that are numbered in one task.
PIECES_PER_GROUP = 20_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"

# (sizes with how often each, number of sequences filled this way)
Plan = list[tuple[tuple[tuple[int, int], ...], int]]


def _pieces(tokenizer: str, capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for block in text_blocks(batches, "text"):
            ids, counts = encoder.encode(block.column("text"))
            ends = np.cumsum(counts + 1)
            stream = np.full(int(ends[-1]), END_ID, dtype="<u4")
            is_id = np.ones(len(stream), dtype=bool)
            is_id[ends - 1] = False
            stream[is_id] = ids
            per_doc = -(-(counts + 1) // capacity)
            row = np.repeat(np.arange(len(counts)), per_doc)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            begin = (ends - counts - 1)[row] + piece * capacity
            length = np.minimum(begin + capacity, ends[row]) - begin
            raw = memoryview(stream).cast("B")
            crc = [zlib.crc32(raw[4 * b : 4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
            # the pieces follow each other without gaps
            edges = pa.array(np.append(begin, len(stream)).astype(np.int32))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": block.column("doc_id").take(pa.array(row)),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "ids": pa.ListArray.from_arrays(edges, pa.array(stream.view("<i4"))),
                    "ids_crc32": np.array(crc, dtype=np.int64),
                }
            )

    return cut


def token_pieces(texts: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each text's ids and an end id, cut into pieces of ``capacity`` ids only where it is longer.

    Columns: ``doc_id``, ``piece`` from 0, ``start``, ``length``, the piece's
    ``ids`` and their CRC-32 as little-endian 32-bit numbers. A NULL or empty
    text is the end id alone. Rows with equal ``doc_id`` stay apart.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    return texts.select(ids, "text").mapInArrow(_pieces(tokenizer, capacity), PIECE_COLUMNS)


def _reduce(count: np.ndarray, capacity: int) -> Plan:
    """Fix sets around pieces over half a sequence that no other set can beat; lowers ``count``.

    With ``big`` placed and ``room`` left, let ``one`` be the largest piece
    that still fits. The set {big, one} dominates if it fills the sequence,
    if no two pieces fit in the room, or if at most two fit and no pair is
    larger than ``one``. Nothing fitting leaves {big} alone.
    """
    fixed: Plan = []
    for big in range(capacity, capacity // 2, -1):
        room = capacity - big
        while count[big]:
            fits = np.flatnonzero(count[: room + 1])
            if not len(fits):
                fixed.append((((big, 1),), int(count[big])))
                count[big] = 0
                break
            one = int(fits[-1])
            if one < room:
                smallest = np.repeat(fits[:3], np.minimum(count[fits[:3]], 3))[:3]
                if len(smallest) == 3 and smallest.sum() <= room:
                    break
                if len(smallest) > 1 and smallest[:2].sum() <= room and _best_pair(count, fits, room) > one:
                    break
            n = int(min(count[big], count[one]))
            fixed.append((((big, 1), (one, 1)), n))
            count[big] -= n
            count[one] -= n
    return fixed


def _best_pair(count: np.ndarray, sizes: np.ndarray, room: int) -> int:
    """The largest total within ``room`` of two pieces that are there."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        total = int(sizes[low] + sizes[high])
        if total > room:
            high -= 1
            continue
        if low < high or count[sizes[low]] > 1:
            best = max(best, total)
        low += 1
    return best


def _best_fit(count: np.ndarray, capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that takes it."""
    open_by_room: dict[int, Plan] = {}
    rooms: list[int] = []
    for size in range(capacity, 0, -1):
        left = int(count[size])
        while left:
            at = bisect_left(rooms, size)
            room = rooms[at] if at < len(rooms) else capacity
            used, n = open_by_room[room].pop() if at < len(rooms) else ((), left)
            times = min(room // size, left)
            taken = min(n, left // times)
            if at < len(rooms):
                if n > taken:
                    open_by_room[room].append((used, n - taken))
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            rest = room - times * size
            if rest not in open_by_room:
                open_by_room[rest] = []
                rooms.insert(bisect_left(rooms, rest), rest)
            open_by_room[rest].append(((*used, (size, times)), taken))
            left -= taken * times
    return [entry for entries in open_by_room.values() for entry in entries]


def packing_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """How to fill sequences with the pieces counted in ``histogram`` (length to number)."""
    count = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        count[length] = n
    return _reduce(count, capacity) + _best_fit(count, capacity)


def _places(plan: Plan) -> dict[str, np.ndarray]:
    """For each length, which of its pieces go where, sorted by length and rank."""
    rows, taken, base = [], {}, 0
    for sizes, n in plan:
        offset = 0
        for size, times in sizes:
            rank = taken.get(size, 0)
            rows.append((size, rank, times, base, offset))
            taken[size] = rank + n * times
            offset += size * times
        base += n
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("size", "rank", "times", "sequence", "offset"), table.T))


def _place(places: dict[str, np.ndarray]) -> Callable[[Column, Column], Column]:
    """Sequence and offset of a piece from its length and its rank among pieces of that length."""
    keys = (places["size"] << 48) + places["rank"]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
        bin_, turn = np.divmod(rank - places["rank"][at], places["times"][at])
        sequence, offset = places["sequence"][at] + bin_, places["offset"][at] + turn * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless sequences of at most ``capacity`` tokens.

    ``pieces`` is read three times and should be a stored table. Only the
    histogram of lengths reaches Spark's driver. A common length is numbered
    in several groups, whose sizes give each group its first number.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(packing_plan(counts, capacity))
    spark = pieces.sparkSession
    groups = spark.createDataFrame(
        [(k, 1 + n // PIECES_PER_GROUP) for k, n in counts.items()], "length long, n_groups long"
    )
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("n_groups"))
    )
    sizes = grouped.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        grouped.withColumn("place", F.row_number().over(within) - 1)
        .join(firsts, ["length", "part"])
        .select(*pieces.columns, (F.col("first") + F.col("place")).alias("rank"))
    )
    return ranked.withColumn("place", _place(places)("length", "rank")).select(*pieces.columns, "place.*")


def pack_texts(texts: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of all ``texts``, with their ids and their places in packed sequences."""
    return pack(stored(token_pieces(texts, tokenizer, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed, with only the checksum of the ids; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path).drop("ids")
