"""Cut every passage of 200 bytes or more that occurs again anywhere in a corpus.

Equal passages must first meet. Each 200-byte string is filed under the
least hash of the short strings inside it, which is the same wherever it
stands; neighbouring strings mostly share it and form one slice of the text.
A slice filed alone holds no repeat, and slices that are equal throughout
repeat throughout. Only what lies between, slices filed together that differ,
is searched: suffix arrays per shard, built by Larsson-Sadakane refinement,
and Kasai's common prefixes find the repeats within a shard, and a binary
search merges the shards of a place with too many slices for one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.groups import bundled, cells
from starloom.llm.order import own_id
from starloom.llm.text import SliceHashes, flat_ranges, text_blocks, text_bytes
from starloom.sources.tables import stored

PASSAGE_BYTES = 200
SEED_BYTES = 24
SLICES_PER_SHARD = 4000

_SEEDS = PASSAGE_BYTES - SEED_BYTES + 1
# Between slices in a shard; no UTF-8 text holds it.
_GAP = 0xFF
_LANES = 8192


def _sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """Least or greatest of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, worst, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[: n - width + 1], ahead[width - 1 : n])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of all texts: where their passages begin, how many there are, and what they are filed under."""
    for block in text_blocks(batches, "text"):
        data, starts = text_bytes(block.column("text"))
        if len(data) < PASSAGE_BYTES:
            continue
        hashes = SliceHashes(data)
        at = np.arange(len(data) - SEED_BYTES + 1)
        seeds = hashes(at, at + SEED_BYTES)
        least = _sliding(seeds, _SEEDS, np.minimum, 2**64 - 1)
        # places where the least seed of some passage stands; equal neighbours mean a text that repeats itself
        around = np.concatenate([np.zeros(_SEEDS - 1, np.uint64), least, np.zeros(_SEEDS - 1, np.uint64)])
        chosen = seeds[np.flatnonzero(_sliding(around, _SEEDS, np.maximum, 0) == seeds)]
        loops = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
        # runs of passages with the same least seed, within one text
        last_begin = starts[1:] - PASSAGE_BYTES
        inside = np.flatnonzero(last_begin >= starts[:-1])
        passages = flat_ranges(starts[:-1][inside], last_begin[inside] - starts[:-1][inside] + 1)
        new = np.ones(len(passages), dtype=bool)
        new[1:] = (least[passages[1:]] != least[passages[:-1]]) | (passages[1:] != passages[:-1] + 1)
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(passages)))
        begin = passages[first]
        row = np.searchsorted(starts, begin, side="right") - 1
        place = least[begin]
        rows = pa.array(row)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": block.column("doc_id").take(rows),
                "text_key": block.column("text_key").take(rows),
                "begin": (begin - starts[row]).astype(np.int32),
                "n": count.astype(np.int32),
                "place": place.view(np.int64),
                "digest": hashes(begin, begin + count + PASSAGE_BYTES - 1).view(np.int64),
                "loops": np.isin(place, loops),
            }
        )


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions sorted by the text that follows.

    Larsson-Sadakane refinement: sorted by their first bytes, positions still
    equal are sorted by the rank of what follows, which doubles the depth.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    key = np.ndarray(n, dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.ones(n, dtype=bool)
    new[1:] = key[1:] != key[:-1]
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = group
    reach = 8
    while True:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        members = order[tied]
        key = (group[tied] << 32) + rank[np.minimum(members + reach, n)] + 1
        by = np.argsort(key, kind="stable")
        order[tied], key = members[by], key[by]
        apart = np.ones(len(tied), dtype=bool)
        apart[1:] = key[1:] != key[:-1]
        new[tied] = apart
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[tied]] = group[tied]
        reach *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position the length it shares with the one before it in ``order``, up to ``most``.

    Kasai's rule: the next position shares at least one byte less. Many
    stretches of the text are followed at once.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(most + 1, dtype=np.uint8)])
    shared = np.zeros(n, dtype=np.int64)
    step = -(-n // _LANES)
    at = np.arange(0, n, step, dtype=np.int64)
    end = np.minimum(at + step, n)
    length = np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        more = (other >= 0) & (length < most) & (np.maximum(at, other) + length < n)
        more &= padded[at + length] == padded[other + length]
        done = ~more
        shared[at[done]] = np.where(other[done] >= 0, length[done], 0)
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + done
        going = at < end
        if not going.all():
            at, end, length = at[going], end[going], length[going]
    return shared


def _joined(slices: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slices end to end with gaps, where each begins, and how many passages begin in it."""
    size = np.array([len(s) for s in slices], dtype=np.int64)
    gap = bytes([_GAP])
    return np.frombuffer(gap.join(slices) + gap, dtype=np.uint8), np.cumsum(size + 1) - size - 1, size - PASSAGE_BYTES + 1


def _repeats_in_shard(slices: list[bytes]) -> np.ndarray:
    """Where a passage begins that another place in the shard has too."""
    data, _, _ = _joined(slices)
    order = suffix_order(data)
    shared = common_prefixes(data, order, PASSAGE_BYTES)[order] >= PASSAGE_BYTES
    out = np.zeros(len(data), dtype=bool)
    out[order] = shared | np.append(shared[1:], False)
    return out


def _repeats_across(slices: list[bytes], side: np.ndarray) -> np.ndarray:
    """Where a passage begins that the other of two shards has too, by binary search."""
    data, begin, count = _joined(slices)
    hashes = SliceHashes(data)
    out = np.zeros(len(data), dtype=bool)
    at = [flat_ranges(begin[side == s], count[side == s]) for s in (1, 2)]
    values = [hashes(a, a + PASSAGE_BYTES) for a in at]
    for mine, other in ((0, 1), (1, 0)):
        if len(values[mine]) and len(values[other]):
            run = np.sort(values[other])
            found = np.minimum(np.searchsorted(run, values[mine]), len(run) - 1)
            out[at[mine]] = run[found] == values[mine]
    return out


def _search(table: pa.Table) -> pa.Table:
    """Repeats among the slices of a bundle of shards, as stretches of the slices' texts."""
    shard, side = table["place"].to_numpy(), table["side"].to_numpy()
    slices = table["slice"].to_pylist()
    found = []
    # whole places share a suffix array; a split place is merged pair by pair
    parts = [np.flatnonzero(side == 0)] + [np.flatnonzero((side > 0) & (shard == s)) for s in np.unique(shard[side > 0])]
    for rows in parts:
        if not len(rows):
            continue
        mine = [slices[r] for r in rows]
        again = _repeats_in_shard(mine) if side[rows[0]] == 0 else _repeats_across(mine, side[rows])
        _, begin, count = _joined(mine)
        for r, b, n in zip(rows.tolist(), begin.tolist(), count.tolist()):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again[b : b + n].view(np.int8), [0]])))
            found += [(r, int(x), int(y)) for x, y in zip(edges[::2], edges[1::2])]
    row = np.array([f[0] for f in found], dtype=np.int64)
    base = table["begin"].to_numpy()[row].astype(np.int64) if len(row) else row
    return pa.table(
        {
            "doc_id": table["doc_id"].take(pa.array(row)),
            "text_key": table["text_key"].take(pa.array(row)),
            "begin": base + np.array([f[1] for f in found], dtype=np.int64),
            "end": base + np.array([f[2] for f in found], dtype=np.int64) + PASSAGE_BYTES - 1,
        }
    )


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, slices = batch.column("text").to_pylist(), batch.column("slices").to_pylist()
        rows, pieces = [], []
        for r, (text, own) in enumerate(zip(texts, slices)):
            raw = text.encode()
            for s in own:
                rows.append(r)
                pieces.append((s["begin"], s["place"], s["shared"], raw[s["begin"] : s["begin"] + s["n"] + PASSAGE_BYTES - 1]))
        take = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id").take(take),
                "text_key": batch.column("text_key").take(take),
                "begin": pa.array([p[0] for p in pieces], pa.int32()),
                "place": pa.array([p[1] for p in pieces], pa.int64()),
                "shared": pa.array([p[2] for p in pieces], pa.int64()),
                "slice": pa.array([p[3] for p in pieces], pa.binary()),
            }
        )


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches of bytes covered by repeated passages: ``doc_id``, ``text_key``, ``begin``, ``end``.

    ``texts`` has ``doc_id``, ``text_key`` (a hash of the text) and ``text``.
    Stretches may overlap.
    """
    schema = "doc_id long, text_key long, begin int, n int, place long, digest long, loops boolean"
    slices = stored(texts.mapInArrow(_slices, schema), "slices")
    places = slices.groupBy("place").agg(
        F.count("*").alias("filed"), F.min("digest").alias("_low"), F.max("digest").alias("_high"), F.max("loops").alias("_loops")
    )
    search = F.col("_loops") | (F.col("_low") != F.col("_high"))
    places = places.where((F.col("filed") > 1) | F.col("_loops")).select("place", search.alias("search"))
    together = stored(slices.drop("loops").join(places, "place"), "slices-together")

    first = F.min(F.struct("doc_id", "text_key", "begin", "n")).alias("first")
    versions = stored(
        together.where("search").groupBy("place", "digest").agg(F.count("*").alias("copies"), first), "slice-versions"
    )
    end = (F.col("begin") + F.col("n") + PASSAGE_BYTES - 1).cast("long").alias("end")
    whole = together.where(~F.col("search")).select("doc_id", "text_key", F.col("begin").cast("long"), end)
    equal = versions.where(F.col("copies") > 1).select("place", "digest")
    whole = whole.union(
        together.where("search").join(equal, ["place", "digest"]).select("doc_id", "text_key", F.col("begin").cast("long"), end)
    )

    shared = versions.groupBy("place").agg(F.count("*").alias("shared"))
    wanted = (
        versions.join(shared, "place")
        .groupBy("first.doc_id", "first.text_key")
        .agg(F.collect_list(F.struct("first.begin", "first.n", "place", "shared")).alias("slices"))
    )
    pieces = wanted.join(texts, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "slices")
    pieces = stored(
        pieces.mapInArrow(_cut_out, "doc_id long, text_key long, begin int, place long, shared long, slice binary"), "slice-texts"
    ).dropDuplicates(["doc_id", "text_key", "begin"])
    shards = bundled(cells(pieces, "place", "shared", SLICES_PER_SHARD, "slice"), "place", SLICES_PER_SHARD)
    within = shards.groupBy("bundle").applyInArrow(_search, "doc_id long, text_key long, begin long, end long")
    return whole.union(within)


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, stretches in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist()):
            raw = text.encode()
            parts, at, n_spans, gone = [], 0, 0, 0
            stretches = sorted((s["begin"], s["end"]) for s in stretches)
            k = 0
            while k < len(stretches):
                begin, end = stretches[k]
                while k < len(stretches) and stretches[k][0] <= end:
                    end = max(end, stretches[k][1])
                    k += 1
                parts.append(raw[at:begin])
                at, n_spans, gone = end, n_spans + 1, gone + end - begin
            kept.append(b"".join([*parts, raw[at:]]))
            removed.append(gone)
            spans.append(n_spans)
        out = batch.drop_columns(["text", "stretches"])
        out = out.append_column("n_removed", pa.array(removed, pa.int64()))
        out = out.append_column("n_spans", pa.array(spans, pa.int64()))
        out = out.append_column("kept", pa.array(kept, pa.binary()))
        # a passage may end inside a character, whose other bytes are no text
        yield out.append_column("kept_text", pa.array([k.decode(errors="ignore") for k in kept], pa.string()))


def cut_repeats(texts: DataFrame) -> DataFrame:
    """Each changed text without its repeated passages: ``doc_id``, ``text_key``, ``n_removed``, ``n_spans``, ``kept``, ``kept_text``.

    ``kept`` holds the remaining bytes and ``kept_text`` the whole characters
    among them. Texts without repeats have no row.
    """
    stretches = (
        repeated_stretches(texts)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("begin", "end")).alias("stretches"))
    )
    changed = texts.join(stretches, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "stretches")
    return changed.mapInArrow(_remove, "doc_id long, text_key long, n_removed long, n_spans long, kept binary, kept_text string")


def identified(texts: DataFrame) -> DataFrame:
    """``text`` (empty for NULL), with ``doc_id`` (see ``own_id``) and the text's hash ``text_key`` to tell rows apart."""
    text = F.coalesce("text", F.lit(""))
    return texts.select(own_id().alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from each of the ``documents``, and a digest of what is left."""
    return repeats_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def repeats_report(documents: DataFrame) -> DataFrame:
    """For each row the bytes of its text, those removed, their stretches, and SHA-256 of what is left.

    Rows without a ``doc_id`` count like all others.
    """
    texts = identified(documents)
    changes = cut_repeats(texts).select(
        "doc_id", "text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
    given = F.when(F.col("doc_id") < 2**62, F.col("doc_id")).alias("given_id")
    whole = texts.select(
        given, "doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("_all")
    )
    return whole.join(changes.dropDuplicates(["doc_id", "text_key"]), ["doc_id", "text_key"], "left").select(
        F.col("given_id").alias("doc_id"),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "_all").alias("kept_sha256"),
    )
