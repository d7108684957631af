"""Similarity join of documents on word shingles, by the chosen-path method.

Texts with the same words are one text with several copies. A sketch of 128
minimum hashes stands for each text's set of five-word shingles; two texts
agree at a place with a probability equal to their Jaccard similarity. From a
root, texts part into buckets by what they hold at two places that the bucket
chooses, and buckets that are still large part again. Two texts that are
similar enough stay together in some small bucket of almost every run, and
the number of runs follows from the recall wanted.

Small buckets are compared by sketch to find groups of candidates. Within a
group all sets of shingles are then compared exactly, in blocks, so every
link is counted once and none is written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.groups import bundled, cells
from starloom.llm.order import own_id
from starloom.llm.text import flat_ranges, mix, row_keys, shingles, text_blocks
from starloom.operators.graph import connected_components
from starloom.sources.tables import stored

LEAST_SIMILARITY = 0.8
SHINGLE_WORDS = 5
TARGET_RECALL = 0.9999

PLACES = 128
BUCKET_TEXTS = 4000  # buckets up to this size are compared as they are
DEPTH = 5  # times that buckets part; after that large ones are compared in blocks
GROUP_TEXTS = 250  # texts of one candidate group that are compared at once
ROWS_PER_TASK = 10_000

# A sketch of similar texts agrees at fewer places than this once in about ten thousand times.
_SLACK = 3.7

_FACTORS = np.random.default_rng(128).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(similarity: float = LEAST_SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """Runs after which two texts of that similarity have shared a last bucket with probability ``recall``.

    ``lost`` is the chance that they part on every path of one run, however
    deep it goes: both of a bucket's places fail, by a difference there or
    further down.
    """
    lost = 0.0
    for _ in range(1000):
        lost = (1 - similarity * (1 - lost)) ** 2
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost)))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        values, row, words = shingles(block.column("text"), SHINGLE_WORDS)
        filled, first = np.unique(row, return_index=True)
        sketch = np.empty((len(filled), PLACES), dtype="<u4")
        for k, factor in enumerate(_FACTORS if len(filled) else ()):
            sketch[:, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), first)
        whole: list[bytes | None] = [None] * block.num_rows
        for r, s in zip(filled.tolist(), sketch):
            whole[r] = s.tobytes()
        yield pa.RecordBatch.from_pydict(
            {"doc_id": block.column("doc_id"), "given_id": block.column("given_id"), "node": _signed(words), "sketch": pa.array(whole, pa.binary())}
        )


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), PLACES)


def _children(buckets: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """For each row the two buckets it goes to from ``buckets``, by the two places each bucket chooses."""
    chosen = mix(buckets)
    one = (chosen % np.uint64(PLACES)).astype(np.int64)
    two = (one + 1 + (chosen >> np.uint64(32)).astype(np.int64) % (PLACES - 1)) % PLACES
    rows = np.arange(len(buckets))
    return np.stack(
        [mix(buckets + mix((sketches[rows, p].astype(np.uint64) << np.uint64(8)) + p.astype(np.uint64))) for p in (one, two)]
    )


def _part(n_roots: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Move rows from their buckets to the next ones; without a ``bucket`` column from every root."""

    def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches, node = _matrix(batch.column("sketch"), "<u4"), batch.column("node").to_numpy()
            if "bucket" in batch.schema.names:
                origins = [batch.column("bucket").to_numpy().view(np.uint64)]
            else:
                origins = [np.full(len(node), k + 1, dtype=np.uint64) for k in range(n_roots)]
            for origin in origins:
                for child in _children(origin, sketches):
                    yield pa.RecordBatch.from_pydict({"bucket": child.view(np.int64), "node": node})

    return part


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each of ``n`` items' component, for links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _alike(least_places: int) -> Callable[[pa.Table], pa.Table]:
    """Link texts in one bucket whose sketches agree at enough places; one row per linked text."""

    def alike(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["node"].to_numpy(), table["bucket"].to_numpy()))
        bucket, node = table["bucket"].to_numpy()[order], table["node"].to_numpy()[order]
        side = table["side"].to_numpy()[order]
        sketch = _matrix(table["low"], "u1")[order]
        label = np.arange(len(bucket))
        at = np.arange(len(bucket))
        for step in range(1, len(bucket)):
            at = at[at + step < len(bucket)]
            at = at[bucket[at] == bucket[at + step]]
            if not len(at):
                break
            # texts already joined through others need no look
            apart = at[(label[at] != label[at + step]) & ((side[at] + side[at + step]) % 3 == 0)]
            met = apart[(sketch[apart] == sketch[apart + step]).sum(axis=1) >= least_places]
            if len(met):
                label = local_components(len(label), label[met], label[met + step])[label]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"src": node[linked], "dst": node[label[linked]]})

    return alike


def candidate_links(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``src``, ``dst`` that join all texts whose sketches look similar, by chosen paths.

    ``texts`` has ``node`` and ``sketch``, each text once.
    """
    parting = texts.mapInArrow(_part(runs_needed(similarity, recall)), "bucket long, node long")
    small = []
    for depth in range(1, DEPTH + 1):
        parting = stored(parting, "buckets")
        sizes = parting.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1)
        sized = stored(parting.join(sizes, "bucket"), "buckets")
        large = F.col("n") > BUCKET_TEXTS
        small.append(sized if depth == DEPTH else sized.where(~large))
        if depth == DEPTH or not sized.where(large).limit(1).count():
            break
        parting = sized.where(large).join(texts, "node").select("node", "bucket", "sketch").mapInArrow(
            _part(0), "bucket long, node long"
        )
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    least = similarity * PLACES - _SLACK * math.sqrt(PLACES * similarity * (1 - similarity))
    # the low byte of each minimum is enough to tell whether two agree
    low = F.unhex(F.regexp_replace(F.hex("sketch"), "(..)......", "$1")).alias("low")
    rows = bundled(cells(buckets, "bucket", "n", BUCKET_TEXTS, "node"), "bucket", ROWS_PER_TASK)
    found = (
        rows.join(texts.select("node", low), "node")
        .groupBy("bundle")
        .applyInArrow(_alike(int(least)), "src long, dst long")
    )
    return found.distinct()


def _compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Count each text's links in its cell, and name the least text it is linked with there."""

    def compare(table: pa.Table) -> pa.Table:
        cells, cell = np.unique(table["grp"].to_numpy(), return_inverse=True)
        order = np.lexsort((table["node"].to_numpy(), cell))
        node, cell, side = table["node"].to_numpy()[order], cell[order], table["side"].to_numpy()[order]
        sets = [np.frombuffer(x, dtype="<u8") for x in table["shingles"].take(pa.array(order)).to_pylist()]
        once = np.ones(len(node), dtype=bool)
        once[1:] = (node[1:] != node[:-1]) | (cell[1:] != cell[:-1])
        node, cell, side = node[once], cell[once], side[once]
        sets = [s for s, keep in zip(sets, once) if keep]
        size = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), size)
        _, key, count = np.unique(row_keys(np.concatenate(sets), cell[owner]), return_inverse=True, return_counts=True)
        holders = owner[np.argsort(key, kind="stable")]
        begin = np.cumsum(count) - count
        first = np.cumsum(size) - size
        links, a, b = np.zeros(len(sets), dtype=np.int64), [], []
        for k in range(len(sets)):
            mine = key[first[k] : first[k] + size[k]]
            mine = mine[count[mine] > 1]
            with_, both = np.unique(holders[flat_ranges(begin[mine], count[mine])], return_counts=True)
            linked = both >= similarity * (size[k] + size[with_] - both) - 1e-9
            with_ = with_[linked & (with_ != k) & ((side[with_] + side[k] == 3) if side[k] else True)]
            links[k] = len(with_)
            a.append(np.full(len(with_), k))
            b.append(with_)
        label = local_components(len(sets), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "n_links": links[linked], "root": node[label[linked]]})

    return compare


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        values, row, words = shingles(block.column("text"), SHINGLE_WORDS)
        edge = np.searchsorted(row, np.arange(block.num_rows + 1))
        sets = [values[edge[k] : edge[k + 1]].astype("<u8").tobytes() for k in range(block.num_rows)]
        # rows that share a doc_id with the text wanted, but not its words, are left out
        right = pa.array(_signed(words) == block.column("node").to_numpy())
        out = block.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))
        yield out.filter(right)


def near_duplicates(
    texts: DataFrame, similarity: float = LEAST_SIMILARITY, recall: float = TARGET_RECALL
) -> DataFrame:
    """Each row's class of similar texts: ``doc_id``, ``class_id``, ``n_links``, ``n_copies``.

    Two texts are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``; a class is everything joined by links
    and ``class_id`` its least ``doc_id``. ``n_links`` counts the other
    different texts linked with the row's text, ``n_copies`` the rows with the
    very same words, itself included. A NULL text, or one without words, is a
    class of its own. Rows may share a ``doc_id``; each gets its result. Rows
    without one count as the last of their class, which if it has no others is
    named by a number made from its text.
    """
    given = F.col("doc_id").cast("long").alias("given_id")
    texts = texts.select(own_id().alias("doc_id"), given, "text")
    sketched = stored(texts.mapInArrow(_sketches, "doc_id long, given_id long, node long, sketch binary"), "sketches")
    filled = sketched.where(F.col("sketch").isNotNull())
    copies = filled.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    distinct = stored(
        filled.groupBy("node").agg(F.min_by("sketch", "doc_id").alias("sketch")), "distinct-texts"
    )

    groups = stored(connected_components(candidate_links(distinct, similarity, recall)), "candidate-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = groups.join(sizes, "component").select("node", F.col("component").alias("grp"), "n")
    placed = members.join(copies, "node").select("node", "grp", "n", F.col("first_id").alias("doc_id"))
    sets = placed.join(texts, "doc_id").select("node", "grp", "n", "text").mapInArrow(
        _shingle_sets, "node long, grp long, n long, shingles binary"
    )
    blocks = cells(stored(sets, "shingle-sets"), "grp", "n", GROUP_TEXTS, "node")
    compared = stored(
        bundled(blocks, "grp", 2 * GROUP_TEXTS)
        .groupBy("bundle")
        .applyInArrow(_compare(similarity), "node long, n_links long, root long"),
        "links",
    )
    classes = connected_components(compared.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    of_text = copies.join(classes, "node", "left").join(links, "node", "left").select(
        "node", "first_id", "n_copies", F.coalesce("component", "node").alias("component"), "n_links"
    )
    least = of_text.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = of_text.join(least, "component").select("node", "class_id", "n_links", "n_copies")
    return (
        sketched.select("doc_id", "given_id", F.when(F.col("sketch").isNotNull(), F.col("node")).alias("node"))
        .join(known, "node", "left")
        .select(
            F.col("given_id").alias("doc_id"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        )
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
