"""A hashed language model with n-gram, skip and class features, and scores of whole texts.

A word's class is given by its last two bytes. The next word's class comes
from a maximum-entropy model, a softmax over features of the two classes
before, and the word from its class by how often it was seen. That estimate
is then refined by what followed the same words in training: the word two
places before (a skip), the word before, and both together. How far each
feature is trusted depends on how often its context was seen; these weights
and those of the softmax are learnt by gradient steps that Spark computes in
parts.

Texts are handled in blocks. Each block asks once for every word and feature
in it, and each bucket of hashed features answers with counts over all training
texts. So a frequent feature costs one entry a block, no task holds the whole
table of features, and the table grows with the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import WORD_BYTES, SliceHashes, mix, runs, text_blocks, text_bytes
from starloom.sources.tables import stored

CLASSES = 128  # class 0 is the end of a text, and what stands before its first word
PAIR_ROWS = 4096
FEATURES = 1 + 2 * CLASSES + PAIR_ROWS
STEPS = 12
PENALTY = 4.0
RATE, MOMENTUM = 0.6, 0.7
SMOOTHING = 0.1

# Tokens of text for each bucket of features, and places for features in a
# bucket; at most one feature in 40 shares its place with another.
BUCKET_TOKENS = 1 << 20
PLACE_BITS = 27

# Trust in a feature, by kind and by the power of two that its context's count reaches.
# Each block of text fits its own, and a weight is their mean by how many tokens it rests on.
POWERS = 48
TRUST_STEPS = 8

# What a row of questions or answers is about.
WORDS, HISTORIES, EVENTS, CLASS_TOTALS, TEXTS = range(5)

END_WORD = 0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and row of every token; each text ends with an end token."""
    data, starts = text_bytes(texts)
    data = _LOWER[data]
    begin, end = runs(WORD_BYTES[data], starts)
    row = np.searchsorted(starts, begin, side="right") - 1
    last = data[end - 1].astype(np.uint64)
    before = np.where(end - begin > 1, data[end - 2], np.uint8(0)).astype(np.uint64)
    kind = (mix((before << np.uint64(8)) + last + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    ends = np.searchsorted(row, np.arange(len(texts)), side="right")
    return (
        np.insert(SliceHashes(data)(begin, end).view(np.int64), ends, END_WORD),
        np.insert(kind, ends, 0),
        np.insert(row, ends, np.arange(len(texts))),
    )


def _contexts(kind: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; class 0 before a text begins."""
    one, two = np.zeros_like(kind), np.zeros_like(kind)
    one[1:] = np.where(row[1:] == row[:-1], kind[:-1], 0)
    two[2:] = np.where(row[2:] == row[:-2], kind[:-2], 0)
    return one * CLASSES + two


def _word_keys(word: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Hashes of words that carry their class in the lowest bits."""
    low = np.uint64(CLASSES - 1)
    return (word.view(np.uint64) & ~low) | kind.astype(np.uint64)


def _history_keys(words: np.ndarray, row: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and place of each token with the word two before, the word before, and both; 0 where a text begins."""
    w = mix(words + np.uint64(CLASSES))
    out = np.zeros((3, len(w)), dtype=np.uint64)
    near, far = row[1:] == row[:-1], row[2:] == row[:-2]
    pair = mix(w[:-1] * np.uint64(3) + w[1:])
    out[0, 2:] = np.where(far, mix(w[:-2] * np.uint64(5) + w[2:]), 0)
    out[1, 1:] = np.where(near, pair, 0)
    out[2, 2:] = np.where(far, mix(pair[:-1] * np.uint64(7) + w[2:]), 0)
    return (_bucket(out, buckets) << np.uint64(PLACE_BITS)) | (out & np.uint64((1 << PLACE_BITS) - 1))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _pack(values: np.ndarray) -> bytes:
    """Values compressed with all their first bytes together, then all second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unpack(column: pa.ChunkedArray, sizes: np.ndarray, dtype: type) -> np.ndarray:
    """The packed arrays of a column end to end."""
    width, ends = np.dtype(dtype).itemsize, np.cumsum(sizes)
    out = np.empty((ends[-1] if len(ends) else 0, width), dtype=np.uint8)
    for packed, n, end in zip(column, sizes, ends):
        planes = pa.decompress(packed.as_buffer(), int(n) * width, codec="zstd")
        out[end - n : end] = np.frombuffer(planes, np.uint8).reshape(width, n).T
    return out.view(dtype).ravel()


_TYPES = {
    "block": pa.int64(),
    "kind": pa.int32(),
    "bucket": pa.int64(),
    "size": pa.int64(),
    "keys": pa.binary(),
    "n": pa.binary(),
    "total": pa.int64(),
    "doc_id": pa.list_(pa.int64()),
    "tokens": pa.list_(pa.int64()),
    "training": pa.list_(pa.bool_()),
}
_SCHEMA = (
    "block long, kind int, bucket long, size long, keys binary, n binary, total long, "
    "doc_id array<long>, tokens array<long>, training array<boolean>"
)


def _rows(count: int, **columns: object) -> pa.RecordBatch:
    """A batch of ``count`` questions or answers; columns that are not given are NULL."""
    given = {k: v if isinstance(v, (np.ndarray, list)) else [v] * count for k, v in columns.items()}
    return pa.RecordBatch.from_arrays([pa.array(given.get(c, [None] * count), t) for c, t in _TYPES.items()], names=list(_TYPES))


def _ask(buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's texts as numbers of words, and for each bucket the keys in them with their counts in training texts."""

    def questions(block: int, kind: int, keys: np.ndarray, seen: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        some, first = np.unique(bucket, return_index=True)
        cuts = [*first, len(keys)]
        # differences of sorted keys take less room
        steps = [_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])]
        counts = [_pack(seen[a:b]) for a, b in zip(cuts, cuts[1:])]
        return _rows(len(some), block=block, kind=kind, bucket=some.astype(np.int64), size=np.diff(cuts), keys=steps, n=counts)

    def counted(keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marked = np.sort((keys << np.uint64(1)) | own.astype(np.uint64))
        keys = marked >> np.uint64(1)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        one = (marked & np.uint64(1)).astype(np.int64)
        return keys[first], np.add.reduceat(one, first) if len(first) else one

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches, "text"):
            word, kind, row = _tokens(block.column("text"))
            training = block.column("training").to_numpy(zero_copy_only=False).astype(bool)
            own = training[row]
            words = _word_keys(word, kind)
            distinct, at = np.unique(words, return_inverse=True)
            yield _rows(
                1,
                block=number,
                kind=TEXTS,
                bucket=number,
                size=len(distinct),
                keys=[_pack(np.diff(distinct, prepend=np.uint64(0)))],
                n=[_pack(at.astype(np.int64))],
                doc_id=[block.column("doc_id").to_pylist()],
                tokens=[np.bincount(row, minlength=block.num_rows)],
                training=[training],
            )
            seen = np.bincount(at, weights=own, minlength=len(distinct)).astype(np.int64)
            yield questions(number, WORDS, distinct, seen, _bucket(distinct, buckets))
            keys, seen = counted(_history_keys(words, row, buckets).ravel(), np.tile(own, 3))
            yield questions(number, HISTORIES, keys, seen, keys >> np.uint64(PLACE_BITS))
            keys, seen = counted((_contexts(kind, row) * CLASSES + kind)[own].astype(np.uint64), own[own])
            yield questions(number, EVENTS, keys, seen, keys >> np.uint64(15))
            number += 1

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all training texts of the keys that blocks ask one bucket for, in the order asked.

    Texts pass unchanged.
    """
    kind, bucket = asked.column("kind")[0].as_py(), asked.column("bucket")[0].as_py()
    if kind == TEXTS:
        return asked
    sizes = asked.column("size").to_numpy()
    keys = _unpack(asked.column("keys"), sizes, np.uint64)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(cuts, cuts[1:]):
        np.cumsum(keys[a:b], out=keys[a:b])
    keys, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, weights=_unpack(asked.column("n"), sizes, np.int64)).astype(np.int64)
    if kind == EVENTS:
        return pa.Table.from_batches([_rows(len(keys), kind=EVENTS, bucket=keys.astype(np.int64), total=total)])
    found = [_pack(total[at[a:b]]) for a, b in zip(cuts, cuts[1:])]
    out = [_rows(len(found), block=asked.column("block").to_numpy(), kind=kind, bucket=bucket, size=sizes, n=found)]
    if kind == WORDS:
        own = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
        n, v = (np.bincount(own, weights=w, minlength=CLASSES).astype(np.int64) for w in (total, total > 0))
        out.append(_rows(CLASSES, kind=CLASS_TOTALS, bucket=np.arange(CLASSES), size=v, total=n))
    return pa.Table.from_batches(out)


def _features(context: np.ndarray) -> np.ndarray:
    """Rows of the weight table that a context switches on."""
    one, two = np.divmod(context, CLASSES)
    pair = (mix(context.astype(np.uint64)) % np.uint64(PAIR_ROWS)).astype(np.int64)
    return np.stack([np.zeros_like(one), 1 + one, 1 + CLASSES + two, 1 + 2 * CLASSES + pair])


def class_shares(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Probability of each next class in each context."""
    scores = weights[_features(context)].sum(axis=0)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _totals(weights: np.ndarray | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Class counts of each feature over a part of the contexts: as seen, or as ``weights`` expect."""

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FEATURES, CLASSES))
        for batch in batches:
            key, n = batch.column("key").to_numpy(), batch.column("n").to_numpy()
            context, at = np.unique(key // CLASSES, return_inverse=True)
            seen = np.bincount(at * CLASSES + key % CLASSES, weights=n, minlength=len(context) * CLASSES)
            counts = seen.reshape(-1, CLASSES)
            if weights is not None:
                counts = class_shares(weights, context) * counts.sum(axis=1, keepdims=True)
            for rows in _features(context):
                np.add.at(sums, rows, counts)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.astype("<f4").tobytes()], pa.binary())})

    return total


def learn_classes(events: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Weights of the class softmax from counted events (``key``, ``n``), at most ``CLASSES``**3 rows.

    Each step adds the gradient, observed less expected counts and a penalty
    on large weights, scaled by the size of the counts it comes from, and
    part of the step before. The classes' frequencies are the start.
    """

    def summed(weights: np.ndarray | None) -> np.ndarray:
        parts = events.mapInArrow(_totals(weights), "sums binary").collect()
        return sum((np.frombuffer(p.sums, dtype="<f4") for p in parts), np.zeros(FEATURES * CLASSES)).reshape(-1, CLASSES)

    observed = summed(None)
    weights, step = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
    weights[0] = np.log((observed[0] + 1) / (observed[0].sum() + CLASSES))
    for _ in range(steps):
        expected = summed(weights)
        gradient = observed - expected - PENALTY * weights
        step = MOMENTUM * step + RATE * gradient / (np.maximum(observed, expected) + 2 * PENALTY)
        weights += step
    return weights


class _Block:
    """The tokens of a block of texts with the counts that the buckets gave."""

    def __init__(self, table: pa.Table, buckets: int):
        texts = table.filter(pc.equal(table.column("kind"), TEXTS))
        self.doc_id = texts.column("doc_id").combine_chunks().flatten()
        self.n = len(self.doc_id)
        tokens = texts.column("tokens").combine_chunks().flatten().to_numpy()
        self.row = np.repeat(np.arange(self.n), tokens)
        training = texts.column("training").combine_chunks().flatten()
        self.training = training.to_numpy(zero_copy_only=False).astype(bool)[self.row]
        distinct = np.cumsum(_unpack(texts.column("keys"), texts.column("size").to_numpy(), np.uint64), dtype=np.uint64)
        at = _unpack(texts.column("n"), np.array([len(self.row)]), np.int64)
        self.kind = (distinct & np.uint64(CLASSES - 1)).astype(np.int64)[at]
        self.words = self._counts(table, WORDS)[at]
        keys = _history_keys(distinct[at], self.row, buckets).ravel()
        self.seen = self._counts(table, HISTORIES)[np.unique(keys, return_inverse=True)[1]].reshape(3, -1)
        # how often each feature's context was seen; 0 where a text begins
        self.context = np.zeros_like(self.seen)
        near, far = self.row[1:] == self.row[:-1], self.row[2:] == self.row[:-2]
        self.context[0, 2:] = np.where(far, self.words[:-2], 0)
        self.context[1, 1:] = np.where(near, self.words[:-1], 0)
        self.context[2, 2:] = np.where(far, self.seen[1, 1:-1], 0)

    @staticmethod
    def _counts(table: pa.Table, kind: int) -> np.ndarray:
        """Counts of the block's distinct keys, in the order of the keys."""
        answers = table.filter(pc.equal(table.column("kind"), kind)).sort_by("bucket")
        return _unpack(answers.column("n"), answers.column("size").to_numpy(), np.int64)


def _evidence(seen: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each kind of feature the power of its context's count, 0 without one, and this token's share of it."""
    return np.frexp(context.astype(np.float64))[1], seen / np.maximum(context, 1)


def _chances(
    base: np.ndarray, power: np.ndarray, share: np.ndarray, trust: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Probability of each token, how far each weight trusts, and what each kind of feature would add.

    From the skip to both words together, each feature moves the estimate
    towards the share of its context's followers that were this token.
    """
    sure, gains = 1 / (1 + np.exp(-trust)), []
    sure[:, 0] = 0
    for k in range(3):
        gains.append(share[k] - base)
        base = base + sure[k][power[k]] * gains[k]
    return base, sure, gains


def _learn_trust(base: np.ndarray, seen: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trust that makes these tokens likeliest, by gradient steps, and how many tokens each weight rests on."""
    trust = np.zeros((3, POWERS))
    power, share = _evidence(seen, context)
    used = np.stack([np.bincount(p, minlength=POWERS) for p in power])
    used[:, 0] = 0
    for _ in range(TRUST_STEPS):
        chance, sure, gains = _chances(base, power, share, trust)
        rest = 1 / chance
        for k in (2, 1, 0):
            bend = sure[k] * (1 - sure[k])
            slope = bend * np.bincount(power[k], weights=rest * gains[k], minlength=POWERS)
            trust[k] = np.clip(trust[k] + np.clip(slope / (used[k] * bend + 1), -2, 2), -8, 8)
            rest = rest * (1 - sure[k])[power[k]]
    return trust, used


def score_texts(texts: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of each text under a model of those for which ``training`` holds.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` by single words, and ``score`` by the
    model. Texts are read whole; a NULL or empty text is its end token alone.
    Without training texts every word is new. A training text is scored by a
    model that has seen it, so texts that stand twice score higher.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    rows = texts.select(ids, "text", F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // (6 * BUCKET_TOKENS)
    asked = rows.mapInArrow(_ask(buckets), _SCHEMA)
    answers = stored(asked.groupBy("kind", "bucket").applyInArrow(_answer, _SCHEMA), "model-answers")

    events = answers.where(F.col("kind") == EVENTS).select(F.col("bucket").alias("key"), F.col("total").alias("n"))
    weights = learn_classes(events.coalesce(4))
    logs = class_shares(weights, np.arange(CLASSES**2)).astype(np.float32)
    sums = answers.where(F.col("kind") == CLASS_TOTALS).groupBy("bucket").agg(F.sum("total").alias("n"), F.sum("size").alias("v"))
    totals = {r.bucket: (r.n, r.v) for r in sums.collect()}
    n, v = (sum(t[i] for t in totals.values()) for i in (0, 1))
    within = np.array([t[0] + SMOOTHING * (t[1] + 1) for t in (totals.get(k, (0, 0)) for k in range(CLASSES))])
    whole = float(np.log10(n + SMOOTHING * (v + 1)))

    def by_class(block: _Block, own: np.ndarray | int) -> np.ndarray:
        of_class = np.maximum(logs[_contexts(block.kind, block.row), block.kind], 1e-12)
        return of_class * (np.maximum(block.words - own, 0) + SMOOTHING) / within[block.kind]

    def learn(table: pa.Table) -> pa.Table:
        block = _Block(table, buckets)
        known = block.training
        # each token is judged by what all others say
        others = [np.maximum(c[:, known] - 1, 0) for c in (block.seen, block.context)]
        trust, used = _learn_trust(by_class(block, 1)[known], *others)
        cells = {"cell": np.arange(trust.size), "weight": (trust * used).ravel(), "used": used.ravel().astype(np.int64)}
        return pa.table(cells)

    def score(table: pa.Table) -> pa.Table:
        block = _Block(table, buckets)
        trust = table.filter(pc.equal(table.column("kind"), TEXTS)).column("trust")[0].values.to_numpy()
        chance, _, _ = _chances(by_class(block, 0), *_evidence(block.seen, block.context), trust.reshape(3, POWERS))
        count = np.bincount(block.row, minlength=block.n)
        words = np.bincount(block.row, weights=np.log10(block.words + SMOOTHING), minlength=block.n)
        return pa.table(
            {
                "doc_id": block.doc_id,
                "n_tokens": count,
                "n_known": np.bincount(block.row, weights=block.words > 0, minlength=block.n).astype(np.int64),
                "train_tokens": np.full(block.n, n, dtype=np.int64),
                "base_score": words - count * whole,
                "score": np.bincount(block.row, weights=np.log10(chance), minlength=block.n),
            }
        )

    # one shuffle brings blocks together for learning and for scoring
    blocks = answers.where(F.col("block").isNotNull()).drop("total").repartition("block")
    cells = blocks.groupBy("block").applyInArrow(learn, "cell long, weight double, used long").groupBy("cell")
    means = cells.agg((F.sum("weight") / F.greatest(F.sum("used"), F.lit(1))).alias("trust"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("cell", "trust"))), lambda c: c["trust"])
    trust = means.agg(in_order.alias("trust")).select(F.lit(TEXTS).alias("kind"), "trust")
    trusted = blocks.join(F.broadcast(trust), "kind", "left")
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return trusted.groupBy("block").applyInArrow(score, schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in ten, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model of those not held out."""
    texts = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = score_texts(texts, ~is_held_out())
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])
