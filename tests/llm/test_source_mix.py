"""Source targets and copies against plain Python on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from starloom.llm import source_mix
from tests.llm.texts import SCHEMA, WORD, rows


def _targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    excess, below = float(sum(sizes.values())), set(order)
    while below and excess > 1e-9:
        whole = sum(weight[s] for s in below)
        for s in below:
            target[s] += excess * weight[s] / whole
        excess = sum(max(0, target[s] - most * sizes[s]) for s in below)
        for s in below:
            target[s] = min(target[s], most * sizes[s])
        below = {s for s in below if target[s] < most * sizes[s]}
    return target


def _check_targets(spark, sizes):
    frame = spark.createDataFrame([(1, s, n) for s, n in sizes.items()], "doc_id long, source string, size long")
    got = {r.source: r for r in source_mix.source_targets(frame).collect()}
    want = _targets(sizes)
    assert got.keys() == want.keys()
    for source, target in want.items():
        assert got[source].source_size == sizes[source]
        assert math.isclose(got[source].target, target, rel_tol=1e-9, abs_tol=1e-6), source


def test_targets_share_the_excess_of_small_sources(spark):
    _check_targets(spark, {"a": 100, "b": 10, "c": 1, "é": 40, "Z": 0, None: 7, "": 1000})
    _check_targets(spark, {"a": 5, "b": 5})
    _check_targets(spark, {f"s{k:03}": 2**k for k in range(40)})
    _check_targets(spark, {"a": 0, None: 0})


def test_sizes_count_words(spark):
    texts = spark.createDataFrame(rows(), SCHEMA).withColumnRenamed("host", "source").repartition(3)
    got = Counter((r.doc_id, r.source, r.size) for r in source_mix.document_sizes(texts).collect())
    assert got == Counter((r[0], r[3], len(WORD.findall(r[1] or ""))) for r in rows())


def test_mix_comes_near_its_targets(spark):
    """Few documents a source, one of them with a fifth of its words."""
    sizes = [(100 * s + k, f"s{s}", 10 + 7 * k if k else 600) for s in range(9) for k in range(25)]
    sizes += [(None, None, 5), (None, None, 0), (7777, "empty", 0)]
    frame = spark.createDataFrame(sizes, "doc_id long, source string, size long").repartition(4)
    got = source_mix.mix_copies(frame, source_mix.source_targets(frame)).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in got) == Counter(sizes)
    taken, target = defaultdict(int), {}
    for r in got:
        rate = r.target / r.source_size if r.source_size else 0
        assert math.floor(rate) <= r.copies <= math.ceil(rate) <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    for source in {s for _, s, _ in sizes if s and s != "empty"}:
        assert abs(taken[source] - target[source]) <= 0.05 * target[source]
    again = source_mix.mix_copies(frame.repartition(2), source_mix.source_targets(frame)).collect()
    assert Counter(got) == Counter(again)


def test_documents_are_repeated(spark):
    texts = spark.createDataFrame([(1, "a b", "x"), (2, "c", "x"), (3, "d", "y")], "doc_id long, text string, _copy string")
    copies = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "doc_id long, copies long")
    got = source_mix.repeat_documents(texts.withColumnRenamed("_copy", "source"), copies).collect()
    assert Counter(r.doc_id for r in got) == {1: 2, 3: 1}


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, source string, size long")
    assert source_mix.mix_copies(nothing, source_mix.source_targets(nothing)).count() == 0
