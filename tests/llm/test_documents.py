"""Document operators against brute-force versions on small texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import (
    decontamination,
    language_model,
    quality_rules,
    repeated_passages,
    sequence_packing,
    shingle_join,
    token_counts,
)
from tests.llm.texts import SCHEMA, WORD, prose, rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(path):
    whole = Tokenizer.from_file(path)
    return [(r[0], [*whole.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in rows()]


def test_packing_restores_every_token(docs, nothing, tokenizer):
    got = sequence_packing.pack_texts(docs, tokenizer).collect()
    want = Counter()
    for doc_id, ids in _ids(tokenizer):
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
            want[doc_id, piece, start, len(part), tuple(part), crc] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, tuple(r.ids), r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert sequence_packing.pack_texts(nothing, tokenizer).count() == 0


@pytest.mark.parametrize("sizes", [[10], [6, 4, 5, 5, 3, 7], [9, 9, 1, 1, 2], [4] * 7 + [3] * 5, [10, 8, 7, 6, 3, 3, 2, 2, 1]])
def test_packing_plan_is_optimal_on_small_instances(sizes):
    plan = sequence_packing.packing_plan(Counter(sizes), 10)
    packed = Counter()
    for used, n in plan:
        assert sum(size * times for size, times in used) <= 10
        for size, times in used:
            packed[size] += n * times
    assert packed == Counter(sizes)

    def fewest(left, rooms):
        if not left:
            return len(rooms)
        options = [fewest(left[1:], [*rooms, 10 - left[0]])]
        options += [
            fewest(left[1:], [*rooms[:k], r - left[0], *rooms[k + 1 :]]) for k, r in enumerate(rooms) if r >= left[0]
        ]
        return min(options)

    assert sum(n for _, n in plan) == fewest(sorted(sizes, reverse=True), [])


def test_context_limits(docs, nothing, tokenizer):
    lengths = [len(ids) - 1 for _, ids in _ids(tokenizer)]
    got = token_counts.context_limits(token_counts.length_histogram(docs, tokenizer)).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(lengths))
    for r in got:
        within = [n for n in lengths if n <= r.n_tokens]
        assert (r.n_docs, r.docs_within, r.tokens_within) == (lengths.count(r.n_tokens), len(within), sum(within))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert math.isclose(r.share_within, len(within) / len(lengths))
    assert token_counts.context_limits(token_counts.length_histogram(nothing, tokenizer)).count() == 0


def test_text_traits(docs):
    want = Counter()
    for doc_id, text, *_ in rows():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)] += 1
    got = quality_rules.text_traits(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want


def test_quality_votes_find_junk(spark, nothing):
    """Made-up junk: every word decorated with symbols, or shouted."""
    texts = [prose(k, 80) for k in range(60)]
    texts += [re.sub(r"(\w)(?=\s)", r"\1***", prose(k, 80)).upper() for k in range(6)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(quality_rules.text_traits(frame)).collect()}
    assert got == {k: k < 60 for k in range(66)}
    assert quality_rules.judge_quality(quality_rules.text_traits(nothing)).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    texts = [r[1] for r in rows()]
    items = [(1, texts[4]), (2, "Intro words. " + " ".join(texts[9].split(" ")[5:30])), (2, "One two"), (None, "ab" * 900)]
    items += [(5, None), (6, " ,. "), (7, prose(999, 30)), (8, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    strings = defaultdict(set)
    for item, text in items:
        words = find((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            strings[tuple(words[k : k + size])].add("" if item is None else str(item))
    want = []
    for doc_id, text, *_ in rows():
        words = find((text or "").translate(LOWER))
        hits, found = set(), set()
        for size in {len(s) for s in strings}:
            for k in range(len(words) - size + 1):
                ids = strings.get(tuple(words[k : k + size]))
                if ids:
                    hits |= set(range(k, k + size))
                    found |= ids
        want.append((doc_id, len(words), sorted(hits), sorted(found)))
    for per_pass in (decontamination.ITEMS_PER_PASS, 3):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
            got = decontamination.find_benchmark_passages(docs, benchmark).collect()
        assert sorted((r.doc_id, r.n_words, list(r.hits), list(r["items"])) for r in got) == sorted(want)
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0


@pytest.mark.parametrize("shard", [repeated_passages.SLICES_PER_SHARD, 3])
def test_repeated_passages(spark, docs, nothing, shard, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICES_PER_SHARD", shard)
    texts = [(r[0], (r[1] or "").encode()) for r in rows()]
    counts = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    want = {}
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if counts[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        if any(gone):
            kept = bytes(b for b, g in zip(text, gone) if not g)
            want[doc_id] = (sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = repeated_passages.cut_repeats(repeated_passages.identified(docs)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert repeated_passages.cut_repeats(repeated_passages.identified(nothing)).count() == 0


@pytest.mark.parametrize("limits", [(4000, 250), (4, 2)])
def test_near_duplicates(spark, nothing, limits, monkeypatch):
    monkeypatch.setattr(shingle_join, "BUCKET_TEXTS", limits[0])
    monkeypatch.setattr(shingle_join, "GROUP_TEXTS", limits[1])
    base = prose(7, 150).split()
    near = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 140, 12)]
    table = rows() + [(100 + k, t, None, None) for k, t in enumerate(near)]
    words = {k: tuple(WORD.findall(r[1] or "")) for k, r in enumerate(table)}
    sets = {k: {w[i : i + 5] for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    group = {k: k for k in words}
    links = defaultdict(set)
    for a in words:
        for b in words:
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
                if words[a] != words[b]:
                    links[a].add(words[b])
    least = defaultdict(lambda: 10**9)
    for k, g in group.items():
        least[g] = min(least[g], table[k][0])
    copies = Counter(w for w in words.values() if w)
    want = sorted((table[k][0], least[group[k]], len(links[k]), copies.get(words[k], 1)) for k in words)
    got = shingle_join.near_duplicates(spark.createDataFrame(table, SCHEMA)).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links, r.n_copies) for r in got) == want


def test_near_duplicates_of_nothing(nothing):
    assert shingle_join.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("bucket_tokens", [language_model.BUCKET_TOKENS, 400])
def test_language_model(spark, docs, bucket_tokens, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    tokens = [(r[0], [*WORD.findall((r[1] or "").translate(LOWER)), None]) for r in rows()]
    seen = Counter(t for doc_id, own in tokens if doc_id % 5 for t in own)
    n, v = sum(seen.values()), len(seen)
    want = sorted(
        (doc_id, len(own), sum(t in seen for t in own), sum(math.log10((seen[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))
        for doc_id, own in tokens
    )
    got = language_model.score_texts(docs, F.expr("doc_id % 5 != 0")).collect()
    for r, w in zip(sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got), want):
        assert r[:3] == w[:3] and math.isclose(r[3], w[3], rel_tol=1e-9)
    held = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_heeds_the_words_before(spark):
    pick = random.Random(4)
    follows = {"red": "house", "old": "river", "big": "table"}
    training = [" ".join(f"{a} {follows[a]}" for a in pick.choices(list(follows), k=40)) for _ in range(50)]
    asked = ["red house", "old house", "red so house", "red house red house"]
    texts = spark.createDataFrame([(k, t) for k, t in enumerate(asked + training)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(texts, F.col("doc_id") >= len(asked)).collect()}
    assert score[0] > score[1] + 1
    assert score[3] - score[0] > math.log10(1 / 3) - 0.3


def test_language_model_learns_trust_from_every_block_of_text(spark, monkeypatch, tmp_path):
    learn = language_model._learn_trust

    def noted(*block):
        (tmp_path / uuid.uuid4().hex).touch()
        return learn(*block)

    monkeypatch.setattr(language_model, "_learn_trust", noted)
    texts = spark.range(40).selectExpr("id AS doc_id", "concat('some words of text ', id) AS text").repartition(20, "doc_id")
    blocks = texts.select(F.spark_partition_id()).distinct().count()
    assert language_model.score_texts(texts, F.lit(True)).count() == 40
    assert len(list(tmp_path.iterdir())) >= blocks > 16


def test_language_model_without_texts(nothing, docs):
    assert language_model.score_texts(docs, F.lit(False)).where("n_known = 0").count() == len(rows())
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0
