"""Document quality by weak supervision: rules vote, their accuracies are learnt.

Each rule looks at one trait of a text and votes good, bad, or abstains. No
rule decides alone: expectation-maximisation over all documents' votes
estimates how often each rule votes what for good and for bad texts, and a
text's votes then give the probability that it is good. The votes of all
documents are counted by pattern, so that step works on at most 3**rules rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import stored
from starloom.llm.text import (
    WORD_BYTES,
    SliceHashes,
    byte_class,
    repeated,
    row_keys,
    runs,
    sum_by_row,
    text_blocks,
    text_bytes,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

TRAITS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_marks",
    "n_bare_words",
]

_SYMBOL = byte_class(*SYMBOLS.encode())
_MARK = byte_class(*b"!?=_~^@\\{}[]+/")
# small ASCII letters and the first byte of every other character, most of them letters in prose
_SMALL = byte_class(*range(0x61, 0x7B), *range(0xC0, 0x100))
_CAPITAL = byte_class(*range(0x41, 0x5B))
_WORD_START = _SMALL | _CAPITAL | byte_class(*b"0123456789")
_CHARACTER = ~byte_class(*range(0x80, 0xC0))


def _traits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        data, starts = text_bytes(block.column("text"))
        n = block.num_rows

        def per_text(flags: np.ndarray) -> np.ndarray:
            upto = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum(flags, out=upto[1:])
            return np.diff(upto[starts])

        in_word = WORD_BYTES[data]
        begin, end = runs(in_word, starts)
        row = np.searchsorted(starts, begin, side="right") - 1
        hashes = SliceHashes(data)

        # three-word windows that occur again in the same text, and the words they cover
        windows = window_hashes(hashes(begin, end), 3)
        whole = row[: len(windows)] == row[2:]
        again = np.zeros(len(begin) + 2, dtype=bool)
        again[: len(windows)][whole] = repeated(row_keys(windows[whole], row[: len(windows)][whole]))
        covered = again[:-2].copy()
        covered[1:] |= again[: len(begin)][:-1]
        covered[2:] |= again[: len(begin)][:-2]

        # lines that hold a word, and those equal to an earlier one
        line_begin, line_end = runs(data != 0x0A, starts)
        words_before = np.searchsorted(begin, line_begin)
        filled = np.searchsorted(begin, line_end) > words_before
        line_begin, line_end = line_begin[filled], line_end[filled]
        line_row = np.searchsorted(starts, line_begin, side="right") - 1
        _, first = np.unique(row_keys(hashes(line_begin, line_end), line_row), return_index=True)
        n_lines = np.bincount(line_row, minlength=n)

        capitals = per_text(_CAPITAL[data])
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": block.column("doc_id"),
                "n_words": np.bincount(row, minlength=n),
                "word_chars": per_text(in_word & _CHARACTER[data]),
                "n_symbols": per_text(_SYMBOL[data]),
                "n_dup_lines": n_lines - np.bincount(line_row[first], minlength=n),
                "n_repeat_words": sum_by_row(covered, row, n),
                "n_lines": n_lines,
                "n_letters": per_text(_SMALL[data]) + capitals,
                "n_capitals": capitals,
                "n_marks": per_text(_MARK[data]),
                "n_bare_words": sum_by_row(~_WORD_START[data[begin]], row, n),
            }
        )


def text_traits(texts: DataFrame) -> DataFrame:
    """``doc_id`` and the counts in ``TRAITS`` for each whole text; NULL and empty texts have zeros."""
    ids = F.col("doc_id").cast("long").alias("doc_id")
    return texts.select(ids, "text").mapInArrow(_traits, "doc_id long, " + ", ".join(f"{t} long" for t in TRAITS))


def _vote(value: Column, good: tuple[float, float], bad_below: float, bad_above: float) -> Column:
    """1 within ``good``, 0 outside the bad limits, nothing in between."""
    return (
        F.when((value < bad_below) | (value > bad_above), 0).when(value.between(*good), 1).otherwise(2)
    )


def quality_votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``text_traits``: 0 bad, 1 good, 2 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_letters"), F.lit(1))
    return {
        "symbols": _vote(F.col("n_symbols") / words, (0, 0.05), 0, 0.3),
        "capitals": _vote(F.col("n_capitals") / letters, (0.0, 0.12), 0, 0.4),
        "marks": _vote(F.col("n_marks") / words, (0, 0.05), 0, 0.3),
        "bare_words": _vote(F.col("n_bare_words") / words, (0, 0.05), 0, 0.2),
        "repeated_lines": _vote(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), (0, 0.05), 0, 0.25),
        "repeated_words": _vote(F.col("n_repeat_words") / words, (0, 0.1), 0, 0.3),
        "word_length": _vote(F.col("word_chars") / words, (3.5, 8.0), 2.5, 10.0),
        "letters": _vote(F.col("n_letters") / F.greatest(F.col("word_chars"), F.lit(1)), (0.75, 1.0), 0.6, 1.0),
    }


# What a rule is taken to vote before any text is seen: P(vote) of bad, good, abstain,
# for a bad text and for a good one. Every rule spares good texts; most miss some bad ones.
EXPECTED_VOTES = np.array([[0.30, 0.60, 0.10], [0.002, 0.90, 0.098]])

# Weight of that expectation against the votes of all texts.
EXPECTED_SHARE = 0.02


def learn_votes(votes: np.ndarray, weights: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray]:
    """Share of good texts, and P(vote | quality) as [rule, quality, vote].

    ``votes`` has a row for each pattern that occurs and ``weights`` the
    number of texts with it. Rules are taken to err independently of each
    other. The expected votes start the estimate and keep "good" from
    changing places with "bad". Rounds end when the estimates stand still.
    """
    rules = range(votes.shape[1])
    prior, table = 0.8, np.repeat(EXPECTED_VOTES[None], votes.shape[1], axis=0)
    held = 1 + EXPECTED_SHARE * weights.sum()
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + sum(np.log(table[k, 1, votes[:, k]] / table[k, 0, votes[:, k]]) for k in rules)
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        sides = np.stack([weights * (1 - good), weights * good])
        prior = (sides[1].sum() + 0.8) / (weights.sum() + 1)
        before, table = table, held * np.repeat(EXPECTED_VOTES[None], votes.shape[1], axis=0)
        for v in range(3):
            table[:, :, v] += (votes == v).T.astype(float) @ sides.T
        table /= table.sum(axis=2, keepdims=True)
        if np.abs(table - before).max() < 1e-7:
            break
    return prior, table


def judge_quality(traits: DataFrame) -> DataFrame:
    """``traits`` with ``base_failed``, the probability ``quality`` and the verdict ``kept``.

    ``traits`` is read twice and should be a stored table. Texts under 50
    words or with over half of their words in repeated phrases fail the base
    test and are not kept whatever the votes say. An empty table gives none.
    """
    votes = quality_votes()
    patterns = traits.groupBy(*[v.alias(k) for k, v in votes.items()]).agg(F.count("*").alias("n")).collect()
    counts = np.array([list(r) for r in patterns], dtype=np.int64).reshape(-1, len(votes) + 1)
    prior, table = learn_votes(counts[:, :-1], counts[:, -1].astype(float))
    odds = F.lit(float(np.log(prior / (1 - prior))))
    for (_, vote), shares in zip(votes.items(), table):
        weight = [float(x) for x in np.log(shares[1] / shares[0])]
        odds = odds + F.when(vote == 0, weight[0]).when(vote == 1, weight[1]).otherwise(weight[2])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    judged = traits.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traits and verdicts of all ``documents``."""
    texts = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(stored(text_traits(texts), "text-traits"))
