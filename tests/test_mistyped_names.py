"""Pairs of mistyped names against a comparison of every two people."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starloom.functions.text import key_text
from starloom.plans.mistyped_names import mistyped_names

SCHEMA = "firstName string, lastName string, jobs array<struct<title:string,company:string>>"

# People made up for the test.
PEOPLE = [
    ("Anna", "Berg", [("x", "Acme"), ("y", "Bolt"), None]),
    ("anna ", "BERG", [("x", "acme")]),
    ("Ana", "Berg", [("x", "Acme"), ("z", "Bolt"), ("z", " ")]),
    ("Nana", "Berg", None),
    ("Anan", "Berg", []),
    ("Anna", "Breg", [("x", "Bolt"), ("x", "Bolt")]),
    ("Anna", "Bérg", [("x", None)]),
    ("Anna", "Bérg", None),
    ("Ana", "Breg", None),
    ("Anna", "🙂erg", None),
    ("A", "Li", None),
    ("B", "Li", None),
    ("Ab", "Li", None),
    ("Ba", "Li", None),
    ("", "Li", None),
    (None, "Berg", None),
    ("Anna", " ", None),
]


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(records) -> list[tuple]:
    count, employers = Counter(), defaultdict(set)
    for first, last, jobs in records:
        person = (key_text(first), key_text(last))
        if all(person):
            count[person] += 1
            employers[person] |= {key_text(j[1]) for j in jobs or [] if j and key_text(j[1])}
    return [
        (*a, *b, count[a], count[b], len(employers[a] & employers[b]))
        for a, b in combinations(sorted(count), 2)
        if (a[0] == b[0] and one_slip(a[1], b[1])) or (a[1] == b[1] and one_slip(a[0], b[0]))
    ]


def test_made_up_people(spark):
    want = expected(PEOPLE)
    assert len(want) > 10
    assert sorted(map(tuple, mistyped_names(spark.createDataFrame(PEOPLE, SCHEMA)).collect())) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_staff_records(spark, data_dir, folder):
    nested = spark.read.parquet(f"{data_dir}/{folder}/staff_nested.parquet")
    assert sorted(map(tuple, mistyped_names(nested).collect())) == expected(map(tuple, nested.collect()))


def test_no_people(spark):
    assert mistyped_names(spark.createDataFrame([], SCHEMA)).count() == 0
