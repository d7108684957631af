"""People probably recorded twice: names that differ by one typing slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import name_key
from starloom.plans.staff import company_keys
from starloom.plans.tables import read_table
from starloom.sources.tables import stored


def _at_each_place(name: str, last: int, make) -> Column:
    """``make(before, place, after)`` for each place of the text; ``last`` places at its end are left out."""
    n = F.char_length(name)
    places = F.when(n > last, F.sequence(F.lit(1), n - last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: make(F.substr(F.col(name), F.lit(1), i - 1), i, F.substr(F.col(name), i + 1)))


def _slips(people: DataFrame, same: str, other: str) -> DataFrame:
    """Pairs of people with one ``same`` name whose ``other`` names are one slip apart, each pair once.

    A slip is looked up, never searched for. Two names with one character
    replaced are equal but for that place. A name with a character too many
    becomes the other when it is left out, and swapped neighbours become the
    other when swapped back.
    """
    names = people.select(F.col(same).alias("same"), F.col(other).alias("name"))

    gaps = names.select(
        "same", "name", F.explode(_at_each_place("name", 0, lambda a, i, b: F.struct(i.alias("i"), a.alias("a"), b.alias("b")))).alias("gap")
    )
    replaced = (
        gaps.alias("x")
        .join(gaps.alias("y"), ["same", "gap"])
        .where("x.name < y.name")
        .select("same", F.col("x.name").alias("one"), F.col("y.name").alias("two"))
    )

    shorter = F.array_distinct(_at_each_place("name", 0, lambda a, i, b: F.concat(a, b)))
    swapped = _at_each_place(
        "name", 1, lambda a, i, b: F.concat(a, F.substr(b, F.lit(1), F.lit(1)), F.substr("name", i, F.lit(1)), F.substr(b, F.lit(2)))
    )
    # of the two names that swapping turns into each other, the lesser asks
    asked = F.concat(shorter, F.filter(swapped, lambda s: s > F.col("name")))
    moved = names.select("same", F.col("name").alias("one"), F.explode(asked).alias("two")).join(
        names.withColumnRenamed("name", "two"), ["same", "two"]
    )
    pairs = replaced.unionByName(moved)
    return pairs.select(
        *(F.col("same").alias(f"{same}_{side}") for side in "ab"),
        F.least("one", "two").alias(f"{other}_a"),
        F.greatest("one", "two").alias(f"{other}_b"),
    )


def mistyped_names(nested: DataFrame) -> DataFrame:
    """Pairs of people whose names are one slip apart, with their records and shared employers.

    People are told apart by the keys of both names, so case, spacing and
    Unicode form don't matter; records without a first or last name are left
    out. A pair agrees in one name, and in the other one character is added,
    missing or replaced, or two neighbours are swapped. Pairs without a
    shared employer stay, with 0.
    """
    keyed = stored(
        nested.select(
            name_key("firstName").alias("first_name"), name_key("lastName").alias("last_name"), company_keys(F.col("jobs")).alias("keys")
        ).where("first_name != '' AND last_name != ''"),
        "people",
    )
    people = keyed.groupBy("first_name", "last_name").agg(F.count("*").alias("records"))
    employers = keyed.select("first_name", "last_name", F.explode("keys").alias("company")).distinct()
    pairs = _slips(people, "first_name", "last_name").unionByName(_slips(people, "last_name", "first_name"))

    def side(df: DataFrame, s: str) -> DataFrame:
        renamed = {"first_name": f"first_name_{s}", "last_name": f"last_name_{s}", "records": f"records_{s}"}
        return df.withColumnsRenamed(renamed)

    a, b = ["first_name_a", "last_name_a"], ["first_name_b", "last_name_b"]
    shared = (
        pairs.join(side(employers, "a"), a)
        .join(side(employers, "b"), [*b, "company"])
        .groupBy(*a, *b)
        .agg(F.count("*").alias("shared"))
    )
    return (
        pairs.join(side(people, "a"), a)
        .join(side(people, "b"), b)
        .join(shared, [*a, *b], "left")
        .select(*a, *b, "records_a", "records_b", F.coalesce("shared", F.lit(0)).alias("shared_companies"))
    )


def staff_mistyped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mistyped_names`` of all staff records."""
    return mistyped_names(read_table(spark, tables_dir, "staff_nested"))
