"""Star-schema joins: surrogate-key lookups, key-list joins, key audits.

Fact tables are large and dimensions are mostly small. The joins carry no
hints: Spark knows the size in bytes of both sides from its statistics, ships
a dimension within ``spark.sql.autoBroadcastJoinThreshold`` to every task, and
joins a larger one with a shuffle, which adaptive execution may still change
for a broadcast once the real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    surrogate: str,
    as_name: str,
    how: str = "inner",
) -> DataFrame:
    """Add column ``as_name``: the dimension's surrogate key for ``fact_key``.

    An inner lookup drops fact rows without a match and repeats a row once per
    matching dimension row, as a warehouse join does; ``how="left"`` keeps the
    misses with a NULL key. The dimension's natural key is not kept. Call once
    per role to join the same dimension under several names.
    """
    keyed = dim.select(F.col(dim_key).alias(f"__{as_name}_key"), F.col(surrogate).alias(as_name))
    joined = fact.join(keyed, fact[fact_key] == keyed[f"__{as_name}_key"], how)
    return joined.drop(f"__{as_name}_key")


def join_on(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on paired key lists, keeping the columns of both sides."""
    if len(left_keys) != len(right_keys):
        raise ValueError("key lists differ in length")
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in zip(left_keys, right_keys)]
    return l.join(r, cond, how)


def find_orphans(
    fact: DataFrame,
    relations: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Fact key values that have no dimension row, per declared relation.

    ``relations`` holds ``(fact column, dimension, dimension key)``. One pass
    over the fact counts the values of all key columns, combined before the
    shuffle, so the anti-join only sees distinct keys, whatever the fact's
    size. NULL keys are never orphans. Output: ``fk_column``, ``key_value``
    (int) and ``rows``.
    """
    values = [F.struct(F.lit(c).alias("fk_column"), F.col(c).cast("long").alias("key_value")) for c, _, _ in relations]
    counts = (
        fact.select(F.inline(F.array(*values)))
        .where("key_value IS NOT NULL")
        .groupBy("fk_column", "key_value")
        .agg(F.count("*").alias("rows"))
    )
    keys = [d.select(F.lit(c).alias("fk_column"), F.col(k).cast("long").alias("key_value")) for c, d, k in relations]
    orphans = counts.join(reduce(DataFrame.unionByName, keys), ["fk_column", "key_value"], "left_anti")
    return orphans.select("fk_column", F.col("key_value").cast("int").alias("key_value"), "rows")
