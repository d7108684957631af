"""Allow and block rules for web addresses, applied by a sorted sweep over hosts.

A host's labels in reverse order, each followed by a dot, make a key under
which a host and all its subdomains are one interval. Sorting the rules'
interval ends together with the hosts lets one pass carry the stack of rules
around each host. Addresses then try only the rules on their host's stack
against their path. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (host, path prefix, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Addresses that no rule fits.
DEFAULT_VERDICT = "allow"

# Hosts of one top-level domain that are swept in one task.
HOSTS_PER_SWEEP = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for NULL and without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _top(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _breakpoints(rules: DataFrame) -> DataFrame:
    """Keys at which the stack of rules changes, with the stack from there on.

    A rule's host may lie within those of other rules, which are the rules of
    its own suffixes. The stack is theirs and its own from the host's first
    key on, and theirs alone after its last.
    """
    entry = F.struct(
        (F.length("host") + F.length("path")).alias("size"),
        F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict"),
        F.col("path"),
    )
    by_host = rules.groupBy("host").agg(F.collect_set(entry).alias("rules"))
    labels = F.split("host", r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, 1000), "."))
    around = by_host.select(F.col("host").alias("inner"), F.explode(outer).alias("host")).join(by_host, "host")
    stacks = around.groupBy("inner").agg(
        F.flatten(F.collect_list("rules")).alias("within"),
        F.flatten(F.collect_list(F.when(F.col("host") != F.col("inner"), F.col("rules")))).alias("after"),
    )
    key = _key(F.col("inner"))
    past = F.concat(F.expr("left({0}, length({0}) - 1)".format("key")), F.lit("/"))
    return stacks.withColumn("key", key).select(
        _top(F.col("inner")).alias("top"),
        F.explode(
            F.array(
                F.struct(F.col("key"), F.col("within").alias("stack")),
                F.struct(past.alias("key"), F.col("after").alias("stack")),
            )
        ).alias("at"),
    ).select("top", "at.key", "at.stack")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules around each distinct ``host``: an array ``stack``, for hosts that have any."""
    tops = hosts.groupBy(_top(F.col("host")).alias("top")).agg(F.count("*").alias("n"))
    points = (
        _breakpoints(rules)
        .join(tops.select("top", F.floor(F.col("n") / HOSTS_PER_SWEEP).alias("last_part")), "top")
        .select("top", F.explode(F.sequence(F.lit(0).cast("long"), "last_part")).alias("part"), "key", "stack")
        .withColumn("host", F.lit(None).cast("string"))
    )
    keyed = (
        hosts.withColumn("top", _top(F.col("host")))
        .join(tops, "top")
        .select(
            "top",
            F.pmod(F.xxhash64("host"), F.floor(F.col("n") / HOSTS_PER_SWEEP) + 1).alias("part"),
            _key(F.col("host")).alias("key"),
            "host",
        )
    )
    sweep = Window.partitionBy("top", "part").orderBy("key", F.col("host").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = points.unionByName(keyed, allowMissingColumns=True).withColumn(
        "stack", F.last("stack", ignorenulls=True).over(sweep)
    )
    return swept.where(F.col("host").isNotNull() & (F.size("stack") > 0)).select("host", "stack")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the fitting ``rule`` and the ``verdict`` for each address.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path``
    and ``verdict``. A rule fits its host and all subdomains if the address's
    path starts with the rule's. Of several the longest wins, then the one
    with the longer host, then block. Without a rule ``rule`` is NULL and the
    verdict ``allow``. Repeated rows each get their own result.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    stacks = host_rules(parts.select("host").distinct().where(F.col("host") != ""), rules)
    best = F.array_max(F.filter("stack", lambda r: F.startswith("path", r["path"])))
    return parts.join(stacks, "host", "left").withColumn("best", best).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``RULES`` applied to all ``pages``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
