"""Find licence notices in documents by the Dice coefficient of word bigrams.

Every line and every paragraph is normalised and compared with the licence
templates. Two sets can reach a Dice coefficient only if their sizes are
close, so most passages are ruled out by their number of words alone. Notices
among other words are found by windows that slide over the whole text.
Everything is DataFrame functions on one row at a time; only hits are grouped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.license_templates import LICENSE_TEMPLATES, WITH_FURTHER_CLAUSE

LEAST_DICE = 0.8


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Pairs of neighbouring words in order; one word makes none."""
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(words) > 1, pairs).otherwise(F.array().cast("array<string>"))


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(_pairs(words))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once, however often later steps use it."""
    return df.select("doc_id", F.explode(F.array(value)).alias(name))


def template_table(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Licence and distinct bigrams of each template, normalised as documents are."""
    rows = spark.createDataFrame(list(templates), "license string, text string")
    return [tuple(r) for r in rows.select("license", _bigrams(_words(F.col("text")))).collect()]


def _telling_words(table: Sequence[tuple[str, list[str]]], reach: float) -> list[str]:
    """Words of which every text with a notice close enough to a template has one.

    Such a notice has at least ``1 / reach`` of the template's bigrams, so
    words that stand in more than the others cannot all be missing.
    """
    chosen: set[str] = set()
    for _, pairs in table:
        left = [p.split(" ") for p in pairs if chosen.isdisjoint(p.split(" "))]
        while len(left) >= len(pairs) / reach:
            counts = Counter(w for p in left for w in p)
            word = max(counts, key=lambda w: (len(w) > 4, counts[w], len(w), w))
            chosen.add(word)
            left = [p for p in left if word not in p]
    return sorted(chosen)


def _notices_within(texts: DataFrame, table: Sequence[tuple[str, list[str]]], known: Column, least: float) -> DataFrame:
    """Notices anywhere in a text: ``doc_id`` and ``best`` with ``dice`` and ``license``.

    A window as long as the template starts at each of the template's bigrams
    in the text. Of windows that overlap, the closest to its template counts.
    """
    reach = (2 - least) / least
    lower = _once(texts, "lower", F.lower("text"))
    some = reduce(or_, [F.contains("lower", F.lit(word)) for word in _telling_words(table, reach)])
    pairs = _once(lower.where(some), "pairs", _pairs(_words(F.col("lower"))))
    pairs = pairs.select("doc_id", "pairs", F.explode(F.array(F.array_distinct("pairs"))).alias("distinct"))
    enough = F.filter(known, lambda t: F.size(F.array_intersect("distinct", t["bigrams"])) * reach >= F.size(t["bigrams"]))
    likely = pairs.select("doc_id", "pairs", F.explode(F.array(enough)).alias("likely")).where(F.size("likely") > 0)

    def windows(t: Column) -> Column:
        size = F.size(t["bigrams"])
        places = F.filter(F.sequence(F.lit(1), F.size("pairs")), lambda k: F.array_contains(t["bigrams"], F.get("pairs", k - 1)))

        def scored(k: Column) -> Column:
            window = F.array_distinct(F.slice("pairs", k, size))
            dice = 2 * F.size(F.array_intersect(window, t["bigrams"])) / (F.size(window) + size)
            return F.struct((-dice).alias("order"), (-size).alias("size"), k.alias("start"), t["license"].alias("license"))

        return F.filter(F.transform(places, scored), lambda w: w["order"] <= -least)

    found = likely.select("doc_id", F.explode(F.array(F.array_sort(F.flatten(F.transform("likely", windows))))).alias("found"))

    def add(kept: Column, w: Column) -> Column:
        # sizes are negative, for the order
        overlaps = F.exists(kept, lambda k: (k["start"] < w["start"] - w["size"]) & (w["start"] < k["start"] - k["size"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(w)))

    kept = F.aggregate("found", F.slice("found", 1, 0), add)
    return found.select("doc_id", F.explode(kept).alias("w")).select(
        "doc_id", F.struct((-F.col("w.order")).alias("dice"), F.col("w.license").alias("license")).alias("best")
    )


def scan_licenses(
    texts: DataFrame, templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES, least: float = LEAST_DICE
) -> DataFrame:
    """Licences named in each text: ``doc_id``, ``license``, best ``dice`` and ``n_passages``.

    A passage is a line, or a paragraph of several lines between blank lines.
    It counts for the template it resembles most, if their Dice coefficient
    is at least ``least``. Licences that no passage names are also looked for
    among other words, where each notice counts as a passage. Texts that are NULL, empty or without a notice
    give no row; rows that share a ``doc_id`` are reported together.
    """
    table = template_table(texts.sparkSession, templates)
    known = F.array(
        *[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("bigrams")) for name, pairs in table]
    )
    # 2 |A and B| / (|A| + |B|) is at most 2 min / (|A| + |B|)
    reach = (2 - least) / least
    sizes = [len(pairs) for _, pairs in table]
    # repeated pairs make a passage longer than its set, so only the lower bound holds for words
    least_words = int(min(sizes) / reach) + 1
    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    passages = texts.select("doc_id", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("passage"))
    words = _once(passages, "words", _words(F.col("passage"))).where(F.size("words") >= least_words)
    bigrams = _once(words, "bigrams", _bigrams(F.col("words"))).where(
        F.size("bigrams").between(min(sizes) / reach, max(sizes) * reach)
    )

    def scored(t: Column) -> Column:
        both = F.size(F.array_intersect("bigrams", t["bigrams"]))
        return F.struct((2 * both / (F.size("bigrams") + F.size(t["bigrams"]))).alias("dice"), t["license"].alias("license"))

    def close(t: Column) -> Column:
        return (F.size(t["bigrams"]) <= F.size("bigrams") * reach) & (F.size("bigrams") <= F.size(t["bigrams"]) * reach)

    best = F.array_max(F.transform(F.filter(known, close), scored))
    whole = _once(bigrams, "best", best).where(F.col("best.dice") >= least).withColumn("whole", F.lit(True))
    within = _notices_within(texts, table, known, least).withColumn("whole", F.lit(False))
    dice, is_whole = F.col("best.dice"), F.col("whole")
    licenses = (
        whole.unionByName(within)
        .groupBy("doc_id", F.col("best.license").alias("license"))
        .agg(
            F.coalesce(F.max(F.when(is_whole, dice)), F.max(dice)).alias("dice"),
            F.coalesce(F.nullif(F.count_if(is_whole), F.lit(0)), F.count("*")).alias("n_passages"),
        )
    )
    for name, further in WITH_FURTHER_CLAUSE.items():
        has_further = F.max(F.col("license") == further).over(Window.partitionBy("doc_id"))
        licenses = licenses.withColumn("further", has_further).where((F.col("license") != name) | ~F.col("further")).drop("further")
    return licenses


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
