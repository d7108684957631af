"""Staff records: nested person records with job lists, and the JSON files they land in.

Queries take ``(spark, tables_dir)``. ``staff_nested`` holds records already
read with the declared schema; ``staff_json_files`` holds whole landed files
(``path``, ``body``, ``landed_at``) whose bodies are comma-separated JSON
objects without brackets.

Company and title keys use ``name_key``: Unicode NFC, trimmed, inner white
space collapsed, lower-cased. Per-record job lists are reduced inside each
row with Spark's higher-order functions before anything is shuffled, so one
company holding a large share of all jobs only ever meets pre-aggregated
counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starloom.functions.text import key_text, name_key
from starloom.operators.nested import (
    field_value,
    json_type,
    parse_document,
    parse_lines,
    parse_object_sequence,
    relationalize,
    table_sizes,
    typed_value,
)
from starloom.plans.tables import read_table
from starloom.sources.tables import append_by_name, create_table_if_missing, new_database, stored

# The declared schema of a staff record.
STAFF_SCHEMA = StructType(
    [
        StructField("firstName", StringType()),
        StructField("lastName", StringType()),
        StructField(
            "jobs",
            ArrayType(StructType([StructField("title", StringType()), StructField("company", StringType())])),
        ),
    ]
)


def _nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_nested")


# -- normalising into root and root_jobs ---------------------------------------


def staff_root_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root table of the normalised records: ``_id``, firstName, lastName."""
    return relationalize(_nested(spark, tables_dir))["root"]


def staff_jobs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child table ``root_jobs``: one row per jobs element, linked to its record."""
    return relationalize(_nested(spark, tables_dir))["root_jobs"]


def staff_table_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables normalising produces, with their row counts."""
    return table_sizes(relationalize(_nested(spark, tables_dir)))


def write_linked_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """Write ``root`` and ``root_jobs``, linked by their ids, to a new database and return its name."""
    db = new_database(spark, "staff")
    for name in ("root", "root_jobs"):
        tables[name].write.saveAsTable(f"{db}.{name}")
    return db


def rejoin(spark: SparkSession, db: str) -> DataFrame:
    """Each root row with its job rows (NULL job columns when it has none)."""
    root, jobs = spark.table(f"{db}.root"), spark.table(f"{db}.root_jobs")
    joined = root.join(jobs, root["_id"] == jobs["_parent_id"], "left")
    return joined.select("firstName", "lastName", F.col("_pos").alias("pos"), "title", "company")


def staff_nested_relationalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise staff records into stored root and root_jobs tables, then rejoin them."""
    return rejoin(spark, write_linked_tables(spark, relationalize(_nested(spark, tables_dir))))


# -- JSON files ------------------------------------------------------------------


def _declared_fields(parsed: DataFrame, schema: StructType) -> DataFrame:
    """One row per parsed object: path, obj_pos and the declared fields.

    Fields outside ``schema`` are ignored; a value of the wrong JSON type is NULL.
    """
    # the outer form, since Spark parses every file twice to skip empty lists before the plain one
    objs = parsed.select("path", F.posexplode_outer("_objects").alias("obj_pos", "_obj")).where("obj_pos IS NOT NULL")
    return objs.select(
        "path", "obj_pos", *[typed_value(F.col("_obj"), f.name, f.dataType).alias(f.name) for f in schema.fields]
    )


def file_objects(files: DataFrame, schema: StructType = STAFF_SCHEMA) -> DataFrame:
    """One row per object of every valid file of comma-separated objects."""
    return _declared_fields(parse_object_sequence(files), schema)


def bad_files(files: DataFrame) -> DataFrame:
    """Files whose body is not a sequence of comma-separated JSON objects."""
    return parse_object_sequence(files).where(F.col("_objects").isNull()).select("path", "landed_at")


def document_objects(files: DataFrame, schema: StructType = STAFF_SCHEMA) -> DataFrame:
    """One row per object of every valid file that holds one document, an object or an array."""
    return _declared_fields(parse_document(files), schema)


def bad_documents(files: DataFrame) -> DataFrame:
    """Files whose body is not one JSON object or one array of only objects."""
    return parse_document(files).where(F.col("_objects").isNull()).select("path", "landed_at")


def load_staff_lines(lines: DataFrame, table: str, broken_table: str, schema: StructType = STAFF_SCHEMA) -> None:
    """Append the records of JSON Lines to ``table`` and lines that are no JSON object to ``broken_table``.

    ``lines`` holds the ``path`` of each ``line``'s file. Fields outside
    ``schema`` are ignored, and a value of the wrong JSON type is NULL, so a
    broken line changes no other row and does not stop the load. Both tables
    are created if missing.
    """
    spark = lines.sparkSession
    fields = [typed_value(F.col("_object"), f.name, f.dataType).alias(f.name) for f in schema.fields]
    broken = F.when(F.col("_object").isNull(), F.col("line")).alias("bad_line")
    parsed = stored(parse_lines(lines).select("path", *fields, broken), "staff-lines")
    columns = [("path", "string"), *((f.name, f.dataType.simpleString()) for f in schema.fields)]
    create_table_if_missing(spark, table, columns)
    create_table_if_missing(spark, broken_table, [("path", "string"), ("bad_line", "string")])
    append_by_name(parsed.where("bad_line IS NULL").drop("bad_line"), table)
    append_by_name(parsed.where("bad_line IS NOT NULL").select("path", "bad_line"), broken_table)


def staff_json_sequence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object of every valid landed staff file, with its position."""
    return file_objects(read_table(spark, tables_dir, "staff_json_files"))


def staff_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed staff files that cannot be parsed, for quarantine."""
    return bad_files(read_table(spark, tables_dir, "staff_json_files"))


def staff_json_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each top-level field appears with each JSON type in valid files."""
    files = read_table(spark, tables_dir, "staff_json_files")
    objs = parse_object_sequence(files).select(F.explode("_objects").alias("o"))
    fields = objs.select("o", F.explode(F.array_distinct(F.map_keys("o"))).alias("field"))
    value = field_value(F.col("o"), F.col("field"))
    return fields.groupBy("field", json_type(value).alias("json_type")).agg(F.count(F.lit(1)).alias("objects"))


def relationalize_files(files: DataFrame) -> dict[str, DataFrame]:
    """Normalise landed staff files: ``root`` and ``root_jobs``, plus ``rejected`` files.

    A record's id is its file path and position, unique and stable without
    any materialisation.
    """
    objs = file_objects(files).withColumn("_key", F.concat_ws("#", "path", F.col("obj_pos").cast("string")))
    tables = relationalize(objs.drop("path", "obj_pos"), key="_key")
    tables["rejected"] = bad_files(files)
    return tables


def staff_json_relationalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise landed staff files into stored root and root_jobs tables, then rejoin."""
    tables = relationalize_files(read_table(spark, tables_dir, "staff_json_files"))
    db = write_linked_tables(spark, tables)
    tables["rejected"].write.saveAsTable(f"{db}.rejected_files")
    return rejoin(spark, db)


# -- record-level checks -------------------------------------------------------


def staff_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that repeat exactly, job lists included, with their number of copies."""
    nested = _nested(spark, tables_dir)
    return (
        nested.groupBy("firstName", "lastName", "jobs")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def staff_people_without_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no usable job: a missing list, an empty one, or only NULLs."""
    jobs = F.col("jobs")
    state = (
        F.when(jobs.isNull(), "null")
        .when(F.size(jobs) == 0, "empty")
        .when(F.forall(jobs, lambda j: j.isNull()), "only_null")
    )
    return _nested(spark, tables_dir).select("firstName", "lastName", state.alias("jobs_state")).where(
        F.col("jobs_state").isNotNull()
    )


# -- company and title keys ------------------------------------------------------


def _keys_of(texts: pd.Series) -> pd.Series:
    def keys(values):
        if values is None:
            return None
        return [key_text(v) for v in values if v is not None and v.strip() != ""]

    return texts.map(keys)


@F.pandas_udf(ArrayType(StringType()))
def _name_keys(texts: pd.Series) -> pd.Series:
    return _keys_of(texts)


def company_keys(jobs: Column) -> Column:
    """Company keys of a job list in array order, skipping NULL or blank companies."""
    companies = F.transform(F.filter(jobs, lambda j: j.isNotNull()), lambda j: j["company"])
    return _name_keys(companies)


def staff_jobs_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and records per company key (spelling variants counted as one company).

    Each record's keys are reduced in the row first: one row per distinct key
    with that record's number of jobs there, so the shuffle carries at most
    one row per record and company.
    """
    keyed = _nested(spark, tables_dir).select(company_keys(F.col("jobs")).alias("keys"))
    per_record = keyed.select(
        F.explode(F.array_distinct("keys")).alias("company_key"), "keys"
    ).select("company_key", F.size(F.filter("keys", lambda k: k == F.col("company_key"))).alias("n"))
    return per_record.groupBy("company_key").agg(F.sum("n").cast("bigint").alias("jobs"), F.count(F.lit(1)).alias("records"))


def staff_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job titles grouped by key, with the number of raw spellings and of jobs."""
    titles = (
        _nested(spark, tables_dir)
        .select(F.explode(F.filter("jobs", lambda j: j.isNotNull())).alias("j"))
        .select(F.col("j.title").alias("title"))
        .where(F.col("title").isNotNull() & F.col("title").rlike(r"\S"))
    )
    per_spelling = titles.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy(name_key("title").alias("title_key")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("jobs")
    )


def company_transitions(nested: DataFrame) -> DataFrame:
    """Moves between adjacent companies of each record's job list, counted."""
    keys = nested.select(company_keys(F.col("jobs")).alias("k"))
    pairs = keys.where(F.size("k") >= 2).select(
        F.explode(F.arrays_zip(F.slice("k", 1, F.size("k") - 1), F.slice("k", 2, F.size("k") - 1))).alias("p")
    )
    return pairs.groupBy(F.col("p")["0"].alias("from_company"), F.col("p")["1"].alias("to_company")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def staff_company_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of moves from one company to the next in each person's job list."""
    return company_transitions(_nested(spark, tables_dir))


def approx_distinct_people_per_company(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people (by name keys) who held a job at each company.

    HyperLogLog++ per company; repeated records and spelling variants of a
    name count once.
    """
    nested = _nested(spark, tables_dir)
    people = nested.select(
        name_key("firstName").alias("fk"), name_key("lastName").alias("lk"), company_keys(F.col("jobs")).alias("keys")
    ).select("fk", "lk", F.explode(F.array_distinct("keys")).alias("company_key"))
    return people.groupBy("company_key").agg(
        F.approx_count_distinct(F.struct("fk", "lk"), rsd).cast("bigint").alias("people")
    )


# -- DuckDB statements ----------------------------------------------------------


def sql_name_key(expr: str) -> str:
    """DuckDB expression: the name key of text ``expr``."""
    return rf"lower(trim(regexp_replace(nfc_normalize({expr}), '\s+', ' ', 'g')))"


_SQL_JOBS = r"""(SELECT row_number() OVER () AS rid, unnest(list_filter(jobs, lambda j: j IS NOT NULL
    AND j.company IS NOT NULL AND regexp_matches(j.company, '\S'))) AS j FROM staff_nested)"""

STAFF_JOBS_BY_COMPANY_SQL = f"""
SELECT {sql_name_key('j.company')} AS company_key, count(*)::BIGINT AS jobs, count(DISTINCT rid)::BIGINT AS records
FROM {_SQL_JOBS} t GROUP BY 1"""

STAFF_TITLE_VARIANTS_SQL = rf"""
SELECT {sql_name_key('title')} AS title_key, count(DISTINCT title)::BIGINT AS variants, count(*)::BIGINT AS jobs
FROM (SELECT unnest(list_filter(jobs, lambda j: j IS NOT NULL)).title AS title FROM staff_nested) t
WHERE title IS NOT NULL AND regexp_matches(title, '\S') GROUP BY 1"""

STAFF_COMPANY_TRANSITIONS_SQL = rf"""
WITH k AS (SELECT list_transform(list_filter(jobs, lambda j: j IS NOT NULL AND j.company IS NOT NULL
             AND regexp_matches(j.company, '\S')), lambda j: {sql_name_key('j.company')}) AS k FROM staff_nested),
p AS (SELECT k[i] AS from_company, k[i + 1] AS to_company FROM (SELECT k, unnest(range(1, len(k))) AS i FROM k) t)
SELECT from_company, to_company, count(*)::BIGINT AS transitions FROM p GROUP BY 1, 2"""

STAFF_PEOPLE_WITHOUT_JOBS_SQL = """
SELECT firstName, lastName, CASE WHEN jobs IS NULL THEN 'null' WHEN len(jobs) = 0 THEN 'empty' ELSE 'only_null' END AS jobs_state
FROM staff_nested WHERE jobs IS NULL OR len(list_filter(jobs, lambda j: j IS NOT NULL)) = 0"""

STAFF_TABLE_LISTING_SQL = """
SELECT 'root' AS table_name, count(*)::BIGINT AS rows FROM staff_nested
UNION ALL SELECT 'root_jobs', coalesce(sum(len(jobs)), 0)::BIGINT FROM staff_nested"""
