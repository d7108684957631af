"""Column expressions for reading raw text the way the loads need it.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it runs inside whole-stage codegen, except
``name_key``, which needs Unicode normalisation and uses an Arrow-batched
pandas UDF.
"""

from starloom.functions.text import (
    DECIMAL_TEXT,
    TIMESTAMP_TEXT,
    decimal_float,
    fill_blank,
    format_timestamp,
    hour_bucket,
    is_decimal_text,
    lenient_int,
    name_key,
    parse_wall_clock,
)

__all__ = [
    "DECIMAL_TEXT",
    "TIMESTAMP_TEXT",
    "decimal_float",
    "fill_blank",
    "format_timestamp",
    "hour_bucket",
    "is_decimal_text",
    "lenient_int",
    "name_key",
    "parse_wall_clock",
]
