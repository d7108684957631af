"""Conforming raw columns to a target table: mappings, defaults, filters.

These are plain ``DataFrame -> DataFrame`` functions meant for
``DataFrame.transform``. A mapping is validated against the input schema on
the driver before any job runs, and the whole mapping becomes one ``select``,
so Catalyst folds it into the surrounding projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions.text import decimal_float, fill_blank, lenient_int

# (source column, declared source type, target column, target type)
Mapping4 = tuple[str, str, str, str]

_INTEGRAL = {"byte", "tinyint", "short", "smallint", "int", "integer", "long", "bigint"}
_FRACTIONAL = {"float", "real", "double"}
_ALIASES = {"integer": "int", "smallint": "short", "tinyint": "byte", "bigint": "long", "real": "float"}
# Mapping type names as Spark prints them in a schema.
_SCHEMA_NAMES = {"byte": "tinyint", "short": "smallint", "long": "bigint"}


def _type_name(t: str) -> str:
    t = t.strip().lower()
    return _ALIASES.get(t, t)


def _same_type(actual: DataType, declared: str) -> bool:
    name = _type_name(declared)
    return actual.simpleString() == _SCHEMA_NAMES.get(name, name)


def cast_value(c: Column, src_type: str, dst_type: str) -> Column:
    """Cast one value the way a mapping does: junk and overflow become NULL.

    Text to an integral type is read leniently (``"1.0"`` is 1), text to a
    float must be a plain decimal; numeric narrowing that overflows is NULL.
    """
    src, dst = _type_name(src_type), _type_name(dst_type)
    if src == dst:
        return c
    if src == "string" and dst in _INTEGRAL:
        return lenient_int(c, dst)
    if src == "string" and dst in _FRACTIONAL:
        return decimal_float(c, dst)
    return c.try_cast(dst)


def apply_mapping(df: DataFrame, mappings: Sequence[Mapping4]) -> DataFrame:
    """Rename and cast columns by a declared mapping, dropping unlisted columns.

    Raises ``ValueError`` up front when a source column is missing or its
    declared type differs from the DataFrame's, so a wrong mapping fails before
    any data is read. Renames that change only case are allowed.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for src, src_type, dst, dst_type in mappings:
        if src not in fields:
            raise ValueError(f"mapping source column {src!r} is not in {sorted(fields)}")
        if not _same_type(fields[src], src_type):
            raise ValueError(
                f"mapping declares {src!r} as {src_type}, but it is {fields[src].simpleString()}"
            )
        out.append(cast_value(F.col(f"`{src}`"), src_type, dst_type).alias(dst))
    return df.select(*out)


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Give NULL (and, for text, empty) values a default.

    Text columns treat ``""`` as missing, since a CSV reader may yield either.
    For typed columns the default text is cast to the column's type.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    filled = {}
    for name, default in defaults.items():
        if types[name] == "string":
            filled[name] = fill_blank(name, default)
        else:
            filled[name] = F.coalesce(F.col(name), F.lit(default).cast(types[name]))
    return df.withColumns(filled)


def drop_sentinel(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` is known and not the sentinel ``value``."""
    return df.where(F.coalesce(F.col(column), F.lit(value)) != F.lit(value))


def _records(pdf: pd.DataFrame) -> Iterable[dict]:
    columns = []
    for name in pdf.columns:
        known = pdf[name].notna()
        columns.append((pdf[name] if known.all() else pdf[name].astype(object).where(known, None)).tolist())
    return (dict(zip(pdf.columns, values)) for values in zip(*columns))


def filter_records(df: DataFrame, predicate: Callable[[dict], bool]) -> DataFrame:
    """Keep the rows for which a Python function of the whole record is true.

    The slow path, for predicates that cannot be written as a Column: records
    travel to Python in Arrow batches (``mapInPandas``), never one by one, and
    the schema is unchanged. A missing value arrives as ``None``.
    """

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            mask = [bool(predicate(r)) for r in _records(pdf)]
            yield pdf[mask]

    return df.mapInPandas(keep, schema=df.schema)
