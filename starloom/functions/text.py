"""Parsing raw CSV text into typed values, without failing on junk.

Raw ride files hold every value as text. The loads need integers from code
text such as ``"1.0"``, 32-bit floats from money text, and wall-clock
timestamps from several layouts. Spark's ANSI casts throw on junk and its
``try_cast`` is stricter than the loads need, so each reader here first checks
the text against an explicit pattern, then casts. All of them are plain
Column expressions (codegen, no Python per row).
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Optional surrounding white space, optional sign, digits with an optional
# '.' fraction; at least one digit somewhere.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# 'yyyy-MM-dd HH:mm:ss' with a space or 'T' separator and an optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (no exponent, NaN or hex)."""
    return _col(c).rlike(DECIMAL_TEXT)


def lenient_int(c: Column | str, dtype: str = "int") -> Column:
    """Integer from code text, truncating any fraction toward zero.

    ``"1.0"`` gives 1, ``"-2.7"`` gives -2, ``" 3 "`` 3, ``"+4"`` 4, ``".5"`` 0.
    Junk (``"n/a"``, ``"1e2"``, ``""``) and values outside ``dtype``'s range give
    NULL. The fraction is cut off as text before the cast, so long fractions and
    huge values never pass through a double.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^\s*([+-]?\d+)\.?\d*\s*$", 1).try_cast(dtype)
    # most text ends here, after a single match
    return F.coalesce(whole, F.when(c.rlike(r"^\s*[+-]?\.\d+\s*$"), F.lit(0).cast(dtype)))


def decimal_float(c: Column | str, dtype: str = "float") -> Column:
    """Nearest 32-bit float (or ``dtype``) of decimal text; other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def fill_blank(c: Column | str, default: str) -> Column:
    """Replace NULL or empty text with ``default``; blank text of spaces stays."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def parse_wall_clock(c: Column | str) -> Column:
    """``timestamp_ntz`` of timestamp text, read as wall-clock time.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` and an optional
    fraction; anything else, including impossible dates, is NULL. No time zone
    is involved, so the session zone never shifts the value.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def _canonical(ts: Column) -> Column:
    # timestamp_ntz renders as 'yyyy-MM-dd HH:mm:ss[.ffffff]' with no zone.
    return ts.cast("string")


def hour_bucket(c: Column | str) -> Column:
    """Start of the hour of timestamp text, as ``yyyy-MM-dd HH:00:00`` text.

    Cut from the text itself once it is known to be a time, so a wall-clock
    time inside a daylight-saving gap keeps its hour.
    """
    c = _col(c)
    hour = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 2), F.lit(":00:00"))
    return F.when(parse_wall_clock(c).isNotNull(), hour)


_PATTERN_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|[^A-Za-z']+")


def format_timestamp(ts: Column | str, pattern: str) -> Column:
    """Render a ``timestamp_ntz`` column with a datetime pattern, zone-free.

    Supports the pattern letters ``y``, ``M``, ``d``, ``H``, ``m``, ``s`` and
    ``S`` (fraction), quoted literals and any other non-letter text. Spark's
    ``date_format`` routes NTZ values through the session zone, which moves
    times inside a daylight-saving gap; here each field comes from the value's
    own text.
    """
    text = _canonical(_col(ts))
    fields = {
        "y": F.substring(text, 1, 4),
        "M": F.substring(text, 6, 2),
        "d": F.substring(text, 9, 2),
        "H": F.substring(text, 12, 2),
        "m": F.substring(text, 15, 2),
        "s": F.substring(text, 18, 2),
    }
    fraction = F.rpad(F.coalesce(F.regexp_extract(text, r"\.(\d+)$", 1), F.lit("")), 9, "0")
    parts: list[Column] = []
    for m in _PATTERN_TOKEN.finditer(pattern):
        token = m.group(0)
        if token.startswith("'"):
            parts.append(F.lit(token[1:-1] if token != "''" else "'"))
        elif token[0].isalpha():
            letter, width = token[0], len(token)
            if letter == "y":
                parts.append(F.substring(fields["y"], 3, 2) if width == 2 else fields["y"])
            elif letter == "S":
                parts.append(F.substring(fraction, 1, width))
            elif letter in fields:
                value = fields[letter]
                parts.append(value if width >= 2 else F.regexp_replace(value, r"^0(\d)$", "$1"))
            else:
                raise ValueError(f"unsupported pattern letter {letter!r} in {pattern!r}")
        else:
            parts.append(F.lit(token))
    return F.when(_col(ts).isNotNull(), F.concat(*parts))


def key_text(s: str | None) -> str | None:
    """Python form of ``name_key`` for one value."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(StringType())
def _name_key_udf(s: pd.Series) -> pd.Series:
    return s.map(key_text, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """Key under which spelling variants of a name compare equal.

    Unicode NFC, trimmed, inner runs of white space collapsed to one space,
    lower-cased. Spark has no Unicode normaliser, so this is an Arrow-batched
    pandas UDF; it sees NULL for plain ASCII text, whose key
    is made on the JVM.
    """
    c = _col(c)
    ascii_key = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    is_ascii = c.rlike(r"^[\x00-\x7F]*$")
    return F.when(is_ascii, ascii_key).otherwise(_name_key_udf(F.when(~is_ascii, c)))
