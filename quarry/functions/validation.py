"""Strict validity tests for text that is about to be cast.

``try_cast`` alone is too lenient for staging (it accepts surrounding spaces,
``yes`` for booleans and ``inf`` for doubles), so each test pairs a regular
expression over the raw text with the native parser.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation: optional sign, digits, optional
# fraction, optional exponent. No spaces, separators, line ends, NaN or infinity.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
BOOLEAN_PATTERN = r"^(?i)(true|false)\z"

_INTEGRAL = {"int", "integer", "long", "bigint", "short", "smallint", "byte", "tinyint"}
_FRACTIONAL = {"double", "float", "real"}

# Datetime pattern letters and the digit runs they accept in strict input.
_PATTERN_TOKENS = [
    ("yyyy", r"[0-9]{4}"), ("MM", r"[0-9]{2}"), ("dd", r"[0-9]{2}"),
    ("HH", r"[0-9]{2}"), ("mm", r"[0-9]{2}"), ("ss", r"[0-9]{2}"),
    ("SSS", r"[0-9]{3}"),
]


def datetime_format_regex(fmt: str) -> str:
    """Regular expression that accepts exactly the digit layout of ``fmt``."""
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1:j]))
            i = j + 1
            continue
        for token, rx in _PATTERN_TOKENS:
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + r"\z"


def normalized_type(dtype: str) -> str:
    return dtype.strip().lower()


def is_convertible(raw: Column, dtype: str, fmt: str = "") -> Column:
    """True when non-null ``raw`` text converts cleanly to ``dtype``."""
    t = normalized_type(dtype)
    if t in ("string", "str", "text"):
        return F.lit(True)
    if t in _INTEGRAL:
        return raw.rlike(INTEGER_PATTERN) & raw.try_cast(t).isNotNull()
    if t in _FRACTIONAL:
        return raw.rlike(NUMBER_PATTERN) & raw.try_cast(t).isNotNull()
    if t.startswith("decimal"):
        return raw.rlike(NUMBER_PATTERN) & raw.try_cast(t).isNotNull()
    if t in ("boolean", "bool"):
        return raw.rlike(BOOLEAN_PATTERN)
    if t == "date":
        return raw.rlike(datetime_format_regex(fmt)) & F.try_to_date(raw, fmt).isNotNull()
    if t == "timestamp":
        return raw.rlike(datetime_format_regex(fmt)) & F.try_to_timestamp(raw, F.lit(fmt)).isNotNull()
    raise ValueError(f"unsupported column type {dtype!r}")


def convert(raw: Column, dtype: str, fmt: str = "") -> Column:
    """Cast text to ``dtype``; text that fails :func:`is_convertible` becomes null."""
    t = normalized_type(dtype)
    if t in ("string", "str", "text"):
        return raw
    if t == "date":
        value = F.try_to_date(raw, fmt)
    elif t == "timestamp":
        value = F.try_to_timestamp(raw, F.lit(fmt))
    elif t in ("boolean", "bool"):
        value = F.lower(raw) == F.lit("true")
    else:
        value = raw.try_cast(t)
    return F.when(is_convertible(raw, dtype, fmt), value)
