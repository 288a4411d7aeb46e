"""Text and date column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(col: Column, sep: str = " ") -> Column:
    """Tokens of ``col`` split on a literal separator, empty tokens dropped."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.filter(F.split(col, pattern), lambda w: w != "")


def clean_title(col: Column) -> Column:
    """Text before the first ``(`` (the whole text when there is none), spaces kept."""
    return F.regexp_extract(col, r"^[^(]*", 0)


def extract_year(col: Column, default: int = 1900) -> Column:
    """The last four characters as a year when they are four digits, else ``default``."""
    tail = F.substring(col, -4, 4)
    return F.when(col.isNotNull() & (F.length(col) >= 4) & tail.rlike(r"^[0-9]{4}$"),
                  tail.cast("int")).otherwise(F.lit(default))


def hour_of_day(epoch_seconds: Column) -> Column:
    """Hour (0-23) of an epoch-seconds value, read in UTC."""
    return F.floor(F.pmod(epoch_seconds.cast("long"), F.lit(86_400)) / 3_600).cast("int")


def time_of_day(hour: Column) -> Column:
    """morning 7-11, lunch 12-13, afternoon 14-17, evening 18-22, night 23 or below 7."""
    return (F.when((hour >= 7) & (hour <= 11), "morning")
            .when((hour >= 12) & (hour <= 13), "lunch")
            .when((hour >= 14) & (hour <= 17), "afternoon")
            .when((hour >= 18) & (hour <= 22), "evening")
            .when((hour == 23) | (hour == 24) | (hour < 7), "night")
            .otherwise("error"))


def years_since(year: Column, base_year: int) -> Column:
    return F.lit(base_year) - year


def concat_columns(cols, sep: str = "") -> Column:
    """Composite label that is null when any part is null (unlike ``concat_ws``)."""
    parts = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def category_from_prefix(col: Column, mapping: dict, n: int = 2) -> Column:
    """Category looked up from the first ``n`` characters; unknown prefixes give null."""
    prefix = F.substring(col, 1, n)
    out = F.lit(None).cast("string")
    for k, v in mapping.items():
        out = F.when(prefix == F.lit(k), F.lit(v)).otherwise(out)
    return out


def canonical_label(col: Column, synonyms: dict) -> Column:
    """Collapse spelling variants; values without a synonym pass through unchanged."""
    out = col
    for k, v in synonyms.items():
        out = F.when(col == F.lit(k), F.lit(v)).otherwise(out)
    return out


def text_lines(text: Column) -> Column:
    """The lines of a whole file; a line end closes its line, so blank last lines count."""
    parts = F.split(text, "\n")
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
