"""Trimming, splitting and boolean parsing for free-text listing fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    split,
    transform,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NO_WHITE_SPACE_PATTERN = r"^[!-~]*+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's default ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def split_entries(text: Column) -> Column:
    """Split comma-separated text into trimmed, non-empty entries, preserving order and duplicates.

    Very few lists contain whitespace, so one regex check on the whole string usually avoids per-entry trimming.
    """
    entries = split(text, ",")
    return when(
        text.rlike(_NO_WHITE_SPACE_PATTERN), array_remove(entries, "")
    ).otherwise(clean_entries(entries))


def clean_entries(entries: Column | str) -> Column:
    """Trim array entries and drop null or empty ones. A null array becomes an empty array."""
    stripped = transform(coalesce(entries, array().cast("array<string>")), strip)
    return F.filter(stripped, lambda entry: entry != "")


def parse_flag(text: Column | str) -> Column:
    """Return true for ``1`` or ``true`` (case-insensitive), and false for anything else, including null."""
    return coalesce(lower(text).isin("true", "1"), lit(False))
