"""Number parsing, rounding and division."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, rint, try_divide, when

# Limit the exponent length: longer exponents parse to 0 anyway and would be very slow to expand.
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})?\s*+\z"

# The cast rounds to 19 decimal places. Only a digit that follows 19 nines can carry into the integer part.
_CARRYING_DIGIT = r"(?<=9{19}|[9.]{20})\d"


def parse_count(text: Column) -> Column:
    """Parse a decimal string, truncating toward zero. Return 0 for null, non-numeric text or 64-bit overflow."""
    decimal = regexp_replace(text, _CARRYING_DIGIT, "0").try_cast("decimal(38, 19)")
    truncated = when(text.rlike(_DECIMAL_NUMBER), decimal.try_cast("bigint"))
    return coalesce(text.try_cast("bigint"), truncated, lit(0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places by scaling it, rounding half to even, and scaling back.

    This matches NumPy. Spark's ``round`` and ``bround`` use the decimal representation instead and
    round 0.575 to 0.58, whereas the underlying double is slightly smaller and rounds to 0.57.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, treating a zero denominator as 1."""
    return numerator / when(denominator == 0, 1).otherwise(denominator)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100
