"""Equal-width histograms of integer columns, spanning the minimum to the maximum value."""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from repomart.sources.literals import literal_table
from repomart.sources.storage import materialize

Scale = Callable[[int], Fraction | float]

_BIN_SCHEMA = "bin_no int, bin_from double, bin_to double"


def histogram(
    df: DataFrame, column: str, num_bins: int, count: str, scale: Scale = Fraction
) -> DataFrame:
    """Return one row per bin, including empty bins, with its zero-based index, edges and row ``count``.

    Bins have equal width on the monotonically increasing ``scale``, which defaults to linear with exact arithmetic.
    Each bin includes its lower edge, and the last bin also includes its upper edge. If all values are equal, the range
    is widened by 0.5 on both sides. An empty input returns no rows.
    """
    spark = df.sparkSession
    value_counts = materialize(
        df.selectExpr(f"{column} AS value").dropna().groupBy("value").count()
    )
    min_value, max_value = value_counts.selectExpr("min(value)", "max(value)").first()
    if min_value is None:
        return literal_table(spark, [], f"{_BIN_SCHEMA}, {count} bigint")

    edges = _bin_edges(scale(min_value), scale(max_value), num_bins)
    # Map each inner edge to the first integer at or above it, so rounding cannot put a value in the wrong bin.
    thresholds = [
        _bisect_left(edge, min_value, max_value + 1, scale) for edge in edges[1:-1]
    ]
    when_clauses = " ".join(
        f"WHEN value < {threshold} THEN {i}"
        for i, threshold in enumerate([*thresholds, max_value + 1])
    )
    bin_counts = value_counts.groupBy(expr(f"CASE {when_clauses} END AS bin_no")).agg(
        F.sum("count").alias(count)
    )
    all_bins = literal_table(
        spark,
        [(i, *bounds) for i, bounds in enumerate(pairwise(map(float, edges)))],
        _BIN_SCHEMA,
    )
    return all_bins.join(bin_counts, "bin_no", "left").fillna({count: 0})


def _bin_edges(
    low: Fraction | float, high: Fraction | float, num_bins: int
) -> list[Fraction | float]:
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    return [low + i * (high - low) / num_bins for i in range(num_bins + 1)]


def _bisect_left(edge: Fraction | float, low: int, high: int, scale: Scale) -> int:
    """Binary search that, unlike the ``bisect`` module, supports ranges wider than 63 bits."""
    while low < high:
        mid = (low + high) // 2
        low, high = (mid + 1, high) if scale(mid) < edge else (low, mid)
    return low
