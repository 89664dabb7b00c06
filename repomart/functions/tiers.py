"""Popularity and size tiers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Tiers:
    """Ascending integer buckets. Upper limits are inclusive, and the last bucket is unbounded."""

    lowest: int
    upper_limits: tuple[int, ...]
    labels: tuple[str, ...]

    def label_of(self, value: Column) -> Column:
        """Return the tier label for ``value``, or null if it is below the lowest tier."""
        label_expr = when(value < self.lowest, None)
        for limit, label in zip(self.upper_limits, self.labels):
            label_expr = label_expr.when(value <= limit, label)
        return label_expr.when(value.isNotNull(), self.labels[-1])


# The published limits and labels of the popularity tiers, in stars.
STAR_TIERS = Tiers(
    lowest=1,
    upper_limits=(5_000, 20_000, 50_000, 100_000),
    labels=(
        "Rising (<5K)",
        "Popular (5K-20K)",
        "Trending (20K-50K)",
        "Hot (50K-100K)",
        "Legendary (100K+)",
    ),
)

# The published limits and labels of the size tiers, in kilobytes.
SIZE_TIERS = Tiers(
    lowest=0,
    upper_limits=(1_000, 10_000, 100_000),
    labels=("Tiny (<1MB)", "Small (1-10MB)", "Medium (10-100MB)", "Large (100MB+)"),
)
