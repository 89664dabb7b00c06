"""An exact similarity join that finds items occurring in mostly the same baskets.

The Jaccard similarity of two items is the number of baskets containing both divided by the number containing either.
Two filters prune candidates without false negatives. Infrequent items are dropped first, and each item is only
paired with items of comparable frequency, since the similarity cannot exceed the ratio of the two frequencies
(the size filter of Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).

Baskets are rows with a unique ``basket`` id and an array of distinct ``items``. They should be materialized.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from repomart.operators.joins import join_lookup
from repomart.sources.storage import materialize

# Larger baskets are split into parts of this size, and each pair of parts is compared under its own shuffle key.
ITEMS_PER_PART = 64


def frequent_items(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Materialize each ``item`` in at least ``min_baskets`` baskets, with its count (``size``) and a numeric ``id``."""
    item_counts = (
        baskets.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(count("*").alias("size"))
    )
    return materialize(
        item_counts.filter(f"size >= {min_baskets}").withColumn(
            "id", monotonically_increasing_id()
        )
    )


def frequent_entries(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize a numeric row per basket and frequent item: ``basket``, ``length``, ``place``, ``id``, ``size``."""
    entries = baskets.selectExpr(
        "basket", "size(items) AS length", "posexplode(items) AS (place, item)"
    )
    return materialize(
        join_lookup(entries, items, ["item"], frequency="size").drop("item")
    )


def similar_items(
    entries: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    items_per_part: int = ITEMS_PER_PART,
) -> DataFrame:
    """Return the (``id``, ``partner_id``) pairs of frequent items meeting the co-occurrence and Jaccard thresholds."""
    replicated_entries = entries.selectExpr(
        "*",
        f"place div {items_per_part} AS part",
        f"explode(sequence(0, (length - 1) div {items_per_part})) AS other",
    )
    part_pairs = replicated_entries.groupBy(
        "basket",
        least("part", "other").alias("low"),
        greatest("part", "other").alias("high"),
    )
    candidates = (
        part_pairs.agg(collect_list(struct("part", "id", "size")).alias("items"))
        .selectExpr("low", "high", "items", "inline(items)")
        .selectExpr(
            "* EXCEPT (items)",
            "inline(items) AS (partner_part, partner_id, partner_size)",
        )
        .filter("id < partner_id AND (low = high OR part <> partner_part)")
        .filter(
            _min_ratio_predicate(
                "least(size, partner_size)", min_jaccard, "greatest(size, partner_size)"
            )
        )
    )
    return (
        candidates.groupBy("id", "partner_id", expr("size + partner_size AS sizes"))
        .agg(count("*").alias("shared"))
        .filter(
            f"shared >= {min_shared} AND {_min_ratio_predicate('shared', min_jaccard, 'sizes - shared')}"
        )
        .select("id", "partner_id")
    )


def _min_ratio_predicate(
    numerator_sql: str, min_ratio: Fraction, denominator_sql: str
) -> str:
    return f"({numerator_sql}) * {min_ratio.denominator} >= ({denominator_sql}) * {min_ratio.numerator}"
