"""A regression tree that evaluates every split of every feature, without binning or sampling.

The tree is grown level by level. At each level, one aggregation sums the target per leaf, feature and value,
cumulative sums give the gain of every split, and only the best split per leaf is collected to the driver.
"""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from repomart.operators.ranking import first_per_group


class Condition(NamedTuple):
    """A split condition: ``feature > limit`` if ``is_above``, otherwise ``feature <= limit``."""

    feature: str
    limit: float
    is_above: bool


class Leaf(NamedTuple):
    """A leaf node with the conditions on its decision path, its row count and its target sum."""

    conditions: tuple[Condition, ...]
    size: int
    total: Decimal

    @property
    def mean(self) -> float:
        """The mean target value, which is the leaf's prediction."""
        return float(self.total / self.size)


def fit_tree(
    groups: DataFrame, features: Sequence[str], max_depth: int, min_leaf_size: int
) -> list[Leaf]:
    """Fit a tree by minimizing squared error. Return at most ``2 ** max_depth`` leaves, or none for an empty input.

    ``groups`` should be materialized, with each row representing ``size`` rows with the same non-null features. Their
    target sum, ``total``, is a decimal so that the tree does not depend on summation order. Each side of a split must
    have at least ``min_leaf_size`` rows, which prevents a few outliers from getting their own leaves.
    """
    size, total = groups.selectExpr("sum(size)", "sum(total)").first()
    leaves = [Leaf((), size, total)] if size else []
    for _ in range(max_depth if leaves else 0):
        groups_with_leaf = groups.withColumn("leaf", leaf_index(leaves))
        splits = {
            split.leaf: split
            for split in _find_best_splits(
                groups_with_leaf, features, min_leaf_size
            ).collect()
        }
        leaves = [
            child
            for index, leaf in enumerate(leaves)
            for child in _parts(leaf, splits.get(index))
        ]
    return leaves


def leaf_index(leaves: Sequence[Leaf]) -> Column:
    """Build an expression for the index of the leaf that each row belongs to."""
    index_expr = lit(None).cast("int")
    for index, leaf in enumerate(leaves):
        predicates = (
            (col(feature).cast("double") > threshold) == is_above
            for feature, threshold, is_above in leaf.conditions
        )
        index_expr = when(
            reduce(operator.and_, predicates, lit(True)), index
        ).otherwise(index_expr)
    return index_expr


def _find_best_splits(
    groups: DataFrame, features: Sequence[str], min_leaf_size: int
) -> DataFrame:
    feature_cols = [col(feature).cast("double") for feature in features]
    cumulative_window = Window.partitionBy("leaf", "feature").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = (
        groups.unpivot(["leaf", "size", "total"], feature_cols, "feature", "value")
        .groupBy("leaf", "feature", "value")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
        .withColumns(
            {
                f"low_{name}": F.sum(name).over(cumulative_window)
                for name in ("size", "total")
            }
        )
        .withColumns(
            {
                f"high_{name}": F.sum(name).over(full_window) - col(f"low_{name}")
                for name in ("size", "total")
            }
        )
        .withColumn(
            "gap",
            expr(
                "double(low_total) / low_size - try_divide(double(high_total), high_size)"
            ),
        )
        .filter(f"abs(gap) > 1e-9 AND least(low_size, high_size) >= {min_leaf_size}")
        .withColumn(
            "gain", expr("gap * gap * low_size * high_size / (low_size + high_size)")
        )
    )
    return first_per_group(
        candidate_splits, ["leaf"], [desc("gain"), "feature", "value"]
    )


def _parts(leaf: Leaf, split: Row | None) -> list[Leaf]:
    if split is None:
        return [leaf]
    return [
        Leaf(
            (*leaf.conditions, Condition(split.feature, split.value, False)),
            split.low_size,
            split.low_total,
        ),
        Leaf(
            (*leaf.conditions, Condition(split.feature, split.value, True)),
            split.high_size,
            split.high_total,
        ),
    ]
