"""Exact quantiles and ranks of integer columns, without sorting an entire group in a single task.

Rows are counted per value using map-side aggregation, and values are bucketed into blocks of at most 4,096
consecutive integers. A value's position in its group is the cumulative count within its block plus the totals
of all preceding blocks, so a task processes either one block or one total per block.

Null values are ignored, and null keys form their own group. For pre-aggregated input,
``weight`` names the count column.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from repomart.operators.joins import join_lookup, null_safe_key
from repomart.sources.storage import materialize

# Count data is concentrated near zero, so blocks start narrow: 2 ** 3 per power of two, up to a width of 2 ** 12.
_LEADING_BITS = 3
_WIDEST_BLOCK_BITS = 12


def value_positions(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and value, with the value's position in the sorted group.

    ``rows_below`` and ``rows_equal`` count the group's rows with a smaller and an equal value, respectively.
    ``group_rows`` is the group's total row count.
    """
    counts = _assign_blocks(_weighted_counts(rows, [*keys, value], weight), keys, value)
    return _compute_positions(
        counts.join(_block_positions(counts, keys), "_group_block"), keys, value
    )


def quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with ``group_rows`` and the exact quantile for each named level in [0, 1].

    The quantile is the value at zero-based position ``level * (group_rows - 1)``, linearly interpolated between
    the two adjacent values. Without keys, exactly one row is returned, containing nulls if the input is empty.
    """
    counts = _assign_blocks(_weighted_counts(rows, [*keys, value], weight), keys, value)
    quantile_blocks = _find_quantile_blocks(counts, keys, levels.values())
    return _interpolate_quantiles(
        counts.join(quantile_blocks, "_group_block"), keys, value, levels
    )


def medians(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return ``median_<value>`` for each group, averaging the two middle values if the row count is even."""
    return quantiles(rows, keys, value, {f"median_{value}": 0.5}, weight).drop(
        "group_rows"
    )


def medians_in_two_passes(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Like ``medians``, for input that is cheap to rescan but has too many (group, value) pairs to shuffle.

    The first pass only counts rows per block. The second filters out values outside each group's median blocks.
    """
    values = _assign_blocks(
        rows.selectExpr(*keys, value, f"{weight} AS rows_equal"), keys, value
    )
    median_blocks = materialize(_find_quantile_blocks(values, keys, [0.5]))
    candidates = join_lookup(
        values, median_blocks, ["_group_block"], frequency="_block_rows"
    )
    counts = _weighted_counts(
        candidates, [*keys, value, "_block", "_rows_before", "group_rows"], "rows_equal"
    )
    return _interpolate_quantiles(counts, keys, value, {f"median_{value}": 0.5}).drop(
        "group_rows"
    )


def with_descending_rank(rows: DataFrame, value: str, rank: str) -> DataFrame:
    """Add a rank column: 1 plus the number of rows with a greater value. Ties share a rank and leave gaps.

    The input is scanned several times and should be materialized.
    """
    ranks = value_positions(rows, [], value).selectExpr(
        value, "rows_equal", f"group_rows - rows_below - rows_equal + 1 AS {rank}"
    )
    return join_lookup(
        rows, materialize(ranks), [value], frequency="rows_equal"
    ).select(*rows.columns, rank)


def _weighted_counts(rows: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    return rows.groupBy(*columns).agg(expr(f"sum({weight}) AS rows_equal"))


def _assign_blocks(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Assign each value to a block, identified by its lower bound."""
    width_bits = f"least(greatest(int(log2(abs(double({value})))) - {_LEADING_BITS}, 0), {_WIDEST_BLOCK_BITS})"
    with_blocks = counts.filter(f"{value} IS NOT NULL").selectExpr(
        "*", f"{value} & shiftleft(-1L, {width_bits}) AS _block"
    )
    return with_blocks.withColumn("_group_block", null_safe_key(*keys, "_block"))


def _block_positions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy("_block")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _weighted_counts(counts, [*keys, "_block"], "rows_equal").select(
        null_safe_key(*keys, "_block").alias("_group_block"),
        (F.sum("rows_equal").over(cumulative_window) - col("rows_equal")).alias(
            "_rows_before"
        ),
        col("rows_equal").alias("_block_rows"),
        F.sum("rows_equal").over(group_window).alias("group_rows"),
    )


def _find_quantile_blocks(
    counts: DataFrame, keys: Sequence[str], levels: Iterable[float]
) -> DataFrame:
    """Return the blocks containing the lower or upper value needed to interpolate a quantile."""
    positions = map(_quantile_position_sql, levels)
    predicates = (
        f"_rows_before <= ceil({pos}) AND floor({pos}) < _rows_before + _block_rows"
        for pos in positions
    )
    return _block_positions(counts, keys).filter(" OR ".join(predicates))


def _compute_positions(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    cumulative_count = F.sum("rows_equal").over(
        Window.partitionBy(*keys, "_block").orderBy(value)
    )
    return counts.withColumn("_in_block", cumulative_count).selectExpr(
        *keys,
        value,
        "_rows_before + _in_block - rows_equal AS rows_below",
        "rows_equal",
        "group_rows",
    )


def _interpolate_quantiles(
    counts: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    agg_exprs = [expr("max(group_rows) AS group_rows")]
    for name, level in levels.items():
        position = _quantile_position_sql(level)
        lower = f"max(IF(rows_below <= floor({position}), {value}, NULL))"
        upper = f"max(IF(rows_below <= ceil({position}), {value}, NULL))"
        agg_exprs.append(
            expr(
                f"{lower} + (double({upper}) - {lower}) * max({position} % 1) AS {name}"
            )
        )
    # Only a few blocks per group remain, so the window and the aggregation can share one shuffle by group.
    partitioned_counts = counts.repartition(*keys) if keys else counts
    return (
        _compute_positions(partitioned_counts, keys, value)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _quantile_position_sql(level: float) -> str:
    return f"({level!r}D * (group_rows - 1))"
