"""Aggregate measures for the catalogue, each defined once and referenced by name.

Every measure is a formula over partial aggregates, such as a sum and a count for a mean. It can therefore be
computed from repository rows or from the output of ``pre_aggregate``, a far smaller table that summaries can share.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from repomart.functions.numbers import percent, round_half_even
from repomart.operators.order_statistics import medians

# The partial aggregate column holding the number of repositories that a row represents.
REPO_COUNT = "n_repos"

# The dimensions used by most summaries and dashboard filters. Their combined cardinality is low.
MAIN_LABELS = ("domain", "primary_language", "star_tier", "owner_type")


@dataclass(frozen=True)
class PartialAggregate:
    """A per-repository SQL expression and the aggregate function that merges its values."""

    name: str
    of_repo: str
    combined_by: str = "sum"


@dataclass(frozen=True)
class Measure:
    """An SQL aggregate expression over partial aggregates."""

    formula: str
    amounts: tuple[PartialAggregate, ...] = ()
    is_whole: bool = False


_REPO_COUNT_PARTIAL = PartialAggregate(REPO_COUNT, "1")
_SCALED_DECIMAL_TYPE = "decimal(28, 0)"


def _sum(partial: PartialAggregate) -> Measure:
    return Measure(f"coalesce(sum({partial.name}), 0)", (partial,), is_whole=True)


def _partial_sum(column: str) -> PartialAggregate:
    return PartialAggregate(f"sum_{column}", column)


def flag_count(flag: str) -> PartialAggregate:
    """Return the partial aggregate that counts repositories where ``flag`` is true."""
    return PartialAggregate(f"n_{flag}", f"int({flag})")


def _mean(column: str, decimals: int = 0) -> Measure:
    """Build a measure for the mean of the non-null values of a column with at most ``decimals`` decimal places.

    Values are scaled to integers and summed exactly, so the result does not depend on row order.
    Only values too large to scale exactly as doubles use the slower, string-based decimal cast.
    """
    fast_sql = f"bigint(rint({column} * 1e{decimals}))"
    slow_sql = f"CAST({column} AS decimal(26, 6)) * {10**decimals}"
    scaled_sql = f"IF(abs({column}) < 1e9, CAST({fast_sql} AS {_SCALED_DECIMAL_TYPE}), CAST({slow_sql} AS {_SCALED_DECIMAL_TYPE}))"
    scaled_sum = PartialAggregate(
        f"units_{column}",
        scaled_sql if decimals else f"CAST({column} AS {_SCALED_DECIMAL_TYPE})",
    )
    non_null_count = PartialAggregate(f"n_{column}", f"int({column} IS NOT NULL)")
    return Measure(
        f"try_divide(double(sum({scaled_sum.name})) / 1e{decimals}, sum({non_null_count.name}))",
        (scaled_sum, non_null_count),
    )


def _fraction(flag: str) -> Measure:
    numerator = flag_count(flag)
    return Measure(
        f"try_divide(sum({numerator.name}), sum({REPO_COUNT}))",
        (numerator, _REPO_COUNT_PARTIAL),
    )


def _percentage(flag: str) -> Measure:
    fraction = _fraction(flag)
    return replace(fraction, formula=f"{fraction.formula} * 100")


MEASURES = {
    "nb_repos": _sum(_REPO_COUNT_PARTIAL),
    "total_repos": _sum(_REPO_COUNT_PARTIAL),
    "nb_active": _sum(flag_count("is_active")),
    "nb_stale": _sum(flag_count("is_stale")),
    "total_stars": _sum(_partial_sum("stars")),
    "total_forks": _sum(_partial_sum("forks")),
    "total_open_issues": _sum(_partial_sum("open_issues")),
    "max_stars": Measure(
        "max(most_stars)",
        (PartialAggregate("most_stars", "stars", "max"),),
        is_whole=True,
    ),
    "unique_languages": Measure("count(DISTINCT primary_language)", is_whole=True),
    "unique_domains": Measure("count(DISTINCT domain)", is_whole=True),
    "avg_stars": _mean("stars"),
    "avg_forks": _mean("forks"),
    "avg_topics": _mean("topics_count"),
    "avg_days_push": _mean("days_since_push"),
    "avg_age_years": _mean("age_years", 1),
    "avg_score": _mean("popularity_score", 1),
    "avg_popularity_score": _mean("popularity_score", 1),
    "avg_stars_per_day": _mean("stars_per_day", 2),
    "avg_fork_ratio": _mean("fork_ratio", 4),
    "avg_issues_per_star": _mean("issues_per_star", 6),
    # Despite their published names, these are fractions from 0 to 1.
    "pct_active": _fraction("is_active"),
    "pct_org": _fraction("is_org"),
    "pct_licensed": _fraction("has_license"),
    "pct_has_wiki": _fraction("has_wiki"),
    "pct_has_pages": _fraction("has_pages"),
    "pct_has_projects": _fraction("has_projects"),
    # These are percentages from 0 to 100.
    "pct_active_repos": _percentage("is_active"),
    "pct_stale_repos": _percentage("is_stale"),
    "pct_org_repos": _percentage("is_org"),
    "pct_recently_updated": _percentage("is_recently_updated"),
    "pct_with_license": _percentage("has_license"),
}

# Outside the KPI mart, the percentages are published under these shorter names.
SHORT_PERCENTAGE_NAMES = {
    "pct_active_repos": "pct_active",
    "pct_stale_repos": "pct_stale",
    "pct_org_repos": "pct_org",
}


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    decimals: int | None = None,
) -> DataFrame:
    """Compute the named measures per group from repository or pre-aggregated rows, excluding rows with a null key."""
    filtered_df = df.dropna(subset=list(keys)) if keys else df
    return (
        with_partials(filtered_df, measures)
        .groupBy(*keys)
        .agg(*(measure(name, decimals) for name in measures))
    )


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Compute partial aggregates per group, including null keys. The result rolls up to any subset of the keys."""
    return with_partials(df, measures).groupBy(*keys).agg(*_partial_agg_exprs(measures))


def pre_aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], measures: Iterable[str]
) -> DataFrame:
    """Pre-aggregate by disjoint grouping sets in one scan. Summarizing by one set ignores the rows of the others."""
    keys = [key for grouping_set in grouping_sets for key in grouping_set]
    return (
        with_partials(df, measures)
        .groupingSets(grouping_sets, *keys)
        .agg(*_partial_agg_exprs(measures))
    )


def median_stars(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median_stars`` per group from repository rows or a pre-aggregate with ``stars`` as a key."""
    return medians(with_partials(df, ["nb_repos"]), keys, "stars", weight=REPO_COUNT)


def with_partials(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Add the partial aggregate columns that the measures require. Pre-aggregated input already has them."""
    missing = [
        partial
        for partial in _required_partials(measures)
        if partial.name not in df.columns
    ]
    return (
        df.selectExpr(
            "*", *(f"{partial.of_repo} AS {partial.name}" for partial in missing)
        )
        if missing
        else df
    )


@cache
def measure(name: str, decimals: int | None = None) -> Column:
    """Return the named measure as an expression over its partial aggregates, rounded if ``decimals`` is given."""
    definition = MEASURES[name]
    agg_expr = expr(definition.formula)
    return (
        agg_expr
        if decimals is None or definition.is_whole
        else round_half_even(agg_expr, decimals)
    ).alias(name)


def share_of_total(column: str) -> Column:
    """Return each value as a percentage of the column total. Intended for summaries with one row per category."""
    return percent(column, F.sum(column).over(Window.partitionBy()))


def round_columns(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Round each named column to its specified number of decimal places."""
    return df.withColumns(
        {name: round_half_even(col(name), scale) for name, scale in decimals.items()}
    )


def _partial_agg_exprs(measures: Iterable[str]) -> list[Column]:
    return [
        expr(f"{partial.combined_by}({partial.name}) AS {partial.name}")
        for partial in _required_partials(measures)
    ]


def _required_partials(measures: Iterable[str]) -> list[PartialAggregate]:
    return list(
        dict.fromkeys(
            partial for name in measures for partial in MEASURES[name].amounts
        )
    )
