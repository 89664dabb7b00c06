"""Datasets for the dashboard's trend, drill-down and scatter visuals, and its precomputed filter combinations.

When ``keys`` is given, a dataset is computed separately for each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when, xxhash64

from repomart.operators.joins import null_safe_key
from repomart.operators.order_statistics import medians_in_two_passes
from repomart.operators.ranking import top_n_per_group
from repomart.plans.marts import QUARTER_KEYS, SEGMENT_KEYS, most_common, quarter_label
from repomart.plans.measures import (
    MAIN_LABELS,
    REPO_COUNT,
    SHORT_PERCENTAGE_NAMES,
    measure,
    pre_aggregate,
    share_of_total,
    summarize,
)
from repomart.sources.storage import materialize


def yoy_created(repos: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count repositories created per year, with the year-over-year change (null if the previous year has none)."""
    prev_year_window = (
        Window.partitionBy(*keys).orderBy("created_year").rangeBetween(-1, -1)
    )
    return (
        summarize(repos, [*keys, "created_year"], ["nb_repos"])
        .withColumn("prev_repos", F.sum("nb_repos").over(prev_year_window))
        .selectExpr("*", "(nb_repos - prev_repos) / prev_repos * 100 AS yoy_pct")
    )


def cumulative_repos(repos: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the running total of repositories by creation quarter."""
    running_total = F.sum("nb_repos").over(
        Window.partitionBy(*keys).orderBy(*QUARTER_KEYS)
    )
    return summarize(repos, [*keys, *QUARTER_KEYS], ["nb_repos"]).select(
        *keys,
        *QUARTER_KEYS,
        quarter_label().alias("label"),
        "nb_repos",
        running_total.alias("cumulative_repos"),
    )


def license_distribution(repos: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` licenses for the donut chart, with the rest grouped under a null license.

    Unlike in the license mart, shares are relative to the whole catalogue.
    """
    license_counts = materialize(summarize(repos, ["license"], ["nb_repos"]))
    top_licenses = most_common(license_counts, "license", n)
    others = license_counts.join(top_licenses, "license", "left_anti").selectExpr(
        f"{n + 1} AS rank", "sum(nb_repos) AS nb_repos"
    )
    slices = top_licenses.unionByName(
        others.filter("nb_repos > 0"), allowMissingColumns=True
    )
    return slices.select(
        "rank", "license", "nb_repos", share_of_total("nb_repos").alias("share_pct")
    )


def stars_drilldown(repos: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the stars hierarchy: grand total (depth 0), domain (1), language (2) and repository (3).

    Repository rows are used directly as leaves, so only the top three levels are aggregated.
    """
    measures = ["nb_repos", "total_stars"]
    depth = expr("2 - bit_count(grouping_id()) AS depth")
    grouping_sets = [[*keys, *SEGMENT_KEYS[:length]] for length in range(3)]
    segments = pre_aggregate(repos, grouping_sets[-1], measures)
    subtotals = segments.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        depth, *map(measure, measures)
    )
    leaves = repos.selectExpr(
        *keys,
        "3 AS depth",
        "domain",
        "primary_language",
        "full_name",
        "1L AS nb_repos",
        "stars AS total_stars",
    )
    return leaves.unionByName(subtotals, allowMissingColumns=True)


def stars_vs_forks(repos: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count repositories at each (stars, forks) point of the scatter plot."""
    return summarize(repos, [*keys, "stars", "forks"], ["nb_repos"])


def scatter_sample(repos: DataFrame, per_tier: int = 1_000, seed: int = 0) -> DataFrame:
    """Return a sample stratified by popularity tier, with a ``weight`` that scales it to the tier's size.

    Sampling is uniform within each tier and deterministic, as repositories are ordered by a hash of their name.
    """
    tiered = repos.dropna(subset=["star_tier"]).select(
        "star_tier", "full_name", "stars", "forks"
    )
    hashed = tiered.withColumn("lot", xxhash64("full_name", lit(seed)))
    sampled = top_n_per_group(
        hashed, ["star_tier"], ["lot", "full_name"], per_tier, rank="sample_no"
    )
    tier_counts = tiered.groupBy("star_tier").agg(count("*").alias("tier_repos"))
    weight = f"tier_repos / least(tier_repos, {per_tier}) AS weight"
    return sampled.join(tier_counts, "star_tier").selectExpr(
        "star_tier", "sample_no", "full_name", "stars", "forks", "tier_repos", weight
    )


def measures_cube(repos: DataFrame) -> DataFrame:
    """Compute the main measures for every combination of the domain, language, tier and owner-type filters.

    ``grouped_by`` lists the active filters, distinguishing a null value from an unset filter. Rows are
    pre-aggregated at the finest grain before being expanded into the 16 grouping sets.
    """
    size_measures = ["total_repos", "total_stars", "avg_stars"]
    rate_measures = ["pct_active_repos", "pct_stale_repos", "pct_with_license"]
    pre_aggregated = materialize(
        pre_aggregate(repos, [*MAIN_LABELS, "stars"], size_measures + rate_measures)
    )
    totals = (
        pre_aggregate(pre_aggregated, MAIN_LABELS, size_measures + rate_measures)
        .cube(*MAIN_LABELS)
        .agg(
            expr("int(grouping_id()) AS unset"),
            *map(measure, size_measures + rate_measures),
        )
    )

    keys = ["unset", *MAIN_LABELS]
    expanded = pre_aggregated.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(MAIN_LABELS) - 1})) AS unset"
    ).withColumns({name: when(_is_grouped_by(name), col(name)) for name in MAIN_LABELS})
    medians = medians_in_two_passes(expanded, keys, "stars", weight=REPO_COUNT)
    grouped_by = concat_ws(
        ",", *(when(_is_grouped_by(name), name) for name in MAIN_LABELS)
    ).alias("grouped_by")
    return (
        totals.withColumn("cell", null_safe_key(*keys))
        .join(
            medians.select(null_safe_key(*keys).alias("cell"), "median_stars"), "cell"
        )
        .select(
            grouped_by, *MAIN_LABELS, *size_measures, "median_stars", *rate_measures
        )
        .withColumnsRenamed(SHORT_PERCENTAGE_NAMES)
    )


def _is_grouped_by(column: str) -> Column:
    """Check whether a cube row is grouped by ``column``. As in ``grouping_id``, the last column is the lowest bit."""
    return expr(f"bit_get(unset, {MAIN_LABELS[::-1].index(column)}) = 0")
