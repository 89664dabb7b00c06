"""Evaluate all of the dashboard's saved views together, in one pass over the repositories.

A view filters by lists of allowed values, a range of creation years and activity flags. A null setting
or an empty list disables that filter. Values must match exactly, and null never passes an enabled filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    rank,
    when,
)
from pyspark.sql.types import StructType

from repomart.operators.joins import join_lookup, join_salted, null_safe_key
from repomart.operators.order_statistics import value_positions
from repomart.plans import dashboard
from repomart.plans.marts import quarter_label
from repomart.plans.measures import (
    SHORT_PERCENTAGE_NAMES,
    flag_count,
    median_stars,
    pre_aggregate,
    summarize,
)
from repomart.sources import schemas
from repomart.sources.storage import materialize

DEFAULT_TOP_N = 10


def _list_filter_sql(column: str, setting: str) -> str:
    return f"coalesce(array_size(view.{setting}), 0) = 0 OR array_contains(view.{setting}, {column})"


# The filter predicate that a view applies to each column. Domain is omitted because it is the join key.
_FILTERS = {
    "primary_language": _list_filter_sql("primary_language", "languages"),
    "star_tier": _list_filter_sql("star_tier", "star_tiers"),
    "owner_type": _list_filter_sql("owner_type", "owner_types"),
    "created_year": "(view.year_from IS NULL OR created_year >= view.year_from)"
    " AND (view.year_to IS NULL OR created_year <= view.year_to)",
    "is_active": "view.is_active IS NULL OR is_active = view.is_active",
    "is_stale": "view.is_stale IS NULL OR is_stale = view.is_stale",
}
SLICERS = ("domain", *_FILTERS)

CARDS = (
    "total_repos",
    "total_stars",
    "avg_stars",
    "median_stars",
    "avg_fork_ratio",
    "avg_popularity_score",
    "pct_active_repos",
    "pct_stale_repos",
    "pct_recently_updated",
    "pct_org_repos",
    "pct_with_license",
)

_AGGREGATED_CARDS = tuple(name for name in CARDS if name != "median_stars")

# The join keys between repositories and marts in the dashboard's star schema.
GROUP_KEYS = (
    "domain",
    "primary_language",
    "owner_type",
    "license",
    "star_tier",
    "period",
)

# The filter that the numerator of a percentage ignores, because it has its own condition on that column.
_IGNORED_FILTER = {
    flag_count("is_active").name: "is_active",
    flag_count("is_stale").name: "is_stale",
    flag_count("is_org").name: "owner_type",
}


def single_view(spark: SparkSession, **settings) -> DataFrame:
    """Create a one-view table, unfiltered by default, e.g. ``single_view(spark, domains=["Maps"], year_from=2020)``."""
    view = (
        spark.range(1)
        .toDF("view_id")
        .withColumns({name: lit(value) for name, value in settings.items()})
    )
    schema = StructType.fromDDL(schemas.VIEWS)
    if unknown := settings.keys() - schema.names:
        raise ValueError(f"A view has no setting {', '.join(sorted(unknown))}.")
    return view.to(schema)


def slice_repos(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per view and repository that matches all of the view's filters."""
    return _filter_by_views(repos, views, salt_by=["full_name"]).select(
        "view_id",
        "full_name",
        "domain",
        "primary_language",
        "star_tier",
        "owner_type",
        "created_year",
        "stars",
        "is_active",
        "is_stale",
    )


def measures_by_view(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the card measures per view. If no rows match a view, all measures except the count are null.

    As on the dashboard, a percentage's own condition overrides the view's filter on the same column, so a
    view of inactive repositories can have a ``pct_active`` above 0 and even above 100.
    """
    cards = _compute_cards(
        materialize(pre_aggregate(repos, [*SLICERS, "stars"], _AGGREGATED_CARDS)),
        views,
        [],
    )
    return (
        views.select("view_id")
        .join(cards, "view_id", "left")
        .fillna({"total_repos": 0})
        .select("view_id", *CARDS)
        .withColumnsRenamed(SHORT_PERCENTAGE_NAMES)
    )


def measures_by_group(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the card measures per view for every value of each of the ``GROUP_KEYS``, including null."""
    repos_with_period = repos.withColumn(
        "period", when(col("created_year").isNotNull(), quarter_label())
    )
    pre_aggregated = materialize(
        pre_aggregate(
            repos_with_period,
            list(dict.fromkeys([*SLICERS, *GROUP_KEYS, "stars"])),
            _AGGREGATED_CARDS,
        )
    )
    slice_keys = (
        null_safe_key(lit(key).alias("grouped_by"), col(key).alias("group_value"))
        for key in GROUP_KEYS
    )
    cards = _compute_cards(
        pre_aggregated.withColumn("slice", explode(array(*slice_keys))),
        views,
        ["slice"],
    )
    return cards.select("view_id", "slice.*", *CARDS).withColumnsRenamed(
        SHORT_PERCENTAGE_NAMES
    )


def yoy_by_view(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the year-over-year change per view, using the prior year even if it is outside the view's year range."""
    all_years = _join_views_with_filter_flags(
        pre_aggregate(repos, SLICERS, ["nb_repos"]), views, SLICERS
    ).filter(_filter_predicate(ignoring="created_year"))
    with_year_range = all_years.selectExpr(
        "*", "struct(view.year_from, view.year_to) AS span"
    )
    yoy = dashboard.yoy_created(with_year_range, ["view_id", "span"])
    return (
        yoy.withColumnRenamed("span", "view")
        .filter(_FILTERS["created_year"])
        .drop("view")
    )


def cumulative_by_view(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the running total of repositories created for each view."""
    pre_aggregated = pre_aggregate(repos, [*SLICERS, "created_quarter"], ["nb_repos"])
    return dashboard.cumulative_repos(
        _filter_by_views(pre_aggregated, views, salt_by=SLICERS), ["view_id"]
    )


def scatter_by_view(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Return the stars vs. forks scatter plot points for each view."""
    return dashboard.stars_vs_forks(
        _filter_by_views(repos, views, salt_by=["full_name"]), ["view_id"]
    )


def drilldown_by_view(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Build the drill-down hierarchy of stars for each view, down to the repository level."""
    return dashboard.stars_drilldown(
        _filter_by_views(repos, views, salt_by=["full_name"]), ["view_id"]
    )


def domain_rank(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Rank every catalogue domain within each view by the total stars of its matching repositories."""
    pre_aggregated = materialize(
        repos.groupBy(*SLICERS).agg(F.sum("stars").alias("total_stars"))
    )
    filtered = _filter_by_views(pre_aggregated, views, salt_by=SLICERS).select(
        "view_id", "domain", "total_stars"
    )
    # Keep a domain in a view's ranking, with 0 stars, even if none of its repositories match.
    view_ids = views.agg(collect_list("view_id")).scalar()
    all_domains = (
        pre_aggregated.select("domain").distinct().withColumn("view_ids", view_ids)
    )
    totals = (
        filtered.unionByName(
            all_domains.selectExpr(
                "explode(view_ids) AS view_id", "domain", "0L AS total_stars"
            )
        )
        .groupBy("view_id", "domain")
        .agg(F.sum("total_stars").alias("total_stars"))
    )
    return totals.withColumn(
        "stars_rank",
        rank().over(Window.partitionBy("view_id").orderBy(desc("total_stars"))),
    )


def top_n_dense(repos: DataFrame, views: DataFrame) -> DataFrame:
    """Return the repositories whose dense rank by stars is within each view's ``top_n``, including all ties.

    Only distinct star counts are ranked; the repositories are then joined to the top values.
    """
    filtered = _filter_by_views(repos, views, salt_by=["full_name"]).select(
        "view_id", "full_name", "stars"
    )
    star_values = _filter_by_views(
        repos.select(*SLICERS, "stars").distinct(), views, salt_by=[*SLICERS, "stars"]
    ).selectExpr("view_id", f"coalesce(view.top_n, {DEFAULT_TOP_N}) AS top_n", "stars")
    positions = value_positions(star_values.distinct(), ["view_id", "top_n"], "stars")
    top_star_values = positions.filter("group_rows - rows_below <= top_n").selectExpr(
        "view_id", "stars", "int(group_rows - rows_below) AS stars_rank"
    )
    ranked = join_lookup(filtered, materialize(top_star_values), ["view_id", "stars"])
    return ranked.select("view_id", "full_name", "stars", "stars_rank")


def _compute_cards(
    pre_aggregated: DataFrame, views: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute cards per view and group from a pre-aggregate by slicers and stars, omitting groups with no matches."""
    partials = pre_aggregate(pre_aggregated, [*SLICERS, *keys], _AGGREGATED_CARDS)
    partial_columns = [
        name for name in partials.columns if name not in (*SLICERS, *keys)
    ]
    group_keys = ["view_id", *keys]
    masked_partials = _join_views_with_filter_flags(
        partials, views, salt_by=SLICERS
    ).selectExpr(
        *group_keys,
        *(
            f"IF({_filter_predicate(_IGNORED_FILTER.get(name))}, {name}, 0) AS {name}"
            for name in partial_columns
        ),
    )
    medians = median_stars(
        _filter_by_views(pre_aggregated, views, salt_by=[*SLICERS, "stars"]), group_keys
    )
    return summarize(masked_partials, group_keys, _AGGREGATED_CARDS).join(
        medians, group_keys
    )


def _filter_by_views(
    df: DataFrame, views: DataFrame, salt_by: Sequence[str]
) -> DataFrame:
    return _join_views_with_filter_flags(df, views, salt_by).filter(_filter_predicate())


def _join_views_with_filter_flags(
    df: DataFrame, views: DataFrame, salt_by: Sequence[str]
) -> DataFrame:
    """Join rows to the views that match their domain, and add ``passes_<column>`` flags for the other filters.

    Each view gets one join key per domain, or the wildcard ``*`` if it lists none. Each row gets both its domain and
    ``*``. This allows an equi-join in which a row matches a view at most once.
    """
    domain_keys_sql = (
        "transform(array_distinct(array_compact(domains)), name -> concat('=', name))"
    )
    join_keys_sql = f"IF(array_size(domains) > 0, {domain_keys_sql}, array('*'))"
    keyed_views = views.selectExpr(
        "view_id", "struct(*) AS view", f"explode({join_keys_sql}) AS selector"
    )
    keyed_rows = df.selectExpr(
        "*", "explode(array(concat('=', domain), '*')) AS selector"
    )
    flag_exprs = (
        f"({predicate}) AS passes_{column}" for column, predicate in _FILTERS.items()
    )
    return join_salted(keyed_rows, keyed_views, ["selector"], salt_by).selectExpr(
        "*", *flag_exprs
    )


def _filter_predicate(ignoring: str | None = None) -> str:
    return " AND ".join(f"passes_{column}" for column in _FILTERS if column != ignoring)
