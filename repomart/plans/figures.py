"""Data points for the nine exploratory figures, in a common schema of label, series and value."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from repomart.plans import exploration
from repomart.plans.measures import MAIN_LABELS, pre_aggregate
from repomart.plans.topics import top_topics

POINT_SCHEMA = "figure int, label string, series string, value double"
PLOTTED_TOPICS = 20

Summary = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Figure:
    """A figure definition. ``build`` returns (label, series, value); set ``needs_detail`` for row-level input."""

    number: int
    title: str
    build: Summary
    needs_detail: bool = False

    def points(self, repos: DataFrame, sums: DataFrame) -> DataFrame:
        """Build the figure's points from the processed table or the output of ``pre_aggregate_for_figures``."""
        return (
            self.build(repos if self.needs_detail else sums)
            .toDF("label", "series", "value")
            .selectExpr(
                f"{self.number} AS figure",
                "string(label) AS label",
                "series",
                "double(value) AS value",
            )
        )


def pre_aggregate_for_figures(repos: DataFrame) -> DataFrame:
    """Build the pre-aggregated table shared by six of the figures."""
    return pre_aggregate(
        repos,
        MAIN_LABELS,
        ["total_stars", "avg_stars", "pct_active_repos", "pct_stale_repos"],
    )


def _make_series_builder(
    summary_fn: Summary, label_column: str, *series_columns: str
) -> Summary:
    return lambda repos: summary_fn(repos).unpivot(
        [label_column], list(series_columns), "series", "value"
    )


def _linear_and_log_histograms(repos: DataFrame) -> DataFrame:
    linear = exploration.stars_histogram(repos).selectExpr(
        "bin_no", "'linear'", "nb_repos"
    )
    return linear.union(
        exploration.log_stars_histogram(repos).selectExpr("bin_no", "'log'", "nb_repos")
    )


FIGURES = (
    Figure(
        1,
        "stars_by_domain",
        _make_series_builder(exploration.stars_by_domain, "domain", "total_stars"),
    ),
    Figure(
        2,
        "languages",
        _make_series_builder(exploration.top_languages, "primary_language", "nb_repos"),
    ),
    Figure(
        3,
        "years",
        _make_series_builder(
            exploration.yearly_trend, "created_year", "nb_repos", "avg_stars"
        ),
        needs_detail=True,
    ),
    Figure(4, "star_histograms", _linear_and_log_histograms, needs_detail=True),
    Figure(
        5,
        "language_heatmap",
        lambda repos: exploration.language_heatmap(repos).drop("total_stars"),
    ),
    Figure(
        6,
        "owner_types",
        _make_series_builder(
            exploration.owner_type_share, "owner_type", "nb_repos", "avg_stars"
        ),
    ),
    Figure(
        7,
        "tiers",
        _make_series_builder(exploration.tier_counts, "star_tier", "nb_repos"),
    ),
    Figure(
        8,
        "topics",
        _make_series_builder(
            partial(top_topics, n=PLOTTED_TOPICS), "topic", "frequency"
        ),
        needs_detail=True,
    ),
    Figure(
        9,
        "activity",
        _make_series_builder(
            exploration.activity_rates, "domain", "pct_active", "pct_stale"
        ),
    ),
)
