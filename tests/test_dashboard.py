"""Tests for dashboard measures, using a dataset small enough to verify by hand."""

import pytest

from repomart.plans import dashboard, marts, topics, views
from repomart.plans.matrix import StarMatrix
from repomart.plans.measures import MAIN_LABELS, MEASURES, pre_aggregate, summarize
from repomart.plans.processing import process
from repomart.sources.storage import materialize
from tests.compare import sorted_rows
from tests.samples import AS_OF, create_df, listing


@pytest.fixture(scope="module")
def repos(spark):
    rows = [
        listing(1, "a", stars="90", created_at="2015-01-01", topics="z,y,x,y"),
        listing(2, "b", stars="90", created_at="2017-01-01", topics="x,y,z"),
        listing(
            3,
            "c",
            stars="40",
            created_at="2018-01-01",
            topics="x,y,z",
            license="Closed",
        ),
        listing(
            4,
            "d",
            stars="5",
            created_at="2018-06-01",
            topics="w",
            pushed_at="2020-01-01",
            license=None,
        ),
        listing(
            5,
            "e",
            stars="0",
            created_at=None,
            domain="Maps",
            primary_language="Zed",
            topics="z",
        ),
    ]
    return materialize(process(create_df(spark, rows), AS_OF))


def test_pre_aggregation_preserves_all_measures(repos):
    pre_aggregated_df = pre_aggregate(repos, MAIN_LABELS)
    measure_names = list(MEASURES)
    assert sorted_rows(
        summarize(pre_aggregated_df, ["domain"], measure_names)
    ) == sorted_rows(summarize(repos, ["domain"], measure_names))


def test_view_selects_rows_matching_all_filters(spark, repos, any_table_size):
    view_df = views.single_view(
        spark, domains=["Robotics", "Maps", "Maps"], year_from=2017, is_active=True
    )
    assert sorted_rows(views.slice_repos(repos, view_df).select("full_name")) == [
        ("b",),
        ("c",),
    ]


def test_unknown_view_setting_raises(spark):
    with pytest.raises(ValueError, match="domain"):
        views.single_view(spark, domain=["Maps"])


def test_percentage_ignores_filter_on_its_own_column(spark, repos):
    measures_df = views.measures_by_view(
        repos, views.single_view(spark, is_active=False)
    )
    assert sorted_rows(
        measures_df.select("total_repos", "median_stars", "pct_active", "pct_stale")
    ) == [(1, 5, 400, 100)]


def test_top_n_dense_keeps_ties(spark, repos, any_table_size):
    ranked_df = views.top_n_dense(repos, views.single_view(spark, top_n=2))
    assert sorted_rows(ranked_df.select("full_name", "stars_rank")) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_yoy_is_null_when_previous_year_is_missing(repos):
    assert sorted_rows(dashboard.yoy_created(repos)) == [
        (2015, 1, None, None),
        (2017, 1, None, None),
        (2018, 2, 1, 100),
    ]


def test_license_share_denominator_is_top_n_in_mart_and_all_repos_in_dashboard(repos):
    assert sorted_rows(
        marts.top_licenses(repos, 1).select("license", "repos_share_pct")
    ) == [("Open 1.0", 100)]
    assert sorted_rows(dashboard.license_distribution(repos, 1)) == [
        (1, "Open 1.0", 3, 60),
        (2, None, 2, 40),
    ]


def test_top_topics_counts_duplicates_and_breaks_ties_by_first_occurrence(repos):
    assert sorted_rows(topics.top_topics(repos, 2)) == [("y", 4, 2), ("z", 4, 1)]


def test_co_occurring_topics_form_a_family(repos, any_table_size):
    assert sorted_rows(topics.topic_families(repos)) == [
        ("x", 3, "x", 3, 4),
        ("y", 3, "x", 3, 4),
        ("z", 4, "x", 3, 4),
    ]


def test_matrix_raises_when_pivot_limit_is_exceeded(repos, configure):
    configure("spark.sql.pivotMaxValues", 1)
    with pytest.raises(ValueError, match="pivotMaxValues"):
        StarMatrix.of_all_languages(repos)
