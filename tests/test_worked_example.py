"""Test every mart, EDA and site query against hand-calculated results for a three-repository dataset.

The score inputs are capped at 2,000 + 0.98 * 4,000 = 5,920 stars, 500 + 0.98 * 100 = 598 forks and 2 topics, giving
scores of 100, 32.0 and 41.2. The repositories are 3,652, 730 and 730 days old, last pushed 10, 730 and 180 days ago.
"""

from concurrent.futures import ThreadPoolExecutor
from math import log

import pytest

from repomart.queries.catalogue import all_queries
from repomart.sources.tables import LISTINGS, VIEWS
from tests.compare import sorted_rows
from tests.samples import add_parquet_file, listing

ORG = "Organization"
INPUT_COLUMNS = {
    "full_name": ("o/a", "o/b", "o/c"),
    "domain": ("Maps", "Maps", "Music"),
    "description": ("A", None, None),
    "primary_language": ("Quill", "Zed", "Quill"),
    "stars": ("6000", "2000", "2000"),
    "forks": ("600", "100", "500"),
    "open_issues": ("60", "0", "10"),
    "has_wiki": ("True", "False", "True"),
    "has_pages": ("False", "True", "False"),
    "has_projects": ("True", "False", "False"),
    "created_at": ("2016-03-15", "2024-03-15", "2024-03-15"),
    "pushed_at": ("2026-03-05", "2024-03-15", "2025-09-16"),
    "default_branch": ("main", "dev", "main"),
    "owner_type": (ORG, "User", ORG),
    "license": ("Open", None, "Open"),
    "topics": ("x,y", "y", None),
}
RISING = "Rising (<5K)"
POPULAR = "Popular (5K-20K)"
TIER_COUNTS = {
    RISING: 2,
    POPULAR: 1,
    "Trending (20K-50K)": 0,
    "Hot (50K-100K)": 0,
    "Legendary (100K+)": 0,
}
BIN_COUNTS = [2, *[0] * 48, 1]
LOG_BIN_WIDTH = (log(6001) - log(2001)) / 50

EXPECTED = {
    "int_language_stats": [
        ("Quill", 2, 8000, 1100, 4000, 4000, 0.18, 6, 0.5, 1, 70.6),
        ("Zed", 1, 2000, 100, 2000, 2000, 0.05, 2, 0, 1, 32),
    ],
    "int_domain_language": [
        ("Maps", "Quill", 1, 6000),
        ("Maps", "Zed", 1, 2000),
        ("Music", "Quill", 1, 2000),
    ],
    "mart_kpis": [
        (
            3,
            10_000,
            1200,
            3333,
            2000,
            6000,
            4.7,
            33.3,
            66.7,
            66.7,
            0.1333,
            70,
            2,
            2,
            57.7,
        )
    ],
    "mart_domain": [
        ("Maps", 2, 8000, 700, 4000, 6000, 6, 0.5, 66, 1.5, 0.5, 80),
        ("Music", 1, 2000, 500, 2000, 2000, 2, 0, 41.2, 0, 1, 20),
    ],
    "mart_language": [
        ("Quill", 2, 8000, 4000, 4000, 550, 0.18, 0.5, 70.6),
        ("Zed", 1, 2000, 2000, 2000, 100, 0.05, 0, 32),
    ],
    "mart_owner_type": [
        (ORG, 2, 8000, 4000, 70.6, 0.5, 1),
        ("User", 1, 2000, 2000, 32, 0, 0),
    ],
    "mart_license": [
        ("No License", 1, 2000, 2000, 32, 33.33),
        ("Open", 2, 8000, 4000, 70.6, 66.67),
    ],
    "mart_star_tier": [
        (POPULAR, 1, 6000, 6000, 600, 0.1, 100, 1, 1),
        (RISING, 2, 4000, 2000, 300, 0.15, 36.6, 0, 0.5),
    ],
    "mart_creation_trend": [
        (2016, "Q1", 1, 6000, 600, 100, 1, 1, "2016 Q1"),
        (2024, "Q1", 2, 2000, 300, 36.6, 0.5, 0.5, "2024 Q1"),
    ],
    "mart_activity_by_domain": [
        ("Maps", 1, 1, 2, 370, 50, 50),
        ("Music", 0, 0, 1, 180, 0, 0),
    ],
    "mart_engagement": [
        ("Maps", 0.075, 0.005, 2.19, 1.5, 0.5, 0.5, 0.5),
        ("Music", 0.25, 0.005, 2.74, 0, 1, 0, 0),
    ],
    "mart_topics_frequency": [("x", 1, 2), ("y", 2, 1)],
    "mart_default_branch": [("dev", 1, 2000), ("main", 2, 4000)],
    "mart_domain_language_matrix": [
        ("Maps", "Quill", 1, 6000),
        ("Maps", "Zed", 2, 2000),
        ("Music", "Quill", 1, 2000),
        ("Music", "Zed", 2, 0),
    ],
    "mart_top_repos": [
        (
            1,
            "o/a",
            "tool",
            "Maps",
            "Quill",
            6000,
            600,
            60,
            "Open",
            ORG,
            10,
            10,
            0.1,
            1.64,
            2,
            True,
            100,
            POPULAR,
        ),
        (
            2,
            "o/b",
            "tool",
            "Maps",
            "Zed",
            2000,
            100,
            0,
            "No License",
            "User",
            2,
            730,
            0.05,
            2.74,
            1,
            False,
            32,
            RISING,
        ),
        (
            3,
            "o/c",
            "tool",
            "Music",
            "Quill",
            2000,
            500,
            10,
            "Open",
            ORG,
            2,
            180,
            0.25,
            2.74,
            0,
            False,
            41.2,
            RISING,
        ),
    ],
    "eda_overview": [(3, ["Maps", "Music"], 2, 2000, 6000, 2016, 2024)],
    "eda_null_counts": [("description", 2)],
    "eda_stars_by_domain": [("Maps", 8000), ("Music", 2000)],
    "eda_top_languages": [(1, "Quill", 2), (2, "Zed", 1)],
    "eda_yearly_trend": [(2016, 1, 6000), (2024, 2, 2000)],
    "eda_stars_histogram": [
        (i, 2000 + 80 * i, 2080 + 80 * i, n) for i, n in enumerate(BIN_COUNTS)
    ],
    "eda_log_stars_histogram": [
        (i, log(2001) + i * LOG_BIN_WIDTH, log(2001) + (i + 1) * LOG_BIN_WIDTH, n)
        for i, n in enumerate(BIN_COUNTS)
    ],
    "eda_language_heatmap": [
        ("Maps", "Quill", 6000, 6),
        ("Maps", "Zed", 2000, 2),
        ("Music", "Quill", 2000, 2),
        ("Music", "Zed", 0, 0),
    ],
    "eda_owner_type_share": [(ORG, 2, 200 / 3, 4000), ("User", 1, 100 / 3, 2000)],
    "eda_tier_counts": [
        (position, *tier_count)
        for position, tier_count in enumerate(TIER_COUNTS.items(), 1)
    ],
    "eda_top_topics": [("x", 1, 2), ("y", 2, 1)],
    "eda_activity_rates": [("Maps", 50, 50), ("Music", 0, 0)],
    "eda_insights": [
        (
            "o/a",
            6000,
            "Maps",
            "Quill",
            100 / 3,
            100 / 3,
            200 / 3,
            10_000 / 3,
            0.4 / 3,
            14 / 3,
        )
    ],
    "eda_report": [
        (figure, str(label), series, value)
        for figure, series, points in [
            (1, "total_stars", {"Maps": 8000, "Music": 2000}),
            (2, "nb_repos", {"Quill": 2, "Zed": 1}),
            (3, "nb_repos", {2016: 1, 2024: 2}),
            (3, "avg_stars", {2016: 6000, 2024: 2000}),
            (4, "linear", dict(enumerate(BIN_COUNTS))),
            (4, "log", dict(enumerate(BIN_COUNTS))),
            (5, "Quill", {"Maps": 6, "Music": 2}),
            (5, "Zed", {"Maps": 2, "Music": 0}),
            (6, "nb_repos", {ORG: 2, "User": 1}),
            (6, "avg_stars", {ORG: 4000, "User": 2000}),
            (7, "nb_repos", TIER_COUNTS),
            (8, "frequency", {"x": 1, "y": 2}),
            (9, "pct_active", {"Maps": 50, "Music": 0}),
            (9, "pct_stale", {"Maps": 50, "Music": 0}),
        ]
        for label, value in points.items()
    ],
    "site_summary_data": [
        (section, position, label, value)
        for section, entries in {
            "kpi": dict(
                total_repos=3,
                total_stars=10_000,
                pct_active_repos=33.3,
                unique_languages=2,
                unique_domains=2,
            ),
            "languages": {"Quill": 2, "Zed": 1},
            "years": {"2016": 1, "2024": 2},
            "topics": {"y": 2, "x": 1},
        }.items()
        for position, (label, value) in enumerate(entries.items(), 1)
    ],
    "site_domain_leaderboard": [
        ("Maps", 1, 8000, 4000, 1, 50, 0, 50, 1),
        ("Music", 2, 2000, 2000, 2, 0, 100, 0, 2),
    ],
    "site_top_repos_card": [
        (1, "o/a", "Maps", "Quill", 6000, 100, 100, "actif", "high"),
        (2, "o/b", "Maps", "Zed", 2000, 32, 33, "stale", "low"),
        (3, "o/c", "Music", "Quill", 2000, 41.2, 33, "stale", "low"),
    ],
    # The only saved view filters to inactive repositories in Maps, matching o/b. The active o/a matches only on domain.
    "bi_measures_by_group": [
        (
            1,
            key,
            value,
            1,
            2000,
            2000,
            2000,
            0.05,
            32,
            100 * (key == "domain"),
            100,
            100,
            0,
            0,
        )
        for key, value in {
            "domain": "Maps",
            "primary_language": "Zed",
            "owner_type": "User",
            "license": "No License",
            "star_tier": RISING,
            "period": "2024 Q1",
        }.items()
    ],
}


def round_floats(rows: list[tuple]) -> list[list]:
    return [
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    repos = [
        listing(row_id, **dict(zip(INPUT_COLUMNS, values)))
        for row_id, values in enumerate(zip(*INPUT_COLUMNS.values()), 1)
    ]
    add_parquet_file(data_dir, LISTINGS, [listing(4, "o/a", stars="9"), *repos])
    add_parquet_file(
        data_dir, VIEWS, [{"view_id": 1, "domains": ["Maps"], "is_active": False}]
    )

    def run_query(query_name: str) -> list[tuple]:
        return sorted_rows(all_queries()[query_name](spark, str(data_dir)))

    with ThreadPoolExecutor(4) as pool:
        yield {
            query_name: pool.submit(run_query, query_name) for query_name in EXPECTED
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert round_floats(results[name].result()) == round_floats(sorted(EXPECTED[name]))


def test_expected_results_cover_all_intermediate_mart_eda_and_site_queries():
    assert {
        name
        for name in all_queries()
        if name.startswith(("int_", "mart_", "eda_", "site_"))
    } <= EXPECTED.keys()


def test_mean_preserves_precision_with_large_values(spark, tmp_path):
    issue_counts = [10**18, *[7] * 8, -(10**18)]
    add_parquet_file(
        tmp_path,
        LISTINGS,
        [
            listing(row_id, stars="1", open_issues=str(count))
            for row_id, count in enumerate(issue_counts)
        ],
    )
    assert (
        all_queries()["mart_engagement"](spark, str(tmp_path))
        .first()
        .avg_issues_per_star
        == 5.6
    )
