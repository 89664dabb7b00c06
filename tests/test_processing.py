"""Test cleaning, feature engineering and scoring on inputs small enough to verify by hand."""

import re

import pytest

from repomart.plans import cleaning, marts
from repomart.plans.processing import process, process_with_audit
from repomart.plans.quality import quality_report
from repomart.sources.tables import LISTINGS
from tests.compare import assert_same_table, get_physical_plan, sorted_rows
from tests.samples import AS_OF, awkward_listings, create_df, listing


@pytest.fixture(scope="module")
def repos(spark) -> dict[str, dict]:
    rows = [
        listing(4, "a/large", domain="Maps", stars="1"),
        listing(
            1,
            "a/large",
            stars="150000",
            forks="30000",
            open_issues="12",
            topics="x, y,z,x",
        ),
        listing(
            2,
            "b/bare",
            primary_language=None,
            license=None,
            topics=None,
            owner_type=None,
            has_wiki=None,
        ),
        listing(
            3,
            "c/idle",
            stars="0",
            forks="3",
            created_at="soon",
            pushed_at="2024-01-01",
            owner_type=" User",
        ),
    ]
    return {
        row["full_name"]: row
        for row in process(create_df(spark, rows), AS_OF).toArrow().to_pylist()
    }


def assert_fields_equal(repo: dict, **expected) -> None:
    assert {name: repo[name] for name in expected} == expected


def test_deduplication_keeps_first_listing_per_repo(repos):
    assert set(repos) == {"a/large", "b/bare", "c/idle"}
    assert_fields_equal(
        repos["a/large"],
        row_id=1,
        domain="Robotics",
        stars=150_000,
        has_wiki=True,
        has_pages=False,
    )


def test_computes_all_features_for_valid_listing(repos):
    repo = repos["a/large"]
    assert_fields_equal(
        repo,
        created_year=2020,
        created_month=1,
        created_quarter="Q1",
        age_days=2_265,
        age_years=6.2,
    )
    assert_fields_equal(repo, days_since_update=5, days_since_push=14)
    assert_fields_equal(repo, is_active=True, is_recently_updated=True, is_stale=False)
    assert_fields_equal(
        repo,
        fork_ratio=0.2,
        issues_per_star=0.00008,
        stars_per_day=66.23,
        forks_per_day=13.245,
    )
    assert_fields_equal(repo, star_tier="Legendary (100K+)", size_tier="Tiny (<1MB)")
    assert_fields_equal(
        repo, is_org=True, has_license=True, is_open_source_friendly=True
    )
    assert_fields_equal(
        repo, topics_list=["x", "y", "z", "x"], topics_count=4, popularity_score=100.0
    )


def test_fills_missing_values_with_defaults(repos):
    repo = repos["b/bare"]
    assert_fields_equal(
        repo,
        primary_language="Unknown",
        license="No License",
        topics="",
        topics_list=[],
        owner_type=None,
    )
    assert_fields_equal(
        repo, has_wiki=False, has_topics=False, has_license=False, is_org=False
    )


def test_keeps_row_with_zero_stars_and_unparseable_timestamp(repos):
    repo = repos["c/idle"]
    assert_fields_equal(
        repo,
        star_tier=None,
        fork_ratio=3.0,
        created_at=None,
        age_days=None,
        stars_per_day=None,
    )
    assert_fields_equal(
        repo, is_active=False, is_stale=True, owner_type="User", popularity_score=7.5
    )


def test_drops_duplicates_even_when_first_listing_is_invalid(spark):
    rows = [
        listing(1, "a/a", domain=None, stars="-1"),
        listing(2, "a/a"),
        listing(3, None),
        listing(4, None),
        listing(5, stars="-1", forks="-1"),
        listing(6, forks="-1"),
        listing(7, stars="-0.5", open_issues="-5"),
    ]
    listings_df = create_df(spark, rows)
    assert sorted_rows(
        cleaning.clean_listings(listings_df).select("row_id", "stars", "open_issues")
    ) == [(7, 0, -5)]
    assert sorted_rows(
        cleaning.rejected_listings(listings_df).select(
            "row_id", "reason", "first_row_id"
        )
    ) == [
        (1, "missing_critical", None),
        (2, "duplicate", 1),
        (3, "missing_critical", None),
        (4, "duplicate", 3),
        (5, "negative_stars", None),
        (6, "negative_forks", None),
    ]
    assert (
        sorted_rows(cleaning.row_audit(listings_df))
        == sorted_rows(process_with_audit(listings_df, AS_OF)[1])
        == [(7, 2, 2, 2, 1, 6)]
    )


def test_all_scores_are_null_when_any_cap_is_zero(spark):
    repos_df = process(
        create_df(spark, [listing(1, forks="0"), listing(2, forks=None)]), AS_OF
    )
    assert sorted_rows(repos_df.select("popularity_score")) == [(None,), (None,)]


def test_output_is_independent_of_input_order_and_partitioning(spark):
    rows = awkward_listings()
    coalesced_df = create_df(spark, rows).coalesce(1)
    shuffled_df = create_df(spark, rows[::-1]).repartition(7)
    assert_same_table(process(coalesced_df, AS_OF), process(shuffled_df, AS_OF))
    assert sorted_rows(marts.engagement(process(coalesced_df, AS_OF))) == sorted_rows(
        marts.engagement(process(shuffled_df, AS_OF))
    )


def test_quality_rules_pass_valid_rows_and_count_violations(spark):
    valid_rows = (
        process(create_df(spark, [listing(1), listing(2, license=None)]), AS_OF)
        .toArrow()
        .to_pylist()
    )
    dirty_rows = [
        *valid_rows,
        valid_rows[0] | {"forks": -1, "domain": None},
        valid_rows[0] | {"popularity_score": None, "forks": -2},
    ]
    schema = process(create_df(spark, []), AS_OF).schema.toNullable().toDDL()

    def count_violations(rows):
        report_df = quality_report(create_df(spark, rows, schema))
        return dict(
            sorted_rows(report_df.filter("NOT passed").select("rule", "violations"))
        )

    assert count_violations(valid_rows) == {}
    assert count_violations(dirty_rows) == {
        "full_name_unique": 2,
        "forks_non_negative": 2,
        "critical_not_null": 1,
        "score_in_range": 1,
    }


def test_mart_prunes_unused_columns_and_skips_unused_caps(spark, sample_dir):
    plan = get_physical_plan(
        marts.top_branches(process(LISTINGS.read(spark, sample_dir), AS_OF))
    )
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)]", plan)
    required_columns = {"row_id", "forks", "default_branch", *cleaning.CRITICAL_COLUMNS}
    assert {
        column.partition("#")[0] for column in scanned_columns.split(",")
    } == required_columns
