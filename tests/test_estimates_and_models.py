"""Tests for approximate aggregates, sampling and models, validated against exact results and holdout data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from repomart.plans import (
    dashboard,
    estimates,
    exploration,
    influencers,
    marts,
    score,
    segments,
)
from repomart.plans.narrative import narrative
from repomart.plans.processing import process
from repomart.sources.storage import materialize
from repomart.sources.tables import LISTINGS
from tests.compare import assert_same_table, get_physical_plan, sorted_rows
from tests.samples import AS_OF, awkward_listings, create_df, listing


@pytest.fixture(scope="module")
def listings() -> list[dict]:
    """Return edge-case listings plus a larger set whose stars depend on domain, owner type and age."""
    rng = random.Random(9)
    rows = awkward_listings(150)
    for row_id in range(10_000, 16_000):
        domain = rng.choice(["Robotics", "Maps", "Music"])
        owner_type = rng.choice(["Organization", "User"])
        year = rng.randrange(2010, 2026)
        log_stars = (
            4
            + 2 * (domain == "Maps")
            + 1.5 * (owner_type == "Organization")
            + 2 * (year < 2016)
        )
        values = {
            "stars": str(int(math.exp(rng.gauss(log_stars, 0.7)))),
            "forks": str(rng.randrange(5_000)),
            "created_at": f"{year}-03-01",
            "has_projects": rng.choice(["True", "False"]),
            "owner_login": f"owner-{rng.randrange(2_000)}",
            "topics": ",".join(
                f"t{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(6))
            ),
        }
        rows.append(listing(row_id, domain=domain, owner_type=owner_type, **values))
    return rows


@pytest.fixture(scope="module")
def repos(spark, listings):
    return materialize(process(create_df(spark, listings), AS_OF).repartition(3))


@pytest.fixture(scope="module")
def local(repos):
    """Return ``repos`` as a pandas DataFrame."""
    return repos.toArrow().to_pandas()


def is_within_rank_error(
    estimate: float, values, quantile: float, relative_error: float
) -> bool:
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - relative_error) * len(sorted_values)), 1)
    max_rank = math.ceil((quantile + relative_error) * len(sorted_values))
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_caps_are_within_rank_error_and_used_in_scores(repos):
    scored_pdf = score.with_score(repos, score.approx_caps(repos)).toArrow().to_pandas()
    [star_cap], [fork_cap] = scored_pdf.star_cap.unique(), scored_pdf.fork_cap.unique()
    assert is_within_rank_error(
        star_cap, scored_pdf.stars, 0.99, 0.001
    ) and is_within_rank_error(fork_cap, scored_pdf.forks, 0.99, 0.001)
    scaled_stars = np.minimum(scored_pdf.stars / star_cap, 1)
    scaled_forks = np.minimum(scored_pdf.forks / fork_cap, 1)
    expected = (
        0.60 * scaled_stars
        + 0.25 * scaled_forks
        + 0.15 * (scored_pdf.topics_count / scored_pdf.topics_count.max())
    ) * 100
    assert scored_pdf.popularity_score.tolist() == expected.round(1).tolist()


def test_approx_medians_are_within_rank_error(repos, local):
    groups = {None: local, **dict(iter(local.groupby("primary_language")))}
    actual = sorted_rows(estimates.language_medians(repos))
    assert len(actual) == len(groups)
    for language, repo_count, total_stars, median in actual:
        stars = groups[language].stars
        assert (repo_count, total_stars) == (len(stars), stars.sum())
        assert is_within_rank_error(median, stars, 0.5, 0.01)


def test_approx_distinct_counts_are_within_tolerance(spark, listings):
    actual = sorted_rows(estimates.distinct_counts(create_df(spark, listings)))
    domains = {row["domain"].strip() for row in listings if row["domain"]}
    assert [domain for domain, *_ in actual] == [None, *sorted(domains)]
    for domain, listing_count, *distinct_counts in actual:
        rows = [
            row
            for row in listings
            if domain is None or row["domain"] and row["domain"].strip() == domain
        ]
        names, owners = (
            {row[column] for row in rows} - {None}
            for column in ("full_name", "owner_login")
        )
        topics = {
            topic.strip() for row in rows for topic in (row["topics"] or "").split(",")
        } - {""}
        assert listing_count == len(rows)
        assert distinct_counts == pytest.approx(
            [len(names), len(owners), len(topics)], rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    ("n", "tracked"), [(100, 49_000), (5, 90), (20, 20)], ids=["all", "few", "too_few"]
)
def test_approx_top_topics_are_within_sketch_error_bound(repos, local, n, tracked):
    exact_counts = Counter(topic for topics in local.topics_list for topic in topics)
    error_bound = 3.5 * exact_counts.total() / tracked
    ranks, topics, frequencies, totals = zip(
        *sorted_rows(estimates.top_topics(repos, n, tracked))
    )
    assert (
        ranks == tuple(range(1, n + 1))
        and len(set(topics)) == n
        and set(totals) == {exact_counts.total()}
    )
    assert list(frequencies) == sorted(frequencies, reverse=True)
    assert frequencies == pytest.approx(
        [exact_counts[topic] for topic in topics], abs=error_bound
    )
    assert (
        max(exact_counts[topic] for topic in exact_counts.keys() - topics)
        <= min(exact_counts[topic] for topic in topics) + 2 * error_bound
    )


def test_approx_top_topics_returns_n_rows_in_one_scan_for_long_tail(spark):
    topic_expr = "IF(id % 10 = 0, 'leader', concat('t', id)) AS topic"
    result_df = estimates.top_topics(
        spark.range(300_000)
        .selectExpr(topic_expr)
        .selectExpr("array(topic) AS topics_list")
    )
    (_, top_topic, frequency, total), *other_rows = sorted_rows(result_df)
    assert (top_topic, total) == ("leader", 300_000) and frequency == pytest.approx(
        30_000, abs=30
    )
    assert len({topic for _, topic, _, _ in other_rows}) == 99 and all(
        estimate <= 31 for _, _, estimate, _ in other_rows
    )
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("Range (") == 1
    )


def test_scatter_sample_is_representative_per_tier_and_deterministic(repos, local):
    sample_df = dashboard.scatter_sample(repos)
    sample_pdf = (
        sample_df.toArrow()
        .to_pandas()
        .merge(local[["full_name", "stars", "forks", "star_tier", "row_id"]])
    )
    assert (
        set(sample_pdf.star_tier) == set(local.star_tier.dropna())
        and sample_pdf.full_name.is_unique
    )
    for tier, tier_sample in sample_pdf.groupby("star_tier"):
        population = local[local.star_tier == tier]
        assert sorted(tier_sample.sample_no) == list(
            range(1, min(len(population), 1_000) + 1)
        )
        assert set(tier_sample.tier_repos) == {
            len(population)
        } and tier_sample.weight.sum() == pytest.approx(len(population))
        for column in ("stars", "forks", "row_id"):
            ecdfs = (
                np.sort(pdf[column]).searchsorted(population[column], "right")
                / len(pdf)
                for pdf in (tier_sample, population)
            )
            assert np.abs(np.subtract(*ecdfs)).max() < 0.08
    assert_same_table(
        dashboard.scatter_sample(repos.repartition(5, "forks")), sample_df
    )


def test_linear_model_matches_numpy(repos, local):
    training_pdf = local.dropna(subset="age_years").assign(intercept=1)
    model_pdf = influencers.linear_model(repos).toArrow().to_pandas()
    design_matrix = training_pdf[model_pdf.term].to_numpy(float)
    target = np.log1p(training_pdf.stars)
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    assert len(model_pdf) == 10 and set(model_pdf.nb_repos) == {len(training_pdf)}
    assert model_pdf.coefficient.tolist() == pytest.approx(coefficients, abs=1e-8)
    assert model_pdf.r_squared[0] == pytest.approx(
        1 - np.var(target - design_matrix @ coefficients) / np.var(target)
    )


def compute_holdout_error_ratio(predictions_pdf) -> float:
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    baseline = predictions_pdf[~predictions_pdf.held_out].log_stars.mean()
    return ((holdout_pdf.log_stars - holdout_pdf.predicted) ** 2).sum() / (
        (holdout_pdf.log_stars - baseline) ** 2
    ).sum()


def test_segments_capture_predictors_of_stars(repos, local):
    result_pdf = segments.segment_repos(repos).toArrow().to_pandas()
    assert sorted(result_pdf.full_name) == sorted(
        local.dropna(subset="age_years").full_name
    )
    assert compute_holdout_error_ratio(result_pdf) < 0.3
    assert result_pdf.segment_id.nunique() == result_pdf.segment_rule.nunique() <= 16
    training_means = (
        result_pdf[~result_pdf.held_out].groupby("segment_id").log_stars.mean()
    )
    assert result_pdf.predicted.tolist() == pytest.approx(
        training_means[result_pdf.segment_id].tolist()
    )
    assert (
        result_pdf.merge(local, on="full_name")
        .groupby(list(segments.FEATURES))
        .segment_id.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize(
    ("feature", "values", "is_popular"),
    [
        ("topics_count", "21 + 2 * int(id % 2)", "topics_count = 23"),
        ("age_years", "IF(id % 2 = 0, 0.2D, 0.9D)", "age_years > 0.5"),
        ("domain", "concat('d', id % 201)", "hash(domain) > 0"),
    ],
)
def test_segments_can_split_any_two_feature_values(spark, feature, values, is_popular):
    default_columns = {name: lit(False) for name in influencers.BOOLEAN_FEATURES} | {
        "domain": lit("d")
    }
    default_columns |= {
        "topics_count": lit(1),
        "age_years": lit(1.0),
        "row_id": col("id"),
        "full_name": col("id"),
    }
    repos = spark.range(2_000).withColumns(default_columns | {feature: expr(values)})
    repos = repos.withColumn("stars", expr(f"IF({is_popular}, 9000, 10)"))
    result_pdf = segments.segment_repos(repos).toArrow().to_pandas()
    assert (
        result_pdf.segment_id.nunique() == 2
        and compute_holdout_error_ratio(result_pdf) < 1e-9
    )


def test_segments_beat_baseline_on_sample_data_holdout(spark, sample_dir):
    repos = process(LISTINGS.read(spark, sample_dir), AS_OF)
    assert (
        compute_holdout_error_ratio(segments.segment_repos(repos).toArrow().to_pandas())
        <= 0.85
    )


def test_holdout_labels_do_not_leak_into_segments(repos):
    modified_df = repos.withColumn("stars", expr("IF(row_id % 5 = 0, row_id, stars)"))
    assert_same_table(
        *(segments.segment_repos(df).drop("log_stars") for df in (repos, modified_df))
    )


def test_identical_training_rows_form_one_segment(spark):
    repos = process(
        create_df(spark, [listing(1), listing(2), listing(5, domain="Maps")]), AS_OF
    )
    result_df = segments.segment_repos(repos).select(
        "segment_id", "segment_rule", "predicted"
    )
    assert (
        sorted_rows(result_df)
        == [(1, "all repositories", pytest.approx(math.log(101)))] * 3
    )


def get_narrative_by_subject(spark, rows: list[dict]) -> dict[str, str]:
    repos = materialize(process(create_df(spark, rows), AS_OF))
    return {
        subject: text
        for _, subject, text in sorted_rows(
            narrative(marts.kpis(repos), exploration.insights(repos))
        )
    }


def test_narrative_reports_metrics(spark):
    sentences = get_narrative_by_subject(
        spark,
        [
            listing(1, "a/lead", stars="9800", domain="Maps"),
            listing(2),
            listing(3, pushed_at=None),
        ],
    )
    assert "3 repositories in 2 domains" in sentences["size"]
    assert sentences["top_repo"] == "a/lead leads with 9,800 stars, 98.0% of the total."
    assert (
        "median repository has 100 stars and the mean is 3,333, so a few large"
        in sentences["stars"]
    )
    assert sentences["engagement"] == "There are 0.3 forks for every 100 stars."
    assert sentences["activity"].startswith(
        "More than half of the repositories are active: 66.7%"
    )


def test_narrative_omits_missing_metrics(spark):
    sentences = get_narrative_by_subject(
        spark, [listing(1, stars="0", created_at=None, primary_language=None)]
    )
    assert (
        "size" in sentences
        and not {"age", "top_language", "top_repo", "score"} & sentences.keys()
    )
