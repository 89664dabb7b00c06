"""Test the generic operators against brute-force results, on both small-table and large-table code paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, spark_partition_id, timestamp_seconds

from repomart.operators import joins, order_statistics
from repomart.operators.components import connected_components
from repomart.operators.fan_in import MAX_MERGED_ENTRIES, coalesce_for_fan_in
from repomart.operators.histograms import histogram
from repomart.operators.joins import fits_broadcast, join_lookup, join_salted
from repomart.operators.least_squares import fit_least_squares
from repomart.operators.ranking import first_per_group, top_n_per_group
from repomart.operators.sequences import with_previous
from repomart.operators.similarity import (
    frequent_entries,
    frequent_items,
    similar_items,
)
from repomart.sources.literals import literal_table
from tests.compare import assert_same_table, get_physical_plan, sorted_rows


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return integers by key, covering dense ranges, ties, values spanning many buckets, negatives and a singleton."""
    rng = random.Random(3)
    return {
        "crowded": [int(rng.lognormvariate(5, 2)) for _ in range(801)],
        "tied": [7] * 300 + [8] * 300,
        "spread": [rng.randrange(-(2**40), 2**40) for _ in range(200)],
        "edges": [-4_097, -17, -16, -1, 0, 15, 16, 17, 65_535, 65_536],
        "apart": [1, 10**12],
        None: [5],
    }


@pytest.fixture
def numbers(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    return literal_table(spark, rows, "key string, value bigint").repartition(5)


def test_quantiles_match_numpy(numbers, groups):
    levels = {"lowest": 0.0, "third": 1 / 3, "high": 0.99, "highest": 1.0}
    actual = {
        key: stats
        for key, *stats in sorted_rows(
            order_statistics.quantiles(numbers, ["key"], "value", levels)
        )
    }
    assert actual == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(levels.values()))], rel=1e-12
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "medians", [order_statistics.medians, order_statistics.medians_in_two_passes]
)
def test_weighted_medians_match_numpy(numbers, groups, medians, any_table_size):
    counts_df = numbers.groupBy("key", "value").count()
    actual = dict(sorted_rows(medians(counts_df, ["key"], "value", weight="count")))
    assert actual == {key: np.median(values) for key, values in groups.items()}


def test_descending_rank_matches_window_rank(numbers, any_table_size):
    non_null_df = numbers.filter("value IS NOT NULL")
    expected_df = non_null_df.withColumn(
        "place", F.rank().over(Window.orderBy(desc("value"))).cast("bigint")
    )
    assert_same_table(
        order_statistics.with_descending_rank(non_null_df, "value", "place"),
        expected_df,
    )


@pytest.mark.parametrize("threshold", [1_000, 2])
def test_top_n_per_group_above_and_below_limit_pushdown_threshold(
    numbers, groups, configure, threshold
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    actual_df = top_n_per_group(
        numbers.dropna(subset="value"), ["key"], [desc("value")], 3
    )
    top_n = {key: sorted(values, reverse=True)[:3] for key, values in groups.items()}
    assert set(sorted_rows(actual_df)) == {
        (key, value, rank) for key in top_n for rank, value in enumerate(top_n[key], 1)
    }


def test_first_per_group_applies_partial_limit_before_shuffle(numbers, groups):
    actual_df = first_per_group(numbers.dropna(subset="value"), ["key"], ["value"])
    assert dict(sorted_rows(actual_df)) == {
        key: min(values) for key, values in groups.items()
    }
    assert "row_number(), 1, Partial" in get_physical_plan(actual_df)


def test_coalesces_only_above_fan_in_limit(spark):
    def count_output_partitions(num_partitions: int) -> int:
        df = spark.range(num_partitions, numPartitions=num_partitions)
        return coalesce_for_fan_in(
            df, MAX_MERGED_ENTRIES // 1_000
        ).rdd.getNumPartitions()

    assert [count_output_partitions(20), count_output_partitions(5_000)] == [20, 1_000]


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a fact table with a third of its rows on one key, and a key frequency lookup. Sets HOT_KEYS to 5."""
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    fact_df = spark.range(6_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 500) AS key")
    return fact_df, fact_df.filter("key < 450").groupBy("key").count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salted_matches_standard_join(skewed, how, any_table_size):
    fact_df, lookup_df = skewed
    assert_same_table(
        join_salted(fact_df, lookup_df, ["key"], ["id"], how),
        fact_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("frequency", ["count", None])
def test_join_lookup_matches_standard_join(skewed, frequency, any_table_size):
    fact_df, lookup_df = skewed
    assert_same_table(
        join_lookup(fact_df, lookup_df, ["key"], frequency),
        fact_df.join(lookup_df, "key"),
    )


def test_hot_key_is_split_across_partitions_when_lookup_exceeds_broadcast_threshold(
    skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    configure("spark.sql.adaptive.enabled", False)
    fact_df, lookup_df = skewed
    assert not fits_broadcast(lookup_df)
    for joined_df in (
        join_salted(fact_df, lookup_df, ["key"], ["id"]),
        join_lookup(fact_df, lookup_df, ["key"]),
    ):
        row_counts = Counter(
            partition
            for key, partition in sorted_rows(
                joined_df.select("key", spark_partition_id())
            )
            if key == 0
        )
        assert max(row_counts.values()) <= row_counts.total() / 2


@pytest.mark.parametrize(
    "values", [[0, 1, 7, 7, 20, 50, 99, 100], [3, 3], [-40, 0, 10**6]]
)
def test_histograms_match_numpy(spark, values):
    df = literal_table(spark, [(value,) for value in [*values, None]], "stars bigint")
    values_by_scale = {
        Fraction: values,
        **({math.log1p: np.log1p(values)} if min(values) >= 0 else {}),
    }
    for scale, scaled_values in values_by_scale.items():
        counts, edges = np.histogram(scaled_values, 10)
        expected = [
            pytest.approx((i, edges[i], edges[i + 1], counts[i])) for i in range(10)
        ]
        assert sorted_rows(histogram(df, "stars", 10, "rows", scale)) == expected


def test_with_previous_matches_window_lag(spark):
    rng = random.Random(4)
    rows = [
        (i, rng.choice("aab"), rng.randrange(-200, 200, 20), rng.choice([1, 2, None]))
        for i in range(300)
    ]
    events_df = literal_table(
        spark, rows, "id bigint, key string, at bigint, value bigint"
    )
    events_df = events_df.withColumn("at", timestamp_seconds("at"))
    expected_df = events_df.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("at", "id"))
    )
    assert_same_table(
        with_previous(events_df, "key", "at", "id", "value", "before"), expected_df
    )


@pytest.mark.parametrize("few_edges", [1_000, 0])
def test_connected_components_of_chain_star_and_cycle(spark, few_edges):
    chain = random.Random(5).sample(range(24), 24)
    star = [(150, leaf) for leaf in range(100, 140)]
    cycle = [(201, 202), (202, 200), (200, 201), (201, 200)]
    edges_df = literal_table(
        spark, [*zip(chain, chain[1:]), *star, *cycle], "a bigint, b bigint"
    )
    nodes = [*range(24), *range(100, 140), 150, 200, 201, 202]
    assert sorted_rows(connected_components(edges_df, few_edges)) == [
        (node, node // 100 * 100) for node in nodes
    ]


@pytest.mark.parametrize("per_part", [64, 3])
def test_similar_items_match_brute_force_jaccard(spark, per_part, any_table_size):
    rng = random.Random(6)
    clusters = [[f"{cluster}-{i}" for i in range(5)] for cluster in range(8)]
    baskets = [[], [item for cluster in clusters for item in cluster]]
    baskets += [
        ["everywhere", *rng.sample(rng.choice(clusters), rng.randrange(5))]
        for _ in range(90)
    ]
    item_baskets = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in items:
            item_baskets[item].add(basket_id)
    expected = [
        (left, right)
        for left, right in combinations(sorted(item_baskets), 2)
        if len(item_baskets[left] & item_baskets[right])
        >= max(3, len(item_baskets[left] | item_baskets[right]) / 4)
    ]

    baskets_df = literal_table(
        spark, enumerate(baskets), "basket bigint, items array<string>"
    )
    items = frequent_items(baskets_df, 3)
    names_by_id = dict(sorted_rows(items.select("id", "item")))
    pairs = sorted_rows(
        similar_items(frequent_entries(baskets_df, items), 3, Fraction(1, 4), per_part)
    )
    assert (
        expected
        and sorted(tuple(sorted(map(names_by_id.get, pair))) for pair in pairs)
        == expected
    )


def test_least_squares_handles_constant_and_collinear_features(spark):
    rng = np.random.default_rng(7)
    flag = rng.integers(0, 2, 200).astype(float)
    size = rng.normal(50, 10, 200)
    features = np.column_stack([flag, 1 - flag, np.full(200, 0.1), size])
    target = 3 + 2 * flag - 0.5 * size + rng.normal(0, 1, 200)
    df = literal_table(
        spark,
        np.column_stack([features, target]),
        "a double, b double, c double, d double, y double",
    )

    fit = fit_least_squares(df, ["a", "b", "c", "d"], "y")

    design_matrix = np.column_stack([np.ones(200), features])
    expected_predictions = design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
    assert design_matrix @ [fit.intercept, *fit.coefficients.values()] == pytest.approx(
        expected_predictions
    )
    assert fit.r_squared == pytest.approx(
        1 - np.var(target - expected_predictions) / np.var(target)
    )
    assert fit_least_squares(df, ["a"], "c").r_squared is None
    assert fit_least_squares(df.limit(0), ["a"], "y") is None


@pytest.mark.parametrize("scale", [Fraction, math.log1p])
def test_histogram_handles_values_up_to_max_int64(spark, scale):
    df = literal_table(spark, [(0,), (2**63 - 1,)], "stars bigint")
    assert [
        count for *_, count in sorted_rows(histogram(df, "stars", 50, "rows", scale))
    ] == [1, *[0] * 48, 1]
