"""Group repositories into a few interpretable popularity segments using a regression tree.

Each domain is target-encoded as the mean log stars of its training rows, so the tree supports any number of domains.
Domains not seen in training fall back to the global mean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit

from repomart.operators.joins import join_salted
from repomart.operators.regression_tree import Condition, fit_tree, leaf_index
from repomart.plans.influencers import (
    BOOLEAN_FEATURES,
    NUMERIC_FEATURES,
    with_log_stars,
)
from repomart.sources.storage import Scratch, materialize

FEATURES = ("domain", *BOOLEAN_FEATURES, *NUMERIC_FEATURES)

# Hold out every fifth repository from training so the segments can be evaluated on unseen rows.
HOLD_OUT_EVERY = 5


def segment_repos(repos: DataFrame, depth: int = 4, min_size: int = 20) -> DataFrame:
    """Assign each repository of known age to one of at most ``2 ** depth`` segments, with that segment's prediction."""
    dataset = with_log_stars(repos).withColumn(
        "held_out", col("row_id") % HOLD_OUT_EVERY == 0
    )
    agg_exprs = count("*").alias("size"), F.sum(
        col("log_stars").cast("decimal(18, 15)")
    ).alias("total")
    with Scratch() as scratch:
        feature_stats = scratch.materialize(
            dataset.filter("NOT held_out").groupBy(*FEATURES).agg(*agg_exprs)
        )
        domain_stats = materialize(
            feature_stats.groupBy("domain")
            .sum("size", "total")
            .toDF("domain", "size", "total")
        )
        training_df = scratch.materialize(
            _with_domain_mean(feature_stats, domain_stats)
        )
        leaves = fit_tree(
            training_df,
            ["domain_mean", *BOOLEAN_FEATURES, *NUMERIC_FEATURES],
            depth,
            min_size,
        )
    rules = [
        " and ".join(map(_format_condition, leaf.conditions)) or "all repositories"
        for leaf in leaves
    ]
    return (
        _with_domain_mean(dataset, domain_stats)
        .withColumn("leaf", leaf_index(leaves))
        .select(
            "full_name",
            "held_out",
            "log_stars",
            expr("leaf + 1 AS segment_id"),
            get(lit(rules).cast("array<string>"), "leaf").alias("segment_rule"),
            get(
                lit([leaf.mean for leaf in leaves]).cast("array<double>"), "leaf"
            ).alias("predicted"),
        )
    )


def _with_domain_mean(df: DataFrame, domain_stats: DataFrame) -> DataFrame:
    domain_means = domain_stats.selectExpr(
        "domain", "double(total) / size AS domain_mean"
    )
    global_mean = domain_stats.selectExpr("double(sum(total)) / sum(size)").scalar()
    joined = join_salted(df, domain_means, ["domain"], salt_by=FEATURES, how="left")
    return joined.withColumn("domain_mean", coalesce("domain_mean", global_mean))


def _format_condition(condition: Condition) -> str:
    feature, threshold, is_above = condition
    if feature in BOOLEAN_FEATURES:
        return feature if is_above else f"not {feature}"
    name = "mean log stars of the domain" if feature == "domain_mean" else feature
    return f"{name} {'>' if is_above else '<='} {threshold:g}"
