"""Repository attributes associated with more stars, measured by univariate lift and multiple linear regression."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log1p, try_divide

from repomart.operators.least_squares import fit_least_squares
from repomart.sources.literals import literal_table

FACTORS = (
    "domain",
    "primary_language",
    "license",
    "owner_type",
    "size_tier",
    "has_wiki",
    "has_pages",
    "has_projects",
    "has_topics",
    "is_active",
    "is_stale",
)

BOOLEAN_FEATURES = (
    "is_org",
    "has_license",
    "has_wiki",
    "has_pages",
    "has_projects",
    "is_active",
    "is_stale",
)
NUMERIC_FEATURES = ("topics_count", "age_years")


def lift(repos: DataFrame) -> DataFrame:
    """Compute each factor value's lift: its mean stars divided by the mean stars of all other repositories."""
    value_totals = (
        repos.unpivot(
            ["stars"], [col(name).cast("string") for name in FACTORS], "factor", "value"
        )
        .groupBy("factor", "value")
        .agg(count("*").alias("nb_repos"), F.sum("stars").alias("total_stars"))
    )
    factor_window = Window.partitionBy("factor")
    rest_totals = {
        name: F.sum(name).over(factor_window) - col(name)
        for name in ("total_stars", "nb_repos")
    }
    return (
        value_totals.select(
            "factor",
            "value",
            "nb_repos",
            expr("total_stars / nb_repos AS avg_stars"),
            try_divide(rest_totals["total_stars"], rest_totals["nb_repos"]).alias(
                "avg_stars_rest"
            ),
        )
        .filter("value IS NOT NULL")
        .withColumn("lift", try_divide("avg_stars", "avg_stars_rest"))
    )


def with_log_stars(repos: DataFrame) -> DataFrame:
    """Filter to repositories with a known age, as the models require, and add the target ``ln(1 + stars)``."""
    return repos.filter("age_years IS NOT NULL").withColumn("log_stars", log1p("stars"))


def linear_model(repos: DataFrame) -> DataFrame:
    """Regress log stars on the flags, topic count and age, and return the least-squares coefficients."""
    fit = fit_least_squares(
        with_log_stars(repos), [*BOOLEAN_FEATURES, *NUMERIC_FEATURES], "log_stars"
    )
    terms = {} if fit is None else {"intercept": fit.intercept, **fit.coefficients}
    return literal_table(
        repos.sparkSession,
        [
            (term, coefficient, fit.nb_rows, fit.r_squared)
            for term, coefficient in terms.items()
        ],
        "term string, coefficient double, nb_repos bigint, r_squared double",
    )
