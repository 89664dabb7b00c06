"""Clean raw listings into one typed row per repository, with an audit trail of removed rows.

A repository can be listed many times, under several domains. Deduplication keeps its first listing in source
order (lowest ``row_id``). If that listing is invalid, there is no fallback to a later one.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from repomart.functions.numbers import parse_count
from repomart.functions.text import parse_flag, strip
from repomart.operators.joins import join_lookup, null_safe_key
from repomart.operators.ranking import first_per_group
from repomart.sources.storage import materialize

# Default values for a missing language or license.
UNKNOWN_LANGUAGE = "Unknown"
NO_LICENSE = "No License"

CRITICAL_COLUMNS = ("full_name", "repository_name", "domain", "stars")
COUNT_COLUMNS = ("stars", "forks", "watchers", "open_issues", "size_kb")
FLAG_COLUMNS = ("has_wiki", "has_pages", "has_projects")

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CRITICAL_COLUMNS)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Return one row per repository whose first listing is valid, with typed counts and flags and normalized labels.

    Validation runs before deduplication, so columns needed only for validation are not shuffled.
    """
    return normalize_listings(valid_first_listings(with_validation_flags(listings)))


def first_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by exact ``full_name``, keeping the first listing unchanged. Null names form a single group."""
    return first_per_group(listings, ["full_name"], ["row_id"])


def valid_first_listings(listings: DataFrame) -> DataFrame:
    """Return the first listing per name if it is valid. The input must already have validation flags."""
    return first_listings(listings).filter("is_valid").drop("is_complete", "is_valid")


def with_validation_flags(listings: DataFrame) -> DataFrame:
    """Parse the count columns and add two validation flags.

    ``is_complete`` is true if all critical columns are non-null. ``is_valid`` additionally requires
    non-negative stars and forks.
    """
    parsed = listings.withColumns(_validation_columns())
    return parsed.selectExpr(
        "*", "is_complete AND stars >= 0 AND forks >= 0 AS is_valid"
    )


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Parse boolean flags, fill nulls with defaults and trim labels."""
    return listings.withColumns(_normalized_columns())


@cache
def tidy_labels() -> dict[str, Column]:
    """Return expressions that fill in defaults and trim whitespace for the label columns."""
    return {
        "domain": strip("domain"),
        "owner_type": strip("owner_type"),
        "primary_language": strip(coalesce("primary_language", lit(UNKNOWN_LANGUAGE))),
        "license": strip(coalesce("license", lit(NO_LICENSE))),
    }


def first_listings_with_counts(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the ``row_id`` and given columns of the first listing per name, plus a ``times_listed`` count."""
    first_value_exprs = (expr(f"min_by({name}, row_id) AS {name}") for name in columns)
    return (
        listings.groupBy(F.hash("full_name"), "full_name")
        .agg(
            F.min("row_id").alias("row_id"),
            *first_value_exprs,
            count("*").alias("times_listed"),
        )
        .select("row_id", "full_name", *columns, "times_listed")
    )


def rejected_listings(listings: DataFrame) -> DataFrame:
    """Return every listing removed by cleaning, with the ``reason`` and, for duplicates, the ``first_row_id``."""
    keyed_listings = listings.withColumn("name", null_safe_key("full_name"))
    duplicated_or_invalid = first_listings_with_counts(
        with_validation_flags(listings), "is_valid"
    ).filter("times_listed > 1 OR NOT is_valid")
    affected_names = materialize(
        duplicated_or_invalid.select(
            null_safe_key("full_name").alias("name"),
            col("row_id").alias("first_row_id"),
            "times_listed",
        )
    )
    reason_sql = """
        CASE WHEN row_id > first_row_id THEN 'duplicate'
             WHEN NOT is_complete THEN 'missing_critical'
             WHEN stars < 0 THEN 'negative_stars'
             WHEN forks < 0 THEN 'negative_forks'
        END AS reason
    """
    return (
        join_lookup(
            with_validation_flags(keyed_listings),
            affected_names,
            ["name"],
            frequency="times_listed",
        )
        .selectExpr(
            "row_id",
            "name.full_name",
            "source_file",
            reason_sql,
            "nullif(first_row_id, row_id) AS first_row_id",
        )
        .filter("reason IS NOT NULL")
    )


def row_audit(listings: DataFrame) -> DataFrame:
    """Return a single row reconciling the listing counts: read, removed as duplicates, dropped as invalid and kept."""
    return audit_first_listings(
        first_listings_with_counts(
            with_validation_flags(listings), "is_complete", "is_valid"
        )
    )


def audit_first_listings(deduplicated_listings: DataFrame) -> DataFrame:
    """Compute the row audit from deduplicated listings with validation flags and ``times_listed``."""
    return deduplicated_listings.selectExpr(
        "coalesce(sum(times_listed), 0) AS rows_read",
        "coalesce(sum(times_listed), 0) - count(*) AS duplicates_removed",
        "count_if(NOT is_complete) AS missing_dropped",
        "count_if(is_complete AND NOT is_valid) AS negative_dropped",
        "count_if(is_valid) AS rows_kept",
    ).selectExpr("*", "rows_read - rows_kept AS rows_removed")


@cache
def _validation_columns() -> dict[str, Column]:
    return {
        **{name: parse_count(col(name)) for name in COUNT_COLUMNS},
        "is_complete": expr(IS_COMPLETE),
    }


@cache
def _normalized_columns() -> dict[str, Column]:
    flags = {name: parse_flag(name) for name in FLAG_COLUMNS}
    return {**flags, **tidy_labels(), "topics": coalesce("topics", lit(""))}
