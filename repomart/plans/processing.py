"""Build the processed table: one cleaned, enriched and scored row per repository.

The score depends on catalogue-wide caps. These are computed in a first pass over a narrow projection of the listings,
so the wide rows are shuffled and written only once.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from repomart.plans.cleaning import (
    audit_first_listings,
    with_validation_flags,
    clean_listings,
    first_listings_with_counts,
    normalize_listings,
    valid_first_listings,
)
from repomart.plans.features import enrich, with_topics
from repomart.plans.marts import most_starred
from repomart.plans.score import SCORE_INPUTS, exact_caps, with_score
from repomart.sources.schemas import PROCESSED_COLUMNS
from repomart.sources.storage import materialize


def process(listings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the processed table as a lazy plan, so Spark can prune unused columns."""
    return _build_scored_repos(listings, _first_pass(listings), as_of)


def process_with_audit(
    listings: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the processed table and its row audit, reusing the first pass for both."""
    first_listings = materialize(_first_pass(listings).drop("row_id"))
    return _build_scored_repos(listings, first_listings, as_of), audit_first_listings(
        first_listings
    )


def process_top_repos(listings: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """Process the ``n`` most starred repositories. The first pass selects them, so no other rows are enriched."""
    first_listings = materialize(_first_pass(listings).filter("is_valid"))
    top_row_ids = broadcast(most_starred(first_listings, n).select("row_id"))
    return _build_scored_repos(
        listings.join(top_row_ids, "row_id", "left_semi"), first_listings, as_of
    )


def process_columns(
    listings: DataFrame, as_of: datetime, columns: Sequence[str]
) -> DataFrame:
    """Materialize a few columns of the processed table for a plan that reads them more than once.

    Deduplication is by far the most expensive step, so it runs once and the score caps come from the materialized
    result. Columns are derived before the shuffle because a few numbers are about half the size of their source text.
    """
    repos = valid_first_listings(
        enrich(normalize_listings(with_validation_flags(listings)), as_of)
    )
    if "popularity_score" not in columns:
        return materialize(repos.selectExpr(*columns))
    required_columns = {*columns, *SCORE_INPUTS} - {"popularity_score"}
    return with_score(
        materialize(repos.selectExpr(*sorted(required_columns)))
    ).selectExpr(*columns)


def _first_pass(listings: DataFrame) -> DataFrame:
    first_listings = first_listings_with_counts(
        with_topics(with_validation_flags(listings)),
        "is_complete",
        "is_valid",
        *SCORE_INPUTS
    )
    return first_listings.drop("full_name")


def _build_scored_repos(
    listings: DataFrame, first_listings: DataFrame, as_of: datetime
) -> DataFrame:
    caps = exact_caps(first_listings.filter("is_valid"))
    return with_score(enrich(clean_listings(listings), as_of), caps).selectExpr(
        *PROCESSED_COLUMNS
    )
