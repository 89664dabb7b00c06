"""The dashboard's star schema: the detail table and its many-to-one relationships to six marts."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repomart.operators.joins import join_salted
from repomart.plans.marts import QUARTER_KEYS


@dataclass(frozen=True)
class Relationship:
    """A mart, its join keys to the detail table, and the output aliases of its columns."""

    mart: str
    keys: tuple[str, ...]
    lends: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The mart columns used by the model."""
        return [*self.keys, *self.lends]


RELATIONSHIPS = (
    Relationship(
        "mart_domain",
        ("domain",),
        {"total_stars": "domain_total_stars", "stars_share_pct": "domain_share_pct"},
    ),
    Relationship(
        "mart_language",
        ("primary_language",),
        {"nb_repos": "language_nb_repos", "median_stars": "language_median_stars"},
    ),
    Relationship(
        "mart_owner_type", ("owner_type",), {"nb_repos": "owner_type_nb_repos"}
    ),
    Relationship(
        "mart_license",
        ("license",),
        {"nb_repos": "license_nb_repos", "repos_share_pct": "license_share_pct"},
    ),
    Relationship(
        "mart_star_tier",
        ("star_tier",),
        {"nb_repos": "tier_nb_repos", "avg_stars": "tier_avg_stars"},
    ),
    Relationship(
        "mart_creation_trend",
        QUARTER_KEYS,
        {"label": "period_label", "nb_repos": "period_nb_repos"},
    ),
)


def join_marts(detail: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the detail table to each related, stored mart. Mart metrics are null for unmatched rows."""
    for relationship in RELATIONSHIPS:
        lookup = (
            marts[relationship.mart]
            .select(relationship.columns)
            .withColumnsRenamed(dict(relationship.lends))
        )
        detail = join_salted(
            detail, lookup, relationship.keys, salt_by=["full_name"], how="left"
        )
    return detail.select(
        "full_name",
        "stars",
        *(name for rel in RELATIONSHIPS for name in rel.lends.values()),
    )


def check_relationships(detail: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity, returning one row per relationship with match counts and duplicate mart keys."""
    return reduce(
        DataFrame.unionByName,
        (_check_relationship(detail, marts[rel.mart], rel) for rel in RELATIONSHIPS),
    )


def _check_relationship(
    detail: DataFrame, mart: DataFrame, relationship: Relationship
) -> DataFrame:
    """Count both tables' rows per key in one aggregation to avoid joining or shuffling detail rows."""
    combined = detail.selectExpr(
        *relationship.keys, "false AS in_mart", "stars"
    ).unionByName(mart.selectExpr(*relationship.keys, "true AS in_mart", "0L AS stars"))
    key_stats = combined.groupBy(*relationship.keys).agg(
        F.expr("count_if(NOT in_mart) AS details"),
        F.expr("count_if(in_mart) AS rows"),
        F.expr("sum(stars) AS stars"),
    )
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in relationship.keys)
    metric_exprs = {
        "detail_rows": "details",
        "mart_rows": "rows",
        "matched_rows": f"IF({has_key} AND rows > 0, details, 0)",
        "null_key_rows": f"IF({has_key}, 0, details)",
        "unmatched_rows": f"IF({has_key} AND rows = 0, details, 0)",
        "matched_stars": f"IF({has_key} AND rows > 0, stars, 0)",
        "repeated_keys": "int(rows > 1)",
    }
    return key_stats.selectExpr(
        f"'{relationship.mart}' AS mart",
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items()),
    )
