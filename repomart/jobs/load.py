"""Load: build the staging table, two intermediate tables and 13 marts from the processed table.

Thirteen of the tables are derived from three small pre-aggregations to avoid rescanning the processed table for each.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from repomart.jobs.parallel import parallel_map
from repomart.jobs.transform import read_processed
from repomart.plans import marts, topics
from repomart.plans.matrix import StarMatrix
from repomart.plans.measures import (
    MAIN_LABELS,
    pre_aggregate,
    pre_aggregate_grouping_sets,
)
from repomart.sources.csv_exchange import quoted
from repomart.sources.storage import materialize
from repomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ALL_CELLS = "*"
LAYER_BY_PREFIX = {"stg": "staging", "int": "intermediate", "mart": "mart"}

_SECONDARY_MEASURES = (
    "total_stars",
    "avg_stars",
    "avg_forks",
    "avg_score",
    "pct_org",
    "pct_licensed",
)
_PRE_AGGREGATIONS = {
    "sums": lambda repos: pre_aggregate(repos, MAIN_LABELS),
    "side_sums": lambda repos: pre_aggregate_grouping_sets(
        repos,
        [["license"], marts.QUARTER_KEYS, ["default_branch"]],
        _SECONDARY_MEASURES,
    ),
    "medians": marts.language_medians,
}
_DETAIL_INPUTS = ("repos",)
_SUM_INPUTS = ("sums",)
_SECONDARY_SUM_INPUTS = ("side_sums",)
_SUM_AND_MEDIAN_INPUTS = ("sums", "medians")


@dataclass(frozen=True)
class OutputSpec:
    """An output table's builder, inputs, export sort order, and the column summed for its control total."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    order: tuple[str, ...] = ()
    control: str | None = "nb_repos"


class LoadResult(NamedTuple):
    """Row count and control total of a written table. Control totals support reconciliation across tables."""

    table_name: str
    layer: str
    n_rows: int
    control_total: int | None


LOAD_RESULT_SCHEMA = (
    "table_name string, layer string, n_rows bigint, control_total bigint"
)

OUTPUTS = {
    "stg_repos": OutputSpec(marts.staging, _DETAIL_INPUTS, control="stars"),
    "int_language_stats": OutputSpec(
        marts.language_stats,
        _SUM_AND_MEDIAN_INPUTS,
        ("-total_stars", "primary_language"),
    ),
    "int_domain_language": OutputSpec(
        marts.by_domain_and_language,
        _SUM_INPUTS,
        ("domain", "-nb_repos", "primary_language"),
    ),
    "mart_kpis": OutputSpec(marts.kpis, _SUM_AND_MEDIAN_INPUTS, control="total_repos"),
    "mart_domain": OutputSpec(marts.by_domain, _SUM_INPUTS, ("-total_stars", "domain")),
    "mart_language": OutputSpec(
        marts.by_language, _SUM_AND_MEDIAN_INPUTS, ("-nb_repos", "primary_language")
    ),
    "mart_domain_language_matrix": OutputSpec(
        lambda sums: StarMatrix.of_all_languages(sums).wide(),
        _SUM_INPUTS,
        ("domain",),
        control=ALL_CELLS,
    ),
    "mart_topics_frequency": OutputSpec(
        topics.top_topics, _DETAIL_INPUTS, ("rank",), control="frequency"
    ),
    "mart_top_repos": OutputSpec(
        marts.top_repos, _DETAIL_INPUTS, ("rank",), control="stars"
    ),
    "mart_owner_type": OutputSpec(marts.by_owner_type, _SUM_INPUTS, ("owner_type",)),
    "mart_license": OutputSpec(
        marts.top_licenses, _SECONDARY_SUM_INPUTS, ("-nb_repos", "license")
    ),
    "mart_star_tier": OutputSpec(marts.by_star_tier, _SUM_INPUTS, ("star_tier",)),
    "mart_creation_trend": OutputSpec(
        marts.creation_trend, _SECONDARY_SUM_INPUTS, marts.QUARTER_KEYS
    ),
    "mart_activity_by_domain": OutputSpec(
        marts.activity_by_domain, _SUM_INPUTS, ("domain",), control="nb_total"
    ),
    "mart_engagement": OutputSpec(
        marts.engagement, _SUM_INPUTS, ("domain",), control=None
    ),
    "mart_default_branch": OutputSpec(
        marts.top_branches, _SECONDARY_SUM_INPUTS, ("-nb_repos", "default_branch")
    ),
}


def run_load(
    warehouse: Warehouse, table_names: Collection[str] = tuple(OUTPUTS)
) -> list[LoadResult]:
    """Overwrite the given tables (all 16 by default) and their CSV exports."""
    write_table = _make_table_writer(warehouse, table_names)

    def load_table(name: str) -> LoadResult:
        table, spec = write_table(name), OUTPUTS[name]
        n_rows, control_total = table.selectExpr(
            "count(*)", _control_total_expr(table, spec.control)
        ).first()
        warehouse.export(name, table, spec.order)
        logger.info("%s: %d rows", name, n_rows)
        return LoadResult(
            name, LAYER_BY_PREFIX[name.partition("_")[0]], n_rows, control_total
        )

    return parallel_map(warehouse.spark, load_table, table_names)


def write_tables(warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Overwrite the given tables without counting rows or exporting them."""
    parallel_map(
        warehouse.spark, _make_table_writer(warehouse, table_names), table_names
    )


def _make_table_writer(
    warehouse: Warehouse, table_names: Collection[str]
) -> Callable[[str], DataFrame]:
    """Materialize the required pre-aggregations and return a function that builds and writes a table by name."""
    repos = read_processed(warehouse)
    required_keys = [
        key
        for key in _PRE_AGGREGATIONS
        if any(key in OUTPUTS[name].inputs for name in table_names)
    ]
    aggregates = parallel_map(
        warehouse.spark,
        lambda key: materialize(_PRE_AGGREGATIONS[key](repos)),
        required_keys,
    )
    inputs = {"repos": repos, **dict(zip(required_keys, aggregates))}
    return lambda name: warehouse.replace(
        name, OUTPUTS[name].build(*(inputs[key] for key in OUTPUTS[name].inputs))
    )


def _control_total_expr(table: DataFrame, control_col: str | None) -> str:
    if control_col == ALL_CELLS:
        value_cols = ", ".join(map(quoted, table.columns[1:]))
        control_col = (
            f"aggregate(array({value_cols}), 0L, (total, cell) -> total + cell)"
        )
    return f"sum({control_col})" if control_col else "NULL"
