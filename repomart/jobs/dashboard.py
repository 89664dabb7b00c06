"""Dashboard: compute and export the data for each visual from the warehouse tables."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from repomart.jobs.parallel import parallel_map
from repomart.jobs.transform import read_processed
from repomart.plans import (
    dashboard,
    decomposition,
    influencers,
    leaderboards,
    segments,
    star_model,
    topics,
    views,
)
from repomart.plans.exploration import insights
from repomart.plans.narrative import narrative
from repomart.sources.warehouse import Warehouse

REPO_VISUALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "topic_families": topics.topic_families,
    "key_influencers_segments": segments.segment_repos,
    "key_influencers_model": influencers.linear_model,
    "key_influencers_lift": influencers.lift,
    "decomposition_best_path": decomposition.best_path,
    "bi_measures_cube": dashboard.measures_cube,
    "bi_yoy_created": dashboard.yoy_created,
    "bi_cumulative_repos": dashboard.cumulative_repos,
    "bi_license_distribution": dashboard.license_distribution,
    "bi_stars_drilldown": dashboard.stars_drilldown,
    "bi_stars_vs_forks": dashboard.stars_vs_forks,
    "sample_scatter_points": dashboard.scatter_sample,
    "top_repos_per_segment": leaderboards.top_repos_per_segment,
    "top_topics_per_domain": topics.top_topics_per_domain,
    "owner_leaderboard": leaderboards.owner_leaderboard,
}

MART_VISUALS: dict[str, Callable[[DataFrame, Warehouse], DataFrame]] = {
    "kpi_narrative": lambda repos, warehouse: narrative(
        warehouse.read("mart_kpis"), insights(repos)
    ),
    "bi_star_model_join": lambda repos, warehouse: star_model.join_marts(
        repos,
        {
            relationship.mart: warehouse.read(relationship.mart)
            for relationship in star_model.RELATIONSHIPS
        },
    ),
}

SAVED_VIEW_VISUALS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "bi_slice_repos": views.slice_repos,
    "bi_measures_by_view": views.measures_by_view,
    "bi_measures_by_group": views.measures_by_group,
    "bi_domain_rank": views.domain_rank,
    "bi_top_n_dense": views.top_n_dense,
    "bi_yoy_by_view": views.yoy_by_view,
    "bi_cumulative_by_view": views.cumulative_by_view,
    "bi_scatter_by_view": views.scatter_by_view,
    "bi_drilldown_by_view": views.drilldown_by_view,
}

VISUALS = (*REPO_VISUALS, *MART_VISUALS, *SAVED_VIEW_VISUALS)

logger = logging.getLogger(__name__)


def run_dashboard(
    warehouse: Warehouse, saved_views: DataFrame, table_names: Collection[str] = VISUALS
) -> None:
    """Overwrite the given tables (all by default) and their CSV exports. The load job must have run first."""
    repos = read_processed(warehouse)

    def build_visual(name: str) -> DataFrame:
        if name in SAVED_VIEW_VISUALS:
            return SAVED_VIEW_VISUALS[name](repos, saved_views)
        if name in MART_VISUALS:
            return MART_VISUALS[name](repos, warehouse)
        return REPO_VISUALS[name](repos)

    def write_visual(name: str) -> None:
        table = warehouse.replace(name, build_visual(name))
        warehouse.export(name, table)
        logger.info("%s: %d rows", name, table.count())

    parallel_map(warehouse.spark, write_visual, table_names)
