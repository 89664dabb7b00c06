"""Run every predefined query on sample, edge-case and empty datasets and check its physical plan."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from repomart.queries import sql
from repomart.queries.catalogue import all_queries
from tests.compare import get_physical_plan

QUERIES = all_queries()
QUERIES_WITHOUT_SQL = {
    "approx_distinct_counts",
    "approx_language_medians",
    "approx_popularity_score",
    "approx_top_topics",
    "elt_backfill_kpis",
    "elt_live_refresh",
    "key_influencers_model",
    "key_influencers_segments",
    "kpi_narrative",
    "publish_mart_files",
    "sample_scatter_points",
}


class QueryResult(NamedTuple):
    table: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name: str) -> QueryResult:
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(result_df.toArrow(), get_physical_plan(result_df))

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_without_cross_joins_or_python_workers(outcomes, name):
    plan = outcomes[name].result().plan
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "ExistingRDD")
        if node in plan
    ]
