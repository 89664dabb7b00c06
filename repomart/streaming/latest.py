"""Streaming tables derived from the latest state of each tracked repository."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from repomart.operators.ranking import top_n
from repomart.plans.feed import clean_snapshots, latest_per_repo
from repomart.plans.measures import share_of_total
from repomart.sources.merge_table import MergeTable
from repomart.sources.warehouse import Warehouse
from repomart.streaming.live_table import LiveTable, cached


class LatestSnapshots(LiveTable):
    """The latest valid snapshot of each repository. Batches are merged without looking up existing state."""

    name = "live_latest_snapshots"
    state = """
        domain string, primary_language string, license string, stars bigint, forks bigint, open_issues bigint,
        pushed_at timestamp_ltz, is_active boolean
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"full_name string, snapshot_id bigint, fetched_at timestamp_ltz, {self.state}"
        key = ["full_name"]
        self.states = MergeTable(
            warehouse,
            f"{self.name}_states",
            schema,
            key,
            latest_per_repo,
            sorted_by=key,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_snapshots(stream).select(self.states.columns)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.states.merge(batch, version)

    def read(self) -> DataFrame:
        return self.states.read()


class _IncrementalSummary(LatestSnapshots):
    """A small summary table derived from sums over the latest states.

    The sums are maintained incrementally: for each repository in a batch, the new state is added and the previous
    state is retracted.
    """

    sum_keys: str
    amounts: tuple[str, ...]
    figures: str

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sums = MergeTable.of_sums(
            warehouse, f"{self.name}_sums", self.sum_keys, self.amounts
        )
        self.published = MergeTable(
            warehouse, self.name, self.figures, [], lambda df: df
        )

    @abstractmethod
    def contribution(self, states: DataFrame, sign: int) -> DataFrame:
        """Return the deltas that the states contribute to the sums. A sign of -1 produces retractions."""

    @abstractmethod
    def summary(self, sums: DataFrame) -> DataFrame:
        """Build the published table from the sums."""

    def apply(self, batch: DataFrame, version: int) -> None:
        with cached(latest_per_repo(batch)) as latest_snapshots:
            before, after = self.states.before_and_after(latest_snapshots, version)
            self.sums.merge(
                self.contribution(after, 1).unionByName(self.contribution(before, -1)),
                version,
            )
            self.states.merge(
                latest_snapshots.hint("rebalance"), version, is_combined=True
            )
        self.published.replace(self.summary(self.sums.read(version)), version)

    def read(self) -> DataFrame:
        return self.published.read()


class DomainKpis(_IncrementalSummary):
    """KPIs per domain. A maximum does not support retraction, so the sums are also grouped by star count."""

    name = "live_domain_kpis"
    state = "domain string, stars bigint, forks bigint, is_active boolean"
    sum_keys = "domain string, stars bigint"
    amounts = ("repos", "active", "forks")
    figures = """
        domain string, nb_repos bigint, nb_active bigint, total_stars bigint, total_forks bigint, max_stars bigint,
        avg_stars double, stars_share_pct double
    """

    def contribution(self, states: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign}L AS repos",
            f"{sign}L * int(is_active) AS active",
            f"{sign}L * forks AS forks",
        )
        return states.selectExpr("domain", "stars", *delta_exprs)

    def summary(self, sums: DataFrame) -> DataFrame:
        domain_totals = sums.groupBy("domain").agg(
            expr("sum(repos) AS nb_repos"),
            expr("sum(active) AS nb_active"),
            expr("sum(repos * stars) AS total_stars"),
            expr("sum(forks) AS total_forks"),
            expr("max(stars) AS max_stars"),
        )
        return domain_totals.withColumns(
            {
                "avg_stars": expr("total_stars / nb_repos"),
                "stars_share_pct": share_of_total("total_stars"),
            }
        )


class TopicRanking(_IncrementalSummary):
    """The top topics in the latest snapshots, ranked by frequency with ties broken by topic name."""

    name = "live_topics_frequency"
    state = "topics array<string>"
    sum_keys = "topic string"
    amounts = ("frequency",)
    figures = "topic string, frequency bigint, rank int"
    length = 100

    def contribution(self, states: DataFrame, sign: int) -> DataFrame:
        return states.selectExpr("explode(topics) AS topic", f"{sign}L AS frequency")

    def summary(self, sums: DataFrame) -> DataFrame:
        return top_n(sums, [desc("frequency"), "topic"], self.length)
