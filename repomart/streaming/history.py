"""Streaming tables that depend on the full snapshot history and are corrected for late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from repomart.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from repomart.operators.joins import join_lookup
from repomart.operators.ranking import first_per_group
from repomart.plans.feed import (
    clean_snapshots,
    latest_per_repo,
    tier_changes,
    tier_history,
    tier_steps,
)
from repomart.sources.merge_table import MergeTable
from repomart.sources.storage import Scratch
from repomart.sources.warehouse import Warehouse
from repomart.streaming.live_table import LiveTable, cached


class DailyActivity(LiveTable):
    """Counts of snapshots, late snapshots, polled repositories and pushed repositories per UTC day and domain.

    All four are exact distinct counts. Values already counted are stored by day. Each batch reads state only for the
    days it contains, and increments the counts only for previously unseen values.
    """

    name = "live_daily_activity"

    # The expression whose distinct values each metric counts; null if a snapshot does not contribute.
    members = {
        "nb_snapshots": "string(snapshot_id)",
        "nb_late": "IF(is_late, string(snapshot_id), NULL)",
        "nb_repos": "full_name",
        "nb_pushed": "IF(pushed_on = day, full_name, NULL)",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        group_schema = "day date, domain string"
        # Only unseen members are ever merged in, so the combine function is the identity.
        self.counted = MergeTable(
            warehouse,
            f"{self.name}_members",
            f"{group_schema}, counted_in string, member string",
            ["day", "member", "domain", "counted_in"],
            lambda df: df,
            sorted_by=["day", "member"],
        )
        self.counts = MergeTable.of_sums(
            warehouse, self.name, group_schema, list(self.members)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        snapshots = clean_snapshots(stream).withColumns(
            {
                "day": utc_date("fetched_at"),
                "pushed_on": utc_date("pushed_at"),
                "is_late": micros_between("fetched_at", "received_at")
                > MICROS_PER_HOUR,
            }
        )
        member_cols = [
            F.expr(f"{expr} AS {name}") for name, expr in self.members.items()
        ]
        return snapshots.unpivot(
            ["day", "domain"], member_cols, "counted_in", "member"
        ).filter("member IS NOT NULL")

    def apply(self, batch: DataFrame, version: int) -> None:
        with cached(batch.distinct()) as incoming:
            days = [row.day for row in incoming.select("day").distinct().collect()]
            existing = self.counted.lookup(incoming, version - 1).filter(
                col("day").isin(days)
            )
            with cached(
                incoming.join(existing, incoming.columns, "left_anti")
            ) as new_members:
                increments = (
                    f"bigint(counted_in = '{name}') AS {name}" for name in self.members
                )
                self.counts.merge(
                    new_members.selectExpr("day", "domain", *increments), version
                )
                self.counted.merge(new_members.hint("rebalance"), version)

    def read(self) -> DataFrame:
        return self.counts.read()


class TierChanges(LiveTable):
    """Repository transitions between popularity tiers.

    In-order snapshots need only the repository's latest stored snapshot. For a late snapshot, the stored steps from
    its timestamp onward are retracted and recomputed, which can add or remove transitions. Each step stores the
    previous star count, so history older than the late snapshot is never read.
    """

    name = "live_tier_changes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = "snapshot_id bigint, full_name string, fetched_at timestamp_ltz, stars bigint"
        self.last = MergeTable(
            warehouse,
            f"{self.name}_last",
            schema,
            ["full_name"],
            latest_per_repo,
            ["full_name"],
        )
        self.steps = MergeTable(
            warehouse,
            f"{self.name}_steps",
            f"{schema}, stars_before bigint, day date, version int",
            ["snapshot_id"],
            lambda df: first_per_group(df, ["snapshot_id"], [desc("version")]),
            sorted_by=["day", "full_name"],
        )
        change_schema = f"{schema}, from_tier string, to_tier string, direction string"
        self.changes = MergeTable.of_sums(warehouse, self.name, change_schema, ["sign"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tier_history(clean_snapshots(stream))

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch() as scratch:
            if version == 1:
                snapshots, stale_steps = batch, self.steps.read(0)
            else:
                baseline, stale_steps = self._context(batch, version - 1, scratch)
                snapshots = batch.unionByName(baseline).unionByName(
                    stale_steps.select(batch.columns)
                )
            steps = scratch.materialize(
                tier_steps(snapshots).filter("snapshot_id IS NOT NULL")
            )
            retractions = tier_changes(stale_steps.select(steps.columns)).selectExpr(
                "*", "-1L AS sign"
            )
            self.changes.merge(
                tier_changes(steps)
                .selectExpr("*", "1L AS sign")
                .unionByName(retractions),
                version,
            )
            versioned_steps = steps.withColumns(
                {"day": utc_date("fetched_at"), "version": lit(version)}
            )
            self.steps.merge(versioned_steps, version, is_combined=True)
            self.last.merge(steps.select(batch.columns), version)

    def read(self) -> DataFrame:
        return self.changes.read().drop("sign")

    def _context(
        self, batch: DataFrame, stored_version: int, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return each repository's baseline snapshot and the subsequent stored steps, which must be recomputed.

        The baseline has a null ID and holds the star count just before the repository's earliest snapshot in the batch.
        """
        start_times = scratch.materialize(
            batch.groupBy("full_name").agg(F.min("fetched_at").alias("since"))
        )
        existing = scratch.materialize(
            start_times.join(self.last.lookup(start_times, stored_version), "full_name")
        )
        late_repos = existing.filter("since <= fetched_at").select("full_name", "since")
        [first_day] = late_repos.select(F.min(utc_date("since"))).first()
        candidate_steps = self.steps.near(late_repos, stored_version).filter(
            col("day") >= lit(first_day)
        )
        affected_steps = join_lookup(candidate_steps, late_repos, ["full_name"]).filter(
            "fetched_at >= since"
        )
        stale_steps = scratch.materialize(self.steps.combine(affected_steps))

        baseline_stars = F.expr(
            "min_by(stars_before, struct(fetched_at, snapshot_id)) AS stars"
        )
        in_order = existing.filter("since > fetched_at").select(
            "full_name", "since", "stars"
        )
        baseline = in_order.unionByName(
            stale_steps.groupBy("full_name", "since").agg(baseline_stars)
        ).selectExpr(
            "bigint(NULL) AS snapshot_id",
            "full_name",
            "since - INTERVAL 1 MICROSECOND AS fetched_at",
            "stars",
        )
        return baseline, stale_steps
