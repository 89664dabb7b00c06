"""Joins that are robust to skewed join keys.

``join_lookup`` and ``join_salted`` both broadcast the smaller side if it fits within the broadcast threshold. They
differ in their fallback strategy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from repomart.operators.fan_in import coalesce_for_fan_in

# Number of keys that bypass the shuffle in ``join_lookup``. Every other key has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000

# Minimum salt count. ``join_salted`` uses one salt per core so that a hot key can spread across the whole cluster.
MIN_SALTS = 32

# Hash table overhead per row, excluding its values.
_BYTES_PER_ROW = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's size, estimated as text, is within ``spark.sql.autoBroadcastJoinThreshold``.

    This triggers a Spark job, so the input should be materialized or cheap to compute.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    [(size_bytes,)] = df.selectExpr(
        f"coalesce(sum({_BYTES_PER_ROW} + octet_length(string(struct(*)))), 0)"
    ).collect()
    return size_bytes <= threshold


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency: str | None = None,
) -> DataFrame:
    """Inner join to a lookup table that has unique keys and may grow with the facts. Both should be materialized.

    If the lookup is too large, only its hot keys are broadcast, so their fact rows are never shuffled; the
    remaining keys use a regular join. Hot keys are found by counting the fact rows, unless ``frequency`` names
    a lookup column that already holds the counts.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys)
    lookup_with_counts = (
        lookup
        if frequency
        else lookup.join(facts.groupBy(*keys).agg(count("*").alias("_facts")), keys)
    )
    # Break ties by key so that both branches of the union see the same hot keys.
    most_frequent = (
        coalesce_for_fan_in(lookup_with_counts, HOT_KEYS)
        .orderBy(desc(frequency or "_facts"), *keys)
        .limit(HOT_KEYS)
    )
    hot_lookup = broadcast(most_frequent.select(lookup.columns))
    return facts.join(hot_lookup, keys).unionByName(
        facts.join(hot_lookup, keys, "left_anti").join(lookup, keys)
    )


def join_salted(
    facts: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, in a single pass, to a table that is expected to be small and may have many rows per key.

    If the table is too large to broadcast, its rows are replicated once per salt, and fact rows are assigned a salt
    by hashing the ``salt_by`` columns.
    """
    if fits_broadcast(small_df):
        return facts.join(broadcast(small_df), list(keys), how)
    num_salts = max(facts.sparkSession.sparkContext.defaultParallelism, MIN_SALTS)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*salt_by), lit(num_salts)))
    replicated_df = small_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_facts.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_shuffle_hash(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join a wide table to a narrow table that grows with it. The join keys should not be skewed.

    The narrow table is the build side, so the wide rows are shuffled once and never sorted.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), list(keys), how)


def null_safe_key(*columns: Column | str) -> Column:
    """Combine the columns into a single join key in which nulls compare equal."""
    return struct(*columns)
