"""Global and per-group top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

from repomart.operators.fan_in import coalesce_for_fan_in

Order = Sequence[Column | str]

_PRESELECTION_SALTS = 256


def top_n(df: DataFrame, order_by: Order, n: int, rank: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps its local top ``n``, avoiding a global sort."""
    top_rows = coalesce_for_fan_in(df, n).orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank, row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Order,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Null keys form their own group.

    Spark pushes a ``row_number`` limit below the shuffle, so each task emits at most ``n`` rows per group,
    regardless of skew. This optimization only applies up to a threshold; for larger ``n``, rows are first
    preselected within salted subgroups.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(_PRESELECTION_SALTS))
        df = _limit_by_row_number(df, [*keys, salt], order_by, n, rank).drop(rank)
    return _limit_by_row_number(coalesce_for_fan_in(df, n), keys, order_by, n, rank)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group. Unlike ``dropDuplicates``, the result does not depend on partitioning."""
    # Lead with a hash so that the sorts before and after the shuffle mostly compare integers instead of strings.
    return _limit_by_row_number(df, [F.hash(*keys), *keys], order_by, 1, "_place").drop(
        "_place"
    )


def _limit_by_row_number(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order, n: int, rank: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(window)).filter(f"{rank} <= {n}")
