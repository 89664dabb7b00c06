"""Limit the final merge of a top-N query or sketch when the input has hundreds of thousands of partitions."""

from pyspark.sql import DataFrame

# Roughly the number of entries a single task can merge in seconds.
MAX_MERGED_ENTRIES = 10_000_000

# Multiple tasks per core balance the load and limit recomputation after an executor failure.
_TASKS_PER_CORE = 4


def coalesce_for_fan_in(df: DataFrame, entries_per_task: int) -> DataFrame:
    """Coalesce partitions if their partial results would be too large to merge in a single task.

    Avoids a shuffle, and never coalesces below several tasks per core or ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    min_parallelism = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(
            MAX_MERGED_ENTRIES // max(entries_per_task, 1),
            min_parallelism,
            shuffle_partitions,
        )
    )
