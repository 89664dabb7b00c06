"""A skew-safe ``lag`` for keys that may have more events than fit in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, last

_SLICE_MICROS = 60_000_000


def with_previous(
    events: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the value of the key's previous event, or null for its first event.

    Equivalent to ``lag`` partitioned by key, computed in two stages. Events are first ordered within one-minute slices.
    Only the first event of each slice, annotated with the slice's last value, then enters the per-key window.
    """
    sliced_events = events.withColumn(
        "_slice", expr(f"unix_micros({time_col}) div {_SLICE_MICROS}")
    )
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(time_col, tiebreak_col)
    lagged_events = sliced_events.withColumns(
        {
            output_col: lag(value_col).over(slice_window),
            "_is_first": lag(time_col).over(slice_window).isNull(),
            "_last": last(value_col).over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    previous_slice_value = lag("_last").over(
        Window.partitionBy(key_col).orderBy("_slice")
    )
    first_events = lagged_events.filter("_is_first").withColumn(
        output_col, previous_slice_value
    )
    return (
        lagged_events.filter("NOT _is_first")
        .unionByName(first_events)
        .select(*events.columns, output_col)
    )
