"""Order-dependent operators that stay parallel on skewed data.

A plain window sends a whole group to one task. Here a hot group is range-partitioned into
consecutive slices. Each slice is scanned independently, and only a one-row partial aggregate per
slice is passed on to later slices. Without hot groups, the plan is a single plain window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.skew import build_hot_key_predicate, get_hot_key_threshold

SLICE = "_slice"

# Slices are hash-partitioned across tasks, which balances well only with more slices than tasks.
_SLICES_PER_TASK = 3


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be merged with `combine`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows.

    For a struct that starts with the ordering columns, this gives the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition hot groups into slices for `with_running_aggregates`.

    The result can be reused for any number of passes with the same keys and order. `df` is read
    more than once, so cache or materialize it if it is expensive to compute.
    """
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df
    # Row IDs allow even identical rows to be split across slices. The IDs and range boundaries
    # could change if a lost task were recomputed, so both steps are materialized.
    hot_rows = materialize(
        df.where(is_hot).withColumn("_id", F.monotonically_increasing_id())
    )
    partitioned = hot_rows.repartitionByRange(
        _slice_count(hot_rows), *keys, *order, "_id"
    )
    sliced = materialize(
        partitioned.select(*df.columns, F.spark_partition_id().alias(SLICE))
    )
    return df.where(~is_hot).unionByName(sliced, allowMissingColumns=True)


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over the preceding rows in the group."""
    if SLICE not in sliced.columns:
        window = _preceding_rows_window(keys, order)
        return sliced.withColumns(
            {
                name: spec.combine(spec.aggregate(spec.value).over(window), F.lit(None))
                for name, spec in aggregates.items()
            }
        )

    partial_aggregates = (
        sliced.where(F.col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
    )
    prefix_aggregates = partial_aggregates.withColumns(
        {
            name: spec.aggregate(F.col(name)).over(
                _preceding_rows_window(keys, [SLICE])
            )
            for name, spec in aggregates.items()
        }
    )
    # Safe to broadcast: at most one row per hot key plus one per slice, regardless of input size.
    joined = join_null_safe(
        sliced, F.broadcast(prefix_aggregates), [*keys, SLICE], "left"
    )
    window = _preceding_rows_window([*keys, SLICE], order)
    return joined.withColumns(
        {
            name: spec.combine(spec.aggregate(spec.value).over(window), F.col(name))
            for name, spec in aggregates.items()
        }
    )


def with_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `row_no`, the 1-based global row number by `order`, and `row_total`, the row count."""
    ordered = materialize(
        df.orderBy(*order).withColumns(
            {SLICE: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = ordered.groupBy(SLICE).agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    rows_before = F.zeroifnull(F.sum("size").over(_preceding_rows_window([], [SLICE])))
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = partition_sizes.select(
        SLICE,
        (rows_before - F.col("first_id") + 1).alias("_shift"),
        F.sum("size").over(Window.partitionBy()).alias("row_total"),
    )
    return ordered.join(F.broadcast(offsets), SLICE).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("row_no"), "row_total"
    )


def compute_median_bounds(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the `value_count` and exact lower and upper medians of each group's non-null values.

    `lower_middle` and `upper_middle` are equal when the count is odd.
    """
    values = df.select(*keys, column).where(F.col(column).isNotNull())
    # Store each group's count in an extra row with a null value, so that it sorts first.
    counts = values.groupBy(*keys).agg(F.count("*").alias("_count"))
    ranked = with_running_aggregates(
        slice_hot_groups(
            values.unionByName(counts, allowMissingColumns=True), keys, [column]
        ),
        keys,
        [column],
        place=running_sum(F.lit(1)),
        value_count=running_max(F.col("_count")),
    )
    is_middle = (2 * F.col("place") - F.col("value_count")).between(0, 2)
    return (
        ranked.where(is_middle)
        .groupBy(*keys, "value_count")
        .agg(F.min(column).alias("lower_middle"), F.max(column).alias("upper_middle"))
    )


def join_next_event(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each probe row to the first strictly later event with its key (a forward as-of join).

    `time_column` is a numeric column on both sides. The event is added as the struct `next_event`,
    which holds `time_column` followed by the event's other columns, which break ties. It is null
    if no event follows. Both sides are unioned and scanned in reverse time order, so no candidate
    pairs are generated.
    """
    payload = [
        column for column in events.columns if column not in (*keys, time_column)
    ]
    event_structs = events.select(
        *keys, time_column, F.struct(time_column, *payload).alias("_event")
    )
    timeline = probes.unionByName(event_structs, allowMissingColumns=True).withColumns(
        {"_backwards": -F.col(time_column), "_is_event": F.col("_event").isNotNull()}
    )
    order = ["_backwards", "_is_event"]
    with_next_event = with_running_aggregates(
        slice_hot_groups(timeline, keys, order),
        keys,
        order,
        next_event=running_min(F.col("_event")),
    )
    return with_next_event.where(~F.col("_is_event")).select(
        *probes.columns, "next_event"
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_count(hot_rows: DataFrame) -> int:
    """Return a slice count targeting half the hot key threshold per slice, with a per-task cap."""
    spark = hot_rows.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        2 * hot_rows.count() // get_hot_key_threshold(spark) + 1,
        _SLICES_PER_TASK * num_tasks,
    )
