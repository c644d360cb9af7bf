"""Route late messages to a backfill queue so that daily metrics can be finalized on time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.execution import cached, materialize
from tenderlake.functions.dates import MICROS_PER_SECOND, utc_day
from tenderlake.lake import Lake
from tenderlake.operators.ordered import (
    with_running_aggregates,
    running_max,
    slice_hot_groups,
)
from tenderlake.schemas import BIGINT, DATE, INT, TIMESTAMP, struct_of
from tenderlake.streaming.drain import MicroBatch, drain

ON_TIME_TOPIC = "on_time"
BACKFILL_TOPIC = "backfill_queue"

_OFFSETS_PER_BLOCK = 10_000
_ROUTING_STATS_SCHEMA = struct_of(
    msg_partition=INT,
    message_day=DATE,
    on_time_count=BIGINT,
    late_count=BIGINT,
    max_delay=BIGINT,
    newest=TIMESTAMP,
)


def route_late_messages(
    lake: Lake, messages: DataFrame, allowed_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Route each message, unchanged, to the on-time topic or the backfill queue.

    A message's delay is how far its timestamp lags the maximum timestamp at any earlier offset
    in its partition. Unlike a watermark, this is independent of micro-batch boundaries.
    Returns statistics for all messages routed so far, grouped by the UTC day of `msg_time`.
    """
    stats_log = lake.log("routed_messages", _ROUTING_STATS_SCHEMA)
    is_late = F.col("delay") > allowed_delay // timedelta(microseconds=1)

    def route_batch(batch: MicroBatch) -> None:
        previous_stats = stats_log.read(stats_log.segments(before=batch.label))
        partition_max_times = previous_stats.groupBy("msg_partition").agg(
            F.max("newest").alias("newest")
        )
        with cached(_with_delay(batch.rows, partition_max_times)) as with_delay:
            lake.topic(ON_TIME_TOPIC).append(with_delay.where(~is_late), batch.label)
            lake.topic(BACKFILL_TOPIC).append(with_delay.where(is_late), batch.label)
            by_day = with_delay.groupBy(
                "msg_partition", utc_day("msg_time").alias("message_day")
            )
            batch_stats = by_day.agg(
                F.count_if(~is_late).alias("on_time_count"),
                F.count_if(is_late).alias("late_count"),
                F.max("delay").alias("max_delay"),
                F.max("msg_time").alias("newest"),
            )
            stats_log.append(batch_stats, batch.label)

    drain(messages, lake.position("late_routing"), route_batch)
    return (
        stats_log.read()
        .groupBy("message_day")
        .agg(
            F.sum("on_time_count").alias("on_time_count"),
            F.sum("late_count").alias("late_count"),
            F.floor(F.max("max_delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )


def _with_delay(messages: DataFrame, partition_max_times: DataFrame) -> DataFrame:
    """Add `delay` in microseconds, given each partition's `newest` timestamp from prior batches.

    A topic partition is too large for one task, so it is split into blocks of consecutive offsets.
    Each block starts with a null-offset seed row holding the maximum timestamp of earlier blocks.
    """
    partition_keys = ["msg_partition"]
    block_keys = ["msg_partition", "block"]
    with_block = messages.withColumn(
        "block", F.expr(f"msg_offset div {_OFFSETS_PER_BLOCK}")
    )
    block_max_times = with_block.groupBy(*block_keys).agg(
        F.max("msg_time").alias("newest")
    )
    max_times = materialize(
        block_max_times.unionByName(partition_max_times, allowMissingColumns=True)
    )
    seed_rows = with_running_aggregates(
        slice_hot_groups(max_times, partition_keys, ["block"]),
        partition_keys,
        ["block"],
        msg_time=running_max(F.col("newest")),
    )
    running_max_time = F.max("msg_time").over(
        Window.partitionBy(*block_keys).orderBy("msg_offset")
    )
    return (
        with_block.unionByName(
            seed_rows.select(*block_keys, "msg_time"), allowMissingColumns=True
        )
        .withColumn(
            "delay", F.unix_micros(running_max_time) - F.unix_micros("msg_time")
        )
        .where(F.col("msg_offset").isNotNull())
    )
