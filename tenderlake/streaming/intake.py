"""Hourly ingestion metrics for the raw topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import repartition_small_scan
from tenderlake.functions.dates import utc_hour
from tenderlake.lake import Lake
from tenderlake.operators.joins import get_min_max_bounds
from tenderlake.schemas import BIGINT, KEY, TEXT, TIMESTAMP, struct_of
from tenderlake.sinks.keyed_table import KeyedTable
from tenderlake.sources.messages import decode_raw
from tenderlake.streaming.drain import MicroBatch, drain

HOURLY_INTAKE = struct_of(
    hour_start=TIMESTAMP,
    message_count=BIGINT,
    malformed_count=BIGINT,
    keyless_count=BIGINT,
    notice_count=BIGINT,
)

_COUNTS_SCHEMA = struct_of(
    hour_start=TIMESTAMP, reason=TEXT, numero_controle=TEXT, messages=BIGINT
)


def monitor_intake(lake: Lake, messages: DataFrame) -> KeyedTable:
    """Maintain message, rejection and exact distinct notice counts per hour of `msg_time`.

    Late messages always count toward their event-time hour, so there is no watermark. To avoid
    unbounded state, each batch logs partial counts and recomputes the hours it spans.
    """
    counts_log = lake.log("intake_tallies", _COUNTS_SCHEMA)
    hourly_table = lake.table("hourly_intake", HOURLY_INTAKE, "hour_start")

    def update_hourly_counts(batch: MicroBatch) -> None:
        grouped = decode_raw(repartition_small_scan(batch.rows), fields=()).groupBy(
            utc_hour("msg_time").alias("hour_start"),
            "reason",
            F.when(F.col("reason").isNull(), F.col(KEY)).alias(KEY),
        )
        counts_log.append(grouped.agg(F.count("*").alias("messages")), batch.label)
        hour_bounds = get_min_max_bounds(
            counts_log.written_by(batch.label), "hour_start"
        )
        hourly_counts = (
            counts_log.read()
            .where(F.col("hour_start").between(*hour_bounds))
            .groupBy("hour_start")
            .agg(
                F.sum("messages").alias("message_count"),
                _count_rejected("malformed").alias("malformed_count"),
                _count_rejected("missing_key").alias("keyless_count"),
                F.count_distinct(KEY).alias("notice_count"),
            )
        )
        hourly_table.upsert(hourly_counts, batch.label)

    drain(messages, lake.position("hourly_intake"), update_hourly_counts)
    return hourly_table


def _count_rejected(reason: str) -> Column:
    return F.sum(F.when(F.col("reason") == reason, F.col("messages")).otherwise(0))
