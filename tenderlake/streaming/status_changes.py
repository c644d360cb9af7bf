"""Alerts on notices whose status changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached, repartition_small_scan
from tenderlake.lake import Lake
from tenderlake.operators.ordered import (
    with_running_aggregates,
    running_max,
    slice_hot_groups,
)
from tenderlake.operators.versions import latest_per_key
from tenderlake.schemas import BIGINT, INT, KEY, TEXT, TIMESTAMP, struct_of
from tenderlake.sinks.log import SegmentLog
from tenderlake.sources.messages import decode_raw
from tenderlake.sources.records import filter_accepted
from tenderlake.streaming.drain import MicroBatch, drain

STATUS_CHANGE = struct_of(
    msg_partition=INT,
    msg_offset=BIGINT,
    numero_controle=TEXT,
    old_situacao=TEXT,
    new_situacao=TEXT,
    changed_at=TIMESTAMP,
)

_STATUS_SCHEMA = struct_of(
    numero_controle=TEXT,
    msg_partition=INT,
    msg_offset=BIGINT,
    msg_time=TIMESTAMP,
    situacao_nome=TEXT,
)
_TRACKING_KEYS = (KEY, "msg_partition")


def watch_status_changes(lake: Lake, messages: DataFrame) -> SegmentLog:
    """Log an alert for every raw message whose status differs from the notice's previous one.

    Each notice is tracked per partition, in offset order. A message older than one already seen
    there is ignored as stale. The latest status of each notice is persisted in a state table, so
    a restart neither loses state nor duplicates alerts.
    """
    alerts = lake.log("status_changes", STATUS_CHANGE)
    state_table = lake.table("last_statuses", _STATUS_SCHEMA, *_TRACKING_KEYS)

    def process_batch(batch: MicroBatch) -> None:
        decoded = filter_accepted(
            decode_raw(repartition_small_scan(batch.rows), ["situacao_nome"])
        )
        with_status = decoded.where(F.col("situacao_nome").isNotNull())
        with cached(with_status.select(*_STATUS_SCHEMA.names)) as incoming:
            existing = state_table.lookup(
                incoming.select(*_TRACKING_KEYS).distinct(), before=batch.label
            )
            statuses = existing.union(incoming)
            alerts.append(detect_status_changes(statuses), batch.label)
            state_table.upsert(
                latest_per_key(statuses, _TRACKING_KEYS, ["msg_time", "msg_offset"]),
                batch.label,
            )

    drain(messages, lake.position("status_changes"), process_batch)
    return alerts


def detect_status_changes(statuses: DataFrame) -> DataFrame:
    """Return the transitions in a status log.

    The previous non-stale message has the latest timestamp of all earlier offsets, so a running
    maximum is enough to find it.
    """
    with_previous = with_running_aggregates(
        slice_hot_groups(statuses, _TRACKING_KEYS, ["msg_offset"]),
        _TRACKING_KEYS,
        ["msg_offset"],
        previous=running_max(F.struct("msg_time", "msg_offset", "situacao_nome")),
    )
    is_change = (F.col("msg_time") >= F.col("previous.msg_time")) & (
        F.col("situacao_nome") != F.col("previous.situacao_nome")
    )
    return with_previous.where(is_change).select(
        "msg_partition",
        "msg_offset",
        KEY,
        F.col("previous.situacao_nome").alias("old_situacao"),
        F.col("situacao_nome").alias("new_situacao"),
        F.col("msg_time").alias("changed_at"),
    )
