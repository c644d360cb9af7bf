"""Drain a stream: process all data available since the last checkpoint, then stop."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tenderlake.operators.parsing import allow_duplicate_json_keys

# Micro-batches run in a separate session, so these settings do not affect the caller's session.
_BATCH_SETTINGS = {
    # Unlike the default type, this one has min/max statistics, letting later batches skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce small cached batches to avoid writing one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose rows, number and `label` are stable across replays.

    Pass `label` to every write to make it idempotent.
    """

    rows: DataFrame
    number: int
    label: str


def drain(
    stream: DataFrame, checkpoint_dir: str, handler: Callable[[MicroBatch], None]
) -> int:
    """Pass each new micro-batch of `stream` to `handler` and return the number of batches.

    Progress is committed to `checkpoint_dir` only after `handler` returns. If it raises, the
    original exception propagates to the caller and the next run replays the failed batch.
    """
    allow_duplicate_json_keys(stream.sparkSession)
    sc = stream.sparkSession.sparkContext
    completed_batch_ids: list[int] = []
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(name, value)
        # The query ID is tied to the checkpoint, so resetting the checkpoint produces new labels.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        try:
            handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))
        except Exception as error:
            errors.append(error)
            raise
        completed_batch_ids.append(batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]
    _log.info("%s advanced by %d batches", checkpoint_dir, len(completed_batch_ids))
    return len(completed_batch_ids)
