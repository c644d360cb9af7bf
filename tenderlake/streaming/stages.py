"""Quarantine and dead-letter handling for the Silver and Gold stages."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached, packed
from tenderlake.lake import Lake
from tenderlake.schemas import KEY, ORIGIN
from tenderlake.sinks.files import AtomicFolder
from tenderlake.sinks.topics import Topic
from tenderlake.sources.layouts import Layout
from tenderlake.sources.messages import (
    decode_raw_values,
    message_version,
    drop_valid_payloads,
)
from tenderlake.sources.records import filter_accepted, filter_rejected
from tenderlake.streaming.drain import MicroBatch, drain


@dataclass(frozen=True)
class DeadLetterConfig:
    """A stage's dead-letter topic. If `move_on` is set, runs skip batches already sent there."""

    topic: Topic
    move_on: bool = False


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that reads messages with the given layout from one `source`."""

    lake: Lake
    name: str
    layout: Layout
    source: str | None = None
    parking: DeadLetterConfig | None = None

    @property
    def position(self) -> str:
        """The checkpoint directory for this stage and source."""
        return self.lake.position(
            f"{self.name}-{self.source}" if self.source else self.name
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        add_headers: Callable[[MicroBatch], DataFrame],
    ) -> list[str]:
        """Drain `stream` through `process_batch` and return the labels of the processed batches.

        `add_headers` runs first so that dead letters also include the stage's message metadata.
        If a batch fails, its messages are dead-lettered once, regardless of retries, and the
        error is re-raised.
        """
        dead_letter_markers = AtomicFolder(self.lake.spark, f"{self.position}/parked")
        processed_labels = []

        def process_or_dead_letter(batch: MicroBatch) -> None:
            if (
                self.parking
                and self.parking.move_on
                and batch.label in dead_letter_markers.names()
            ):
                return
            messages = add_headers(batch).withColumn("version", message_version())
            batch = replace(batch, rows=messages)
            try:
                process_batch(batch)
            except Exception as error:
                if self.parking is None:
                    self._log_letters(batch, error)
                elif batch.label not in dead_letter_markers.names():
                    self.parking.topic.publish(self._letters(messages), batch.label)
                    dead_letter_markers.remember(batch.label, type(error).__name__)
                raise
            processed_labels.append(batch.label)

        drain(stream, self.position, process_or_dead_letter)
        return processed_labels

    @contextmanager
    def valid_messages(
        self, decoded: DataFrame, batch_label: str
    ) -> Iterator[DataFrame]:
        """Quarantine invalid `decoded` messages and yield the rest, cached to avoid reparsing."""
        with cached(drop_valid_payloads(decoded)) as validated:
            self.quarantine(validated, batch_label)
            yield filter_accepted(validated)

    def quarantine(self, decoded: DataFrame, batch_label: str | None) -> None:
        """Quarantine invalid `decoded` messages with their source and rejection reason."""
        lineage_columns = {"stage_name": F.lit(self.name), "source": F.lit(self.source)}
        self.lake.quarantined_messages.append(
            packed(filter_rejected(decoded).withColumns(lineage_columns)), batch_label
        )

    def _letters(self, messages: DataFrame) -> DataFrame:
        """Build dead letters keyed by control number, with their source position and timestamp."""
        decoded = decode_raw_values(messages, (), self.layout)
        key = F.when(F.col("reason").isNull(), F.col(KEY)).otherwise("")
        return decoded.withColumns({"msg_key": key, "origin": F.struct(*ORIGIN.names)})

    def _log_letters(self, batch: MicroBatch, error: Exception) -> None:
        dead_letter_log = self.lake.dead_letters
        failure_columns = {
            "letter_id": dead_letter_log.fresh_ids("letter_id"),
            "stage_name": F.lit(self.name),
            "source": F.lit(self.source),
            "batch_id": F.lit(batch.number),
            "failed_at": F.current_timestamp(),
            "error_text": F.lit(f"{type(error).__name__}: {error}"),
        }
        dead_letter_log.append(batch.rows.withColumns(failure_columns), batch.label)
