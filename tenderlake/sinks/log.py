"""An append-only Parquet dataset with atomic, idempotent writes."""

import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.sinks.files import AtomicFolder

_PART = "part"


class Segment(NamedTuple):
    """The subdirectory created by one write, identified by its sequence number and label."""

    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.label}"


def new_label() -> str:
    """Generate a unique write label."""
    return uuid.uuid4().hex


class SegmentLog:
    """A directory of numbered segments that supports a single writer and concurrent readers.

    A segment is committed by renaming its staging directory, so partial writes are never visible.
    Labels are idempotency keys: a write whose label is already in the log is skipped. Jobs use the
    batch's label, which makes replays safe. With a `partition` expression, a segment has one
    subdirectory per value. Partition values must contain only letters, digits and dashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = AtomicFolder(spark, path)
        self.path = self._folder.path
        self._partition = partition
        self._listed: dict[Segment, dict[str, str]] = {}

    def segments(self, before: str | None = None) -> list[Segment]:
        """List committed segments, oldest first, stopping `before` the given label if it exists."""
        name_parts = (name.partition("-") for name in self._folder.names())
        segments = (
            Segment(int(number), label)
            for number, _, label in name_parts
            if number.isdigit()
        )
        return list(takewhile(lambda segment: segment.label != before, segments))

    def partitions(self, segment: Segment) -> dict[str, str]:
        """Map a segment's partition values to paths. An unpartitioned log has the single key ""."""
        segment_dir = f"{self.path}/{segment.name}"
        if self._partition is None:
            return {"": segment_dir}
        if segment not in self._listed:
            entries = [name for name in self._folder.names(segment.name) if "=" in name]
            self._listed[segment] = {
                name.split("=")[1]: f"{segment_dir}/{name}" for name in entries
            }
        return self._listed[segment]

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        keep_empty: bool = False,
        **options,
    ) -> bool:
        """Append `df`, aligned to the schema by name, and return whether a segment was committed.

        Nothing is committed if the label already exists, or if `df` is empty and `keep_empty` is
        false. `options` are passed to the Parquet writer.
        """
        segments = self.segments()
        if any(segment.label == label for segment in segments):
            return False
        with self._folder.draft() as staging_path:
            self._writer(df.to(self.schema)).options(**options).parquet(staging_path)
            if not keep_empty and self._is_empty(staging_path):
                return False
            self._folder.publish(
                staging_path,
                Segment(next_segment_number(segments), label or new_label()).name,
            )
        return True

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read the given `segments`, defaulting to all committed segments."""
        segments = self.segments() if segments is None else segments
        return self.scan(
            *[
                path
                for segment in segments
                for path in self.partitions(segment).values()
            ]
        )

    def written_by(self, *labels: str) -> DataFrame:
        """Return the rows written under the given labels."""
        return self.read(
            [segment for segment in self.segments() if segment.label in labels]
        )

    def stream(self, **options) -> DataFrame:
        """Stream the log from its first segment. `options` are passed to the file source."""
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(f"{self.path}/[0-9]*")

    def fresh_ids(self, column: str) -> Column:
        """Generate unique, non-consecutive IDs above the last segment's maximum in `column`."""
        last = self.segments()[-1:]
        start_id = self.read(last).agg(F.max(column)).first()[0] + 1 if last else 0
        return F.monotonically_increasing_id() + start_id

    def scan(self, *paths: str) -> DataFrame:
        """Read the given segment or partition directories."""
        if not paths:
            return self.spark.range(0).to(self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._partition is None:
            return df.write
        # Rebalance to minimize the file count per partition while still splitting large ones.
        rebalanced = df.withColumn(_PART, self._partition).hint(
            "rebalance", F.col(_PART)
        )
        return rebalanced.write.partitionBy(_PART)

    def _is_empty(self, staging_path: str) -> bool:
        """Return whether the staged output has no rows.

        Spark writes at most one empty file, so only single-file output needs a row count check.
        """
        subdir = staging_path.removeprefix(self.path)
        entries = [
            name
            for name in self._folder.names(subdir)
            if not name.startswith(("_", "."))
        ]
        if len(entries) == 1 and self._partition is None:
            return self._folder.parquet_rows(f"{subdir}/{entries[0]}") == 0
        return not entries


def next_segment_number(segments: Sequence[Segment]) -> int:
    """Return the sequence number for the next segment."""
    return segments[-1].number + 1 if segments else 1
