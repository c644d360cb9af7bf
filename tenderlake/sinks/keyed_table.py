"""Upserts by key on plain Parquet."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.execution import materialize
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.merge import merge_rows, require_unique
from tenderlake.operators.versions import latest_per_key
from tenderlake.schemas import BIGINT, PERIOD_COLUMNS, TEXT, struct_of
from tenderlake.sinks.log import SegmentLog, Segment, new_label, next_segment_number

# These columns record when a row was seen or written, so change detection ignores them.
METADATA_COLUMNS = ("version", *PERIOD_COLUMNS, "data_coleta", "data_atualizacao")

# A snapshot supersedes all earlier segments; a compaction ("fold-") does so for its partitions only.
_SNAPSHOT, _FOLD = "snapshot-", "fold-"


class UpsertCounts(NamedTuple):
    """Counts of newly inserted keys and changed existing rows."""

    inserted: int = 0
    updated: int = 0


class KeyedTable:
    """A merge-on-read table with one row per key and null-safe key matching.

    An upsert appends only the incoming rows to a log. Reads return the latest row per key; if the
    schema has a `version`, the highest version wins regardless of arrival order.

    `partition` derives a simple value, such as a year or a day, from the key. Lookups scan only the
    partitions of their keys, and each partition is compacted once it accumulates `max_segments`
    segments. Files are never overwritten or deleted, so concurrent readers are unaffected;
    `superseded_paths` lists what a retention job may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: Column | None = None,
        max_segments: int = 32,
    ):
        self.schema = schema
        self.keys = tuple(keys)
        self._partition = partition
        self._max_segments = max_segments
        self._log = SegmentLog(
            spark, path, struct_of(schema, _segment=BIGINT, _outcome=TEXT), partition
        )

    def read(
        self, before: str | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or selected `partitions`, optionally as it was `before` a labeled write."""
        return self._current(self._live(before, partitions)).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return rows matching `keys_df`, which has the key columns or a sufficient subset."""
        return join_null_safe(
            self.near(keys_df, before), keys_df, keys_df.columns, "left_semi"
        )

    def near(self, rows: DataFrame, before: str | None = None) -> DataFrame:
        """Read the table, pruned to the partitions that could contain the keys of `rows`."""
        is_prunable = self._partition is not None and self._live(before)
        return self.read(before, self.partitions_of(rows) if is_prunable else None)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return rows.agg(F.collect_set(self._partition)).first()[0]

    def count(self) -> int:
        """Return the row count."""
        return self.read().count()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._log.segments())

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or replace whole rows.

        This is the fast path for rows that are unique by construction, such as aggregation
        results: existing rows are not looked up. Repeating a `label` is a no-op.
        """
        if label not in self.labels():
            self.compact(self._max_segments)
            self._append(rows, label)

    def merge(self, rows: DataFrame) -> str:
        """Upsert rows that may lack some columns, recording the outcome of each.

        Raises `DuplicateKeyError` before writing anything if `rows` has duplicate keys. Returns
        the write's label, for use with `with_outcomes` and `outcome_counts`.
        """
        label = new_label()
        source_columns = [name for name in self.schema.names if name in rows.columns]
        incoming = materialize(rows.select(*source_columns))
        require_unique(incoming, self.keys)
        merged = merge_rows(incoming, self.near(incoming), self.keys, METADATA_COLUMNS)
        self.upsert(merged.withColumnRenamed("outcome", "_outcome"), label)
        return label

    def replace(self, rows: DataFrame) -> None:
        """Replace the table with `rows`. The old data stays readable until the write commits."""
        self._append(rows, _SNAPSHOT + new_label(), keep_empty=True)

    def compact(self, min_segments: int = 2) -> None:
        """Compact partitions with at least `min_segments` segments so reads need no shuffle."""
        to_compact = {
            name: paths
            for name, paths in self._live().items()
            if len(paths) >= min_segments
        }
        if to_compact:
            self._log.append(self._current(to_compact), _FOLD + new_label())

    def labels(self) -> list[str]:
        """Return the labels of committed upserts, oldest first."""
        return [
            segment.label for segment in self._log.segments() if _is_upsert(segment)
        ]

    def written_by(self, *labels: str) -> DataFrame:
        """Return the rows written under the given labels."""
        return self._log.written_by(*labels).select(*self.schema.names)

    def partitions_written_by(self, label: str) -> list[str]:
        """Return the partitions affected by the write with the given label."""
        segments = [
            segment for segment in self._log.segments() if segment.label == label
        ]
        return [name for segment in segments for name in self._log.partitions(segment)]

    def changed_since(self, cursor: int) -> tuple[DataFrame, int]:
        """Return current rows written after a previously returned `cursor`, and the new cursor."""
        new_cursor = next_segment_number(self._log.segments()) - 1
        new_segments = [
            segment for segment in self._log.segments() if segment.number > cursor
        ]
        partitions = {
            name for segment in new_segments for name in self._log.partitions(segment)
        }
        rows = self._current(self._live(partitions=partitions)).where(
            F.col("_segment") > cursor
        )
        return rows.select(*self.schema.names), new_cursor

    def with_outcomes(self, label: str) -> DataFrame:
        """Return the table with each row's `outcome` for the latest write, identified by `label`.

        Unaffected rows are marked `kept`. Rows from a plain upsert are marked `written`.
        """
        segment_numbers = [
            segment.number for segment in self._log.segments() if segment.label == label
        ]
        stored_outcome = F.coalesce("_outcome", F.lit("written"))
        outcome = F.when(
            F.col("_segment").isin(segment_numbers), stored_outcome
        ).otherwise("kept")
        return self._current(self._live()).select(
            *self.schema.names, outcome.alias("outcome")
        )

    def outcome_counts(self, *labels: str) -> dict[str, int]:
        """Count keys by merge outcome, treating the given consecutive writes as one."""
        labels = [label for label in self.labels() if label in labels]
        if not labels:
            return {}
        incoming = self._last_rows(self._log.written_by(*labels)).select(
            *self.schema.names
        )
        merged = merge_rows(
            incoming, self.near(incoming, labels[0]), self.keys, METADATA_COLUMNS
        )
        return dict(merged.groupBy("outcome").count().collect())

    def upserted(self, *labels: str) -> UpsertCounts:
        """Return the net insert and update counts of the given consecutive writes."""
        counts = self.outcome_counts(*labels)
        return UpsertCounts(
            *[counts.get(outcome, 0) for outcome in UpsertCounts._fields]
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories that are no longer read, oldest first.

        The latest upsert is retained even after compaction, because a retry of its batch needs it.
        """
        live_paths = {path for paths in self._live().values() for path in paths}
        retained_labels = self.labels()[-1:]
        superseded = []
        for segment in self._log.segments()[:-1]:
            if segment.label in retained_labels:
                continue
            segment_paths = self._log.partitions(segment).values()
            stale_paths = [path for path in segment_paths if path not in live_paths]
            all_stale = len(stale_paths) == len(segment_paths)
            superseded += (
                [f"{self._log.path}/{segment.name}"] if all_stale else stale_paths
            )
        return superseded

    def _append(
        self, rows: DataFrame, label: str | None, keep_empty: bool = False
    ) -> None:
        with_segment = rows.withColumn(
            "_segment", F.lit(next_segment_number(self._log.segments()))
        )
        self._log.append(with_segment, label, keep_empty)

    def _live(
        self, before: str | None = None, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Map each partition to its directories that have not been superseded."""
        live_paths: dict[str, list[str]] = {}
        for segment in self._log.segments(before):
            if segment.label.startswith(_SNAPSHOT):
                live_paths.clear()
            for name, path in self._log.partitions(segment).items():
                live_paths[name] = (
                    [*live_paths.get(name, []), path] if _is_upsert(segment) else [path]
                )
        return {
            name: live_paths[name]
            for name in live_paths
            if partitions is None or name in partitions
        }

    def _current(self, live_paths: dict[str, list[str]]) -> DataFrame:
        """Return the latest row per key. Single-segment partitions skip the shuffle."""
        compacted_paths = [paths[0] for paths in live_paths.values() if len(paths) == 1]
        uncompacted_paths = [
            path for paths in live_paths.values() if len(paths) > 1 for path in paths
        ]
        if not uncompacted_paths:
            return self._log.scan(*compacted_paths)
        deduplicated = self._last_rows(self._log.scan(*uncompacted_paths))
        return (
            deduplicated.union(self._log.scan(*compacted_paths))
            if compacted_paths
            else deduplicated
        )

    def _last_rows(self, rows: DataFrame) -> DataFrame:
        order_by = (
            ["version", "_segment"] if "version" in self.schema.names else ["_segment"]
        )
        return latest_per_key(rows, self.keys, order_by)


def _is_upsert(segment: Segment) -> bool:
    return not segment.label.startswith((_SNAPSHOT, _FOLD))
