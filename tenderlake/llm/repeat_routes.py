"""Find the passages of a corpus to index and the candidate duplicates to match against them.

Word windows are fingerprinted and deduplicated by fingerprint. Windows from the earliest document
are kept, and each later one emits a route: a link to an earlier occurrence. Deduplication runs
map-side first, so a hot key is shuffled only once per input batch, and then in hash buckets of
bounded size. A route is only a candidate match: removal is decided by comparing the words.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import (
    Columns,
    flat_map_texts,
    materialize_in_batches,
    to_list,
)
from tenderlake.llm.words import mix64, split_words, window_hashes

# Routes are grouped by document block, which limits a passage to roughly this many words.
BLOCK_WORDS = 1024

_TEXT_BYTES_PER_BUCKET = 8 << 20
_WINDOWS_PER_MEETING = 2_000_000
_ROUTES_PER_HOLDER = 256
# Maximum fan-out per shuffle. Larger corpora use several stages to avoid single-window payloads.
_PARCELS_PER_DEAL = 8192
_SHUFFLE_SCHEMA = "task int, windows binary, routes binary"
_ROUTE_KEYS = ("id", "block", "earlier_id", "earlier_block")
_RANGE_AGGREGATIONS = {
    "first": "min",
    "last": "max",
    "earlier_first": "min",
    "earlier_last": "max",
}
_ROUTE_COLUMNS = (*_ROUTE_KEYS, *_RANGE_AGGREGATIONS)


def find_repeat_routes(texts: DataFrame, width: int) -> DataFrame:
    """Return candidate duplicate routes between (id, text) rows. Both columns must be non-null.

    A route means that the windows of document `id` starting at words `first` to `last` may
    duplicate the windows of `earlier_id` starting at `earlier_first` to `earlier_last`. Every
    window that also occurs in an earlier document is covered by a route, unless its 64-bit
    fingerprint collides with a different window's: a chance of 1 in 10**9 for 2 * 10**10 windows.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    spreads = [1]
    while spreads[0] * _PARCELS_PER_DEAL < num_buckets:
        spreads.insert(0, spreads[0] * _PARCELS_PER_DEAL)

    # A task's shuffle output depends on its input order, so sort to make retries deterministic.
    texts = texts.sortWithinPartitions("id", "text")
    payloads = flat_map_texts(
        texts,
        partial(_fingerprint_windows, width, num_buckets, spreads[0]),
        _SHUFFLE_SCHEMA,
    )
    for spread in spreads[1:]:
        shuffled = payloads.repartitionById(num_buckets, "task").sortWithinPartitions(
            "windows", "routes"
        )
        payloads = shuffled.mapInArrow(
            partial(_reduce_and_forward, num_buckets, spread), _SHUFFLE_SCHEMA
        )
    return materialize_in_batches(
        payloads.repartitionById(num_buckets, "task")
        .mapInArrow(
            _emit_final_routes, ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
        )
        .groupBy(*_ROUTE_KEYS)
        .agg(
            *[
                F.call_function(agg_func, name).alias(name)
                for name, agg_func in _RANGE_AGGREGATIONS.items()
            ]
        )
    )


class _Windows(NamedTuple):
    """Parallel arrays of window fingerprints, document ids and starting word positions."""

    keys: np.ndarray
    ids: np.ndarray
    places: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Windows"]) -> "_Windows":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray) -> "_Windows":
        return _Windows(*[column[rows] for column in self])

    def packed(self) -> bytes:
        """Serialize to about ten bytes per window, since id and position deltas compress well."""
        deltas = np.diff([self.ids, self.places], prepend=0)
        value_bytes = np.vstack([self.keys, deltas]).view(np.uint8).reshape(3, -1, 8)
        return zstandard.compress(value_bytes.transpose(0, 2, 1).tobytes(), 1)

    @classmethod
    def unpacked(cls, payload: bytes) -> "_Windows":
        byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            3, 8, -1
        )
        keys, *deltas = (
            byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(3, -1)
        )
        return cls(keys, *np.cumsum(deltas, axis=1))


def _fingerprint_windows(
    width: int, num_buckets: int, spread: int, batch: pa.RecordBatch
) -> Columns:
    words = split_words(batch["text"])
    rows, starts = words.windows(width)
    keys = mix64(window_hashes(words.hashes(), width)[starts]).view(np.int64)
    windows = _Windows(keys, batch["id"].to_numpy()[rows], starts - words.offsets[rows])
    return _partition_windows(*_deduplicate_windows(windows), num_buckets, spread)


def _reduce_and_forward(
    num_buckets: int, spread: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Deduplicate a partition's windows and assign them to narrower groups for the next shuffle."""
    for windows, routes in _reduce_batches(batches):
        yield pa.record_batch(_partition_windows(windows, routes, num_buckets, spread))


def _emit_final_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, routes in _reduce_batches(batches):
        yield pa.record_batch(list(routes.T), _ROUTE_COLUMNS)


def _partition_windows(
    windows: _Windows, routes: np.ndarray, num_buckets: int, spread: int
) -> Columns:
    """Assign each window to one of `spread` partitions in its bucket's group, and forward routes."""
    routes = _merge_routes(routes)
    group_starts = windows.keys % num_buckets // spread * spread
    salt = windows.places.sum() + windows.ids.sum() + routes.sum()
    partition_ids = group_starts + salt % np.minimum(spread, num_buckets - group_starts)
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    used_partitions, offsets = np.unique(partition_ids[order], return_index=True)
    payloads = [
        windows.take(indices).packed() for indices in np.split(order, offsets)[1:]
    ]
    return {
        "task": pa.array([*used_partitions, salt % num_buckets], pa.int32()),
        "windows": pa.array([*payloads, b""], pa.binary()),
        "routes": pa.array(
            [*[b""] * len(used_partitions), routes.tobytes()], pa.binary()
        ),
    }


def _reduce_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Windows, np.ndarray]]:
    """Yield routes incrementally, followed by the deduplicated windows.

    The buffer is deduplicated periodically so that duplicates do not accumulate in memory.
    """
    empty_windows = _Windows(*np.zeros((3, 0), np.int64))
    buffer, num_pending = [empty_windows], 0
    for batch in batches:
        upstream_routes = np.frombuffer(b"".join(to_list(batch["routes"])), np.int64)
        yield empty_windows, upstream_routes.reshape(-1, len(_ROUTE_COLUMNS))
        for payload in filter(None, to_list(batch["windows"])):
            buffer.append(_Windows.unpacked(payload))
            num_pending += len(buffer[-1].keys)
            if num_pending >= _WINDOWS_PER_MEETING:
                deduplicated, routes = _deduplicate_windows(_Windows.joined(buffer))
                buffer, num_pending = [deduplicated], 0
                yield empty_windows, routes
    yield _deduplicate_windows(_Windows.joined(buffer))


def _deduplicate_windows(windows: _Windows) -> tuple[_Windows, np.ndarray]:
    """Return the windows from each key's earliest document, and a route for every other window.

    Occurrences of a key are linked as a tree rather than a star, to avoid skew on one passage.
    """
    order = np.argsort(windows.keys)
    duplicates = np.flatnonzero(np.diff(windows.keys[order]) == 0)
    keep_mask = np.ones(len(order), bool)
    keep_mask[order[duplicates]] = keep_mask[order[duplicates + 1]] = False
    rows = np.flatnonzero(~keep_mask)
    rows = rows[np.lexsort((windows.ids[rows], windows.keys[rows]))]
    keys, ids, positions = windows.take(rows)

    earliest = np.searchsorted(keys, keys)
    keep_mask[rows[ids == ids[earliest]]] = True
    later = np.flatnonzero(ids > ids[earliest])
    earliest = earliest[later]
    parent = earliest + (later - earliest - 1) // _ROUTES_PER_HOLDER
    parent = np.where(ids[parent] < ids[later], parent, earliest)

    starts = positions[later]
    parent_starts = positions[parent]
    route_keys = (
        ids[later],
        starts // BLOCK_WORDS,
        ids[parent],
        parent_starts // BLOCK_WORDS,
    )
    return (
        windows.take(keep_mask),
        np.stack([*route_keys, starts, starts, parent_starts, parent_starts]).T,
    )


def _merge_routes(routes: np.ndarray) -> np.ndarray:
    """Aggregate routes into one per pair of blocks."""
    grouped = pa.table(list(routes.T), _ROUTE_COLUMNS).group_by(
        _ROUTE_KEYS, use_threads=False
    )
    merged = grouped.aggregate(list(_RANGE_AGGREGATIONS.items()))
    return np.stack([column.to_numpy() for column in merged.columns], axis=1)
