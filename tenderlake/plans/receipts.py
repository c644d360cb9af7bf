"""Upsert metrics returned by a stage run."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from tenderlake.sinks.keyed_table import UpsertCounts


class Receipt(Mapping[str, UpsertCounts]):
    """Inserted and updated row counts for a run, keyed by table name.

    Counts compare the run's writes with the table's prior state. They are computed lazily on
    first access and cached, so unused counts cost nothing.
    """

    def __init__(self, counters: Mapping[str, Callable[[], UpsertCounts]]):
        self._counters = {name: cache(counter) for name, counter in counters.items()}

    def __getitem__(self, table_name: str) -> UpsertCounts:
        return self._counters[table_name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._counters)

    def __len__(self) -> int:
        return len(self._counters)

    def __or__(self, other: "Receipt") -> "Receipt":
        return Receipt(self._counters | other._counters)
