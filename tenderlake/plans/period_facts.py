"""Gold facts per notice and period, and the four aggregate tables derived from them."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize, run_concurrently
from tenderlake.lake import Lake, period_partition
from tenderlake.operators.gold import (
    CELL_MEASURES_SCHEMA,
    Target,
    aggregate_gold_cells,
    with_update_timestamp,
)
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.merge import find_unmatched_rows
from tenderlake.operators.versions import latest_per_key, pick_newer_version
from tenderlake.schemas import KEY, PERIOD_COLUMNS


class Sweep(NamedTuple):
    """A group of batches deduplicated as one, so each notice counts in only one period."""

    name: str
    earlier_labels: Sequence[str]


def upsert_period_facts(
    lake: Lake, notices: DataFrame, label: str, sweep: Sweep | None
) -> None:
    """Upsert the facts of `notices`, which must be unique by period and control number.

    Each row also keeps its pre-sweep facts in `before`, so they can be restored if a later batch
    in the sweep moves the notice to another period.
    """
    table = lake.period_facts
    incoming = notices.select(
        *table.keys,
        F.struct(*table.schema["facts"].dataType.names).alias("facts"),
        F.lit(sweep and sweep.name).cast("string").alias("sweep"),
        F.col("version").alias("swept_version"),
    )
    retractions = None
    if sweep and sweep.earlier_labels:
        incoming, retractions = _reconcile_with_earlier_batches(
            incoming, table.written_by(*sweep.earlier_labels)
        )
    if table.exists():
        existing = table.near(notices).select(
            *table.keys, F.struct("*").alias("stored")
        )
        is_same_sweep = F.col("stored.sweep") == F.col("sweep")
        pre_sweep_facts = F.when(is_same_sweep, F.col("stored.before")).otherwise(
            F.col("stored.facts")
        )
        incoming = join_null_safe(incoming, existing, table.keys, "left").withColumns(
            {
                "facts": pick_newer_version(F.col("facts"), pre_sweep_facts),
                "before": pre_sweep_facts,
            }
        )
    updates = incoming.to(table.schema)
    if retractions is not None:
        updates = updates.union(retractions.to(table.schema))
    table.upsert(updates, label)


def refresh_periods(
    lake: Lake,
    days: Collection[str],
    label: str,
    targets: Sequence[Target],
    zero_emptied: bool,
) -> None:
    """Recompute the periods that start on `days`, reading only those fact partitions."""
    active_facts = lake.period_facts.read(partitions=days).where(
        F.col("facts").isNotNull()
    )
    cells = aggregate_gold_cells(
        active_facts.select(*PERIOD_COLUMNS, "facts.*"), targets
    )
    if len(targets) > 1 or zero_emptied:
        cells = materialize(cells)

    def upsert_target(target: Target) -> None:
        table = lake.gold(target)
        updates = target.pick(cells)
        if zero_emptied and table.exists():
            was_populated = period_partition().isin(*days) & (
                F.col("total_contratacoes") > 0
            )
            emptied_cells = find_unmatched_rows(
                table.read().where(was_populated), updates, target.keys
            )
            zeroed_cells = emptied_cells.withColumns(
                dict.fromkeys(CELL_MEASURES_SCHEMA.names, F.lit(0))
            )
            updates = updates.union(zeroed_cells.to(target.schema))
        table.upsert(with_update_timestamp(updates), label)

    run_concurrently(lake.spark, [partial(upsert_target, target) for target in targets])


def _reconcile_with_earlier_batches(
    incoming: DataFrame, earlier_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming rows that are the sweep's latest, and retractions for period changes."""
    previous = latest_per_key(
        earlier_rows.where(F.col("sweep").isNotNull()), [KEY], ["swept_version"]
    )
    joined = incoming.join(
        previous.select(KEY, F.struct("*").alias("placed")), KEY, "left"
    )
    is_newer = F.col("swept_version") > F.col("placed.swept_version")
    latest = joined.where(F.col("placed").isNull() | is_newer)
    period_changed = F.struct(*PERIOD_COLUMNS) != F.struct(
        *[f"placed.{name}" for name in PERIOD_COLUMNS]
    )
    retractions = latest.where(F.col("placed").isNotNull() & period_changed).select(
        KEY,
        *[f"placed.{name}" for name in PERIOD_COLUMNS],
        F.col("placed.before").alias("facts"),
    )
    return latest.drop("placed"), retractions
