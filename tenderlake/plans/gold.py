"""Gold: maintain the five aggregate tables.

Each job first upserts its notices as facts, then computes the aggregate cells from all facts in
the affected periods and months, so no job loses another job's data. When two messages conflict,
the newer version wins. Notices from a load or backfill overwrite their existing Gold facts, and
are in turn overwritten by any later message.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached, run_concurrently, repartition_small_scan
from tenderlake.functions.dates import parse_publication_date
from tenderlake.lake import Lake
from tenderlake.operators.gold import (
    BY_MONTH,
    CELL_SCHEMA,
    TARGETS,
    Target,
    with_dimensions,
    with_period,
)
from tenderlake.operators.joins import salted_join
from tenderlake.operators.merge import require_unique
from tenderlake.operators.notices import get_current_facts
from tenderlake.operators.periods import resolve_collection_day
from tenderlake.operators.versions import latest_per_key
from tenderlake.plans.monthly import record_in_months
from tenderlake.plans.period_facts import Sweep, upsert_period_facts, refresh_periods
from tenderlake.plans.receipts import Receipt
from tenderlake.schemas import AGENCY, KEY, PERIOD_COLUMNS, VALUE, VERSION
from tenderlake.sinks.files import AtomicFolder
from tenderlake.sinks.keyed_table import UpsertCounts
from tenderlake.sinks.log import new_label
from tenderlake.sources.layouts import FLAT_LAYOUT
from tenderlake.sources.messages import decode_transformed
from tenderlake.streaming.drain import MicroBatch
from tenderlake.streaming.stages import DeadLetterConfig, Stage

STAGE = "gold"

MESSAGE_FIELDS = (
    AGENCY,
    "uf",
    "data_publicacao",
    "ano_compra",
    "situacao_nome",
    VALUE,
    "ramo_mei",
)


def run_gold(
    lake: Lake,
    messages: DataFrame | None = None,
    ano: int | None = None,
    mes: int | None = None,
    dia: int | None = None,
    targets: Sequence[Target] = TARGETS,
    zero_emptied: bool = True,
    *,
    sweep: str | None = None,
    parking: DeadLetterConfig | None = None,
) -> Receipt:
    """Drain the transformed topic, or the `messages` stream, into the Gold tables.

    A message is counted in the period assigned by Bronze. If it has none, it falls back to the
    date given by `ano`, `mes` and `dia` (today by default); a replayed batch reuses the date of
    its first attempt. Within a period, and within the monthly series, only the latest version of
    a notice is counted. Across runs with the same `sweep`, it counts only in that version's period.

    A correction can remove the last notice from a cell. That cell is set to zero if `zero_emptied`
    is true, and otherwise keeps its values from the previous batch. Only tables in `targets` are
    refreshed.
    """
    run_day = f"{resolve_collection_day(ano, mes, dia):%Y%m%d}"
    stage = Stage(lake, STAGE, FLAT_LAYOUT, parking=parking)
    batch_days = AtomicFolder(lake.spark, f"{stage.position}/days")
    sweep_batches = AtomicFolder(lake.spark, f"{stage.position}/sweeps/{sweep}")

    def with_default_period(batch: MicroBatch) -> DataFrame:
        day = F.lit(batch_days.remember(batch.label, run_day))
        return batch.rows.withColumns(
            {name: F.coalesce(name, day) for name in PERIOD_COLUMNS}
        )

    def aggregate_batch(batch: MicroBatch) -> None:
        sweep_state = None
        if sweep is not None:
            sweep_batches.remember(batch.label, "")
            sweep_state = Sweep(
                sweep,
                [label for label in sweep_batches.names() if label != batch.label],
            )
        # Skip reclassifications: a rollout updates Gold directly and publishes for other consumers.
        updates = repartition_small_scan(batch.rows).where(
            ~F.col("is_reclassified").eqNullSafe(True)
        )
        decoded = decode_transformed(updates, MESSAGE_FIELDS)
        with stage.valid_messages(decoded, batch.label) as valid_messages:
            aggregate_messages(
                lake, valid_messages, batch.label, targets, zero_emptied, sweep_state
            )

    stream = (
        lake.transformed_topic.stream(lake.batch_limit)
        if messages is None
        else messages
    )
    labels = stage.run(stream, aggregate_batch, with_default_period)

    def count_upserts(target: Target) -> UpsertCounts:
        return lake.gold(target).upserted(*labels)

    return Receipt({target.name: partial(count_upserts, target) for target in targets})


def aggregate_messages(
    lake: Lake,
    valid_messages: DataFrame,
    label: str,
    targets: Sequence[Target] = TARGETS,
    zero_emptied: bool = True,
    sweep: Sweep | None = None,
) -> None:
    """Aggregate decoded messages into Gold. Each must have a version and a period."""
    notices = with_dimensions(_with_corrected_sectors(lake, valid_messages))
    per_notice = latest_per_key(notices, [KEY], ["version", *PERIOD_COLUMNS])
    per_period = (
        per_notice
        if sweep
        else latest_per_key(notices, [KEY, *PERIOD_COLUMNS], ["version"])
    )
    _update_gold_tables(
        lake, per_period, per_notice, label, targets, zero_emptied, sweep
    )


def store_period(
    lake: Lake,
    notices: DataFrame,
    start_date: date,
    end_date: date,
    targets: Sequence[Target] = TARGETS,
) -> None:
    """Aggregate current, classified `notices` into one period, leaving emptied cells unchanged."""
    upsert_gold_notices(
        lake, with_period(notices, F.lit(start_date), F.lit(end_date)), targets
    )


def store_history(
    lake: Lake, notices: DataFrame, targets: Sequence[Target] = TARGETS
) -> None:
    """Aggregate classified `notices` into one period per publication day.

    Raises `DuplicateKeyError` before any write if a notice would be double-counted.
    """
    with cached(
        with_period(notices.select(KEY, *MESSAGE_FIELDS), parse_publication_date())
    ) as dated_notices:
        require_unique(
            dated_notices, [KEY] if BY_MONTH in targets else [KEY, *PERIOD_COLUMNS]
        )
        upsert_gold_notices(lake, dated_notices, targets)


def upsert_gold_notices(
    lake: Lake,
    notices: DataFrame,
    targets: Sequence[Target],
    zero_emptied: bool = False,
) -> str:
    """Upsert `notices`, which must have a period, overwriting their existing Gold facts.

    Returns the label shared by the writes.
    """
    label = new_label()
    incoming = with_dimensions(notices).withColumn("version", F.lit(None).cast(VERSION))
    _update_gold_tables(lake, incoming, incoming, label, targets, zero_emptied)
    return label


def add_to_monthly_series(lake: Lake, records: DataFrame) -> str:
    """Merge a batch of landed records into the monthly table, rewriting only affected cells.

    Returns the label of the write.
    """
    label = new_label()
    record_in_months(
        lake, with_dimensions(get_current_facts(records)), label, zero_emptied=True
    )
    return label


def read_stored_cells(lake: Lake, targets: Sequence[Target] = TARGETS) -> DataFrame:
    """Return the union of the stored cells of `targets` that have at least one notice."""
    tables = [
        lake.gold(target)
        .read()
        .withColumn("target", F.lit(target.name))
        .to(CELL_SCHEMA)
        for target in targets
    ]
    return reduce(DataFrame.union, tables).where(F.col("total_contratacoes") > 0)


def _update_gold_tables(
    lake: Lake,
    per_period: DataFrame,
    per_notice: DataFrame,
    label: str,
    targets: Sequence[Target],
    zero_emptied: bool,
    sweep: Sweep | None = None,
) -> None:
    period_targets = [target for target in targets if target != BY_MONTH]

    def update_period_tables() -> None:
        upsert_period_facts(lake, per_period, label, sweep)
        days = lake.period_facts.partitions_written_by(label)
        refresh_periods(lake, days, label, period_targets, zero_emptied)

    jobs = [update_period_tables] if period_targets else []
    if BY_MONTH in targets:
        jobs.append(partial(record_in_months, lake, per_notice, label, zero_emptied))
    run_concurrently(lake.spark, jobs)


def _with_corrected_sectors(lake: Lake, notices: DataFrame) -> DataFrame:
    """Apply sector corrections so messages sent before a rule change cannot revert the sector."""
    if not lake.sector_corrections.exists():
        return notices
    corrections = lake.sector_corrections.near(notices).select(
        KEY, F.struct("*").alias("fix")
    )
    correction_applies = F.col("version") <= F.col("fix.version")
    sector = F.when(correction_applies, F.col("fix.ramo_mei")).otherwise(
        F.col("ramo_mei")
    )
    return salted_join(notices, corrections, [KEY], "left").withColumn(
        "ramo_mei", sector
    )
