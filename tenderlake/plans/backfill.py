"""Backfill a past day, including late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached
from tenderlake.functions.dates import parse_publication_date, utc_day
from tenderlake.lake import Lake
from tenderlake.operators.gold import PERIOD_TARGETS, TARGETS, Target, with_period
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.notices import (
    LANDING_ORDER,
    filter_dated_notices,
    get_notice_versions,
)
from tenderlake.operators.periods import resolve_collection_day
from tenderlake.operators.versions import latest_per_key
from tenderlake.plans.gold import MESSAGE_FIELDS, upsert_gold_notices, store_history
from tenderlake.plans.silver import classify_notices
from tenderlake.schemas import KEY
from tenderlake.sinks.keyed_table import KeyedTable


def store_on_time_records(lake: Lake, records: DataFrame) -> None:
    """Load the four period tables as the daily runs would, excluding late-arriving records."""
    on_time = records.where(parse_publication_date() == utc_day("collected_at"))
    store_history(lake, _notices_per_day(lake, on_time), PERIOD_TARGETS)


def backfill(
    lake: Lake,
    records: DataFrame,
    ano: int,
    mes: int,
    dia: int,
    targets: tuple[Target, ...] = TARGETS,
) -> dict[Target, DataFrame]:
    """Aggregate the notices published on one day into its period. No other period is rewritten.

    Returns each period table with an `outcome` per cell: `inserted`, `overwritten`, `stale` (a
    cell of that day that is no longer produced and is left unchanged) or `other_day`. Raises
    `ValueError` if the date is invalid or out of range.
    """
    day = resolve_collection_day(ano, mes, dia)
    published = records.where(F.col("data_publicacao").startswith(day.isoformat()))
    with cached(
        _notices_per_day(lake, published).select(KEY, *MESSAGE_FIELDS)
    ) as notices:
        label = upsert_gold_notices(lake, with_period(notices, F.lit(day)), targets)
    period_targets = [target for target in targets if target in PERIOD_TARGETS]
    return {
        target: _with_outcomes(lake.gold(target), label, day)
        for target in period_targets
    }


def _notices_per_day(lake: Lake, records: DataFrame) -> DataFrame:
    """Deduplicate notices by key and publication day, then classify them.

    A notice whose date was corrected counts on both days, as it would in two daily runs.
    """
    per_day = latest_per_key(
        filter_dated_notices(get_notice_versions(records)),
        [KEY, "publication_day"],
        LANDING_ORDER,
    )
    return classify_notices(lake, per_day)


def _with_outcomes(table: KeyedTable, label: str, day: date) -> DataFrame:
    existing_keys = table.read(before=label).select(
        *table.keys, F.lit(True).alias("was_stored")
    )
    was_written = F.col("outcome") != "kept"
    outcome = (
        F.when(was_written & F.col("was_stored"), "overwritten")
        .when(was_written, "inserted")
        .when(F.col("periodo_inicio") == f"{day:%Y%m%d}", "stale")
        .otherwise("other_day")
    )
    joined = join_null_safe(
        table.with_outcomes(label), existing_keys, table.keys, "left"
    )
    return joined.withColumn("outcome", outcome).drop("was_stored")
