"""Workflows that run several jobs in sequence on the same lake."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.execution import run_concurrently
from tenderlake.functions.dates import parse_publication_date, utc_midnight
from tenderlake.functions.json_values import json_literal
from tenderlake.operators.notices import get_current_facts
from tenderlake.plans.backfill import backfill
from tenderlake.plans.daily import catch_up
from tenderlake.plans.gold import run_gold, store_history, read_stored_cells
from tenderlake.plans.rollout import roll_out_rules
from tenderlake.plans.silver import Feed, load_landed_records, run_silver
from tenderlake.queries.gold import REPORT_DAY
from tenderlake.queries.inputs import new_lake, read_records
from tenderlake.sources.layouts import FLAT_LAYOUT, RAW_LAYOUT
from tenderlake.sources.tables import read_table, stream_table

FEEDS = {
    "raw_messages": Feed("nested", RAW_LAYOUT, precedence=1),
    "transformed_messages": Feed("flat", FLAT_LAYOUT),
}

_LEDGER = {
    "run_no": "int",
    "table_name": "string",
    "inseridos": "bigint",
    "atualizados": "bigint",
    "total_documentos": "bigint",
}


def continue_gold_from_history(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Load history through `day`, backfill that day a week later and stream the other records."""
    lake = new_lake(spark)
    records = read_records(spark, data_dir)
    is_history = F.col("collected_at") < utc_midnight(day + timedelta(1))
    is_before_backfill_cutoff = F.col("collected_at") < utc_midnight(day + timedelta(8))
    is_backfill = is_before_backfill_cutoff & parse_publication_date().eqNullSafe(day)

    store_history(lake, get_current_facts(records.where(is_history)))
    backfill(lake, records.where(is_backfill), day.year, day.month, day.day)
    load_landed_records(lake, records.where(~is_history & ~is_backfill), publish=True)
    run_gold(lake, ano=day.year, mes=day.month, dia=day.day, zero_emptied=False)
    return read_stored_cells(lake)


def chain_run_ledger(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2026, 4, 1), date(2026, 5, 25)),
) -> DataFrame:
    """Run the pipeline as of each run date, then on all pages, and return per-table metrics."""
    lake, metrics = new_lake(spark), []
    requests, pages = (
        read_table(spark, data_dir, name) for name in ("run_requests", "api_pages")
    )
    page_snapshots = [
        pages.where(F.col("fetched_at") < utc_midnight(day)) for day in run_dates
    ]
    for run_no, snapshot in enumerate([*page_snapshots, pages], start=1):
        upsert_counts = catch_up(lake, requests, snapshot, zero_emptied=False)
        tasks = [
            lambda name=name, table=table: (
                run_no,
                name,
                *upsert_counts[name],
                table.count(),
            )
            for name, table in lake.layers().items()
        ]
        metrics += [dict(zip(_LEDGER, row)) for row in run_concurrently(spark, tasks)]
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in _LEDGER.items())
    return spark.range(1).select(
        F.inline(json_literal(metrics, f"array<struct<{fields}>>"))
    )


def merge_mapped_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Mapping[str, Feed] = FEEDS,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Merge topics with different field mappings into one Silver table, then build Gold."""
    lake = new_lake(spark)
    for table_name, feed in feeds.items():
        run_silver(
            lake,
            stream_table(spark, data_dir, table_name, lake.batch_limit.bytes),
            feed,
        )
    run_gold(lake, ano=day.year, mes=day.month, dia=day.day)
    return read_stored_cells(lake)


def roll_out_sector_rules(
    spark: SparkSession, data_dir: str, rule_set: str = "estrito"
) -> DataFrame:
    """Populate Silver and Gold using the built-in keyword stems, then roll out `rule_set`."""
    lake = new_lake(spark)
    load_landed_records(lake, read_records(spark, data_dir))
    store_history(lake, lake.silver.read())
    return roll_out_rules(lake, read_table(spark, data_dir, "sector_rules"), rule_set)
