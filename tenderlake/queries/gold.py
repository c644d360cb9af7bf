"""Queries that build the five Gold tables, individually or together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators.gold import (
    BY_BAND,
    BY_MONTH,
    BY_SECTOR,
    BY_STATE,
    BY_STATUS,
    Target,
    with_dimensions,
)
from tenderlake.operators.notices import get_current_facts
from tenderlake.plans.backfill import backfill, store_on_time_records
from tenderlake.plans.daily import catch_up
from tenderlake.plans.gold import (
    add_to_monthly_series,
    run_gold,
    store_history,
    store_period,
    read_stored_cells,
)
from tenderlake.queries.inputs import (
    new_lake,
    read_notices,
    read_records,
    split_by_collection_day,
)
from tenderlake.schemas import KEY, VALUE
from tenderlake.sources.tables import read_table, stream_table

REPORT_DAY = date(2026, 5, 10)


def derive_gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each notice's value band, purchase year and publication month."""
    notices = with_dimensions(read_notices(spark, data_dir))
    return notices.select(KEY, VALUE, "faixa_valor", "ano", "mes")


def gold_area_de_servico(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store notice count, total value and maximum value by state and sector under period `day`."""
    return _build_stored_report(spark, data_dir, BY_SECTOR, day)


def gold_estado(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store notice count, total value and distinct agency count by state under period `day`."""
    return _build_stored_report(spark, data_dir, BY_STATE, day)


def gold_faixa_de_valor(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store notice count and total value by state and value band under period `day`."""
    return _build_stored_report(spark, data_dir, BY_BAND, day)


def gold_situacao(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store notice count and total value by state and status under period `day`."""
    return _build_stored_report(spark, data_dir, BY_STATUS, day)


def gold_por_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate notices, value and distinct agencies by state, year and month across periods."""
    return _build_stored_report(spark, data_dir, BY_MONTH, REPORT_DAY)


def gold_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five Gold tables from the full history, with one period per publication date."""
    lake = new_lake(spark)
    store_history(lake, get_current_facts(read_records(spark, data_dir)))
    return read_stored_cells(lake)


def build_gold(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Stream the entire transformed topic into the five Gold tables under period `day`."""
    lake = new_lake(spark)
    messages = stream_table(
        spark, data_dir, "transformed_messages", lake.batch_limit.bytes
    )
    run_gold(lake, messages, day.year, day.month, day.day)
    return read_stored_cells(lake)


def daily_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all run requests and their landed pages through Bronze, Silver and Gold."""
    lake = new_lake(spark)
    requests = read_table(spark, data_dir, "run_requests")
    catch_up(lake, requests, read_table(spark, data_dir, "api_pages"))
    return read_stored_cells(lake)


def backfill_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Load the period tables from on-time records, backfill `day` and return the status table."""
    lake = new_lake(spark)
    records = read_records(spark, data_dir)
    store_on_time_records(lake, records)
    tables = backfill(lake, records, day.year, day.month, day.day)
    return tables[BY_STATUS].select(*BY_STATUS.schema.names, "outcome")


def refresh_monthly_gold(
    spark: SparkSession, data_dir: str, batch_start: date = date(2026, 5, 1)
) -> DataFrame:
    """Build the monthly table as of `batch_start`, merge later records and flag refreshed rows."""
    lake = new_lake(spark)
    initial_records, batch = split_by_collection_day(
        read_records(spark, data_dir), batch_start
    )
    add_to_monthly_series(lake, initial_records)
    aggregates = lake.gold(BY_MONTH).with_outcomes(add_to_monthly_series(lake, batch))
    return aggregates.select(
        *BY_MONTH.schema.names, (F.col("outcome") != "kept").alias("refreshed")
    )


def _build_stored_report(
    spark: SparkSession, data_dir: str, target: Target, day: date
) -> DataFrame:
    lake = new_lake(spark)
    store_period(
        lake, get_current_facts(read_records(spark, data_dir)), day, day, [target]
    )
    return target.report(lake.gold(target).read())
