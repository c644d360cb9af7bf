"""Queries for run requests, landed API pages and notice search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.execution import new_scratch_path
from tenderlake.operators.notices import search
from tenderlake.operators.periods import resolve_windows
from tenderlake.plans.export import export_pages
from tenderlake.queries.inputs import read_payloads, read_records
from tenderlake.reports import collection, pages
from tenderlake.schemas import DIRECT_PURCHASE, FLAT_NOTICE, KEY, NOTICE
from tenderlake.sources.pages import page_records
from tenderlake.sources.tables import read_table


def resolve_collection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request and resolve the date it collects."""
    return resolve_windows(read_table(spark, data_dir, "run_requests"))


def collect_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored notices and pages that match each run request."""
    requests = read_table(spark, data_dir, "run_requests")
    return collection.count_notices_per_request(requests, read_records(spark, data_dir))


def scan_paged_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flattened records from the landed pages, with page number and position."""
    records = page_records(read_payloads(spark, data_dir, "api_pages"))
    return records.select(
        "fetch_id", "run_id", "pagina", "item_position", *FLAT_NOTICE.names
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's page and record counts against the totals reported by the API."""
    return pages.page_completeness(read_payloads(spark, data_dir, "api_pages"))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that each run needs to refetch."""
    return pages.missing_pages(read_payloads(spark, data_dir, "api_pages"))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed page fetches, and those recovered by a retry, per day and failure type."""
    return pages.summarize_fetch_failures(read_payloads(spark, data_dir, "api_pages"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar day was fully collected by at least one run."""
    requests = read_table(spark, data_dir, "run_requests")
    return collection.compute_collection_coverage(
        requests, read_payloads(spark, data_dir, "api_pages")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each publication date needs a backfill for late or updated notices."""
    return collection.late_arrivals(read_records(spark, data_dir))


def search_notices(
    spark: SparkSession,
    data_dir: str,
    data_inicial: date = date(2026, 1, 1),
    data_final: date = date(2026, 3, 31),
    modalidade: int = DIRECT_PURCHASE,
    uf: str | None = "sp",
) -> DataFrame:
    """Search current notices by date range, procurement method and, optionally, state."""
    matches = search(
        read_records(spark, data_dir), data_inicial, data_final, modalidade, uf
    )
    return matches.select(*NOTICE.names)


def export_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all direct purchases as page envelopes and return each notice's page and position."""
    paginated = export_pages(
        search(read_records(spark, data_dir)), new_scratch_path(spark)
    )
    return paginated.select(
        KEY, "pagina", "item_position", "total_paginas", "total_registros"
    )
