"""The daily pipeline: Bronze, then Silver, then Gold.

A failure stops the pipeline. Each stage checkpoints its progress, so a rerun resumes at the
unfinished stage without creating duplicates. Until the pipeline completes, including across
restarts, each notice is counted only in the period of its latest record.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from tenderlake.lake import Lake
from tenderlake.operators.joins import salted_join
from tenderlake.operators.periods import get_accepted_windows, resolve_collection_day
from tenderlake.plans.bronze import ingest_page_fetches, run_bronze
from tenderlake.plans.gold import run_gold
from tenderlake.plans.receipts import Receipt
from tenderlake.plans.silver import Feed, run_silver
from tenderlake.sinks.files import AtomicFolder
from tenderlake.sources.layouts import RAW_LAYOUT, Layout

PAGE_LAYOUT = replace(RAW_LAYOUT, integer_keys=True)


def run_day(
    lake: Lake,
    pages: DataFrame,
    ano: int | None = None,
    mes: int | None = None,
    dia: int | None = None,
    layout: Layout = PAGE_LAYOUT,
    zero_emptied: bool = True,
) -> Receipt:
    """Run all three stages on the landed pages of one day (today by default)."""
    bronze_receipt = run_bronze(
        lake, pages, resolve_collection_day(ano, mes, dia), layout
    )
    return bronze_receipt | _run_silver_and_gold(lake, layout, zero_emptied)


def catch_up(
    lake: Lake,
    requests: DataFrame,
    pages: DataFrame,
    layout: Layout = PAGE_LAYOUT,
    zero_emptied: bool = True,
) -> Receipt:
    """Like `run_day`, but for all logged run `requests` at once.

    Each request's window is resolved here and propagated with its records through both topics.
    Pages of rejected or unknown requests are ignored.
    """
    windows = get_accepted_windows(requests)
    fetches = salted_join(pages.select("fetch_id", "run_id"), windows, ["run_id"])
    bronze_receipt = ingest_page_fetches(lake, pages, fetches, layout)
    return bronze_receipt | _run_silver_and_gold(lake, layout, zero_emptied)


def _run_silver_and_gold(lake: Lake, layout: Layout, zero_emptied: bool) -> Receipt:
    completed_runs = AtomicFolder(lake.spark, lake.position("chain"))
    sweep = f"chain-{sum(name.startswith('chain-') for name in completed_runs.names())}"
    receipt = run_silver(lake, feed=Feed(layout=layout))
    receipt |= run_gold(lake, zero_emptied=zero_emptied, sweep=sweep)
    completed_runs.remember(sweep, "")
    return receipt
