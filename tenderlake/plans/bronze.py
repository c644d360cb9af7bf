"""Bronze: store every raw record from the landed pages and publish it to the raw topic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached, materialize, packed, repartition_small_scan
from tenderlake.lake import BRONZE, Lake
from tenderlake.operators.documents import count_patches, patch_documents
from tenderlake.operators.joins import get_min_max_bounds
from tenderlake.operators.parsing import restore_original_json
from tenderlake.plans.receipts import Receipt
from tenderlake.schemas import HEADERS, KEY, PERIOD_COLUMNS
from tenderlake.sinks.encoding import to_messages
from tenderlake.sinks.keyed_table import UpsertCounts
from tenderlake.sources.layouts import RAW_LAYOUT, Layout
from tenderlake.sources.pages import explode_page_items
from tenderlake.sources.records import filter_accepted, filter_rejected
from tenderlake.streaming.drain import MicroBatch, drain

# Minimum size of one fetch entry in the admitted pages log.
_BYTES_PER_FETCH = 4


def run_bronze(
    lake: Lake, pages: DataFrame, day: date | None = None, layout: Layout = RAW_LAYOUT
) -> Receipt:
    """Ingest the landed pages for one collection day, or for all days if `day` is None."""
    if day is not None:
        day_str = f"{day:%Y%m%d}"
        selected_pages = pages.where(
            (F.col("data_inicial") <= day_str) & (F.col("data_final") >= day_str)
        )
    else:
        selected_pages = pages
    fetches = selected_pages.select("fetch_id", "data_inicial", "data_final").toDF(
        "fetch_id", *PERIOD_COLUMNS
    )
    return ingest_page_fetches(lake, pages, fetches, layout)


def ingest_page_fetches(
    lake: Lake, pages: DataFrame, fetches: DataFrame, layout: Layout = RAW_LAYOUT
) -> Receipt:
    """Ingest the landed `pages` whose `fetch_id` is in `fetches`, each with its period.

    Fetches are first appended to a log, which is then drained like a topic. This makes ingestion
    idempotent: each page is ingested once, and the next run resumes an interrupted one. The
    receipt counts each record as a separate upsert.
    """
    fetch_log = lake.admitted_pages
    max_pages = lake.batch_limit.pages
    if fetch_log.segments():
        logged_fetches = fetch_log.read().where(
            F.col("fetch_id").between(*get_min_max_bounds(fetches, "fetch_id"))
        )
        fetches = fetches.join(logged_fetches, "fetch_id", "left_anti")
    fetch_log.append(
        fetches.sortWithinPartitions("fetch_id"), maxRecordsPerFile=max_pages
    )
    items_by_batch: dict[str, DataFrame] = {}

    def ingest_batch(batch: MicroBatch) -> None:
        batch_fetches = materialize(batch.rows)
        pages_in_range = pages.where(
            F.col("fetch_id").between(*get_min_max_bounds(batch_fetches, "fetch_id"))
        )
        items_by_batch[batch.label] = _extract_items(
            repartition_small_scan(pages_in_range).join(batch_fetches, "fetch_id"),
            layout,
        )
        _store_and_publish(lake, items_by_batch[batch.label], batch.label)

    stream = fetch_log.stream(maxBytesPerTrigger=max_pages * _BYTES_PER_FETCH)
    drain(stream, lake.position("bronze"), ingest_batch)
    return Receipt({BRONZE: lambda: _count_upserts(lake, items_by_batch)})


def apply_patches(lake: Lake, patches: DataFrame, label: str | None = None) -> None:
    """Apply `patches` to the Bronze documents. Unpatched documents are not rewritten."""
    existing = lake.bronze.lookup(patches.select(KEY).distinct())
    lake.bronze.upsert(patch_documents(existing, patches), label)


def _extract_items(pages: DataFrame, layout: Layout) -> DataFrame:
    columns = (
        "fetch_id",
        "item_position",
        "body_text",
        "content",
        "reason",
        KEY,
        *HEADERS.names,
    )
    return explode_page_items(pages, (), layout, keep_numbers=True).select(*columns)


def _store_and_publish(lake: Lake, items: DataFrame, label: str) -> None:
    raw_json = restore_original_json(F.col("content"))
    with cached(items):
        rejected = filter_rejected(items).withColumn(
            "payload", F.coalesce(raw_json, "body_text")
        )
        lake.quarantined_pages.append(packed(rejected), label)
        apply_patches(lake, filter_accepted(items), label)
        lake.raw_topic.publish(to_messages(filter_accepted(items), raw_json), label)


def _count_upserts(lake: Lake, items_by_batch: dict[str, DataFrame]) -> UpsertCounts:
    counts = [UpsertCounts()]
    for label, items in items_by_batch.items():
        with cached(filter_accepted(items)) as patches:
            existing = lake.bronze.lookup(patches.select(KEY).distinct(), before=label)
            counts.append(count_patches(existing, patches))
    return UpsertCounts(*map(sum, zip(*counts)))
