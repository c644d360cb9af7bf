"""Parse landed responses from the paginated search API."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.json_values import as_array
from tenderlake.operators.parsing import escape_lossy_numbers, with_parsed_json
from tenderlake.operators.versions import make_version
from tenderlake.schemas import ENVELOPE, KEY, PAGE_SIZE
from tenderlake.sources.layouts import ALL_FIELDS, RAW_LAYOUT, Layout

HTTP_OK = 200
HTTP_NO_CONTENT = 204


def pages_needed(record_count: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages needed for `record_count` records."""
    return F.ceil(record_count / page_size).cast("int")


def with_envelope(
    pages: DataFrame, allow_nan: bool = False, keep_numbers: bool = False
) -> DataFrame:
    """Add each valid page's parsed `envelope`, and its data array, if any, as `items`.

    A page is valid if its HTTP status is 200 and its body is exactly one JSON object.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body_text"))
    with_body = pages.withColumn(
        "body", escape_lossy_numbers(body) if keep_numbers else body
    )
    parsed = with_parsed_json(with_body, F.col("body"), ENVELOPE, "envelope", allow_nan)
    return parsed.drop("body").withColumn("items", as_array(F.col("envelope.data")))


def explode_page_items(
    pages: DataFrame,
    fields: Collection[str] = ALL_FIELDS,
    layout: Layout = RAW_LAYOUT,
    keep_numbers: bool = False,
) -> DataFrame:
    """Explode pages into one row per data array item, plus one row per invalid page.

    Each item has a 1-based `item_position`, its full `content` and a `version`. JSON objects also
    get a `record`, a control number and the requested flat `fields`. `reason` explains why a row
    cannot be ingested. Only invalid pages keep their `body_text`. Empty search results produce no
    rows. With `keep_numbers`, use `restore_original_json` to serialize `content`.
    """
    selected_fields = {KEY, *fields}
    status = F.col("http_status")
    record = F.col("record")
    page_rejection_reason = (
        F.when(F.col("items").isNotNull() | (status == HTTP_NO_CONTENT), None)
        .when(F.col("envelope").isNotNull(), "no_data")
        .when(status == HTTP_OK, "malformed_page")
        .otherwise("failed_fetch")
    )
    return (
        with_envelope(pages, layout.allow_nan, keep_numbers)
        .withColumn("reason", page_rejection_reason)
        .withColumn(
            "body_text", F.when(F.col("reason").isNotNull(), F.col("body_text"))
        )
        .select(
            *pages.columns,
            "reason",
            F.posexplode_outer("items").alias("index", "content")
        )
        .where(F.col("index").isNotNull() | F.col("reason").isNotNull())
        .withColumn("item_position", F.col("index") + 1)
        .withColumn("record", F.col("content").try_cast(layout.schema(selected_fields)))
        .drop("index")
        .withColumns(
            layout.flat_fields(record, selected_fields)
            | {
                "reason": F.coalesce("reason", layout.rejection_reason(record)),
                "version": make_version("fetched_at", "fetch_id", "item_position"),
            }
        )
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object on a valid page, with or without a control number."""
    return explode_page_items(pages).where(F.col("record").isNotNull())
