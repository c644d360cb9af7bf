"""Export notices as paginated JSON envelopes in the source's response format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.ordered import with_global_row_number
from tenderlake.schemas import FLAT_NOTICE, KEY, NOTICE_FIELDS, PAGE_SIZE
from tenderlake.sinks.encoding import build_raw_record, to_json_text
from tenderlake.sources.pages import pages_needed


def assign_pages(notices: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate by publication date string, then control number, without a single-partition sort."""
    numbered = with_global_row_number(
        notices.select(*FLAT_NOTICE.names), ["data_publicacao", KEY]
    )
    return numbered.select(
        *FLAT_NOTICE.names,
        pages_needed(F.col("row_no"), page_size).alias("pagina"),
        ((F.col("row_no") - 1) % page_size + 1).cast("int").alias("item_position"),
        pages_needed(F.col("row_total"), page_size).alias("total_paginas"),
        F.col("row_total").alias("total_registros"),
    )


def export_pages(
    notices: DataFrame, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write one JSON envelope per line to the new directory `path`.

    Returns each notice with its page number and position.
    """
    paginated = assign_pages(notices, page_size)
    record = build_raw_record(
        {field.json_path: F.col(field.name) for field in NOTICE_FIELDS}
    )
    # Each group is one page, so the collected list is bounded by the page size.
    items = F.sort_array(
        F.collect_list(F.struct("item_position", record.alias("record")))
    )
    pages = paginated.groupBy("pagina", "total_paginas", "total_registros").agg(
        items.alias("items")
    )
    envelope = F.struct(
        "pagina",
        F.col("items.record").alias("data"),
        F.col("total_paginas").alias("totalPaginas"),
        F.col("total_registros").alias("totalRegistros"),
    )
    pages.select(to_json_text(envelope)).write.text(path)
    return paginated
