"""Pagination reports comparing the pages each run received with the source's reported totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.functions.dates import utc_day
from tenderlake.functions.json_values import as_saturated_integer
from tenderlake.operators.joins import salted_join
from tenderlake.sources.pages import HTTP_NO_CONTENT, with_envelope

_PAGES_PER_BLOCK = 10_000
_MAX_PAGES = 2**31 - 1


def page_completeness(pages: DataFrame) -> DataFrame:
    """Compare received page and record counts with the source's reported totals for each run.

    A reported page count above the 32-bit integer range is clamped to the maximum, so such a run
    is never complete.
    """
    per_page = materialize(_aggregate_per_page(pages))
    is_received = F.col("records").isNotNull()
    runs = (
        salted_join(per_page, _reported_totals(per_page), ["run_id"])
        .groupBy("run_id", "total_paginas", "total_registros")
        .agg(
            F.count_if(is_received).alias("pages_received"),
            F.zeroifnull(F.sum("records")).alias("records_received"),
            F.sum("failures").alias("failed_fetches"),
            F.count_if(
                is_received & F.col("pagina").between(1, F.col("total_paginas"))
            ).alias("due"),
        )
    )
    is_complete = (F.col("due") >= F.col("total_paginas")) & (
        F.col("records_received") == F.col("total_registros")
    )
    return runs.withColumn("is_complete", is_complete).drop("due")


def missing_pages(pages: DataFrame) -> DataFrame:
    """Return the expected pages a run never received, with their `attempts` and `last_status`."""
    per_page = materialize(_aggregate_per_page(pages))
    total_pages = F.col("total_paginas")
    start = F.col("block_start")
    # Generate page numbers in blocks to bound array size and spread large runs across partitions.
    num_partitions = pages.sparkSession.sparkContext.defaultParallelism
    block_pages = F.sequence(
        start, start + F.least(total_pages - start, F.lit(_PAGES_PER_BLOCK - 1))
    )
    expected_pages = (
        _reported_totals(per_page)
        .where(total_pages >= 1)
        .withColumn(
            "block_start",
            F.explode(F.sequence(F.lit(1), total_pages, F.lit(_PAGES_PER_BLOCK))),
        )
        .repartition(num_partitions, "run_id", "block_start")
        .select("run_id", F.explode(block_pages).alias("pagina"))
    )
    return (
        expected_pages.join(per_page, ["run_id", "pagina"], "left")
        .where(F.col("records").isNull())
        .select(
            "run_id",
            "pagina",
            F.zeroifnull("attempts").alias("attempts"),
            "last_status",
        )
    )


def summarize_fetch_failures(pages: DataFrame) -> DataFrame:
    """Count failed fetches, and those recovered by a retry, per day and failure type.

    A failure is recovered when a later fetch of the same run and page returns a data array or a
    No Content response. Failure types with a low recovery rate are the ones causing data loss.
    """
    status = F.col("http_status")
    sort_key = F.struct("fetched_at", "fetch_id")
    failure_kind = (
        F.when(F.col("items").isNotNull() | (status == HTTP_NO_CONTENT), None)
        .when(status.isNull(), "timeout")
        .when(status >= 500, "server_error")
        .when(status >= 400, "client_error")
        .otherwise("bad_body")
    )
    page_keys = ["run_id", "pagina"]
    fetches = materialize(
        with_envelope(pages).select(
            *page_keys, "fetched_at", "fetch_id", failure_kind.alias("failure_kind")
        )
    )
    has_failed = F.col("failure_kind").isNotNull()
    successes = fetches.groupBy(*page_keys).agg(
        F.max(F.when(~has_failed, sort_key)).alias("last_success")
    )
    return (
        salted_join(fetches.where(has_failed), successes, page_keys)
        .groupBy(utc_day("fetched_at").alias("fetch_day"), "failure_kind")
        .agg(
            F.count("*").alias("failed_fetches"),
            F.count_if(F.col("last_success") > sort_key).alias("recovered_fetches"),
            F.count_distinct("run_id").alias("runs_affected"),
        )
    )


def _aggregate_per_page(pages: DataFrame) -> DataFrame:
    """Aggregate fetches per run and page. `records` is null if no fetch returned a data array."""
    sort_key = F.struct("fetched_at", "fetch_id")
    is_usable = F.col("envelope").isNotNull()
    is_no_content = F.col("http_status").eqNullSafe(HTTP_NO_CONTENT)
    reported_pages = as_saturated_integer(F.col("envelope.totalPaginas"))
    overflow_bound = F.when(reported_pages > 0, _MAX_PAGES).when(
        reported_pages < 0, -_MAX_PAGES - 1
    )
    total_pages = F.coalesce(reported_pages.try_cast("int"), overflow_bound)
    fetches = with_envelope(pages).withColumns(
        {
            "records": F.array_size("items"),
            "totals": F.struct(
                total_pages.alias("pages"),
                as_saturated_integer(F.col("envelope.totalRegistros")).alias("records"),
            ),
            "is_usable": is_usable,
        }
    )
    return fetches.groupBy("run_id", "pagina").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("is_usable") & ~is_no_content).alias("failures"),
        F.bool_or(is_no_content).alias("was_empty"),
        F.max_by("http_status", sort_key).alias("last_status"),
        F.max_by("totals", F.when(F.col("is_usable"), sort_key)).alias("totals"),
        F.max_by("records", F.when(F.col("records").isNotNull(), sort_key)).alias(
            "records"
        ),
    )


def _reported_totals(per_page: DataFrame) -> DataFrame:
    """Return each run's totals from its first page, defaulting to 1 page (0 if No Content)."""
    totals = F.max(F.when(F.col("pagina") == 1, F.col("totals")))
    default_pages = F.when(F.bool_or("was_empty"), 0).otherwise(1)
    return per_page.groupBy("run_id").agg(
        F.coalesce(totals["pages"], default_pages).alias("total_paginas"),
        F.zeroifnull(totals["records"]).alias("total_registros"),
    )
