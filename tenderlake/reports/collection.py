"""Collection completeness reports: requested days, coverage gaps and late-arriving notices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import period_label, parse_publication_date, utc_day
from tenderlake.operators.joins import broadcast_if_small, join_null_safe
from tenderlake.operators.notices import (
    LANDING_ORDER,
    get_current_notices,
    filter_dated_notices,
    get_notice_versions,
)
from tenderlake.operators.periods import get_accepted_windows
from tenderlake.operators.skew import reduce_per_key
from tenderlake.operators.versions import latest_per_key
from tenderlake.reports.pages import page_completeness
from tenderlake.schemas import DIRECT_PURCHASE, KEY
from tenderlake.sources.pages import pages_needed


def count_notices_per_request(
    requests: DataFrame, records: DataFrame, modalidade: int = DIRECT_PURCHASE
) -> DataFrame:
    """Count the current notices and pages matching each accepted run request's day and state."""
    notices = filter_dated_notices(get_current_notices(records)).where(
        F.col("modalidade_id") == modalidade
    )
    counts = (
        notices.select(
            period_label(F.col("publication_day")).alias("periodo_inicio"), "uf"
        )
        .groupingSets(
            [("periodo_inicio", "uf"), ("periodo_inicio",)], "periodo_inicio", "uf"
        )
        .agg(F.count("*").alias("notices"), F.grouping("uf").alias("all_states"))
        .where((F.col("all_states") == 1) | F.col("uf").isNotNull())
        .withColumnRenamed("uf", "uf_filter")
    )
    join_keys = ("periodo_inicio", "uf_filter")
    notice_count = F.zeroifnull("notices")
    windows = get_accepted_windows(requests)
    return join_null_safe(
        windows, broadcast_if_small(counts), join_keys, "left"
    ).select(
        "run_id",
        *join_keys,
        notice_count.alias("total_registros"),
        pages_needed(notice_count).alias("total_paginas"),
    )


def compute_collection_coverage(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every day from the first to the last requested, with a `needs_run` flag.

    A day is covered when a run for all states received everything the source reported. Days
    missed during a scheduler outage have no runs, so they would not appear in any other report.
    """
    runs = get_accepted_windows(requests).join(
        page_completeness(pages), "run_id", "left"
    )
    daily_runs = runs.groupBy(
        F.to_date("periodo_inicio", "yyyyMMdd").alias("run_day")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("is_complete") & F.col("uf_filter").isNull()).alias(
            "covering_runs"
        ),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    range_end = F.coalesce(
        F.lead("run_day").over(Window.orderBy("run_day")) - 1, "run_day"
    )
    is_run_day = (F.col("collection_day") == F.col("run_day")).cast("int")
    return (
        daily_runs.withColumn("until", range_end)
        .withColumn("collection_day", F.explode(F.sequence("run_day", "until")))
        .select(
            "collection_day",
            (is_run_day * F.col("runs")).alias("run_count"),
            (is_run_day * F.col("covering_runs")).alias("covering_runs"),
        )
        .withColumn("needs_run", F.col("covering_runs") == 0)
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Count notices per publication day that arrived or changed status after that day's run."""
    versions = get_notice_versions(records).withColumns(
        {
            "seen_on": utc_day("collected_at"),
            "publication_day": parse_publication_date(),
        }
    )
    notices = reduce_per_key(versions, [KEY], _first_and_current_state)
    lag_days = F.greatest(F.datediff("first_seen", "current.publication_day"), F.lit(0))
    status_changed = ~F.col("status_that_day").eqNullSafe(
        F.col("current.situacao_nome")
    )
    daily_counts = notices.groupBy("current.publication_day").agg(
        F.count("*").alias("notice_count"),
        F.count_if(lag_days > 0).alias("late_count"),
        F.max(lag_days).alias("max_lag_days"),
        F.count_if((lag_days == 0) & status_changed).alias("changed_count"),
    )
    return daily_counts.withColumn(
        "needs_backfill", F.col("late_count") + F.col("changed_count") > 0
    )


def _first_and_current_state(versions: DataFrame) -> DataFrame:
    """Return each dated notice's `current` state, `first_seen` day and publication-day status."""
    daily_latest = latest_per_key(versions, [KEY, "seen_on"], LANDING_ORDER)
    # Each window partition has at most one row per day, however often a notice was collected.
    current_state = F.max(F.struct("seen_on", "publication_day", "situacao_nome"))
    as_of_day = F.when(
        F.col("seen_on") <= F.col("current.publication_day"), F.col("seen_on")
    )
    return (
        daily_latest.withColumn("current", current_state.over(Window.partitionBy(KEY)))
        .where(F.col("current.publication_day").isNotNull())
        .groupBy(KEY, "current")
        .agg(
            F.min("seen_on").alias("first_seen"),
            F.max_by("situacao_nome", as_of_day).alias("status_that_day"),
        )
    )
