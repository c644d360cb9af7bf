"""Cross-layer reconciliation reports: row counts, missing keys, stale cells and failed batches."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.dates import parse_publication_date, utc_day
from tenderlake.functions.money import to_amount, sum_amounts, round_to_cents
from tenderlake.functions.text import is_non_empty
from tenderlake.operators.gold import (
    CELL_KEY_SCHEMA,
    TARGETS,
    grouping_set_name,
    with_dimensions,
    with_period,
)
from tenderlake.operators.notices import LANDING_ORDER, get_notice_versions, with_sector
from tenderlake.schemas import KEY, VALUE
from tenderlake.sources.messages import decode_raw_values
from tenderlake.sources.pages import explode_page_items
from tenderlake.sources.records import filter_accepted


def layer_counts(layers: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count rows, missing keys and exact distinct keys for each (DataFrame, key column) layer."""
    counts = [
        df.agg(
            F.lit(name).alias("layer_name"),
            F.count("*").alias("row_count"),
            F.count_if(~is_non_empty(key)).alias("keyless_rows"),
            F.count_distinct(F.when(is_non_empty(key), F.col(key))).alias(
                "distinct_keys"
            ),
        )
        for name, (df, key) in layers.items()
    ]
    return reduce(DataFrame.union, counts)


def reconcile(pages: DataFrame, documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Return control numbers in some, but not all, of landed pages, Bronze and the raw topic."""
    sources = {
        "pages": filter_accepted(explode_page_items(pages, fields=())),
        "bronze": documents.where(is_non_empty(KEY)),
        "topic": filter_accepted(decode_raw_values(messages, fields=())),
    }
    source_keys = [
        df.select(KEY, F.lit(name).alias("source")) for name, df in sources.items()
    ]
    counts = {name: F.count_if(F.col("source") == name) for name in sources}
    missing_from = [F.when(count == 0, name) for name, count in counts.items()]
    return (
        reduce(DataFrame.union, source_keys)
        .groupBy(KEY)
        .agg(
            counts["pages"].alias("page_records"),
            (counts["bronze"] > 0).alias("in_bronze"),
            counts["topic"].alias("topic_messages"),
            F.concat_ws(",", *missing_from).alias("missing_from"),
        )
        .where(F.col("missing_from") != "")
    )


def partition_health(decoded_topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages, skipped offsets, and invalid or miskeyed messages per topic partition.

    A valid message that is not keyed by its control number may land in a different partition
    from the notice's other messages, so consumers cannot rely on their order.
    """
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    is_valid = F.col("reason").isNull()
    topic_metrics = [
        messages.groupBy(F.lit(name).alias("topic_name"), "msg_partition").agg(
            F.count("*").alias("message_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (F.try_subtract(last_offset, first_offset) - F.count("*") + 1).alias(
                "skipped_offsets"
            ),
            F.count_if(~is_valid).alias("invalid_count"),
            F.count_if(is_valid & ~F.col("msg_key").eqNullSafe(F.col(KEY))).alias(
                "miskeyed_count"
            ),
        )
        for name, messages in decoded_topics.items()
    ]
    return reduce(DataFrame.union, topic_metrics)


def find_stale_cells(records: DataFrame) -> DataFrame:
    """Return daily Gold cells produced by the notices' first versions but not their current ones.

    A plain upsert of the current cells would leave these behind. First and current versions are
    aggregated in a single pass: a cell is stale if no current version contributes to it.
    """
    dimensions = [name for name in CELL_KEY_SCHEMA.names if name != "target"]
    facts = F.struct(*dimensions, VALUE)
    sort_key = F.struct(*LANDING_ORDER)
    is_unchanged = F.col("first") == F.col("last")
    first_and_current = F.array(
        F.col("first").withField("is_current", is_unchanged),
        F.when(~is_unchanged, F.col("last").withField("is_current", F.lit(True))),
    )
    grouping_sets = {target.name: target.keys for target in TARGETS}
    cells = (
        with_period(
            with_dimensions(with_sector(get_notice_versions(records))),
            parse_publication_date(),
        )
        .select(KEY, facts.alias("facts"), sort_key.alias("order"))
        .groupBy(KEY)
        .agg(
            F.min_by("facts", "order").alias("first"),
            F.max_by("facts", "order").alias("last"),
        )
        .select(F.inline(first_and_current))
        .where(F.col("is_current").isNotNull())
        .withColumn("amount", to_amount(F.when(~F.col("is_current"), F.col(VALUE))))
        .groupingSets(list(grouping_sets.values()), *dimensions)
        .agg(
            grouping_set_name(grouping_sets, dimensions).alias("target"),
            F.count("*").alias("total_contratacoes"),
            round_to_cents(sum_amounts(F.col("amount"))).alias("valor_total"),
            F.bool_or("is_current").alias("is_produced"),
        )
    )
    stale_cells = cells.where(~F.col("is_produced"))
    return stale_cells.select(
        *CELL_KEY_SCHEMA.names, "total_contratacoes", "valor_total"
    )


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters, batches, attempts and distinct payloads by stage, day and error line."""
    first_error_line = F.trim(F.substring_index("error_text", "\n", 1))
    return dead_letters.groupBy(
        "stage_name",
        utc_day("failed_at").alias("failure_day"),
        first_error_line.alias("error_line"),
    ).agg(
        F.count("*").alias("letter_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct(F.struct("batch_id", "failed_at")).alias("try_count"),
        F.count_distinct(F.struct("msg_key", "msg_value")).alias("payload_count"),
        F.min("failed_at").alias("first_failed"),
        F.max("failed_at").alias("last_failed"),
    )
