"""Data quality checks and layer reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.queries.inputs import read_payloads, read_records
from tenderlake.reports import changes, layers, quality
from tenderlake.schemas import KEY
from tenderlake.sources.messages import decode_raw, decode_transformed
from tenderlake.sources.tables import read_table

LAYER_KEYS = {
    "raw_notices": KEY,
    "bronze_docs": KEY,
    "raw_messages": "msg_key",
    "transformed_messages": "msg_key",
    "dead_letters": "msg_key",
}


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and keys in each layer and topic."""
    return layers.layer_counts(
        {
            name: (read_table(spark, data_dir, name), key)
            for name, key in LAYER_KEYS.items()
        }
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices missing from the landed pages, Bronze documents or raw topic."""
    return layers.reconcile(
        read_payloads(spark, data_dir, "api_pages"),
        read_table(spark, data_dir, "bronze_docs"),
        read_payloads(spark, data_dir, "raw_messages"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, offset gaps, invalid messages and key mismatches per topic partition."""
    raw = read_payloads(spark, data_dir, "raw_messages")
    transformed = read_payloads(spark, data_dir, "transformed_messages")
    return layers.partition_health(
        {
            "raw": decode_raw(raw, fields=()),
            "transformed": decode_transformed(transformed, fields=()),
        }
    )


def stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Gold rows that have no contributing notices left after corrections."""
    return layers.find_stale_cells(read_records(spark, data_dir))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters with failure and retry counts."""
    return layers.summarize_dead_letters(read_table(spark, data_dir, "dead_letters"))


def notice_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the landed records per collection day."""
    return quality.defects_per_day(read_records(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate control numbers in the landed records."""
    return quality.key_violations(read_records(spark, data_dir), [KEY])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the raw topic each month."""
    return quality.schema_drift(read_payloads(spark, data_dir, "raw_messages"))


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted, updated and unchanged record counts and table size per collection day."""
    return changes.daily_upsert_outcomes(read_records(spark, data_dir))
