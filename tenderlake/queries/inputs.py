"""Shared input readers and setup helpers for queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.execution import new_scratch_path, repartition_small_scan
from tenderlake.functions.dates import utc_midnight
from tenderlake.lake import Lake
from tenderlake.operators.notices import get_current_notices
from tenderlake.sources.tables import read_table


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the session's shared scratch directory."""
    return Lake(spark, new_scratch_path(spark))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed notice records without deduplication."""
    return read_table(spark, data_dir, "raw_notices")


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of each landed notice, flattened and classified."""
    return get_current_notices(read_records(spark, data_dir))


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON payloads, repartitioning small scans so parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def split_by_collection_day(
    records: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split records into those collected before `cutoff_date` (UTC) and those on or after it."""
    is_before_cutoff = F.col("collected_at") < utc_midnight(cutoff_date)
    return records.where(is_before_cutoff), records.where(~is_before_cutoff)
