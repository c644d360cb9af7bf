"""Queries that train a model and run inference in a single call."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.models.agency_segments import segment_agencies
from tenderlake.models.cancellation_risk import score_cancellation_risk
from tenderlake.models.sector_classifier import predict_sectors
from tenderlake.models.themes import discover_themes
from tenderlake.models.value_estimator import estimate_values
from tenderlake.models.volume_forecast import forecast_volume
from tenderlake.queries.inputs import read_notices, read_records
from tenderlake.sources.tables import read_table


def agency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agencies into up to five segments by sector distribution."""
    return segment_agencies(read_notices(spark, data_dir))


def learn_sector_classifier(
    spark: SparkSession, data_dir: str, test_start: date = date(2026, 4, 1)
) -> DataFrame:
    """Predict each notice's sector, training on labels assigned before `test_start`."""
    reviews = read_table(spark, data_dir, "sector_reviews")
    return predict_sectors(read_notices(spark, data_dir), reviews, test_start)


def estimate_missing_values(
    spark: SparkSession, data_dir: str, test_start: date = date(2026, 4, 1)
) -> DataFrame:
    """Estimate each notice's value, training on notices published before `test_start`."""
    return estimate_values(read_notices(spark, data_dir), test_start)


def predict_cancellation(
    spark: SparkSession, data_dir: str, test_start: date = date(2026, 3, 15)
) -> DataFrame:
    """Score each notice's cancellation risk, training on data available before `test_start`."""
    return score_cancellation_risk(read_records(spark, data_dir), test_start)


def forecast_state_volume(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2026, 5, 31),
) -> DataFrame:
    """Forecast daily notice counts per state and sector for the four weeks after `end_date`."""
    return forecast_volume(read_notices(spark, data_dir), start_date, end_date)


def discover_unclassified_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a theme to each unclassified notice to identify candidates for new sectors."""
    return discover_themes(read_notices(spark, data_dir))
