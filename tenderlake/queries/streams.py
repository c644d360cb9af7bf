"""Streaming queries that each process all available messages and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.gold import BY_MONTH
from tenderlake.plans.gold import run_gold, read_stored_cells
from tenderlake.plans.silver import run_silver
from tenderlake.queries.inputs import new_lake
from tenderlake.schemas import MESSAGE
from tenderlake.sources.tables import read_table, stream_table
from tenderlake.streaming.intake import monitor_intake
from tenderlake.streaming.lateness import route_late_messages
from tenderlake.streaming.opportunities import ALERT, alert_subscribers
from tenderlake.streaming.recovery import watch_recoveries
from tenderlake.streaming.relay import drop_redeliveries
from tenderlake.streaming.status_changes import watch_status_changes


def stream_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain Silver and Gold through the transformed topic and return the monthly table."""
    lake = new_lake(spark)
    run_silver(lake, _stream_raw_topic(spark, data_dir))
    run_gold(lake, targets=[BY_MONTH])
    return BY_MONTH.pick(read_stored_cells(lake, [BY_MONTH]))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw topic by dropping messages redelivered by retries."""
    output = drop_redeliveries(new_lake(spark), _stream_raw_topic(spark, data_dir))
    return output.read().select(*MESSAGE.names)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each status change in the raw topic."""
    return watch_status_changes(
        new_lake(spark), _stream_raw_topic(spark, data_dir)
    ).read()


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total messages, invalid messages and distinct notices per hour."""
    return monitor_intake(new_lake(spark), _stream_raw_topic(spark, data_dir)).read()


def stream_late_message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages over a day late separately and return daily on-time and late counts."""
    return route_late_messages(new_lake(spark), _stream_raw_topic(spark, data_dir))


def stream_opportunity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per subscription and matching open notice."""
    subscriptions = read_table(spark, data_dir, "alert_subscriptions")
    alerts = alert_subscribers(
        new_lake(spark), _stream_raw_topic(spark, data_dir), subscriptions
    )
    return alerts.read().select(*ALERT.names)


def stream_dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dead-lettered notices were received again within a week."""
    dead_letters = stream_table(spark, data_dir, "dead_letters")
    return watch_recoveries(
        new_lake(spark), _stream_raw_topic(spark, data_dir), dead_letters
    ).read()


def _stream_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_messages")
