"""Analytical queries on markets, agencies and notice history."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.queries.inputs import new_lake, read_notices, read_records
from tenderlake.reports import agencies, anomalies, history, markets


def gold_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of state, sector, value band and status."""
    return markets.dashboard_cube(read_notices(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth and year-to-date value per state and sector."""
    return markets.monthly_trend(read_notices(spark, data_dir))


def rolling_state_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day activity per state for each of its publication dates."""
    return markets.rolling_state_activity(read_notices(spark, data_dir))


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten purchasing agencies per state and sector."""
    return markets.top_agencies(read_notices(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of notice values per state and sector."""
    return markets.value_quantiles(read_notices(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each status for every notice."""
    return history.build_status_intervals(read_records(spark, data_dir))


def status_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize notices by state and status as of the end of each month."""
    return history.status_at_month_end(read_records(spark, data_dir))


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices whose value was revised after publication, including value band changes."""
    return history.value_revisions(read_records(spark, data_dir))


def cancellation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation survival curve per sector, so suppliers can assess bid risk."""
    return history.cancellation_curve(read_records(spark, data_dir))


def agency_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per purchasing agency."""
    return agencies.build_agency_profiles(read_notices(spark, data_dir))


def agency_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs that belong to the same agency."""
    return agencies.resolve_agency_identities(read_records(spark, data_dir))


def approx_distinct_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate distinct agency counts from them."""
    sketches = agencies.store_daily_sketches(
        new_lake(spark), read_notices(spark, data_dir)
    )
    return agencies.estimate_distinct_agencies(sketches.read())


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices whose value exceeds 100 times their peer group's median."""
    return anomalies.value_outliers(read_notices(spark, data_dir))


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small direct purchases whose rolling 30-day total exceeds the lowest value band."""
    return anomalies.split_purchases(read_notices(spark, data_dir))


def republished_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled notice to its replacement, if any."""
    return anomalies.republished_notices(read_notices(spark, data_dir))
