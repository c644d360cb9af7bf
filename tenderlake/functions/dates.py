"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"


def parse_publication_date(column: str = "data_publicacao") -> Column:
    """Parse a leading `yyyy-MM-dd` date, ignoring time and zone. Return null if invalid."""
    date_prefix = F.substring(column, 1, 10)
    return F.when(date_prefix.rlike(_DATE_PATTERN), date_prefix.try_cast("date"))


def parse_utc(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds. Return null if invalid."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), timestamp)


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def add_elapsed_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike interval arithmetic, this ignores DST."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS` in UTC."""
    return format_timestamp_ntz(_to_utc_ntz(timestamp))


def format_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Format a timestamp without time zone as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    text = timestamp_ntz.cast("string")
    return F.rpad(text, 26, F.when(text.contains("."), "0").otherwise(".000000"))


def period_label(day: Column) -> Column:
    """Format a date as a zero-padded `yyyyMMdd` collection period label."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
