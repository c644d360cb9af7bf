"""Resolve collection windows from a run's `ano`, `mes` and `dia` parameters."""

from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.dates import utc_day
from tenderlake.functions.text import is_non_empty
from tenderlake.operators.gold import with_period
from tenderlake.schemas import PERIOD_COLUMNS

# Valid range of each run parameter, inclusive.
PARAMETER_RANGES = {"ano": (2020, 2100), "mes": (1, 12), "dia": (1, 31)}


def resolve_collection_day(
    ano: int | None = None, mes: int | None = None, dia: int | None = None
) -> date:
    """Return the requested date, or today in UTC if any parameter is missing.

    Raises `ValueError` for an out-of-range parameter or an invalid date such as 31 February.
    """
    for (name, (min_value, max_value)), value in zip(
        PARAMETER_RANGES.items(), (ano, mes, dia)
    ):
        if value is not None and not min_value <= value <= max_value:
            raise ValueError(
                f"{name} must be from {min_value} to {max_value}, not {value}"
            )
    if None in (ano, mes, dia):
        return datetime.now(timezone.utc).date()
    return date(ano, mes, dia)


def resolve_windows(requests: DataFrame) -> DataFrame:
    """Return the `verdict`, one-day period and `uf_filter` of each logged run request.

    Applies the same rules as `resolve_collection_day`, except that "today" is the day the request
    was triggered, and an invalid request gets a null period instead of raising an error.
    """
    is_out_of_range = reduce(
        or_,
        [~F.col(name).between(*bounds) for name, bounds in PARAMETER_RANGES.items()],
    )
    is_incomplete = reduce(or_, [F.col(name).isNull() for name in PARAMETER_RANGES])
    requested_day = F.concat_ws("-", *PARAMETER_RANGES).try_cast("date")
    validated = requests.withColumn(
        "verdict",
        F.when(is_out_of_range, "out_of_range")
        .when(is_incomplete, "today")
        .when(requested_day.isNull(), "impossible_date")
        .otherwise("explicit"),
    )
    day = F.when(F.col("verdict") == "explicit", requested_day).when(
        F.col("verdict") == "today", utc_day("triggered_at")
    )
    uf_filter = F.when(is_non_empty("uf"), F.upper("uf")).alias("uf_filter")
    return with_period(validated, day).select(
        "run_id", "verdict", *PERIOD_COLUMNS, uf_filter
    )


def get_accepted_windows(requests: DataFrame) -> DataFrame:
    """Return the resolved requests that have a valid period."""
    return resolve_windows(requests).where(F.col("periodo_inicio").isNotNull())
