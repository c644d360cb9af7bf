"""Forecasting the daily number of notices per state and sector."""

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.notices import filter_dated_notices

_DAYS_PER_WEEK = 7


def forecast_volume(
    notices: DataFrame, first_day: date, last_day: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each state and sector with a least-squares trend and per-weekday intercepts.

    All series share one calendar, so the fit has a closed form using eight sums per series: the
    notice count for each weekday, and the total deviation of publication days from their weekday's
    mean day. Days without notices contribute nothing to these sums, so no gap filling is needed.
    """
    history_days = (last_day - first_day).days + 1
    if history_days <= _DAYS_PER_WEEK:
        raise ValueError("the history must be longer than a week")
    days_by_weekday = [
        range(i, history_days, _DAYS_PER_WEEK) for i in range(_DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_squares = sum(
        (day - mean_days[day % _DAYS_PER_WEEK]) ** 2 for day in range(history_days)
    )

    day = F.col("day")
    weekday = day % _DAYS_PER_WEEK
    centered_day = day - F.lit(mean_days)[weekday]
    levels = [
        F.count_if(weekday == i) / len(days) for i, days in enumerate(days_by_weekday)
    ]
    coefficients = (
        filter_dated_notices(notices)
        .where(F.col("publication_day").between(first_day, last_day))
        .withColumn("day", F.datediff("publication_day", F.lit(first_day)))
        .groupBy("uf", "ramo_mei")
        .agg(
            F.array(*levels).alias("levels"),
            (F.sum(centered_day) / sum_squares).alias("slope"),
        )
    )
    prediction = F.col("levels")[weekday] + F.col("slope") * centered_day
    forecast_days = F.sequence(
        F.lit(history_days), F.lit(history_days + horizon_days - 1)
    )
    return coefficients.withColumn("day", F.explode(forecast_days)).select(
        "uf",
        "ramo_mei",
        F.date_add(F.lit(first_day), day).alias("forecast_day"),
        F.round(F.greatest(prediction, F.lit(0.0)), 6).alias("expected_notices"),
    )
