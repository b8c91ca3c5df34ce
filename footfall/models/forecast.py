"""Forecasting the site's hourly traffic."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import (
    HOUR,
    WEEK,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
)
from footfall.operators.counting import count_distinct_ids
from footfall.sources.scratch import checkpoint


def forecast_traffic(
    requests: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return the ``forecast`` and actual (``n_actual``) hourly request counts from ``cutoff`` on.

    The forecast is the median traffic for the hour of day times the median day-of-week factor, both
    estimated from all hours before the cutoff. Medians make it robust to spikes and outages.
    """
    hour = F.col("hour")
    cutoff_hour = time_bucket_index(timestamp_literal(cutoff), HOUR)
    requests_in_range = requests.filter(
        F.col("ts") < timestamp_literal(cutoff + horizon)
    )
    requests_in_range = requests_in_range.withColumn(
        "hour", time_bucket_index(F.col("ts"), HOUR)
    )
    counts = checkpoint(
        count_distinct_ids(requests_in_range, ["hour"], n_actual="request_id")
    )
    all_hours = F.sequence(
        F.least(F.min(hour), cutoff_hour), cutoff_hour + horizon // HOUR - 1
    )
    hourly_series = (
        counts.agg(all_hours.alias("hours"))
        .select(F.explode("hours").alias("hour"))
        .join(counts, "hour", "left")
        .fillna(0)
        .withColumn("hour_start", time_bucket_start(hour, HOUR))
    )

    def seasonal_median(value: Column, season: Column) -> Column:
        return F.median(F.when(hour < cutoff_hour, value)).over(
            Window.partitionBy(season)
        )

    level = seasonal_median(F.col("n_actual"), F.hour("hour_start"))
    weekday_factor = seasonal_median(
        F.try_divide("n_actual", "level"), F.weekday("hour_start")
    )
    return (
        hourly_series.withColumn("level", F.coalesce(level, F.lit(0.0)))
        .withColumn("forecast", F.col("level") * F.coalesce(weekday_factor, F.lit(1.0)))
        .filter(hour >= cutoff_hour)
        .select("hour_start", "n_actual", "forecast")
    )
