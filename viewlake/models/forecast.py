"""Hourly event volume forecast, used as a baseline for alerting and capacity planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    when,
)

from viewlake.events.enrich import with_event_time
from viewlake.events.model import COUNTRIES
from viewlake.functions.time import SECONDS_PER_HOUR, midnight_epoch, time_bucket

# A day is typical if its volume is within this factor of the median for its weekday.
_TYPICAL_FACTOR = 1.6


def forecast_hourly_volume(
    app_events: DataFrame, cutoff: date, history_days: int = 35, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual hourly event counts per country, starting at ``cutoff``.

    The forecast is the weekday's average volume times an hour-of-day seasonal factor. Both exclude
    outlier days, so that an outage or a premiere does not distort the forecast.
    """
    cutoff_hour = midnight_epoch(cutoff) // SECONDS_PER_HOUR
    hour, events = col("hour"), col("events")
    observed = (
        with_event_time(app_events.filter(col("country").isin(*COUNTRIES)))
        .withColumn("hour", time_bucket(col("time"), SECONDS_PER_HOUR) - cutoff_hour)
        .select(hour, "country", lit(1).alias("events"))
        .filter(hour.between(-24 * history_days, 24 * horizon_days - 1))
    )
    hour_spine = app_events.sparkSession.range(
        -24 * history_days, 24 * horizon_days, numPartitions=1
    )
    hourly = (
        observed.union(hour_spine.select("id", explode(lit(list(COUNTRIES))), lit(0)))
        .groupBy("country", "hour")
        .agg(F.sum(events).alias("events"))
    )

    def country_window(period: Column) -> WindowSpec:
        return Window.partitionBy("country", period)

    day = floor(hour / 24)
    weekday_window = country_window(pmod(day, lit(7)))
    hour_window = country_window(pmod(hour, lit(24)))
    volume = col("volume")
    median = col("median")
    typical = col("typical_events")
    is_typical = volume.between(median / _TYPICAL_FACTOR, median * _TYPICAL_FACTOR)
    hour_factor = try_divide(
        avg(typical).over(hour_window), avg(typical).over(Window.partitionBy("country"))
    )
    return (
        hourly.repartition("country")
        .withColumn("volume", F.sum(when(hour < 0, events)).over(country_window(day)))
        .withColumn("median", F.median(volume).over(weekday_window))
        .withColumn("typical_events", when(is_typical, events))
        .withColumn(
            "forecast_events",
            coalesce(avg(typical).over(weekday_window) * hour_factor, lit(0.0)),
        )
        .filter(hour >= 0)
        .select(
            "country",
            timestamp_seconds((hour + cutoff_hour) * SECONDS_PER_HOUR).alias(
                "event_hour"
            ),
            events.alias("actual_events"),
            "forecast_events",
        )
    )
