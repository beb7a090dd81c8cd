"""Event volume metrics: totals and breakdowns by date, country, event type and device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
)

from viewlake.events.enrich import has_type, with_epoch_date, with_event_time
from viewlake.functions.text import normalize_label


def total_events(events: DataFrame) -> DataFrame:
    """Count all rows, including duplicates."""
    return events.agg(count("*").alias("total_events"))


def distribution(events: DataFrame, column: str) -> DataFrame:
    """Count events per raw value of a column, most frequent first."""
    counts = events.groupBy(column).agg(count("*").alias("events"))
    return counts.orderBy(desc("events"), asc_nulls_last(column))


def daily_volume(player_events: DataFrame) -> DataFrame:
    """Count events per day, sorted by date with nulls last."""
    counts = (
        with_epoch_date(player_events)
        .groupBy("event_date")
        .agg(count("*").alias("total_events"))
    )
    return counts.orderBy(asc_nulls_last("event_date"))


def daily_plays(app_events: DataFrame, player_events: DataFrame) -> DataFrame:
    """Count ``play`` and ``play_start`` events per day across the app and player tables."""

    def select_plays(events: DataFrame, is_app: bool) -> DataFrame:
        plays = with_event_time(events.filter(has_type("play", "play_start")))
        return plays.select("event_date", lit(is_app).alias("app"))

    return (
        select_plays(app_events, True)
        .union(select_plays(player_events, False))
        .groupBy("event_date")
        .agg(
            count_if("app").alias("app_plays"),
            count_if(~col("app")).alias("player_plays"),
            count("*").alias("plays"),
        )
    )


def device_usage(events: DataFrame) -> DataFrame:
    """Count events and distinct users per normalized device type, with each type's share of all events."""
    return (
        events.groupBy(normalize_label(col("device_type")).alias("device_type_norm"))
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
        .withColumn("event_share", col("events") / total_events(events).scalar())
    )


def usage_cube(app_events: DataFrame) -> DataFrame:
    """Count events and exact distinct users over a cube of date, country and device type.

    ``rolled_up`` is the grouping ID, a bitmask of rolled-up dimensions (date 4, country 2, device 1).
    Events are pre-aggregated by user and dimensions, so the cube's 8x expansion applies to far fewer rows.
    """
    dimensions = ["event_date", "country", "device_type_norm"]
    return (
        with_event_time(app_events)
        .withColumn("device_type_norm", normalize_label(col("device_type")))
        .groupBy(*dimensions, "user_id")
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("events"),
            count_distinct("user_id").alias("users"),
        )
        .select("rolled_up", *dimensions, "events", "users")
    )
