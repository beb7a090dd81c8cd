"""Viewer analytics: active users, cohort retention and household grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from viewlake.events.enrich import filter_valid_user_events
from viewlake.functions.json_values import json_string
from viewlake.functions.time import ingest_date, week_start
from viewlake.operators.components import connected_components
from viewlake.operators.joins import skew_aware_join
from viewlake.operators.json_records import with_json_object
from viewlake.storage import materialize


def rolling_active_users(
    app_events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct user counts over trailing windows for each date with activity.

    Each user is attributed only to their most recent active date, which applies until their next
    one. This turns distinct counts into sums, so only a small histogram of dates and gap lengths
    has to be exploded across subsequent dates.
    """
    max_window_days = max(window_days)
    next_active_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    age = col("age")
    return (
        filter_valid_user_events(app_events)
        .select("user_id", "event_date")
        .distinct()
        .withColumn(
            "days_as_latest",
            least(datediff(next_active_date, "event_date"), lit(max_window_days)),
        )
        .groupBy("event_date", "days_as_latest")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days_as_latest") - 1)))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            F.min(age).alias("age"),
            *[
                F.sum(when(age < days, col("count"))).alias(f"users_{days}d")
                for days in window_days
            ],
        )
        .filter(age == 0)
        .drop("age")
    )


def cohort_retention(app_events: DataFrame, max_clock_error_days: int = 7) -> DataFrame:
    """Compute the fraction of each weekly cohort that is active in subsequent weeks.

    Events dated too far from their ingest date are excluded, as clock skew would create spurious cohorts.
    """
    user_weeks = (
        filter_valid_user_events(app_events)
        .filter(F.abs(datediff("event_date", ingest_date())) <= max_clock_error_days)
        .select("user_id", week_start(col("event_date")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    # All members are active in the cohort's first week, so the maximum active user count is the cohort size.
    return (
        user_weeks.groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
        .select(
            "cohort_week", "weeks_since", "cohort_users", "active_users", "retention"
        )
    )


def households(player_events: DataFrame) -> DataFrame:
    """Group users linked directly or transitively by shared devices, keyed by the minimum user ID."""
    events_with_payload = player_events.filter(
        col("user_id").isNotNull() & col("raw_payload").isNotNull()
    )
    user_devices = materialize(
        with_json_object(
            events_with_payload,
            "payload",
            col("raw_payload"),
            variant_fields=["device_id"],
        )
        .select("user_id", json_string(col("payload.device_id")).alias("device_id"))
        .filter(col("device_id") != "")
        .distinct()
    )
    # Linking a device's users to its minimum user ID gives the same connected components as linking all pairs.
    min_user_per_device = user_devices.groupBy("device_id").agg(
        F.min("user_id").alias("first_user")
    )
    edges = skew_aware_join(user_devices, min_user_per_device, ["device_id"]).select(
        "user_id", "first_user"
    )
    components = connected_components(edges).toDF("user_id", "component")
    household_sizes = components.groupBy(col("component").alias("household_id")).agg(
        (count("*") + 1).alias("size")
    )
    members = (
        user_devices.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("household_id", coalesce("component", "user_id"))
    )
    return skew_aware_join(members, household_sizes, ["household_id"], "left").select(
        "user_id", "household_id", coalesce("size", lit(1)).alias("household_users")
    )
