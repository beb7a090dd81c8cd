"""User journey analytics: top searches, the search funnel and event transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    unix_micros,
    when,
)

from viewlake.events.enrich import has_type, filter_valid_user_events
from viewlake.events.model import SESSION_GAP_SECONDS
from viewlake.functions.text import normalize_search_query, normalize_label
from viewlake.functions.time import MICROS_PER_SECOND, time_bucket
from viewlake.operators.columns import with_column_once
from viewlake.operators.joins import skew_aware_join
from viewlake.operators.ranking import top_per_group
from viewlake.operators.sequences import with_next_row

_TIME_BUCKET_SECONDS = 60


def searches(app_events: DataFrame) -> DataFrame:
    """Return search events with a normalized ``query`` column, dropping empty queries."""
    search_events = with_column_once(
        app_events.filter(has_type("search")),
        "query",
        normalize_search_query(col("search_query")),
    )
    return search_events.filter(col("query") != "")


def top_searches(app_events: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most frequent search queries per country. Redelivered events count once."""
    counts = (
        searches(app_events)
        .groupBy("country", "query")
        .agg(
            count_distinct("event_id").alias("searches"),
            count_distinct("user_id").alias("users"),
        )
    )
    ranked = top_per_group(
        counts, ["country"], [desc("searches"), "query"], k, "query_rank"
    )
    return ranked.select("country", "query_rank", "query", "searches", "users")


def search_funnel(app_events: DataFrame) -> DataFrame:
    """Count users per day who searched, then played a title, then completed that title.

    The funnel needs only the first search and each title's first play and last completion after it.
    All three are aggregates, which avoids sorting or self-joining a user's events.
    """
    user_day_keys = ["user_id", "event_date"]
    event_time = col("time")
    search_events = filter_valid_user_events(app_events.filter(has_type("search")))
    first_searches = search_events.groupBy(*user_day_keys).agg(
        F.min(event_time).alias("searched_at")
    )
    playback_events = (
        filter_valid_user_events(app_events.filter(has_type("play", "complete")))
        .select(
            *user_day_keys, "title_id", event_time, has_type("play").alias("is_play")
        )
        .distinct()
    )
    post_search_plays = (
        skew_aware_join(playback_events, first_searches, user_day_keys)
        .filter(event_time > col("searched_at"))
        .groupBy(*user_day_keys, "title_id")
        .agg(
            F.min(when(col("is_play"), event_time)).alias("played_at"),
            F.max(when(~col("is_play"), event_time)).alias("completed_at"),
        )
        .filter(col("played_at").isNotNull())
    )
    is_completed = col("title_id").isNotNull() & (
        col("completed_at") > col("played_at")
    )
    step = col("step")
    return (
        first_searches.select(
            *user_day_keys, col("searched_at").isNotNull().cast("int").alias("step")
        )
        .union(
            post_search_plays.select(*user_day_keys, when(is_completed, 3).otherwise(2))
        )
        .groupBy(*user_day_keys)
        .agg(F.max(step).alias("step"))
        .groupBy("event_date")
        .agg(
            count("*").alias("searched"),
            count_if(step >= 2).alias("played"),
            count_if(step == 3).alias("completed"),
        )
    )


def event_transitions(
    app_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count event type transitions between a profile's consecutive events less than ``gap_seconds`` apart."""
    profile_keys = ["user_id", "profile_id"]
    order_cols = ["time", "event_id", "type"]
    events = (
        filter_valid_user_events(app_events.filter(col("event_type").isNotNull()))
        .withColumn("type", normalize_label(col("event_type")))
        .select(*profile_keys, *order_cols)
        .distinct()
    )
    return (
        with_next_row(
            events,
            profile_keys,
            order_cols,
            time_bucket(col("time"), _TIME_BUCKET_SECONDS),
            carry=["time", "type"],
        )
        .filter(
            unix_micros("next.time") - unix_micros("time")
            < gap_seconds * MICROS_PER_SECOND
        )
        .groupBy(col("type").alias("from_type"), col("next.type").alias("to_type"))
        .agg(count("*").alias("transitions"))
        .withColumn(
            "probability",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_type")),
        )
    )
