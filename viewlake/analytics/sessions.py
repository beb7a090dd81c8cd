"""Sessionization: group each user's events into sessions using a 30-minute inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from viewlake.events.enrich import filter_valid_user_events
from viewlake.events.model import SESSION_GAP_SECONDS
from viewlake.functions.text import normalize_label
from viewlake.functions.time import MICROS_PER_SECOND, is_valid_epoch
from viewlake.operators.sessions import with_sessions


def viewing_sessions(
    app_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate app events into per-session metrics. Duplicate events are counted once."""
    events = filter_valid_user_events(app_events).select(
        "user_id",
        unix_micros("time").alias("tick"),
        "event_id",
        "title_id",
        normalize_label(col("event_type")).alias("type"),
    )
    session_keys = ["user_id", "session_tick", "session_end_tick"]
    is_play = col("type") == "play"
    is_title = col("is_title")
    # Two distinct aggregates would expand every row. Instead, only plays get a second row, to count distinct titles.
    return (
        with_sessions(events, ["user_id"], "tick", gap_seconds * MICROS_PER_SECOND)
        .withColumn(
            "is_title",
            explode(when(is_play, lit([False, True])).otherwise(lit([False]))),
        )
        .groupBy(
            *session_keys,
            is_title,
            when(is_title, col("title_id")).otherwise(col("event_id")).alias("id")
        )
        .agg(
            bool_or(is_play).alias("is_play"),
            bool_or(col("type") == "complete").alias("is_complete"),
        )
        .groupBy(
            "user_id",
            timestamp_micros("session_tick").alias("session_start"),
            timestamp_micros("session_end_tick").alias("session_end"),
        )
        .agg(
            count(when(~is_title, col("id"))).alias("events"),
            count(when(~is_title & col("is_play"), col("id"))).alias("plays"),
            count(when(col("is_complete"), col("id"))).alias("completes"),
            count(when(is_title, col("id"))).alias("titles"),
        )
    )


def assign_session_ids(
    player_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``session_no`` and ``session_id`` (user ID and session start in epoch seconds) to every player event.

    Events without a user ID or a valid timestamp get null session columns and bypass the shuffle.
    """
    is_valid = (
        col("user_id").isNotNull()
        & col("event_ts").isNotNull()
        & is_valid_epoch(col("event_ts"))
    )
    return (
        with_sessions(
            player_events.filter(is_valid), ["user_id"], "event_ts", gap_seconds
        )
        .withColumn("session_id", concat_ws("-", "user_id", "session_tick"))
        .drop("session_tick", "session_end_tick")
        .unionByName(player_events.filter(~is_valid), allowMissingColumns=True)
    )
