"""Incrementally sessionize user events that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from viewlake.events.model import PLAY_START, SESSION_GAP_SECONDS
from viewlake.functions.time import is_valid_epoch, utc_date
from viewlake.lake import Lake
from viewlake.operators.frames import empty_frame
from viewlake.operators.sessions import time_bucket_start, sessionize_intervals
from viewlake.streaming.sinks import for_each_batch
from viewlake.tables.deltas import COMPACTION_THRESHOLD, DeltaTable
from viewlake.tables.journal import Change

SESSIONS = "live_sessions"
STORED_SESSIONS = "live_sessions_store"

# Merge sessions that overlap or are separated by less than the inactivity gap.
_MERGE_SESSIONS_SQL = """
SELECT user_id, min(session_start) AS session_start, max(session_end) AS session_end,
       sum(events) AS events, sum(plays) AS plays, max(end_date) AS end_date
FROM (
    SELECT *, count_if(unix_seconds(session_start) - unix_seconds(reached) >= {gap})
                  OVER (PARTITION BY user_id ORDER BY session_start) AS session_no
    FROM (
        SELECT *, max(session_end) OVER (
            PARTITION BY user_id ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
        FROM {{rows}}
    )
)
GROUP BY user_id, session_no
"""


def start_sessions(
    lake: Lake,
    player_events: DataFrame,
    interval: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
    merge_share: float = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain one row per session, including open sessions. A late event can extend a session or merge two.

    Each batch is sessionized independently and appended without reading the stored sessions.
    Until compaction, the new sessions are merged on read with the same user's other sessions.
    """
    events = player_events.filter(
        col("user_id").isNotNull() & is_valid_epoch(col("event_ts"))
    ).select("user_id", "event_ts", "event_type")
    merge_sql = _MERGE_SESSIONS_SQL.format(gap=gap_seconds)
    find_mergeable = partial(_find_mergeable_sessions, gap=gap_seconds)
    table = DeltaTable(
        lake.table(SESSIONS),
        lake.streamed(STORED_SESSIONS),
        ["user_id"],
        merge_sql,
        find_mergeable,
    )
    table.create(
        _sessionize(empty_frame(lake.spark, events.schema), gap_seconds).schema,
        ["end_date"],
    )

    def merge_batch(batch_df: DataFrame, change: Change) -> None:
        table.update(_sessionize(batch_df, gap_seconds), change, merge_share)

    return for_each_batch(lake, events, table.view, merge_batch, interval)


def _sessionize(events: DataFrame, gap: int) -> DataFrame:
    time_buckets = events.groupBy(
        "user_id", time_bucket_start(col("event_ts"), gap).alias("cell")
    ).agg(
        F.min("event_ts").alias("first_tick"),
        F.max("event_ts").alias("last_tick"),
        count("*").alias("events"),
        count_if(col("event_type") == PLAY_START).alias("plays"),
    )
    totals = [F.sum(name).alias(name) for name in ("events", "plays")]
    return (
        sessionize_intervals(time_buckets, ["user_id"], gap)
        .groupBy("user_id", timestamp_seconds("session_tick").alias("session_start"))
        .agg(timestamp_seconds(F.max("last_tick")).alias("session_end"), *totals)
        .withColumn("end_date", utc_date(col("session_end")))
    )


def _find_mergeable_sessions(
    stored: DataFrame, fresh: DataFrame, gap: int
) -> DataFrame:
    """Return the stored sessions within ``gap`` seconds of the time range covered by the same user's new sessions."""
    margin = make_dt_interval(secs=lit(gap))
    user_bounds = fresh.groupBy("user_id").agg(
        (F.min("session_start") - margin).alias("earliest"),
        (F.max("session_end") + margin).alias("latest"),
    )
    min_date = user_bounds.agg(utc_date(F.min("earliest"))).scalar()
    return (
        stored.filter(col("end_date") >= min_date)
        .join(user_bounds, "user_id")
        .filter(
            (col("session_end") > col("earliest"))
            & (col("session_start") < col("latest"))
        )
        .select(stored.columns)
    )
