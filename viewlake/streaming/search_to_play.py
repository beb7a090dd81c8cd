"""Match each search to the play that follows it, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewlake.events.enrich import has_type, filter_valid_user_events
from viewlake.functions.time import MICROS_PER_SECOND, SECONDS_PER_HOUR, utc_date
from viewlake.lake import Lake
from viewlake.operators.sequences import forward_asof_join
from viewlake.operators.sessions import time_bucket_start
from viewlake.storage import Snapshot
from viewlake.streaming.sinks import for_each_batch
from viewlake.tables.deltas import COMPACTION_THRESHOLD, DeltaTable
from viewlake.tables.journal import Change
from viewlake.tables.layout import ordered_by
from viewlake.tables.rewrite import read_time_ranges
from viewlake.tables.writer import write_table

SEARCH_MATCHES = "live_search_matches"
STORED_MATCHES = "live_search_matches_store"
SEARCH_STEPS = "live_search_steps"

_BY_SEARCH_DATE = ("search_date",)
_SEARCH_KEYS = ("search_event_id", "user_id", "search_time", "search_date")
_EARLIEST_PLAY_SQL = """
SELECT search_event_id, user_id, search_time, play.play_event_id, play.play_time, search_date
FROM (
    SELECT search_event_id, user_id, search_time, search_date,
           min(struct(play_time, play_event_id)) FILTER (WHERE play_time IS NOT NULL) AS play
    FROM {rows}
    GROUP BY ALL
)
"""


def start_search_to_play(
    lake: Lake,
    app_events: DataFrame,
    interval: str | None = None,
    within_seconds: int = 600,
    merge_share: float = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of searches, each with the user's first play in the next ``within_seconds``, if any.

    A stream-stream join would pair every search with every play in the window and would drop late
    rows. Instead, searches and plays are stored sorted by time. Each batch reads the stored events for
    its users and time ranges, matches them with an as-of join, and appends the matches as updates.
    A retried batch stores its events twice, which does not affect the matches.
    """
    horizon = within_seconds * MICROS_PER_SECOND
    steps_stream = _steps(app_events, horizon)
    steps_table = lake.streamed(SEARCH_STEPS)
    steps_table.create(steps_stream.schema, _BY_SEARCH_DATE)
    matches = DeltaTable(
        lake.table(SEARCH_MATCHES),
        lake.streamed(STORED_MATCHES),
        _SEARCH_KEYS,
        _EARLIEST_PLAY_SQL,
    )
    matches.create(
        _match_searches_to_plays(steps_table.read(), horizon).schema, _BY_SEARCH_DATE
    )
    bucket = time_bucket_start(col("tick"), horizon)

    def update_matches(batch_df: DataFrame, change: Change) -> None:
        with Snapshot(batch_df.distinct()) as incoming:
            lookup_keys = incoming.select(
                "user_id",
                explode(array(bucket - horizon, bucket, bucket + horizon)).alias(
                    "cell"
                ),
            )
            stored = read_time_ranges(
                steps_table,
                incoming,
                "search_date",
                horizon,
                SECONDS_PER_HOUR * MICROS_PER_SECOND,
            )
            candidates = stored.withColumn("cell", bucket).join(
                lookup_keys.distinct(), ["user_id", "cell"], "left_semi"
            )
            matches.update(
                _match_searches_to_plays(
                    candidates.drop("cell").unionByName(incoming), horizon
                ),
                change,
                merge_share,
            )
            write_table(
                incoming,
                steps_table,
                _BY_SEARCH_DATE,
                mode="append",
                layout=ordered_by("tick"),
            )

    return for_each_batch(lake, steps_stream, matches.view, update_matches, interval)


def _steps(app_events: DataFrame, horizon: int) -> DataFrame:
    """Assign each search its own date, and explode each play to every date that could hold a matching search."""
    earliest_search = timestamp_micros(
        col("tick") - when(col("is_play"), horizon).otherwise(0)
    )
    return (
        filter_valid_user_events(app_events.filter(has_type("search", "play")))
        .withColumns({"tick": unix_micros("time"), "is_play": has_type("play")})
        .withColumn(
            "search_date", explode(sequence(utc_date(earliest_search), "event_date"))
        )
        .select("user_id", "tick", "event_id", "is_play", "search_date")
    )


def _match_searches_to_plays(steps: DataFrame, horizon: int) -> DataFrame:
    join_keys = ["user_id", "search_date"]
    searches = steps.filter(~col("is_play")).drop("is_play").distinct()
    plays = (
        steps.filter("is_play")
        .groupBy("tick", *join_keys)
        .agg(F.min("event_id").alias("event_id"))
    )
    return forward_asof_join(
        searches, plays, "play", join_keys, "tick", horizon
    ).select(
        col("event_id").alias("search_event_id"),
        "user_id",
        timestamp_micros("tick").alias("search_time"),
        col("play.event_id").alias("play_event_id"),
        timestamp_micros("play.tick").alias("play_time"),
        "search_date",
    )
