"""Gap-based sessionization that avoids sorting all of a key's events in one task.

Time is split into buckets one gap wide. Events in the same bucket always share a session, so they
are aggregated to one interval per bucket before any window runs. The rows per key are then bounded
by the time range (48 rows a day for a 30-minute gap), regardless of the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when

from viewlake.operators.joins import salted_join


def time_bucket_start(ts: Column, gap: int) -> Column:
    """Round an integer timestamp down to the start of its ``gap``-wide bucket."""
    return ts - pmod(ts, lit(gap))


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Sessionize intervals less than ``gap`` apart, adding ``session_no`` and ``session_tick`` (session start).

    Intervals run from ``first_tick`` to ``last_tick``. They may overlap but must be distinct.
    """
    window = Window.partitionBy(*keys).orderBy("first_tick", "last_tick")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    prev_max_end = F.max("last_tick").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = col("_opens")
    return intervals.withColumn(
        "_opens", coalesce(col("first_tick") - prev_max_end >= gap, lit(True))
    ).select(
        *intervals.columns,
        F.sum(is_session_start.cast("bigint")).over(running_window).alias("session_no"),
        F.max(when(is_session_start, col("first_tick")))
        .over(running_window)
        .alias("session_tick"),
    )


def with_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Add ``session_no`` (1-based per key), ``session_tick`` and ``session_end_tick`` to events.

    Keys and ``time_col`` must not be null. A session ends when the key's next event is at least ``gap`` later.
    """
    bucketed = events.withColumn("_cell", time_bucket_start(col(time_col), gap))
    intervals = bucketed.groupBy(*keys, "_cell").agg(
        F.min(time_col).alias("first_tick"),
        F.max(time_col).alias("last_tick"),
        count("*").alias("row_count"),
    )
    sessions = (
        sessionize_intervals(intervals, keys, gap)
        .withColumn(
            "session_end_tick",
            F.max("last_tick").over(Window.partitionBy(*keys, "session_no")),
        )
        .drop("first_tick", "last_tick")
    )
    return salted_join(bucketed, sessions, [*keys, "_cell"], counts=intervals).drop(
        "_cell", "row_count"
    )
