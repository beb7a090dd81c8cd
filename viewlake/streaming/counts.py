"""Streaming aggregations: daily volume, plays per genre, trending titles, and log throughput and quality."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    row_number,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from viewlake.analytics.titles import filter_play_starts
from viewlake.events.enrich import with_epoch_date
from viewlake.events.model import PLAY_START, TITLES
from viewlake.events.records import (
    coalesce_event_fields,
    is_parsed_event,
    with_parsed_event,
)
from viewlake.functions.time import (
    epoch_to_timestamp,
    is_valid_epoch,
    utc_date,
    utc_hour,
)
from viewlake.lake import Lake
from viewlake.streaming.sinks import maintain_table

DAILY_VOLUME = "live_daily_volume"
GENRE_PLAYS = "live_genre_plays"
TITLE_TRENDS = "live_title_trends"
LOG_QUALITY = "live_log_quality"
SHARD_THROUGHPUT = "hourly_shard_throughput"

# These tables have at most a few rows per hour, so a monthly partition is small enough to rewrite every micro-batch.
_BY_MONTH = ("month",)


def start_daily_volume(
    lake: Lake, player_events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily event and play counts."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            with_epoch_date(batch_df)
            .groupBy("event_date", trunc("event_date", "month").alias("month"))
            .agg(
                count("*").alias("total_events"),
                count_if(col("event_type") == PLAY_START).alias("plays"),
            )
        )

    combine = _make_sum_combiner("total_events", "plays")
    events_df = player_events.select("event_ts", "event_type")
    return maintain_table(
        lake, events_df, DAILY_VOLUME, _BY_MONTH, aggregate_batch, combine, interval
    )


def start_genre_plays(
    lake: Lake, player_events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains play counts per hour and genre. Unmatched titles get the genre ``unknown``."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(utc_hour(col("time")).alias("event_hour"), "title_id")
            .count()
            .join(lake.raw(TITLES).read(), "title_id", "left")
            .groupBy(
                "event_hour",
                coalesce("genre", lit("unknown")).alias("genre"),
                trunc(utc_date(col("event_hour")), "month").alias("month"),
            )
            .agg(F.sum("count").alias("plays"))
        )

    plays_df = _timed_plays(player_events)
    return maintain_table(
        lake,
        plays_df,
        GENRE_PLAYS,
        _BY_MONTH,
        aggregate_batch,
        _make_sum_combiner("plays"),
        interval,
    )


def start_title_trends(
    lake: Lake,
    player_events: DataFrame,
    interval: str | None = None,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Start a query that maintains each title's view count and rank per sliding window.

    All titles are retained because late-arriving plays can move any of them to the top of the ranking.
    """

    def with_trend_rank(views_df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("views"), "title_id"
        )
        return views_df.withColumn("trend_rank", row_number().over(rank_window))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval so that only counts are replicated across overlapping windows.
        slide_counts_df = batch_df.groupBy(
            F.window("time", slide).alias("slide"), "title_id"
        ).count()
        views_df = (
            slide_counts_df.select(
                F.window("slide.start", window, slide)["start"].alias("window_start"),
                "title_id",
                "count",
            )
            .groupBy(
                "window_start",
                "title_id",
                utc_date(col("window_start")).alias("window_date"),
            )
            .agg(F.sum("count").alias("views"))
        )
        return with_trend_rank(views_df)

    def combine(df: DataFrame) -> DataFrame:
        return with_trend_rank(_make_sum_combiner("views")(df.drop("trend_rank")))

    plays_df = _timed_plays(player_events).filter(col("title_id").isNotNull())
    return maintain_table(
        lake,
        plays_df,
        TITLE_TRENDS,
        ["window_date"],
        aggregate_batch,
        combine,
        interval,
    )


def start_quality_alerts(
    lake: Lake,
    records: DataFrame,
    interval: str | None = None,
    max_malformed_share: float = 0.05,
) -> StreamingQuery:
    """Start a query that maintains hourly log record counts and flags hours exceeding ``max_malformed_share``."""

    def with_alert(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "alert", col("malformed") / col("records") > max_malformed_share
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return with_alert(
            with_parsed_event(batch_df, "user_id")
            .groupBy(*_arrival_hour())
            .agg(
                count("*").alias("records"),
                count_if(~is_parsed_event()).alias("malformed"),
                count_if(
                    is_parsed_event() & coalesce_event_fields("user_id").isNull()
                ).alias("missing_user"),
            )
        )

    def combine(df: DataFrame) -> DataFrame:
        return with_alert(
            _make_sum_combiner("records", "malformed", "missing_user")(df.drop("alert"))
        )

    payloads_df = records.select("arrival_ts", "data")
    return maintain_table(
        lake, payloads_df, LOG_QUALITY, _BY_MONTH, aggregate_batch, combine, interval
    )


def start_shard_throughput(
    lake: Lake, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains record and byte counts per shard and arrival hour, regardless of shard lag."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*_arrival_hour(), "shard_id").agg(
            count("*").alias("records"), F.sum(octet_length("data")).alias("data_bytes")
        )

    combine = _make_sum_combiner("records", "data_bytes")
    payloads_df = records.select("arrival_ts", "shard_id", "data")
    return maintain_table(
        lake,
        payloads_df,
        SHARD_THROUGHPUT,
        _BY_MONTH,
        aggregate_batch,
        combine,
        interval,
    )


def _arrival_hour() -> list[Column]:
    arrival_ts = col("arrival_ts")
    return [
        utc_hour(arrival_ts).alias("arrival_hour"),
        trunc(utc_date(arrival_ts), "month").alias("month"),
    ]


def _timed_plays(player_events: DataFrame) -> DataFrame:
    plays_df = filter_play_starts(player_events).filter(is_valid_epoch(col("event_ts")))
    return plays_df.select(
        epoch_to_timestamp(col("event_ts")).alias("time"), "title_id"
    )


def _make_sum_combiner(*counts: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sums the ``counts`` columns, grouping by all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop(*counts).columns).agg(
            *[F.sum(name).alias(name) for name in counts]
        )

    return combine
