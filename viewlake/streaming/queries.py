"""Query wrappers for the streaming jobs: each processes a raw table in ``data_dir`` and returns the final output."""

from pyspark.sql import DataFrame, SparkSession

from viewlake.events.model import (
    APP_EVENT_SCHEMA,
    APP_EVENTS,
    INGEST_COLUMNS,
    STREAM_RECORDS,
    PLAYER_EVENTS,
    TITLES,
)
from viewlake.lake import Lake
from viewlake.sources.datasets import load_stream, scratch_lake
from viewlake.streaming import (
    counts,
    dedupe,
    ingest,
    landing,
    resume,
    search_to_play,
    sessions,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's events with typed columns and an event date."""
    lake = Lake.scratch(spark)
    ingest.start_ingest(
        lake, load_stream(spark, data_dir, STREAM_RECORDS)
    ).awaitTermination()
    return ingest.ingested_events(lake).drop("shard_id", "partition_key", "arrival_ts")


def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's records as landed in the raw zone."""
    lake = scratch_lake(spark, data_dir, STREAM_RECORDS)
    landing.land_log(lake).awaitTermination()
    return landing.landed_lines(lake).select(*INGEST_COLUMNS, "line_text")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated app events."""
    lake = Lake.scratch(spark)
    dedupe.start_dedupe(
        lake, load_stream(spark, data_dir, APP_EVENTS)
    ).awaitTermination()
    return lake.streamed(dedupe.UNIQUE_EVENTS).read().select(APP_EVENT_SCHEMA.names)


def stream_recent_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct app event with the number of copies left after deduplicating over a 24-hour horizon."""
    lake = Lake.scratch(spark)
    dedupe.start_recent_dedupe(
        lake, load_stream(spark, data_dir, APP_EVENTS)
    ).awaitTermination()
    deduplicated = lake.streamed(dedupe.RECENTLY_UNIQUE_EVENTS).read()
    return (
        deduplicated.groupBy(APP_EVENT_SCHEMA.names)
        .count()
        .withColumnRenamed("count", "kept_copies")
    )


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of player events and plays."""
    lake = Lake.scratch(spark)
    counts.start_daily_volume(
        lake, load_stream(spark, data_dir, PLAYER_EVENTS)
    ).awaitTermination()
    return lake.streamed(counts.DAILY_VOLUME).read().drop("month")


def stream_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per hour and genre."""
    lake = scratch_lake(spark, data_dir, TITLES)
    counts.start_genre_plays(
        lake, load_stream(spark, data_dir, PLAYER_EVENTS)
    ).awaitTermination()
    return lake.streamed(counts.GENRE_PLAYS).read().drop("month")


def stream_trending_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` titles by play starts in each one-hour sliding window."""
    lake = Lake.scratch(spark)
    counts.start_title_trends(
        lake, load_stream(spark, data_dir, PLAYER_EVENTS)
    ).awaitTermination()
    trends = lake.streamed(counts.TITLE_TRENDS).read()
    return trends.filter(trends.trend_rank <= k).select(
        "window_start", "trend_rank", "title_id", "views"
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of malformed log records, with alerts."""
    lake = Lake.scratch(spark)
    counts.start_quality_alerts(
        lake, load_stream(spark, data_dir, STREAM_RECORDS)
    ).awaitTermination()
    return lake.streamed(counts.LOG_QUALITY).read().drop("month")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions built from player events."""
    lake = Lake.scratch(spark)
    sessions.start_sessions(
        lake, load_stream(spark, data_dir, PLAYER_EVENTS)
    ).awaitTermination()
    return lake.table(sessions.SESSIONS).read().drop("end_date")


def stream_resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest playback position per profile and title."""
    lake = Lake.scratch(spark)
    resume.start_resume_positions(
        lake, load_stream(spark, data_dir, PLAYER_EVENTS)
    ).awaitTermination()
    return resume.current_positions(lake)


def stream_search_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with the first play that follows it within ten minutes, if any."""
    lake = Lake.scratch(spark)
    search_to_play.start_search_to_play(
        lake, load_stream(spark, data_dir, APP_EVENTS)
    ).awaitTermination()
    return lake.table(search_to_play.SEARCH_MATCHES).read().drop("search_date")


def stream_shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and byte counts per shard and arrival hour."""
    lake = Lake.scratch(spark)
    counts.start_shard_throughput(
        lake, load_stream(spark, data_dir, STREAM_RECORDS)
    ).awaitTermination()
    return lake.streamed(counts.SHARD_THROUGHPUT).read().drop("month")
