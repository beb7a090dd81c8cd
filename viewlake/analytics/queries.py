"""Query entry points that run each report on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from viewlake.analytics import (
    estimates,
    journeys,
    playback,
    sessions,
    titles,
    viewers,
    volume,
)
from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS, TITLES
from viewlake.lake import Lake
from viewlake.sources.datasets import load


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all player events."""
    return volume.total_events(load(spark, data_dir, PLAYER_EVENTS))


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player events per country, sorted by descending count."""
    return volume.distribution(load(spark, data_dir, PLAYER_EVENTS), "country")


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player events per event type, sorted by descending count."""
    return volume.distribution(load(spark, data_dir, PLAYER_EVENTS), "event_type")


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player events per day."""
    return volume.daily_volume(load(spark, data_dir, PLAYER_EVENTS))


def daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per day from app events and player events."""
    return volume.daily_plays(
        load(spark, data_dir, APP_EVENTS), load(spark, data_dir, PLAYER_EVENTS)
    )


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app events and users per device type."""
    return volume.device_usage(load(spark, data_dir, APP_EVENTS))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app events and users by day, country and device, with all subtotals."""
    return volume.usage_cube(load(spark, data_dir, APP_EVENTS))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by play starts."""
    return titles.top_titles(load(spark, data_dir, PLAYER_EVENTS))


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty titles with the highest share of completion events."""
    return titles.completion_rate(load(spark, data_dir, APP_EVENTS))


def top_titles_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles per country and day, with the previous day's rank."""
    return titles.country_charts(load(spark, data_dir, PLAYER_EVENTS))


def title_coviewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles by audience overlap."""
    return titles.coviewing(load(spark, data_dir, APP_EVENTS))


def title_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of viewer transitions between titles."""
    return titles.title_rank(load(spark, data_dir, PLAYER_EVENTS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each day."""
    return viewers.rolling_active_users(load(spark, data_dir, APP_EVENTS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in subsequent weeks."""
    return viewers.cohort_retention(load(spark, data_dir, APP_EVENTS))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households by shared devices."""
    return viewers.households(load(spark, data_dir, PLAYER_EVENTS))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize app events and return one row per session."""
    return sessions.viewing_sessions(load(spark, data_dir, APP_EVENTS))


def assign_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session ID to each player event."""
    events = load(spark, data_dir, PLAYER_EVENTS).select(
        "user_id", "profile_id", "title_id", "event_type", "event_ts"
    )
    return sessions.assign_session_ids(events)


def watch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch progress per user and title."""
    return playback.watch_progress(load(spark, data_dir, PLAYER_EVENTS))


def audience_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of a title's viewers who reach each 10% mark of its duration."""
    return playback.audience_dropoff(
        load(spark, data_dir, PLAYER_EVENTS), load(spark, data_dir, TITLES)
    )


def title_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum watch time in seconds per title and day."""
    return playback.watch_time(load(spark, data_dir, PLAYER_EVENTS))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent streams per day."""
    return playback.peak_concurrency(load(spark, data_dir, PLAYER_EVENTS))


def playback_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bitrate and playback errors by country and device."""
    return playback.playback_quality(load(spark, data_dir, PLAYER_EVENTS))


def top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent search queries per country."""
    return journeys.top_searches(load(spark, data_dir, APP_EVENTS))


def search_play_complete_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day who searched, then played, then completed a title."""
    return journeys.search_funnel(load(spark, data_dir, APP_EVENTS))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between event types."""
    return journeys.event_transitions(load(spark, data_dir, APP_EVENTS))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and country."""
    return estimates.daily_viewers(load(spark, data_dir, APP_EVENTS))


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time reach per title from stored daily sketches."""
    audience_sketches = estimates.store_audience_sketches(
        Lake.scratch(spark), load(spark, data_dir, PLAYER_EVENTS)
    )
    return estimates.title_reach(audience_sketches)


def approx_stop_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the playback stop position for each title."""
    return estimates.stop_quantiles(load(spark, data_dir, PLAYER_EVENTS))


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which queries account for at least 0.5% of all searches."""
    return estimates.frequent_searches(load(spark, data_dir, APP_EVENTS))
