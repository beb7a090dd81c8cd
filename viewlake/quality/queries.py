"""Data quality jobs exposed as queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.events.model import (
    APP_EVENT_SCHEMA,
    APP_EVENTS,
    STREAM_RECORDS,
    PLAYER_EVENTS,
)
from viewlake.events.records import with_parsed_event
from viewlake.plans.process import raw_to_processed
from viewlake.quality import (
    checks,
    dead_letters,
    delivery,
    gate,
    monitoring,
    verification,
)
from viewlake.quality.profile import profile_columns
from viewlake.sources.datasets import load, scratch_lake


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate app events and return one result per quality rule."""
    return checks.check_quality(scratch_lake(spark, data_dir, APP_EVENTS))


def dq_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed rules and outcome for each app event."""
    return checks.mark_rows(scratch_lake(spark, data_dir, APP_EVENTS)).select(
        "event_id", "failed_rules", "row_outcome"
    )


def dq_failures_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per quality rule and ingest date."""
    return checks.daily_rule_failures(load(spark, data_dir, APP_EVENTS))


def dq_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and return the status and row counts of each daily delivery."""
    return gate.gated_publish(scratch_lake(spark, data_dir, APP_EVENTS))


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream log's dead letters with their rejection reasons."""
    dead_letters_df = dead_letters.split_log(
        scratch_lake(spark, data_dir, STREAM_RECORDS)
    )
    return dead_letters_df.select("sequence_number", "arrival_ts", "reason", "data")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream log's dead letters and return the recovered events."""
    lake = scratch_lake(spark, data_dir, STREAM_RECORDS)
    dead_letters.split_log(lake)
    recovered_events = with_parsed_event(
        dead_letters.replay(lake), "event_id", "user_id", "event_type"
    )
    return recovered_events.select("sequence_number", "item_no", "wrapping", "event.*")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the app event schema."""
    return profile_columns(load(spark, data_dir, APP_EVENTS), APP_EVENT_SCHEMA.names)


def null_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player events with a null event date, by ingest date and cause."""
    return monitoring.audit_null_dates(scratch_lake(spark, data_dir, PLAYER_EVENTS))


def health_check(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 2, 1)
) -> DataFrame:
    """Check player events for freshness and gaps in recent dates."""
    return monitoring.summarize_freshness(load(spark, data_dir, PLAYER_EVENTS), as_of)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in daily player event counts against a trailing seven-day baseline."""
    return monitoring.volume_anomalies(load(spark, data_dir, PLAYER_EVENTS))


def reconcile_stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app events that are missing or duplicated in the stream log or the raw table."""
    return delivery.reconcile(
        load(spark, data_dir, STREAM_RECORDS), load(spark, data_dir, APP_EVENTS)
    )


def delivery_lag_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and lag for each shard of the stream log."""
    return delivery.lag_by_shard(load(spark, data_dir, STREAM_RECORDS))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player events by ingestion delay in days, per event date."""
    return monitoring.late_arrivals(load(spark, data_dir, PLAYER_EVENTS))


def verify_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table and check that each date's rows exactly match the raw rows for that date."""
    lake = scratch_lake(spark, data_dir, PLAYER_EVENTS)
    raw_to_processed(lake)
    return verification.verify_processed(lake)
