"""Batch jobs exposed as queries. Each runs in a scratch lake over a directory of raw tables and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_distinct

from viewlake.events.model import APP_EVENTS, STREAM_RECORDS, PLAYER_EVENTS, TITLES
from viewlake.lake import Lake
from viewlake.plans import (
    curate,
    end_to_end,
    incremental,
    maintenance,
    process,
    schema_drift,
    sql_file,
)
from viewlake.sources.datasets import load, scratch_lake
from viewlake.tables.catalog import inventory


def raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table and return all player events with their event date."""
    return process.raw_to_processed(scratch_lake(spark, data_dir, PLAYER_EVENTS))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app events enriched with a timestamp, date, completion flag and normalized device type."""
    source_columns = [
        "event_id",
        "user_id",
        "profile_id",
        "title_id",
        "event_type",
        "device_type",
        "country",
    ]
    derived_columns = [
        "event_timestamp",
        "event_date",
        "is_completed",
        "device_type_norm",
    ]
    return process.enrich_events(scratch_lake(spark, data_dir, APP_EVENTS)).select(
        *source_columns, *derived_columns
    )


def unify_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine app and player events into one table."""
    return process.unify_raw_tables(
        scratch_lake(spark, data_dir, APP_EVENTS, PLAYER_EVENTS)
    )


def write_by_date_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player events partitioned by date and type, and return row and distinct user counts per partition."""
    partitioned_df = process.partition_by_type(
        scratch_lake(spark, data_dir, PLAYER_EVENTS)
    )
    return partitioned_df.groupBy("event_date", "event_type").agg(
        count("*").alias("row_count"), count_distinct("user_id").alias("users")
    )


def events_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2026, 1, 27)
) -> DataFrame:
    """Return the player events for one date, using partition pruning."""
    source_columns = [
        "user_id",
        "profile_id",
        "title_id",
        "event_type",
        "event_ts",
        "device_type",
        "country",
    ]
    return (
        raw_to_processed(spark, data_dir)
        .filter(col("event_date") == day)
        .select(*source_columns, "event_date")
    )


def daily_user_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the curated table of app activity per day, user and title."""
    return curate.daily_user_title(scratch_lake(spark, data_dir, APP_EVENTS))


def daily_latest_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app activity per day, user and title, with both the latest and the alphabetically last device."""
    return curate.user_title_activity(
        load(spark, data_dir, APP_EVENTS), with_latest_device=True
    )


def curated_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the curated daily metrics table."""
    return curate.daily_metrics(scratch_lake(spark, data_dir, APP_EVENTS))


def checked_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy player events to Parquet with a quality check and return the copied rows."""
    lake = scratch_lake(spark, data_dir, PLAYER_EVENTS)
    output_path = lake.folder("copies", PLAYER_EVENTS)
    return incremental.checked_copy(
        spark, "copy_player_events", lake.database, PLAYER_EVENTS, output_path
    )


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and process the stream log, then return event counts per day and type."""
    return end_to_end.log_to_report(scratch_lake(spark, data_dir, STREAM_RECORDS))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream log fields missing from the fixed-schema table, per arrival date."""
    return schema_drift.load_fixed_schema(scratch_lake(spark, data_dir, STREAM_RECORDS))


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered raw tables with their column and row counts."""
    return inventory(
        spark, scratch_lake(spark, data_dir, APP_EVENTS, PLAYER_EVENTS, TITLES).database
    )


def backfill_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 12),
    last_day: date = date(2026, 1, 18),
) -> DataFrame:
    """Backfill and deduplicate a date range of the processed table, and return row counts per date before and after."""
    return maintenance.backfill(_processed_lake(spark, data_dir), first_day, last_day)


def repair_default_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move undated player events out of the default partition and return them with their new dates."""
    repaired_df = maintenance.repair_default_partition(_processed_lake(spark, data_dir))
    return repaired_df.select(
        "user_id",
        "profile_id",
        "title_id",
        "event_type",
        "event_ts",
        "event_date",
        "date_source",
    )


def reprocess_from_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all processed player events with the bitrate and errors extracted from their payloads."""
    reprocessed_df = maintenance.reprocess_from_payload(
        _processed_lake(spark, data_dir)
    )
    source_columns = ["user_id", "profile_id", "title_id", "event_type", "event_ts"]
    return reprocessed_df.select(
        *source_columns,
        "event_date",
        "bitrate_kbps",
        array_join("errors", ",").alias("errors")
    )


def retention_purge(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 2, 1)
) -> DataFrame:
    """Apply a 30-day retention policy and return deleted and retained row counts per date."""
    return maintenance.purge_expired(_processed_lake(spark, data_dir), as_of)


def run_sql_file(
    spark: SparkSession, data_dir: str, report: str = "title_engagement"
) -> DataFrame:
    """Run a saved SQL report over the raw and processed tables and return its stored result."""
    return sql_file.run_sql(
        _processed_lake(spark, data_dir, APP_EVENTS),
        sql_file.read_report_sql(report),
        report,
    )


def _processed_lake(spark: SparkSession, data_dir: str, *other_tables: str) -> Lake:
    lake = scratch_lake(spark, data_dir, PLAYER_EVENTS, *other_tables)
    process.raw_to_processed(lake)
    return lake
