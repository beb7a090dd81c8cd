"""Query entry points that export a directory's raw tables to scratch storage and read the result back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS, TITLES
from viewlake.exports import dashboards, masking, records, warehouse
from viewlake.plans import curate, process
from viewlake.sources.datasets import load, scratch_lake
from viewlake.storage import scratch_folder


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export app events as JSON Lines and read them back."""
    return records.export_json_lines(
        load(spark, data_dir, APP_EVENTS), scratch_folder(spark, "json-lines")
    )


def publish_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export app events as keyed records, ordered for replay into a log."""
    return records.publish_keyed_records(
        load(spark, data_dir, APP_EVENTS), scratch_folder(spark, "keyed-records")
    )


def export_title_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily title metrics as CSV and read them back."""
    return dashboards.export_title_metrics(
        scratch_lake(spark, data_dir, PLAYER_EVENTS, TITLES)
    )


def masked_events_view(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("DE", "UK"),
    salt: str = "demo-salt:",
) -> DataFrame:
    """Return the masked view of app events for regional analysts. The default salt is public; use it only for demos."""
    return masking.create_masked_view(
        scratch_lake(spark, data_dir, APP_EVENTS), "regional_events", countries, salt
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed and curated tables, load the warehouse and return row counts per table and day."""
    lake = scratch_lake(spark, data_dir, APP_EVENTS, PLAYER_EVENTS)
    process.raw_to_processed(lake)
    curate.daily_user_title(lake)
    return warehouse.load_warehouse(lake)
