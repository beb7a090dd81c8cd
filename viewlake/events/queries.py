"""Query entry points that run event transforms on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from viewlake.events import normalize, redelivery, sampling, shape
from viewlake.events.enrich import enrich
from viewlake.events.model import APP_EVENTS, STREAM_RECORDS
from viewlake.sources.datasets import load


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize log records to the canonical event schema."""
    return normalize.normalize_records(load(spark, data_dir, STREAM_RECORDS))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate app events, returning the earliest ingested row and the delivery count for each."""
    return redelivery.first_copy_by_id(load(spark, data_dir, APP_EVENTS))


def enforce_event_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app event's optional fields, with unexpected and out-of-range values set to null."""
    cleaned = shape.enforce_shape(load(spark, data_dir, APP_EVENTS))
    return cleaned.select(
        "event_id",
        "event_type",
        *[field.name for field in shape.OPTIONAL_FIELDS],
        "cleared_fields"
    )


def dq_shape_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each app event type's presence and range rules by ingest date, column and rule."""
    return shape.shape_failures(load(spark, data_dir, APP_EVENTS))


def event_date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app events per day, falling back to the ingest date when the timestamp is missing or invalid."""
    enriched = enrich(load(spark, data_dir, APP_EVENTS), ingest_date_fallback=True)
    fallback_count = count_if(col("event_timestamp").isNull())
    return enriched.groupBy("event_date").agg(
        count("*").alias("events"), fallback_count.alias("dated_by_ingest")
    )


def preview_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten app events as a preview of the incoming data."""
    return sampling.preview(load(spark, data_dir, APP_EVENTS))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all app events for a deterministic 10 percent sample of users."""
    return sampling.sample_users(load(spark, data_dir, APP_EVENTS))
