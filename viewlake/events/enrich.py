"""Derived columns for stored app and player events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import TimestampType

from viewlake.functions.text import normalize_label
from viewlake.functions.time import (
    epoch_to_date,
    epoch_to_timestamp,
    ingest_date,
    parse_iso_timestamp,
    utc_date,
)
from viewlake.operators.columns import column_or_null, with_column_once


def has_type(*event_types: str) -> Column:
    """Match ``event_type`` against the given lowercase types, ignoring case and surrounding spaces."""
    return normalize_label(col("event_type")).isin(*event_types)


def get_event_time(events: DataFrame) -> Column:
    """Return the event timestamp from the first supported time column present in the schema."""
    for name in ("event_timestamp", "event_time"):
        if name in events.columns:
            is_timestamp = isinstance(events.schema[name].dataType, TimestampType)
            return col(name) if is_timestamp else parse_iso_timestamp(name)
    if "event_ts" in events.columns:
        return epoch_to_timestamp(col("event_ts"))
    raise ValueError(
        f"No time column: expected event_timestamp, event_time or event_ts among {events.columns}"
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the ``time`` timestamp and its UTC ``event_date``; both are null if the time cannot be parsed."""
    return with_column_once(events, "time", get_event_time(events)).withColumn(
        "event_date", utc_date(col("time"))
    )


def filter_valid_user_events(events: DataFrame) -> DataFrame:
    """Filter to events with a user ID and a valid timestamp, adding ``time`` and ``event_date``."""
    return with_event_time(events.filter(col("user_id").isNotNull())).filter(
        col("time").isNotNull()
    )


def with_epoch_date(player_events: DataFrame) -> DataFrame:
    """Add ``event_date``: the UTC date of ``event_ts``, or null if ``event_ts`` is missing or invalid."""
    return player_events.withColumn("event_date", epoch_to_date(col("event_ts")))


def enrich(app_events: DataFrame, ingest_date_fallback: bool = False) -> DataFrame:
    """Parse ``event_timestamp`` and add ``event_date``, ``is_completed`` and ``device_type_norm``.

    With ``ingest_date_fallback``, events without a valid timestamp use the ingest date as ``event_date``.
    This is disabled by default because it hides faulty client clocks from the null-date audit.
    """
    event_date = utc_date(col("event_timestamp"))
    return app_events.withColumn(
        "event_timestamp", get_event_time(app_events)
    ).withColumns(
        {
            "event_date": (
                coalesce(event_date, ingest_date())
                if ingest_date_fallback
                else event_date
            ),
            "is_completed": col("event_type").eqNullSafe("complete").cast("int"),
            "device_type_norm": normalize_label(
                column_or_null(app_events, "device_type")
            ),
        }
    )
