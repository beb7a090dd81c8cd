"""Normalize events from all client formats to a canonical schema and set of values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from viewlake.events.enrich import get_event_time
from viewlake.events.model import PLAYER_EVENT_TYPE_MAP
from viewlake.events.records import (
    TIME_FIELDS,
    coalesce_event_fields,
    is_parsed_event,
    parse_record_time,
    with_parsed_event,
)
from viewlake.functions.text import (
    lookup_value,
    prefix_numeric_id,
    normalize_label,
    parse_truncated_int,
)
from viewlake.functions.time import utc_date

# All top-level client fields that map to the canonical schema.
KNOWN_FIELDS = (
    "event_id",
    "user_id",
    "profile_id",
    "title_id",
    "content_id",
    "event_type",
    *TIME_FIELDS,
    "device_type",
    "country",
    "position_seconds",
    "playback_position_sec",
    "duration_sec",
    "duration_seconds",
    "total_duration_sec",
    "search_query",
)


def normalize_event_type(event_type: Column) -> Column:
    """Normalize an event type and map player event types to their app equivalents."""
    return coalesce(
        lookup_value(normalize_label(event_type), PLAYER_EVENT_TYPE_MAP),
        normalize_label(event_type),
    )


def normalized_columns() -> list[Column]:
    """Return the canonical column expressions for records whose ``event`` contains the ``KNOWN_FIELDS``."""
    return [
        coalesce_event_fields("event_id").alias("event_id"),
        prefix_numeric_id(coalesce_event_fields("user_id"), "user_").alias("user_id"),
        coalesce_event_fields("profile_id").alias("profile_id"),
        prefix_numeric_id(
            coalesce_event_fields("title_id", "content_id"), "title_"
        ).alias("title_id"),
        normalize_event_type(coalesce_event_fields("event_type")).alias("event_type"),
        parse_record_time().alias("event_timestamp"),
        normalize_label(coalesce_event_fields("device_type")).alias("device_type"),
        coalesce_event_fields("country").alias("country"),
        parse_truncated_int(
            coalesce_event_fields("position_seconds", "playback_position_sec")
        ).alias("position_sec"),
        parse_truncated_int(
            coalesce_event_fields("duration_sec", "duration_seconds")
        ).alias("duration_sec"),
        parse_truncated_int(coalesce_event_fields("total_duration_sec")).alias(
            "total_duration_sec"
        ),
        coalesce_event_fields("search_query").alias("search_query"),
    ]


def normalize_records(records: DataFrame) -> DataFrame:
    """Parse log records into the canonical event schema, dropping those that are not JSON objects.

    Normalizes field aliases, ID formats, timestamp formats and event types. Supports batch and streaming input.
    """
    return (
        with_parsed_event(records, *KNOWN_FIELDS)
        .filter(is_parsed_event())
        .select("sequence_number", *normalized_columns())
    )


def union_events(app_events: DataFrame, player_events: DataFrame) -> DataFrame:
    """Union app and player events into one schema, with a ``source`` column identifying their origin."""

    def align_schema(events: DataFrame, source: str, position_column: str) -> DataFrame:
        return events.select(
            lit(source).alias("source"),
            "user_id",
            "profile_id",
            "title_id",
            normalize_event_type(col("event_type")).alias("event_type"),
            get_event_time(events).alias("event_timestamp"),
            normalize_label(col("device_type")).alias("device_type"),
            "country",
            col(position_column).alias("position_sec"),
        )

    events_with_string_ids = player_events.withColumns(
        {
            "user_id": concat(lit("user_"), col("user_id").cast("string")),
            "title_id": concat(lit("title_"), col("title_id").cast("string")),
        }
    )
    return (
        align_schema(app_events, "app", "position_seconds")
        .unionByName(
            align_schema(events_with_string_ids, "player", "playback_position_sec")
        )
        .withColumn("event_date", utc_date(col("event_timestamp")))
    )
