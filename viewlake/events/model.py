"""Schemas and constants for the raw zone."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Valid values expected from clients.
EVENT_TYPES = ("play", "pause", "seek", "stop", "search", "complete")
DEVICE_TYPES = ("mobile", "tv", "web")
COUNTRIES = ("IN", "US", "UK", "DE", "BR")

# Player events use different type names for play and stop.
PLAY_START = "PLAY_START"
PLAYER_EVENT_TYPE_MAP = {"play_start": "play", "play_stop": "stop"}

# Routing outcomes for a log record.
ACCEPTED, DEAD_LETTER = "accepted", "dead_letter"

# Events normally arrive within this many seconds.
MAX_LATENESS_SECONDS = 900
SESSION_GAP_SECONDS = 1_800

INGEST_HOUR_SCHEMA = _build_schema(
    ingest_year=_INT, ingest_month=_INT, ingest_day=_INT, ingest_hour=_INT
)
INGEST_COLUMNS = tuple(INGEST_HOUR_SCHEMA.names)

APP_EVENT_SCHEMA = _build_schema(
    event_id=_TEXT,
    event_type=_TEXT,
    event_timestamp=_TEXT,
    user_id=_TEXT,
    profile_id=_TEXT,
    title_id=_TEXT,
    device_type=_TEXT,
    country=_TEXT,
    partition_key=_TEXT,
    position_seconds=_INT,
    duration_seconds=_INT,
    search_query=_TEXT,
)

PLAYER_EVENT_SCHEMA = _build_schema(
    user_id=_LONG,
    profile_id=_TEXT,
    title_id=_LONG,
    event_type=_TEXT,
    event_ts=_LONG,
    device_type=_TEXT,
    country=_TEXT,
    playback_position_sec=_INT,
    total_duration_sec=_INT,
    raw_payload=_TEXT,
)

CSV_EVENT_SCHEMA = _build_schema(
    user_id=_TEXT,
    profile_id=_TEXT,
    content_id=_TEXT,
    event_type=_TEXT,
    event_ts=_LONG,
    device_type=_TEXT,
    country=_TEXT,
    playback_position_sec=_INT,
    raw_payload=_TEXT,
)

LOG_RECORD_SCHEMA = _build_schema(
    sequence_number=_LONG,
    shard_id=_TEXT,
    partition_key=_TEXT,
    arrival_ts=_INSTANT,
    data=_TEXT,
)

CSV_LINE_SCHEMA = _build_schema(file_path=_TEXT, line_no=_LONG, line_text=_TEXT)

TITLE_SCHEMA = _build_schema(
    title_id=_LONG,
    content_id=_TEXT,
    title_name=_TEXT,
    content_type=_TEXT,
    genre=_TEXT,
    total_duration_sec=_INT,
)

# Names of the raw tables.
APP_EVENTS = "raw_events"
PLAYER_EVENTS = "playback_events"
STREAM_RECORDS = "stream_records"
CSV_LINES = "csv_lines"
TITLES = "titles"

RAW_SCHEMAS = {
    APP_EVENTS: StructType([*APP_EVENT_SCHEMA, *INGEST_HOUR_SCHEMA]),
    PLAYER_EVENTS: StructType([*PLAYER_EVENT_SCHEMA, *INGEST_HOUR_SCHEMA]),
    STREAM_RECORDS: LOG_RECORD_SCHEMA,
    CSV_LINES: CSV_LINE_SCHEMA,
    TITLES: TITLE_SCHEMA,
}
