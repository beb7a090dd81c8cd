"""Ingest the record log into a table of typed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from viewlake.events.model import ACCEPTED, DEAD_LETTER
from viewlake.events.normalize import KNOWN_FIELDS, normalized_columns
from viewlake.events.records import (
    TIME_FIELDS,
    coalesce_event_fields,
    is_parsed_event,
    parse_record_time,
    with_parsed_event,
)
from viewlake.functions.text import parse_truncated_int
from viewlake.functions.time import utc_date
from viewlake.lake import Lake
from viewlake.streaming.sinks import append_table

TYPED_RECORDS = "typed_records"
NORMALIZED_RECORDS = "normalized_records"

_TEXT_FIELDS = ("user_id", "title_id", "event_type", "device_type", "country")


def start_ingest(
    lake: Lake, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append log events by date, parsing the timestamp and duration and leaving string fields unchanged."""
    columns = [
        *[coalesce_event_fields(name).alias(name) for name in _TEXT_FIELDS],
        parse_record_time().alias("event_timestamp"),
        parse_truncated_int(coalesce_event_fields("duration_sec")).alias(
            "duration_sec"
        ),
    ]
    parsed = with_parsed_event(records, *_TEXT_FIELDS, *TIME_FIELDS, "duration_sec")
    return _append_with_dead_letters(lake, parsed, columns, TYPED_RECORDS, interval)


def start_normalizing(
    lake: Lake, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append log events by date, normalized to the canonical schema and values."""
    parsed = with_parsed_event(records, *KNOWN_FIELDS)
    return _append_with_dead_letters(
        lake, parsed, normalized_columns(), NORMALIZED_RECORDS, interval
    )


def ingested_events(lake: Lake, name: str = TYPED_RECORDS) -> DataFrame:
    """Return the accepted events that an ingest stream has committed so far."""
    return _read_by_verdict(lake, name, ACCEPTED).drop("data")


def ingested_dead_letters(lake: Lake, name: str = TYPED_RECORDS) -> DataFrame:
    """Return the records that did not parse as JSON objects, with the raw payload in ``data``."""
    return _read_by_verdict(lake, name, DEAD_LETTER)


def _append_with_dead_letters(
    lake: Lake,
    parsed: DataFrame,
    columns: Sequence[Column],
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Write events to the folder ``verdict=accepted``, by date, and other records to ``verdict=dead_letter``.

    One sink serves both folders. The log is read and parsed once, and a batch commits to both or neither.
    """
    output_df = parsed.select(
        *parsed.drop("event", "data").columns,
        *columns,
        when(~is_parsed_event(), col("data")).alias("data"),
        when(is_parsed_event(), ACCEPTED).otherwise(DEAD_LETTER).alias("verdict"),
    ).withColumn("event_date", utc_date(col("event_timestamp")))
    return append_table(
        lake, output_df, lake.processed(name), ["verdict", "event_date"], interval
    )


def _read_by_verdict(lake: Lake, name: str, verdict: str) -> DataFrame:
    table = lake.processed(name)
    table.refresh()
    return table.read().filter(col("verdict") == verdict).drop("verdict", "load_id")
