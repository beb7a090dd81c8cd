"""Parse events from log records whose ``data`` column holds JSON in any of the client formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from viewlake.functions.text import parse_integer
from viewlake.functions.time import epoch_to_timestamp, parse_iso_timestamp
from viewlake.operators.json_records import with_json_object

TIME_FIELDS = ("event_ts", "event_timestamp", "event_time")


def with_parsed_event(records: DataFrame, *fields: str) -> DataFrame:
    """Add ``event``: the given fields of ``data`` as strings, or null if ``data`` is not a single JSON object."""
    return with_json_object(records, "event", col("data"), fields)


def is_parsed_event() -> Column:
    """Return whether ``with_parsed_event`` parsed the record as a single JSON object."""
    return col("event").isNotNull()


def coalesce_event_fields(*fields: str) -> Column:
    """Return the first non-null value among the given ``event`` fields."""
    return coalesce(*[col("event")[field] for field in fields])


def parse_record_time() -> Column:
    """Return the first valid timestamp parsed from the event's ``TIME_FIELDS``."""
    return coalesce(
        epoch_to_timestamp(parse_integer(coalesce_event_fields("event_ts"))),
        parse_iso_timestamp("event.event_timestamp"),
        parse_iso_timestamp("event.event_time"),
    )
