"""Jobs that build date-partitioned event tables from the raw zone."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    sha2,
    trim,
    upper,
    when,
)

from viewlake.events.enrich import enrich, with_epoch_date
from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS
from viewlake.events.normalize import union_events
from viewlake.functions.text import empty_to_null
from viewlake.lake import Lake
from viewlake.tables.catalog import DEFAULT_PARTITION
from viewlake.tables.layout import by_count
from viewlake.tables.writer import rebuild_table

PROCESSED_EVENTS = "processed_events"
ENRICHED_EVENTS = "enriched_events"
UNIFIED_EVENTS = "unified_events"
EVENTS_BY_TYPE = "events_by_type"

# File systems limit names to 255 bytes, and escaping can triple a value's length.
_MAX_PARTITION_VALUE_LENGTH = 80


def raw_to_processed(
    lake: Lake,
    source: str = PLAYER_EVENTS,
    target: str = PROCESSED_EVENTS,
    rows_per_file: int = 0,
) -> DataFrame:
    """Derive ``event_date`` for all raw player events and write them partitioned by that column.

    Rows with a null date go to the default partition, and new source columns are added to the table.
    This is a full rebuild: the table ends up with exactly the raw rows, overwriting any maintenance changes.
    """
    events = with_epoch_date(lake.raw(source).read())
    return rebuild_table(
        events,
        lake.processed(target),
        layout=partial(by_count, rows_per_file=rows_per_file),
    )


def enrich_events(
    lake: Lake,
    source: str = APP_EVENTS,
    target: str = ENRICHED_EVENTS,
    ingest_date_fallback: bool = False,
) -> DataFrame:
    """Write all app events, enriched with timestamp, date, completion flag and normalized device type."""
    return rebuild_table(
        enrich(lake.raw(source).read(), ingest_date_fallback),
        lake.processed(target),
        layout=by_count,
    )


def unify_raw_tables(lake: Lake, target: str = UNIFIED_EVENTS) -> DataFrame:
    """Union app and player events into one table with a common schema and normalized values."""
    events = union_events(lake.raw(APP_EVENTS).read(), lake.raw(PLAYER_EVENTS).read())
    return rebuild_table(events, lake.processed(target), layout=by_count)


def partition_by_type(
    lake: Lake, source: str = PLAYER_EVENTS, target: str = EVENTS_BY_TYPE
) -> DataFrame:
    """Write player events partitioned by date and uppercased type, enabling partition pruning by type.

    A type that is not a valid partition value is hashed by ``event_type_partition_value`` and preserved
    in ``full_event_type``. The returned DataFrame restores it to ``event_type``.
    """
    event_type = empty_to_null(trim(upper("event_type")))
    type_partition = event_type_partition_value(event_type)
    events = with_epoch_date(lake.raw(source).read())
    events = events.withColumns(
        {
            "event_type": type_partition,
            "full_event_type": nullif(event_type, type_partition),
        }
    )
    written = rebuild_table(
        events, lake.processed(target), ["event_date", "event_type"], layout=by_count
    )
    return written.withColumn(
        "event_type", coalesce("full_event_type", "event_type")
    ).drop("full_event_type")


def event_type_partition_value(event_type: Column) -> Column:
    """Return an uppercased type unchanged if it is a valid partition value, otherwise a lowercase digest."""
    is_valid = (octet_length(event_type) <= _MAX_PARTITION_VALUE_LENGTH) & (
        event_type != DEFAULT_PARTITION
    )
    return when(is_valid, event_type).otherwise(
        concat(lit("digest-"), sha2(event_type, 256))
    )
