"""Deduplicate app events that are delivered at least once.

The output table is the only state. Each row is stored with a digest of its fields and a ``tick``, a
timestamp that bounds the search for its duplicates, and files are sorted by ``tick``. A micro-batch
reads only those two columns, and only from the Parquet pages around its own time ranges. Retries are
idempotent because a retried batch is deduplicated against the rows it already wrote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from viewlake.events.model import APP_EVENT_SCHEMA
from viewlake.functions.time import (
    SECONDS_PER_HOUR,
    epoch_to_date,
    ingest_hour_start,
    parse_iso_timestamp,
)
from viewlake.lake import Lake
from viewlake.operators.frames import empty_frame
from viewlake.storage import Snapshot
from viewlake.streaming.sinks import for_each_batch
from viewlake.tables.journal import Change
from viewlake.tables.layout import ordered_by
from viewlake.tables.rewrite import read_time_ranges
from viewlake.tables.writer import write_table

UNIQUE_EVENTS = "unique_events"
RECENTLY_UNIQUE_EVENTS = "recently_unique_events"


def start_dedupe(
    lake: Lake, app_events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct event once, partitioned by ``event_date``, however late its duplicates arrive.

    Duplicates share an event time. Events without one are distributed by hash over ticks above the valid date range.
    """
    fallback_tick = shiftrightunsigned(xxhash64(*APP_EVENT_SCHEMA.names), 2) + 2**61
    tick = coalesce(unix_seconds(parse_iso_timestamp("event_timestamp")), fallback_tick)
    return _append_deduplicated(
        lake, app_events, UNIQUE_EVENTS, "event_date", tick, 0, interval
    )


def start_recent_dedupe(
    lake: Lake,
    app_events: DataFrame,
    interval: str | None = None,
    horizon_hours: int = 24,
) -> StreamingQuery:
    """Append events by ``ingest_date``, dropping duplicates ingested within ``horizon_hours`` of a retained event.

    A batch's lookback is limited to the horizon regardless of event time, so older output can be
    purged. An out-of-order row is deduplicated by its own ingest hour and never dropped for being late.
    """
    tick = unix_seconds(ingest_hour_start())
    margin = horizon_hours * SECONDS_PER_HOUR - 1
    return _append_deduplicated(
        lake, app_events, RECENTLY_UNIQUE_EVENTS, "ingest_date", tick, margin, interval
    )


def _append_deduplicated(
    lake: Lake,
    app_events: DataFrame,
    table_name: str,
    date_col: str,
    tick: Column,
    margin: int,
    interval: str | None,
) -> StreamingQuery:
    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        digest = unhex(sha2(to_json(struct(*APP_EVENT_SCHEMA.names)), 224))
        earliest = batch_df.groupBy(*APP_EVENT_SCHEMA.names).agg(
            F.min("tick").alias("tick")
        )
        return earliest.withColumns(
            {"digest": digest, date_col: epoch_to_date(col("tick"))}
        )

    events = app_events.select(*APP_EVENT_SCHEMA.names, tick.alias("tick"))
    table = lake.streamed(table_name)
    table.create(
        deduplicate_batch(empty_frame(lake.spark, events.schema)).schema, [date_col]
    )
    # An interrupted append can leave files in partitions that are not registered in the catalog.
    table.recover_partitions()

    def append_batch(batch_df: DataFrame, _: Change) -> None:
        with Snapshot(deduplicate_batch(batch_df)) as incoming:
            start_date, end_date = (
                epoch_to_date(col("tick") + offset) for offset in (-margin, margin)
            )
            lookup_times = incoming.select(
                "tick", explode_outer(sequence(start_date, end_date)).alias(date_col)
            )
            candidates = read_time_ranges(
                table, lookup_times, date_col, margin, SECONDS_PER_HOUR
            )
            seen = candidates.select("digest").join(incoming, "digest", "left_semi")
            write_table(
                incoming.join(seen, "digest", "left_anti"),
                table,
                [date_col],
                "append",
                layout=ordered_by("tick"),
            )

    return for_each_batch(lake, events, table, append_batch, interval)
