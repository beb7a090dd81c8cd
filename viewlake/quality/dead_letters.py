"""Split the stream log into valid events and dead letters, and replay recoverable dead letters.

Both outputs are partitions of one table, ``verdict=accepted`` and ``verdict=dead_letter``, so the
log is read and parsed only once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, timestamp_seconds, when
from pyspark.sql.types import StringType

from viewlake.events.model import ACCEPTED, DEAD_LETTER, STREAM_RECORDS
from viewlake.events.records import (
    TIME_FIELDS,
    coalesce_event_fields,
    is_parsed_event,
    parse_record_time,
    with_parsed_event,
)
from viewlake.functions.json_values import split_raw_json_array
from viewlake.functions.text import is_blank
from viewlake.functions.time import midnight_epoch, utc_date
from viewlake.lake import Lake
from viewlake.operators.json_records import with_json_value
from viewlake.storage import Snapshot
from viewlake.tables.layout import as_is
from viewlake.tables.rewrite import (
    PartitionRewriter,
    distinct_partitions,
    read_partitions,
)
from viewlake.tables.writer import rebuild_table, write_table

CLASSIFIED_RECORDS = "sorted_records"

_PARTITION_BY = ("verdict", "arrival_date")


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first of blank, not_object, no_user and no_time that applies, or null."""
    reason = (
        when(is_blank(col("data")), "blank")
        .when(~is_parsed_event(), "not_object")
        .when(coalesce_event_fields("user_id").isNull(), "no_user")
        .when(parse_record_time().isNull(), "no_time")
    )
    return (
        with_parsed_event(records, "user_id", *TIME_FIELDS)
        .withColumn("reason", reason)
        .drop("event")
    )


def unwrap_records(records: DataFrame) -> DataFrame:
    """Extract the objects from records that were sent as a JSON array or double-encoded as a JSON string.

    Each row has the object's raw JSON in ``data``, its 1-based index in ``item_no`` and the wrapper type in ``wrapping``.
    """
    wrapped_df = records.filter(col("data").rlike(r'^\s*["\[]')).drop(
        "item_no", "wrapping"
    )
    is_array = col("data").rlike(r"^\s*\[")
    payloads = when(is_array, split_raw_json_array(col("data"))).otherwise(
        array("value")
    )
    valid_df = with_json_value(wrapped_df, "value", col("data"), StringType()).filter(
        col("value").isNotNull()
    )
    exploded_df = valid_df.select(
        *wrapped_df.drop("data").columns,
        when(is_array, "array").otherwise("string").alias("wrapping"),
        posexplode(payloads).alias("item_no", "data"),
    )
    return (
        with_parsed_event(exploded_df)
        .filter(is_parsed_event())
        .drop("event")
        .withColumn("item_no", col("item_no") + 1)
    )


def split_log(
    lake: Lake, source: str = STREAM_RECORDS, since: date | None = None
) -> DataFrame:
    """Write each stream record, with its raw payload, as accepted or as a dead letter. Return the dead letters.

    Both ``verdict`` partitions are overwritten for each arrival date read (from ``since`` onward,
    or all by default), which also undoes any earlier ``replay`` for those dates.
    """
    records = lake.raw(source).read()
    if since:
        records = records.filter(
            col("arrival_ts") >= timestamp_seconds(lit(midnight_epoch(since)))
        )
    classified_df = with_rejection_reason(records).withColumns(
        {
            "item_no": lit(None).cast("int"),
            "wrapping": lit(None).cast("string"),
            "verdict": when(col("reason").isNull(), ACCEPTED).otherwise(DEAD_LETTER),
            "arrival_date": utc_date(col("arrival_ts")),
        }
    )
    stored_df = rebuild_table(
        classified_df,
        lake.quality(CLASSIFIED_RECORDS),
        _PARTITION_BY,
        scope=["arrival_date"],
        layout=as_is,
    )
    return stored_df.filter(col("verdict") == DEAD_LETTER)


def replay(lake: Lake) -> DataFrame:
    """Move incorrectly wrapped events from dead letters to accepted records. Return all events recovered so far.

    Events are appended only if not already present, and before their dead letters are deleted,
    so an interrupted or repeated replay causes no data loss or duplicates.
    """
    table = lake.quality(CLASSIFIED_RECORDS)
    rewriter = PartitionRewriter(table)
    table.recover_partitions()

    def read_recovered_events() -> DataFrame:
        return table.read().filter(
            (col("verdict") == ACCEPTED) & col("wrapping").isNotNull()
        )

    unwrapped = Snapshot(
        unwrap_records(table.read().filter(col("verdict") == DEAD_LETTER))
    )
    if partitions := distinct_partitions(unwrapped.rows, _PARTITION_BY):
        new_events = unwrapped.rows.join(
            read_recovered_events(),
            ["arrival_date", "sequence_number", "item_no"],
            "left_anti",
        )
        write_table(
            new_events.drop("reason").withColumn("verdict", lit(ACCEPTED)),
            table,
            _PARTITION_BY,
            "append",
        )
        remaining_dead_letters = read_partitions(table, partitions).join(
            unwrapped.rows, "sequence_number", "left_anti"
        )
        rewriter.replace(rewriter.stage(remaining_dead_letters), partitions)
    unwrapped.discard()
    return read_recovered_events()
