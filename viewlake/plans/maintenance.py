"""Maintenance jobs for partitioned tables. Each job modifies only the affected partitions."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    struct,
    when,
)

from viewlake.events.enrich import with_epoch_date
from viewlake.events.model import INGEST_COLUMNS, PLAYER_EVENTS
from viewlake.events.redelivery import deduplicate_by_content
from viewlake.functions.json_values import json_array_strings
from viewlake.functions.text import parse_integer
from viewlake.functions.time import (
    SECONDS_PER_DAY,
    epoch_to_date,
    ingest_date,
    ingested_between,
    midnight_epoch,
    utc_date,
)
from viewlake.lake import Lake
from viewlake.operators.columns import column_or_null, outer_join_totals
from viewlake.operators.joins import skew_aware_join
from viewlake.operators.json_records import ALLOW_DUPLICATE_KEYS, with_json_object
from viewlake.plans.process import PROCESSED_EVENTS
from viewlake.session import session_settings
from viewlake.storage import Snapshot, qualify_path, materialize
from viewlake.tables.catalog import Table, partition_value
from viewlake.tables.layout import by_count
from viewlake.tables.rewrite import (
    PartitionRewriter,
    distinct_partitions,
    read_partitions,
    recover_table,
)
from viewlake.tables.writer import BY_EVENT_DATE, write_table

_UNDATED_PARTITION = {"event_date": None}


def repair_partitions(lake: Lake, table_name: str = PROCESSED_EVENTS) -> DataFrame:
    """Register partitions written directly to the table location, and list all partitions with row counts."""
    table = lake.table(table_name)
    registered = table.partition_names().withColumn("listed_before", lit(True))
    table.recover_partitions()
    df = table.read()
    partition_by = table.partition_columns()
    values = {
        name: partition_value(col("partition_name"), df.schema[name])
        for name in partition_by
    }
    partitions = (
        table.partition_names()
        .join(registered, "partition_name", "left")
        .withColumns(values)
    )
    counts = df.groupBy(*partition_by).agg(count("*").alias("row_count"))
    report = skew_aware_join(partitions, counts, partition_by, "left").drop(
        *partition_by
    )
    return report.fillna({"listed_before": False, "row_count": 0})


def backfill(
    lake: Lake,
    first_day: date,
    last_day: date,
    source: str = PLAYER_EVENTS,
    table_name: str = PROCESSED_EVENTS,
) -> DataFrame:
    """Rebuild a date range from deduplicated raw events, and report row counts before and after.

    Rows that ``repair_default_partition`` moved to these dates are preserved, because the rebuild
    would not assign their raw rows to these dates.
    """
    table = lake.table(table_name)
    rewriter = PartitionRewriter(table)
    before = materialize(
        table.read().groupBy("event_date").agg(count("*").alias("rows_before"))
    )

    # Filter on the stored column so that predicate pushdown skips row groups outside the range.
    in_range = col("event_ts").between(
        midnight_epoch(first_day), midnight_epoch(last_day) + SECONDS_PER_DAY - 1
    )
    rebuilt = with_epoch_date(
        deduplicate_by_content(lake.raw(source).read().filter(in_range))
    )
    partitions = distinct_partitions(
        before.filter(col("event_date").between(first_day, last_day)), BY_EVENT_DATE
    )
    table.add_columns(rebuilt.schema)
    if "date_source" in table.read().columns:
        moved = read_partitions(table, partitions).filter(
            col("date_source").isNotNull()
        )
        rebuilt = rebuilt.unionByName(moved, allowMissingColumns=True)
    rewriter.replace(rewriter.stage(rebuilt), partitions)

    after = table.read().groupBy("event_date").agg(count("*").alias("rows_after"))
    return outer_join_totals(before, after, "event_date")


def repair_default_partition(
    lake: Lake, table_name: str = PROCESSED_EVENTS
) -> DataFrame:
    """Move rows from the default partition to their fallback date's partition; return all rows moved so far.

    The rows are appended, so existing files in the target partitions are unchanged. Each row records
    its source file and row index, so rerunning an interrupted repair skips the rows already moved.
    """
    table = lake.table(table_name)
    recover_table(table)
    table.recover_partitions()
    undated = table.read().filter(col("event_date").isNull())
    source_row_id = concat_ws("#", "_metadata.file_name", "_metadata.row_index")
    dated = Snapshot(
        with_fallback_date(undated.withColumn("moved_from", source_row_id))
    )
    table.add_columns(dated.rows.schema)
    moved = read_partitions(
        table, distinct_partitions(dated.rows, BY_EVENT_DATE)
    ).filter(col("moved_from").isNotNull())
    write_table(dated.rows.join(moved, "moved_from", "left_anti"), table, mode="append")
    table.clear_partitions([_UNDATED_PARTITION])
    dated.discard()
    return table.read().filter(col("date_source").isNotNull())


def with_fallback_date(undated: DataFrame) -> DataFrame:
    """Derive ``event_date`` from a millisecond ``event_ts``, falling back to the payload, then the ingest date.

    ``date_source`` records which of the three was used.
    """
    event_ts = col("event_ts")
    dates = {
        "milliseconds": when(
            event_ts.between(10**12, 10**13 - 1), epoch_to_date(floor(event_ts / 1000))
        ),
        "payload": epoch_to_date(parse_integer(col("payload.event_ts"))),
        "ingest": ingest_date(),
    }
    date_source = coalesce(
        *[when(day.isNotNull(), name) for name, day in dates.items()]
    )
    parsed = with_json_object(undated, "payload", col("raw_payload"), ["event_ts"])
    return parsed.withColumns(
        {"event_date": coalesce(*dates.values()), "date_source": date_source}
    ).drop("payload")


def reprocess_from_payload(lake: Lake, table_name: str = PROCESSED_EVENTS) -> DataFrame:
    """Add ``bitrate_kbps`` and ``errors`` to a table and backfill them from ``raw_payload``; return the table.

    Only partitions with missing or outdated values are rewritten, so the job is idempotent.
    """
    table = lake.table(table_name)
    rewriter = PartitionRewriter(table)
    columns = {
        "bitrate_kbps": parse_integer(col("payload.bitrate_kbps"), "int"),
        "errors": json_array_strings(col("payload.errors")),
    }

    def parse_payload(df: DataFrame) -> DataFrame:
        return with_json_object(
            df, "payload", col("raw_payload"), ["bitrate_kbps"], ["errors"]
        )

    table.add_columns(
        parse_payload(table.read()).withColumns(columns).select(*columns).schema
    )
    is_outdated = ~struct(*columns).eqNullSafe(
        struct(*[expr.alias(name) for name, expr in columns.items()])
    )
    with session_settings(lake.spark, ALLOW_DUPLICATE_KEYS):
        if outdated := distinct_partitions(
            parse_payload(table.read()).filter(is_outdated), rewriter.partition_by
        ):
            backfilled = (
                parse_payload(read_partitions(table, outdated))
                .withColumns(columns)
                .drop("payload")
            )
            rewriter.replace(rewriter.stage(backfilled), layout=by_count)
    return table.read()


def compact(
    lake: Lake, table_name: str = PROCESSED_EVENTS, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact partitions with too many or oversized files, and report row and file counts per partition.

    A partition that fits in one file is written as one. A larger one is split evenly across tasks into
    at most twice the minimum number of files. Partitions already within these limits are skipped.
    """
    table = lake.table(table_name)
    rewriter = PartitionRewriter(table)
    partition_by = rewriter.partition_by
    before = materialize(count_files(table.read(), partition_by))
    compact_partitions_if_needed(rewriter, before, max_rows_per_file)
    after = count_files(table.read(), partition_by).withColumnRenamed(
        "files", "files_after"
    )
    report = outer_join_totals(
        before.select(*partition_by, col("files").alias("files_before")),
        after,
        *partition_by,
    )
    return report.select(*partition_by, "row_count", "files_before", "files_after")


def count_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return each partition's ``row_count``, file count (``files``) and maximum rows per file (``largest``)."""
    rows_per_file = df.groupBy(*partition_by, "_metadata.file_name").count()
    return rows_per_file.groupBy(*partition_by).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.max("count").alias("largest"),
    )


def compact_partitions_if_needed(
    rewriter: PartitionRewriter, file_counts: DataFrame, max_rows_per_file: int
) -> None:
    """Compact the partitions whose ``count_files`` statistics show too many or oversized files."""
    table = rewriter.table
    min_files = ceil(col("row_count") / max_rows_per_file)
    has_too_many_files = col("files") > when(min_files == 1, 1).otherwise(2 * min_files)
    to_compact = file_counts.filter(
        has_too_many_files | (col("largest") > max_rows_per_file)
    )
    if partitions := distinct_partitions(to_compact, rewriter.partition_by):
        staged = rewriter.stage(read_partitions(table, partitions))
        with session_settings(
            table.spark, {"spark.sql.files.maxRecordsPerFile": str(max_rows_per_file)}
        ):
            rewriter.replace(
                staged,
                layout=partial(
                    by_count, counts=to_compact, rows_per_file=max_rows_per_file
                ),
            )


def purge_expired(
    lake: Lake, as_of: date, keep_days: int = 30, table_name: str = PROCESSED_EVENTS
) -> DataFrame:
    """Delete events dated more than ``keep_days`` before ``as_of``; report rows deleted and retained per date.

    Expired date partitions are dropped. Rows with a null ``event_date`` expire by ingest date or
    arrival time, and are retained if the table records neither.
    """
    table = lake.table(table_name)
    require_owned_table(lake, table)
    rewriter = PartitionRewriter(table)
    cutoff_date = as_of - timedelta(days=keep_days)
    before = materialize(
        table.read().groupBy("event_date").agg(count("*").alias("rows_before"))
    )

    partitions = table.partitions()
    undated = [partition for partition in partitions if partition["event_date"] is None]
    dated = [
        partition for partition in partitions if partition["event_date"] is not None
    ]
    table.clear_partitions(
        [part for part in dated if date.fromisoformat(part["event_date"]) < cutoff_date]
    )
    is_recent = _landed_since(table.read(), cutoff_date)
    if affected := distinct_partitions(
        read_partitions(table, undated).filter(~is_recent), rewriter.partition_by
    ):
        rewriter.replace(
            rewriter.stage(read_partitions(table, affected).filter(is_recent)),
            affected,
            layout=by_count,
        )

    after = table.read().groupBy("event_date").agg(count("*").alias("rows_kept"))
    rows_deleted = (col("rows_before") - col("rows_kept")).alias("rows_deleted")
    return outer_join_totals(before, after, "event_date").select(
        "event_date", rows_deleted, "rows_kept"
    )


def purge_and_compact(
    lake: Lake, table_name: str, first_kept: date, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Delete events dated before ``first_kept``, compact the rest and return the ``compact`` report.

    For a streaming sink table, run this while the stream is stopped; the stream then resumes normally.
    """
    purge_expired(lake, first_kept, 0, table_name)
    return compact(lake, table_name, max_rows_per_file)


def require_owned_table(lake: Lake, table: Table) -> None:
    """Raise ``ValueError`` for an external table outside the lake root, whose files the lake must not delete."""
    if not table.is_managed() and not table.location().startswith(
        f"{qualify_path(lake.spark, lake.root)}/"
    ):
        raise ValueError(
            f"{table.name} is an external table outside the lake, so none of its files is dropped"
        )


def _landed_since(df: DataFrame, cutoff_date: date) -> Column:
    if set(INGEST_COLUMNS) <= set(df.columns):
        return ingested_between(cutoff_date, None)
    return coalesce(
        utc_date(column_or_null(df, "arrival_ts", "timestamp")) >= cutoff_date,
        lit(True),
    )
