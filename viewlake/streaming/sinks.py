"""Streaming sinks that either append rows or incrementally update a result table."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewlake import storage
from viewlake.lake import Lake
from viewlake.operators.frames import empty_frame
from viewlake.session import CODEGEN_SETTINGS, session_settings
from viewlake.tables.catalog import Table
from viewlake.tables.journal import Change
from viewlake.tables.rewrite import LOAD_ID, PartitionRewriter, merge_into


def append_files(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the available data to a directory exactly once. Spark readers see only files from committed batches."""
    with session_settings(df.sparkSession, CODEGEN_SETTINGS):
        return (
            _stream_writer(df, checkpoint, None)
            .option("compression", "snappy")
            .start(path, "parquet")
        )


def append_table(
    lake: Lake,
    df: DataFrame,
    table: Table,
    partition_by: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream exactly once to a regular table, which can be compacted and purged between batches.

    Each batch registers its partitions and writes as few files per partition as the row count allows.
    """
    schema = StructType([*df.schema, LOAD_ID])
    table.create(schema, partition_by)
    table.add_columns(schema)

    def append_batch(batch_df: DataFrame, change: Change) -> None:
        rewriter = PartitionRewriter(table)
        if not rewriter.has_applied(change):
            # Stage the batch so that counting and writing it read and parse the source only once.
            with rewriter.stage(batch_df) as staged:
                rewriter.append(staged, change)

    with session_settings(df.sparkSession, CODEGEN_SETTINGS):
        return for_each_batch(lake, df, table, append_batch, interval)


def for_each_batch(
    lake: Lake,
    df: DataFrame,
    table: Table,
    handler: Callable[[DataFrame, Change], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Update a table by calling ``handler`` on each micro-batch. A retried batch gets the same ``Change``."""
    checkpoint = lake.checkpoint(table.name)
    # Batch IDs restart at 0 in every new checkpoint, so each checkpoint needs a unique source name.
    source_name = storage.read_text(lake.spark, f"{checkpoint}/source-name")
    if not source_name:
        source_name = f"stream {uuid.uuid4()}"
        storage.write_text(lake.spark, f"{checkpoint}/source-name", source_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Change(source_name, batch_id))

    return _stream_writer(df, checkpoint, interval).foreachBatch(process_batch).start()


def maintain_table(
    lake: Lake,
    df: DataFrame,
    table_name: str,
    partition_by: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a result table by merging each micro-batch's aggregates into it.

    The table is the stream's only state. No watermark is needed to bound it, so arbitrarily late
    rows are still counted, and a batch rewrites only the partitions that it has rows for.
    """
    table = lake.streamed(table_name)
    table.create(aggregate(empty_frame(lake.spark, df.schema)).schema, partition_by)

    def merge_batch(batch_df: DataFrame, change: Change) -> None:
        merge_into(table, aggregate(batch_df), combine, change)

    return for_each_batch(lake, df, table, merge_batch, interval)


def _stream_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
