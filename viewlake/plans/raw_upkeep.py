"""Retention and compaction for the raw zone's hourly partitions of line-delimited text."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from viewlake.events.model import INGEST_COLUMNS
from viewlake.functions.time import (
    SECONDS_PER_HOUR,
    ingest_hour_start,
    ingested_between,
)
from viewlake.lake import Lake
from viewlake.operators.columns import outer_join_totals
from viewlake.plans.maintenance import (
    compact_partitions_if_needed,
    count_files,
    require_owned_table,
)
from viewlake.storage import Snapshot, materialize
from viewlake.streaming.landing import LANDED_LINE, LANDED_RECORDS, filter_pending_files
from viewlake.tables.catalog import Table
from viewlake.tables.rewrite import PartitionRewriter, distinct_partitions


def maintain_raw_zone(
    lake: Lake,
    as_of: datetime,
    first_kept: date,
    table_name: str = LANDED_RECORDS,
    max_lines_per_file: int = 1_000_000,
) -> DataFrame:
    """Delete hourly partitions dated before ``first_kept`` and compact the others that are complete by ``as_of``.

    ``as_of`` is the ingestion watermark, in UTC unless it has an offset. Later partitions are not
    read, so ingestion can run concurrently. Partitions with files that a bookmarked reader has not
    yet consumed are deferred to a later run. Returns line and file counts for each completed hour.
    """
    table = lake.raw(table_name)
    require_owned_table(lake, table)
    if table.file_format() not in ("json", "text"):
        raise ValueError(f"{table_name} does not hold plain lines")
    # Register the same files as a text table so they can be rewritten without parsing.
    text_table = Table(
        lake.spark, lake.database, f"{table_name}_lines", table.location()
    )
    text_table.create(LANDED_LINE, INGEST_COLUMNS, "text")
    text_table.recover_partitions()
    rewriter = PartitionRewriter(text_table)

    as_of_epoch = as_of.replace(tzinfo=as_of.tzinfo or UTC).timestamp()
    is_complete = unix_seconds(ingest_hour_start()) + SECONDS_PER_HOUR <= as_of_epoch
    is_retained = ingested_between(first_kept, None)
    with Snapshot(
        count_files(text_table.read().filter(is_complete), INGEST_COLUMNS)
    ) as counts_before:
        files_df = lake.spark.read.format("binaryFile").load(table.location())
        if set(INGEST_COLUMNS) <= set(files_df.columns):
            pending_files = filter_pending_files(
                lake,
                table,
                files_df.filter(is_complete).select("_metadata", *INGEST_COLUMNS),
            )
            with Snapshot(
                counts_before.join(pending_files, list(INGEST_COLUMNS), "left_anti")
            ) as eligible_df:
                expired_partitions = distinct_partitions(
                    eligible_df.filter(~is_retained), INGEST_COLUMNS
                )
                table.drop_partitions(expired_partitions)
                text_table.clear_partitions(expired_partitions)
                compact_partitions_if_needed(
                    rewriter, eligible_df.filter(is_retained), max_lines_per_file
                )
            table.refresh()

        counts_after = count_files(
            text_table.read().filter(is_complete), INGEST_COLUMNS
        )
        baseline_counts = counts_before.withColumnsRenamed(
            {"row_count": "lines", "files": "files_before"}
        )
        report = outer_join_totals(
            baseline_counts, counts_after, *INGEST_COLUMNS
        ).select(
            ingest_hour_start().alias("arrival_hour"),
            (col("lines") - col("row_count")).alias("lines_deleted"),
            col("row_count").alias("lines_kept"),
            "files_before",
            col("files").alias("files_after"),
        )
        return materialize(report)
