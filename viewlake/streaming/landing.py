"""Land the record log in the raw zone and stream it to downstream readers.

Spark appends each micro-batch to hourly partitions, in files named after the batch. A retry writes only
the lines missing from those files, so each line lands exactly once without a commit log that lists the
files. This allows maintenance jobs to replace them.
"""

import secrets
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, timestamp_millis
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from viewlake import storage
from viewlake.events.model import INGEST_COLUMNS, INGEST_HOUR_SCHEMA, STREAM_RECORDS
from viewlake.events.normalize import KNOWN_FIELDS
from viewlake.functions.text import replace_newlines
from viewlake.functions.time import ingest_partition_columns, ingest_date
from viewlake.lake import Lake
from viewlake.operators.columns import column_or_null
from viewlake.sources.streams import committed_files, stream_files, stream_table
from viewlake.streaming.sinks import append_table, for_each_batch
from viewlake.tables.catalog import DEFAULT_PARTITION, Table
from viewlake.tables.journal import Change, Journal
from viewlake.tables.rewrite import format_load_id, distinct_partitions
from viewlake.tables.writer import BY_INGEST_DATE

LANDED_RECORDS = "landed_records"
COPIED_LINES = "copied_lines"

LANDED_LINE = StructType([StructField("line_text", StringType()), *INGEST_HOUR_SCHEMA])

# Files written by compaction do not have this marker in their names.
_FIRST_LANDING_MARKER = ".landed"
_WORK_FOLDER = "_landing"


def land_log(
    lake: Lake,
    source: str = STREAM_RECORDS,
    buffer_interval: str | None = None,
    buffer_bytes: int = 0,
) -> StreamingQuery:
    """Land a log table from its earliest record, flushing at most ``buffer_bytes`` every ``buffer_interval``."""
    return start_landing(
        lake, stream_table(lake.raw(source), buffer_bytes), buffer_interval
    )


def start_landing(
    lake: Lake, records: DataFrame, interval: str | None = None, line_break: str = " "
) -> StreamingQuery:
    """Write each log record as one unparsed line, partitioned by arrival hour.

    Newlines within a record are replaced with ``line_break``. The partitions are registered as a JSON
    table that exposes the known fields as strings.
    """
    table = lake.raw(LANDED_RECORDS)
    fields = [
        StructField(name, StringType()) for name in (*KNOWN_FIELDS, "corrupt_line")
    ]
    options = {"columnNameOfCorruptRecord": "corrupt_line"}
    table.create(
        StructType([*fields, *INGEST_HOUR_SCHEMA]), INGEST_COLUMNS, "json", options
    )
    line = replace_newlines(col("data"), line_break)
    lines = records.withColumns(
        {"line_text": line, **ingest_partition_columns(col("arrival_ts"))}
    )

    def land_batch(batch_df: DataFrame, change: Change) -> None:
        journal = _journal(table)
        if journal.has_applied(change):
            return
        stem = f"part-{uuid.uuid5(uuid.NAMESPACE_OID, format_load_id(change)).hex}{_FIRST_LANDING_MARKER}"
        # Stage the batch so that collecting its partitions and writing it read the source only once.
        with storage.Snapshot(batch_df, f"{table.folder}/{_WORK_FOLDER}") as pending:
            if journal.pending and journal.pending["stem"] == stem:
                pending = _exclude_landed_lines(
                    pending,
                    landed_lines(lake)
                    .filter(_has_file_prefix(stem))
                    .select(LANDED_LINE.names),
                )
            journal.save(pending={"stem": stem})
            _append(pending, table, stem)
        journal.save(pending=None, applied=change)

    return for_each_batch(
        lake, lines.select(LANDED_LINE.names), table, land_batch, interval
    )


def landed_lines(lake: Lake) -> DataFrame:
    """Read the landed records as raw text lines, with their ingest partition columns."""
    lines = lake.spark.read.schema(LANDED_LINE[:1]).text(
        lake.raw(LANDED_RECORDS).folder
    )
    return lines.withColumns(
        {name: column_or_null(lines, name).cast("int") for name in INGEST_COLUMNS}
    )


def stream_landed_records(lake: Lake, reader: str) -> DataFrame:
    """Stream each landed record once, with its payload in ``data``, for the job whose checkpoint is named ``reader``.

    The first call registers the reader. After that, maintenance jobs skip files that it has not consumed yet.
    """
    table = lake.raw(LANDED_RECORDS)
    if not storage.exists(lake.spark, _reader_registration_path(table, reader)):
        storage.write_text(lake.spark, _reader_registration_path(table, reader), "")
    lines = stream_files(lake.spark, table.folder, LANDED_LINE, "text").filter(
        _is_new_to_reader(table, reader)
    )
    return lines.withColumnRenamed("line_text", "data")


def copy_landed_lines(lake: Lake, target: str = COPIED_LINES) -> DataFrame:
    """Incrementally copy landed lines to a Parquet table retained longer than the raw zone, and return that table."""
    lines = stream_landed_records(lake, target).withColumn("ingest_date", ingest_date())
    append_table(lake, lines, lake.processed(target), BY_INGEST_DATE).awaitTermination()
    return lake.processed(target).read()


def filter_pending_files(lake: Lake, table: Table, files: DataFrame) -> DataFrame:
    """Filter a raw table's files, identified by ``_metadata``, to those that a reader or a retry still needs."""
    pending_batch = _journal(table).pending
    pending_files = (
        files.filter(_has_file_prefix(pending_batch["stem"]))
        if pending_batch
        else files.limit(0)
    )
    for registration_path in storage.matches(
        lake.spark, _reader_registration_path(table, "*")
    ):
        reader = registration_path.rpartition("/")[2]
        committed = committed_files(lake.spark, lake.checkpoint(reader))
        is_committed = col("_metadata.file_name") == col("file_name")
        pending_files = pending_files.union(
            files.filter(_is_new_to_reader(table, reader)).join(
                committed, is_committed, "left_anti"
            )
        )
    return pending_files


def _reader_registration_path(table: Table, reader: str) -> str:
    return f"{table.folder}/_readers/{reader}"


def _is_new_to_reader(table: Table, reader: str) -> Column:
    """Return a predicate excluding files compacted after the reader registered, as it has already read their lines."""
    registered_at = timestamp_millis(
        lit(
            storage.modified_millis(
                table.spark, _reader_registration_path(table, reader)
            )
        )
    )
    metadata = col("_metadata")
    return metadata["file_name"].contains(_FIRST_LANDING_MARKER) | (
        metadata["file_modification_time"] <= registered_at
    )


def _journal(table: Table) -> Journal:
    return Journal(table.spark, f"{table.folder}/{_WORK_FOLDER}")


def _has_file_prefix(stem: str) -> Column:
    return col("_metadata.file_name").startswith(stem)


def _exclude_landed_lines(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the lines that a failed attempt did not write. Its files are kept, as readers may have consumed them."""
    # Reading a file strips the byte order mark (BOM) from its first line.
    with_bom = landed.exceptAll(lines).withColumn(
        "line_text", concat(lit("\ufeff"), "line_text")
    )
    return lines.exceptAll(landed.union(with_bom))


def _append(lines: DataFrame, table: Table, stem: str) -> None:
    """Register the hourly partitions and append the lines to them, in files whose names start with ``stem``."""
    partitions, (year_col, *subpartition_cols) = (
        distinct_partitions(lines, INGEST_COLUMNS),
        INGEST_COLUMNS,
    )
    table.add_partitions(partitions)
    # A unique attempt ID prevents this write from committing temporary files left by a killed write.
    options = {
        "mapreduce.output.basename": stem,
        "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
    }
    # Writing to the table root would share a temporary directory with a purge, which clears it on completion.
    for year in {partition[year_col] for partition in partitions}:
        writer = (
            lines.filter(col(year_col).eqNullSafe(year))
            .drop(year_col)
            .write.options(**options)
        )
        writer.save(
            f"{table.folder}/{year_col}={year or DEFAULT_PARTITION}",
            "text",
            "append",
            subpartition_cols,
        )
    table.refresh()
