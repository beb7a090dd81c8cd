"""End-to-end pipeline in one job: log, raw zone, processed table, report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from viewlake.events.model import STREAM_RECORDS
from viewlake.lake import Lake
from viewlake.sources.streams import stream_table
from viewlake.streaming.ingest import (
    NORMALIZED_RECORDS,
    ingested_events,
    start_normalizing,
)
from viewlake.streaming.landing import start_landing, stream_landed_records


def log_to_report(lake: Lake, source: str = STREAM_RECORDS) -> DataFrame:
    """Ingest new log records, normalize them into date partitions and count all stored events by day and type.

    Records that are not JSON objects are dead-lettered. Each stage has its own checkpoint, so
    a run resumes where the previous one stopped.
    """
    # JSON allows a tab exactly where it allows a line break, so this replacement cannot make malformed JSON valid.
    start_landing(
        lake, stream_table(lake.raw(source)), line_break="\t"
    ).awaitTermination()
    start_normalizing(
        lake, stream_landed_records(lake, NORMALIZED_RECORDS)
    ).awaitTermination()
    events = ingested_events(lake, NORMALIZED_RECORDS)
    return events.groupBy("event_date", "event_type").agg(count("*").alias("events"))
