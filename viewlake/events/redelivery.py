"""Remove duplicates that at-least-once delivery introduces in the raw tables.

Both strategies use aggregations, so partial aggregation reduces duplicates in each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from viewlake.events.model import INGEST_COLUMNS
from viewlake.functions.time import ingest_partition_columns, ingest_hour_start


def first_copy_by_id(app_events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest ingested row; ``copies`` is the total row count per ID."""
    value_columns = [name for name in app_events.columns if name != "event_id"]
    return (
        app_events.groupBy("event_id")
        .agg(
            min_by(struct(*value_columns), ingest_hour_start()).alias("first"),
            count("*").alias("copies"),
        )
        .select("event_id", "first.*", "copies")
    )


def deduplicate_by_content(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except the ingest partition columns, keeping the earliest ingest hour."""
    content_columns = [name for name in events.columns if name not in INGEST_COLUMNS]
    deduplicated = events.groupBy(*content_columns).agg(
        F.min(ingest_hour_start()).alias("_landed")
    )
    return deduplicated.withColumns(ingest_partition_columns(col("_landed"))).select(
        *events.columns
    )
