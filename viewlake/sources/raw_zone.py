"""Read raw JSON partitioned by ingest year, month, day and, optionally, hour."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from viewlake import storage
from viewlake.events.model import APP_EVENT_SCHEMA, INGEST_COLUMNS, INGEST_HOUR_SCHEMA
from viewlake.operators.frames import empty_frame


def read_ingest_dates(
    spark: SparkSession,
    root: str,
    first_day: date,
    last_day: date,
    schema: StructType = APP_EVENT_SCHEMA,
) -> DataFrame:
    """Read events ingested from ``first_day`` to ``last_day`` inclusive, with their ingest partition columns.

    Only partitions in that range are listed, so the cost is independent of the raw zone's total size.
    Days without hourly partitions take ``ingest_hour`` from the records.
    """
    schema = StructType([*schema, *INGEST_HOUR_SCHEMA])
    folders_by_layout: dict[bool, list[str]] = {}
    for offset in range((last_day - first_day).days + 1):
        folder = _day_pattern(root, first_day + timedelta(days=offset))
        if storage.exists(spark, folder):
            folders_by_layout.setdefault(
                storage.exists(spark, f"{folder}/ingest_hour=*"), []
            ).append(folder)
    # Partition discovery requires folders of equal depth, so read each layout separately.
    dfs = [
        spark.read.option("basePath", root).json(folders, schema=schema)
        for folders in folders_by_layout.values()
    ]
    return reduce(DataFrame.unionByName, dfs, empty_frame(spark, schema))


def ingest_hour_counts(app_events: DataFrame) -> DataFrame:
    """Count rows and distinct events per ingest hour; the difference is the number of redeliveries."""
    return app_events.groupBy(*INGEST_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
    )


def _day_pattern(root: str, day: date) -> str:
    """Return a glob pattern that matches a day's partition folder, with or without zero padding."""

    def to_glob(number: int) -> str:
        return f"{{{number},0{number}}}" if number < 10 else str(number)

    return f"{root}/ingest_year={day.year}/ingest_month={to_glob(day.month)}/ingest_day={to_glob(day.day)}"
