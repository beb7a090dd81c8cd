"""Export stored app events in the JSON format that clients send."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
)

from viewlake.events.enrich import get_event_time, with_event_time
from viewlake.events.model import APP_EVENT_SCHEMA
from viewlake.functions.time import APP_TIME_OPTIONS
from viewlake.operators.joins import skew_aware_join
from viewlake.tables.writer import write_parquet

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_KEYED_RECORD_SCHEMA = "replay_order bigint, record_key string, event_id string, record_value string, range_no int"

_ROWS_PER_RANGE = 5_000_000


def write_json_lines(events: DataFrame, folder: str) -> None:
    """Write events as JSON Lines to a new folder, using the app timestamp format and omitting null fields."""
    events.write.options(
        encoding="UTF-8", **APP_TIME_OPTIONS, **_IGNORE_NULLS_OPTIONS
    ).json(folder)


def export_json_lines(app_events: DataFrame, folder: str) -> DataFrame:
    """Export the event fields as JSON Lines with normalized timestamps, then read the export back."""
    normalized_df = app_events.withColumn("event_timestamp", get_event_time(app_events))
    write_json_lines(normalized_df.select(APP_EVENT_SCHEMA.names), folder)
    return app_events.sparkSession.read.json(folder, schema=APP_EVENT_SCHEMA)


def publish_keyed_records(app_events: DataFrame, folder: str) -> DataFrame:
    """Write stored events as keyed JSON records for replay into a log, and return the records.

    The key is ``partition_key``, falling back to ``user_id``. Records are written to ``records``
    under the new folder, and events without a key to ``keyless``. In file order, records are sorted by
    key, event time (unparseable last) and event ID. Range partitioning lets a hot key span multiple files.
    """
    keyed_df = app_events.withColumn("record_key", coalesce("partition_key", "user_id"))
    # Add a row ID as a tiebreaker so range partitioning can split even large groups of exact duplicates.
    indexed_df = keyed_df.withColumn(
        "source_row", monotonically_increasing_id()
    ).filter(col("record_key").isNotNull())
    sort_cols = ["record_key", asc_nulls_last("time"), "event_id", "source_row"]
    num_ranges = max(
        app_events.count() // _ROWS_PER_RANGE,
        app_events.sparkSession.sparkContext.defaultParallelism,
    )
    records_df = (
        with_event_time(indexed_df)
        .repartitionByRange(num_ranges, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(
            "record_value",
            to_json(struct(*APP_EVENT_SCHEMA.names), _IGNORE_NULLS_OPTIONS),
        )
        .select(
            monotonically_increasing_id().alias("replay_order"),
            "record_key",
            "event_id",
            "record_value",
        )
        .withColumn("range_no", spark_partition_id())
    )
    write_parquet(records_df, f"{folder}/records")
    write_parquet(
        keyed_df.filter(col("partition_key").isNull() & col("user_id").isNull()),
        f"{folder}/keyless",
    )
    return read_keyed_records(app_events.sparkSession, folder)


def read_keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read published records and add ``key_position``, the 1-based row number within each key.

    ``replay_order`` is contiguous within a range partition, so one offset per key and range converts
    it to the row number. This avoids shuffling all records for a key to a single task.
    """
    records_df = spark.read.schema(_KEYED_RECORD_SCHEMA).parquet(f"{folder}/records")
    join_keys = ["record_key", "range_no"]
    cumulative_window = Window.partitionBy("record_key").orderBy("range_no")
    offsets_df = (
        records_df.groupBy(*join_keys)
        .agg(count("*").alias("records"), F.max("replay_order").alias("last"))
        .select(
            *join_keys,
            (F.sum("records").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return skew_aware_join(records_df, offsets_df, join_keys).select(
        "record_key",
        (col("replay_order") + col("shift")).alias("key_position"),
        "event_id",
        "record_value",
    )
