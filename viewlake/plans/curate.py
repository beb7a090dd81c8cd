"""The curated zone: daily aggregates of the app events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from viewlake.events.enrich import enrich, with_event_time
from viewlake.events.model import APP_EVENTS
from viewlake.functions.text import normalize_label
from viewlake.functions.time import ingested_between
from viewlake.lake import Lake
from viewlake.operators.columns import key_hash
from viewlake.tables.catalog import Table
from viewlake.tables.journal import Change
from viewlake.tables.rewrite import merge_into
from viewlake.tables.writer import BY_EVENT_DATE, write_table

DAILY_USER_TITLE = "curated_daily_user_title"
MERGED_USER_TITLE = "curated_merged_user_title"
DAILY_METRICS = "curated_daily_metrics"

_USER_TITLE_DAY_KEYS = ("event_date", "user_id", "title_id")


def user_title_activity(
    app_events: DataFrame, with_latest_device: bool = False
) -> DataFrame:
    """Aggregate events by day, user and title; null keys form their own groups.

    ``last_device_type_norm`` is the alphabetically last device, which existing reports rely on.
    ``with_latest_device`` adds the device of the latest event as ``latest_device_type_norm``.
    """
    aggs = [
        count("*").alias("event_count"),
        F.sum("is_completed").alias("complete_events"),
        F.max("event_timestamp").alias("last_event_ts"),
        F.max("device_type_norm").alias("last_device_type_norm"),
    ]
    if with_latest_device:
        latest = F.max(struct("event_timestamp", "device_type_norm"))
        aggs.append(latest["device_type_norm"].alias("latest_device_type_norm"))
    return _aggregate_by_user_title_day(enrich(app_events), *aggs)


def daily_user_title(
    lake: Lake,
    source: str = APP_EVENTS,
    target: str = DAILY_USER_TITLE,
    with_latest_device: bool = False,
) -> DataFrame:
    """Write activity aggregated by day, user and title. Schema changes are logged but not applied."""
    activity = user_title_activity(lake.raw(source).read(), with_latest_device)
    written = write_table(activity, lake.curated(target), new_columns="log")
    return written.select("event_date", *written.drop("event_date").columns)


def merge_delivery(
    lake: Lake, batch: DataFrame, delivery_no: int, target: str = MERGED_USER_TITLE
) -> DataFrame:
    """Merge a delivery (a numbered batch of app events) into the daily user-title activity table.

    Only the date partitions present in the batch are rewritten, and a ``delivery_no`` that has
    already been merged is skipped.
    """
    table = get_or_create_activity_table(lake, batch, target)
    merge_activity(table, batch, delivery_no, Change(f"delivery {delivery_no}"))
    return table.read().select("event_date", *table.read().drop("event_date").columns)


def get_or_create_activity_table(
    lake: Lake, app_events: DataFrame, table_name: str
) -> Table:
    """Return the activity table, creating it if needed with a schema derived from ``app_events``."""
    table = lake.curated(table_name)
    table.create(
        user_title_activity(app_events).withColumn("last_delivery", lit(0)).schema,
        BY_EVENT_DATE,
    )
    return table


def merge_activity(
    table: Table, batch: DataFrame, delivery_no: int, change: Change
) -> None:
    """Aggregate a batch of events and merge it into the activity table, unless ``change`` is already applied."""

    def reaggregate(df: DataFrame) -> DataFrame:
        return _aggregate_by_user_title_day(
            df,
            *[F.sum(name).alias(name) for name in ("event_count", "complete_events")],
            *[
                F.max(name).alias(name)
                for name in ("last_event_ts", "last_device_type_norm", "last_delivery")
            ],
        )

    merge_into(
        table,
        user_title_activity(batch).withColumn("last_delivery", lit(delivery_no)),
        reaggregate,
        change,
    )


def merge_ingest_dates(
    lake: Lake,
    delivery_no: int,
    first_day: date,
    last_day: date,
    source: str = APP_EVENTS,
) -> DataFrame:
    """Merge the app events ingested from ``first_day`` to ``last_day`` as one delivery."""
    return merge_delivery(
        lake,
        lake.raw(source).read().filter(ingested_between(first_day, last_day)),
        delivery_no,
    )


def daily_metrics(
    lake: Lake, source: str = APP_EVENTS, target: str = DAILY_METRICS
) -> DataFrame:
    """Write daily summary metrics as exact distinct counts, so redelivered events are counted once."""

    def count_events_of_type(event_type: str) -> Column:
        # Filtered aggregates on the same distinct column share a single copy of the rows in the shuffle.
        return expr(f"count(DISTINCT event_id) FILTER (WHERE type = '{event_type}')")

    metrics = (
        with_event_time(lake.raw(source).read())
        .withColumn("type", normalize_label(col("event_type")))
        .groupBy("event_date")
        .agg(
            count_distinct("event_id").alias("events"),
            count_events_of_type("play").alias("plays"),
            count_events_of_type("complete").alias("completes"),
            count_events_of_type("search").alias("searches"),
            count_distinct("user_id").alias("users"),
            count_distinct("title_id").alias("titles"),
        )
    )
    return write_table(metrics, lake.curated(target)).select(metrics.columns)


def _aggregate_by_user_title_day(df: DataFrame, *aggs: Column) -> DataFrame:
    # max() over strings has a variable-width buffer, so Spark falls back to sort-based aggregation.
    return (
        df.groupBy(key_hash(*_USER_TITLE_DAY_KEYS), *_USER_TITLE_DAY_KEYS)
        .agg(*aggs)
        .drop("key_hash")
    )
