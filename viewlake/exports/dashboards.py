"""CSV exports for dashboards and warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from viewlake.events.enrich import has_type, with_epoch_date
from viewlake.events.model import PLAYER_EVENTS, TITLES
from viewlake.functions.text import empty_to_null
from viewlake.lake import Lake
from viewlake.storage import Snapshot
from viewlake.tables.writer import write_table

TITLE_METRICS = "title_metrics"

# Use RFC 4180 quoting and preserve surrounding whitespace and embedded newlines.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def title_metrics(player_events: DataFrame, titles: DataFrame) -> DataFrame:
    """Count events, play starts and distinct users per day and title, with the title's name and genre."""
    title_lookup = titles.select(
        "title_id",
        *[empty_to_null(col(name)).alias(name) for name in ("title_name", "genre")]
    )
    return (
        with_epoch_date(player_events)
        .dropna(subset=["event_date", "title_id"])
        .groupBy("event_date", "title_id")
        .agg(
            count("*").alias("events"),
            count_if(has_type("play_start")).alias("views"),
            count_distinct("user_id").alias("users"),
        )
        .join(title_lookup, "title_id", "left")
        .select(
            "event_date", "title_id", "title_name", "genre", "events", "views", "users"
        )
    )


def export_title_metrics(lake: Lake) -> DataFrame:
    """Overwrite the CSV export of daily title metrics in the analytics zone and read it back."""
    metrics = title_metrics(lake.raw(PLAYER_EVENTS).read(), lake.raw(TITLES).read())
    export_table = lake.analytics(TITLE_METRICS)
    export_table.create(metrics.schema, file_format="csv", options=_CSV_OPTIONS)
    # Materialize before overwriting so that a failed computation leaves the previous export intact.
    with Snapshot(metrics) as materialized:
        return write_table(materialized, export_table, partition_by=())
