"""Completeness and latency checks for delivery from the stream log to the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, unix_seconds, when

from viewlake.events.model import MAX_LATENESS_SECONDS
from viewlake.events.records import (
    TIME_FIELDS,
    coalesce_event_fields,
    parse_record_time,
    with_parsed_event,
)
from viewlake.functions.time import ingest_date, utc_date
from viewlake.operators.ranking import exact_percentiles


def reconcile(records: DataFrame, app_events: DataFrame) -> DataFrame:
    """List the app events that are missing from the raw table, duplicated or missing from the log.

    The log retains only recent days, so events missing from it are ignored if they were ingested
    before its earliest date. Both sides are counted in one aggregation rather than joined.
    """
    log_df = (
        with_parsed_event(records, "event_id")
        .select(coalesce_event_fields("event_id").alias("event_id"))
        .dropna()
    )
    raw_df = app_events.select("event_id", ingest_date().alias("landed"))
    first_log_date = records.agg(utc_date(F.min("arrival_ts"))).scalar()
    log_copies = col("log_copies")
    raw_copies = col("raw_copies")
    status = (
        when(raw_copies == 0, "lost")
        .when(log_copies == 0, "unlogged")
        .otherwise("repeated")
    )
    return (
        raw_df.unionByName(log_df, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            count_if(col("landed").isNull()).alias("log_copies"),
            count("landed").alias("raw_copies"),
            F.max("landed").alias("last_landed"),
        )
        .filter(
            ((log_copies > 0) | (col("last_landed") >= first_log_date))
            & ((log_copies != 1) | (raw_copies != 1))
        )
        .select("event_id", log_copies, raw_copies, status.alias("status"))
    )


def lag_by_shard(
    records: DataFrame, late_after_seconds: int = MAX_LATENESS_SECONDS
) -> DataFrame:
    """Return each shard's daily volume and exact percentiles of event-to-arrival lag in seconds."""
    group_keys = ["shard_id", "arrival_date"]
    histogram = (
        with_parsed_event(records, *TIME_FIELDS)
        .withColumn("arrival_date", utc_date(col("arrival_ts")))
        .groupBy(
            *group_keys,
            (unix_seconds("arrival_ts") - unix_seconds(parse_record_time())).alias(
                "lag"
            )
        )
        .agg(
            count("*").alias("records"), F.sum(octet_length("data")).alias("data_bytes")
        )
    )
    totals = [
        F.sum("records").alias("records"),
        F.sum("data_bytes").alias("data_bytes"),
        F.sum(when(col("lag") > late_after_seconds, col("records")).otherwise(0)).alias(
            "late_records"
        ),
    ]
    return exact_percentiles(
        histogram,
        group_keys,
        "lag",
        "records",
        {"median_lag_sec": 50, "p95_lag_sec": 95},
        totals,
    )
