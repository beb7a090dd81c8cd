"""Quality gate that publishes a daily delivery only if it meets the quality threshold."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from viewlake.events.enrich import enrich
from viewlake.events.model import APP_EVENTS
from viewlake.functions.time import ingest_date, ingested_between
from viewlake.lake import Lake
from viewlake.quality import rules
from viewlake.quality.rulesets import essential_rules
from viewlake.storage import materialize
from viewlake.tables.catalog import Table
from viewlake.tables.layout import by_count
from viewlake.tables.writer import BY_EVENT_DATE, BY_INGEST_DATE, write_table

PUBLISHED_EVENTS = "published_events"
QUARANTINED_EVENTS = "quarantined_events"


def gated_publish(
    lake: Lake,
    source: str = APP_EVENTS,
    since: date | None = None,
    max_bad_share: float = 0.05,
) -> DataFrame:
    """Publish each ingest date's delivery if it passes the gate, and return its status and row counts.

    Rows missing a user, title or timestamp are quarantined. If their share exceeds ``max_bad_share``,
    the whole delivery is quarantined. Published rows are partitioned by event date, then ingest
    date, so deliveries (from ``since`` onward, or all by default) can be rerun without affecting others.
    """
    events = (
        lake.raw(source)
        .read()
        .filter(ingested_between(since, None))
        .withColumn("ingest_date", ingest_date())
    )
    outcomes = rules.with_outcomes(events, essential_rules())
    is_invalid = col("row_outcome") == rules.FAILED
    outcome_counts = materialize(
        enrich(outcomes)
        .groupBy("ingest_date", "event_date", "row_outcome")
        .agg(count("*").alias("row_count"))
    )
    deliveries = _evaluate_deliveries(outcome_counts, max_bad_share)
    status_by_date = dict(deliveries.select("ingest_date", "status").collect())
    held_dates = {day for day, status in status_by_date.items() if status == "held"}
    is_rejected = is_invalid | col("ingest_date").isin(held_dates)

    def write_partitions(
        df: DataFrame, row_counts: DataFrame, table: Table, partition_by: Sequence[str]
    ) -> None:
        write_table(
            df, table, partition_by, layout=partial(by_count, counts=row_counts)
        )

    published_table = lake.processed(PUBLISHED_EVENTS)
    quarantine_table = lake.processed(QUARANTINED_EVENTS)
    _delete_deliveries(published_table, held_dates)
    _delete_deliveries(quarantine_table, status_by_date.keys() - held_dates)
    reason = (
        when(is_invalid, col("failed_rules")).otherwise("delivery_held").alias("reason")
    )
    rejected_df = outcomes.filter(is_rejected).select(*events.columns, reason)
    write_partitions(
        rejected_df,
        outcome_counts.filter(is_rejected),
        quarantine_table,
        BY_INGEST_DATE,
    )
    accepted_df = enrich(outcomes.filter(~is_rejected).select(events.columns))
    write_partitions(
        accepted_df,
        outcome_counts.filter(~is_rejected),
        published_table,
        BY_EVENT_DATE + BY_INGEST_DATE,
    )

    for count_column, table in (
        ("published_rows", published_table),
        ("quarantined_rows", quarantine_table),
    ):
        stored_counts = (
            table.read().groupBy("ingest_date").agg(count("*").alias(count_column))
        )
        deliveries = deliveries.join(stored_counts, "ingest_date", "left").fillna(
            {count_column: 0}
        )
    return deliveries


def _evaluate_deliveries(outcome_counts: DataFrame, max_bad_share: float) -> DataFrame:
    bad_row_count = F.sum(
        when(col("row_outcome") == rules.FAILED, col("row_count")).otherwise(0)
    )
    exceeds_threshold = col("bad_rows") / col("total_rows") > max_bad_share
    return (
        outcome_counts.groupBy("ingest_date")
        .agg(F.sum("row_count").alias("total_rows"), bad_row_count.alias("bad_rows"))
        .withColumn("status", when(exceeds_threshold, "held").otherwise("published"))
    )


def _delete_deliveries(table: Table, ingest_dates: Collection[date]) -> None:
    """Clear existing partitions for these ingest dates, since this run may have no rows to overwrite them with."""
    if table.exists():
        table.clear_partitions(
            [
                partition
                for partition in table.partitions()
                if date.fromisoformat(partition["ingest_date"]) in ingest_dates
            ]
        )
