"""Reconciliation of a processed table against its raw source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from viewlake.events.enrich import with_epoch_date
from viewlake.events.model import PLAYER_EVENTS
from viewlake.events.redelivery import deduplicate_by_content
from viewlake.lake import Lake
from viewlake.operators.columns import column_or_null, outer_join_totals
from viewlake.plans.process import PROCESSED_EVENTS
from viewlake.storage import materialize
from viewlake.tables.catalog import quote_name


def verify_processed(
    lake: Lake, source: str = PLAYER_EVENTS, table_name: str = PROCESSED_EVENTS
) -> DataFrame:
    """Reconcile raw and processed rows by date; ``matches`` is false for dates that need a rerun.

    Rows with a repaired date are counted under their original null date. Mismatched dates are
    compared again after deduplicating the raw rows, since a backfill removes redeliveries. Each side is
    aggregated to a count and a checksum per date, so only rows from mismatched dates are shuffled.
    """
    raw_df = lake.raw(source).read()
    processed_df = lake.table(table_name).read()
    original_date = when(
        column_or_null(processed_df, "date_source").isNull(), col("event_date")
    )
    checksums = [_daily_checksums(with_epoch_date(raw_df), raw_df.columns, "raw")]
    checksums.append(
        _daily_checksums(
            processed_df.withColumn("event_date", original_date),
            raw_df.columns,
            "processed",
        )
    )
    totals_df = materialize(outer_join_totals(*checksums, "event_date"))

    def matches_processed(prefix: str) -> Column:
        return (col(f"{prefix}_rows") == col("processed_rows")) & (
            col(f"{prefix}_sum") == col("processed_sum")
        )

    mismatched_df = with_epoch_date(raw_df).join(
        totals_df.filter(~matches_processed("raw")), "event_date", "left_semi"
    )
    comparison_df = outer_join_totals(
        totals_df,
        _daily_checksums(
            deduplicate_by_content(mismatched_df), raw_df.columns, "unique"
        ),
        "event_date",
    )
    matches = matches_processed("raw") | (
        (col("unique_rows") > 0) & matches_processed("unique")
    )
    return comparison_df.select(
        "event_date", "raw_rows", "processed_rows", matches.alias("matches")
    )


def _daily_checksums(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    values = [col(quote_name(name)) for name in columns]
    # xxhash64 skips nulls, so include null flags to detect a value that shifted into an adjacent null column.
    row_hash = xxhash64(*values, *[value.isNull() for value in values])
    return df.groupBy("event_date").agg(
        count("*").alias(f"{prefix}_rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias(f"{prefix}_sum"),
    )
