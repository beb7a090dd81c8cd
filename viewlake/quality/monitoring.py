"""Health monitoring for player events: null dates, freshness, late arrivals and volume anomalies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    when,
)

from viewlake.events.enrich import with_epoch_date
from viewlake.events.model import PLAYER_EVENTS
from viewlake.functions.time import ingest_date, is_valid_epoch
from viewlake.lake import Lake
from viewlake.quality.rules import QualityError
from viewlake.storage import materialize
from viewlake.tables.writer import write_table

UNDATED_EVENTS = "undated_events"


def audit_null_dates(lake: Lake, source: str = PLAYER_EVENTS) -> DataFrame:
    """Count rows with a null event date by ingest date and cause, and store those rows for inspection."""
    events = lake.raw(source).read()
    is_missing = col("event_ts").isNull()
    is_out_of_range = ~is_valid_epoch(col("event_ts"))
    undated_events = events.filter(is_missing | is_out_of_range)
    cause = when(is_missing, "missing").otherwise("out_of_range")
    write_table(
        undated_events.withColumn("cause", cause),
        lake.quality(UNDATED_EVENTS),
        partition_by=(),
    )
    return (
        events.groupBy(ingest_date().alias("ingest_date"))
        .agg(
            count("*").alias("total_rows"),
            count_if(is_missing | is_out_of_range).alias("null_date_rows"),
            count_if(is_missing).alias("missing_ts_rows"),
            count_if(is_out_of_range).alias("out_of_range_rows"),
        )
        .withColumn("null_date_share", col("null_date_rows") / col("total_rows"))
    )


def summarize_freshness(
    player_events: DataFrame, as_of: date, recent_days: int = 7
) -> DataFrame:
    """Return a one-row freshness summary: healthy if data was ingested on ``as_of`` and every recent day has events."""
    event_date = col("event_date")
    row_count = col("rows")
    return (
        with_epoch_date(player_events)
        .groupBy(event_date)
        .agg(
            count("*").alias("rows"),
            F.max(when(ingest_date() <= as_of, ingest_date())).alias("landed"),
        )
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.max("landed").alias("latest_ingest_date"),
            F.max(when(event_date <= as_of, event_date)).alias("latest_event_date"),
            max_by(row_count, when(event_date <= as_of, event_date)).alias(
                "latest_date_rows"
            ),
            F.sum(when(event_date > as_of, row_count)).alias("future_rows"),
            F.sum(when(event_date.isNull(), row_count)).alias("null_date_rows"),
            (
                recent_days
                - count_if(datediff(lit(as_of), event_date).between(0, recent_days - 1))
            )
            .cast("int")
            .alias("missing_days"),
        )
        .fillna(0)
        .withColumn(
            "healthy",
            col("latest_ingest_date").eqNullSafe(lit(as_of))
            & (col("missing_days") == 0),
        )
    )


def require_health(
    player_events: DataFrame, as_of: date, recent_days: int = 7
) -> DataFrame:
    """Return the health summary, or raise ``QualityError`` if unhealthy so that a scheduler can trigger an alert."""
    summary = materialize(summarize_freshness(player_events, as_of, recent_days))
    summary_row = summary.first()
    if not summary_row.healthy:
        raise QualityError(
            f"Unhealthy as of {as_of}: data last landed on {summary_row.latest_ingest_date}, "
            f"and {summary_row.missing_days} of the last {recent_days} days have no events"
        )
    return summary


def late_arrivals(player_events: DataFrame) -> DataFrame:
    """Count each date's events by ingestion delay in days, to help size the lookback window for reruns."""
    delay_days = datediff(ingest_date(), "event_date")
    return (
        with_epoch_date(player_events.filter(is_valid_epoch(col("event_ts"))))
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(delay_days < 0).alias("landed_early"),
            count_if(delay_days == 0).alias("landed_same_day"),
            count_if(delay_days == 1).alias("landed_next_day"),
            count_if(delay_days > 1).alias("landed_later"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def volume_anomalies(
    player_events: DataFrame, baseline_days: int = 7, max_deviations: float = 3.0
) -> DataFrame:
    """Flag days whose event count is more than ``max_deviations`` standard deviations from the trailing mean.

    Every calendar day in the ingest date range is checked, so a silent outage shows up as a zero count.
    """
    n, total = baseline_days, col("total")
    # Cross-multiply to whole numbers so the comparison stays exact when a count is right on the threshold.
    scaled_variance = n * col("squares") - total * total
    scaled_deviation = n * col("events") - total
    is_anomaly = (
        scaled_deviation * scaled_deviation * (n - 1)
        > scaled_variance * n * max_deviations**2
    )
    return _with_baseline_sums(_events_per_calendar_day(player_events), n).select(
        "event_date",
        "events",
        (total.cast("double") / n).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        coalesce(is_anomaly, lit(False)).alias("is_anomaly"),
    )


def _events_per_calendar_day(player_events: DataFrame) -> DataFrame:
    """Count events per day from the first ingest date to the last, filling missing days with 0."""
    calendar = player_events.agg(
        explode(sequence(F.min(ingest_date()), F.max(ingest_date()))).alias(
            "event_date"
        )
    )
    daily_counts = (
        with_epoch_date(player_events)
        .groupBy("event_date")
        .agg(count("*").alias("events"))
    )
    return calendar.join(daily_counts, "event_date", "left").fillna({"events": 0})


def _with_baseline_sums(daily_counts: DataFrame, baseline_days: int) -> DataFrame:
    """Add the sum (``total``) and sum of squares (``squares``) of the counts over the preceding ``baseline_days``.

    ``total`` is null until a full baseline is available. Each count is exploded onto the following
    days to avoid an unpartitioned window over the whole table.
    """
    day_offset = col("age")
    prior_count = when(day_offset > 0, col("events").cast("decimal(15,0)"))
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("event_date", day_offset).alias("event_date"))
        .agg(
            F.max(when(day_offset == 0, col("events"))).alias("events"),
            when(count(prior_count) == baseline_days, F.sum(prior_count)).alias(
                "total"
            ),
            F.sum(prior_count * prior_count).alias("squares"),
        )
        .filter(col("events").isNotNull())
    )
