"""Jobs that apply the quality rules to the raw app events."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewlake.events.model import APP_EVENTS
from viewlake.functions.time import ingest_date, ingested_between
from viewlake.lake import Lake
from viewlake.quality import rules
from viewlake.quality.rulesets import app_event_rules
from viewlake.storage import materialize
from viewlake.tables.layout import as_is
from viewlake.tables.writer import BY_INGEST_DATE, write_table

HISTORY = "quality_history"
ROW_OUTCOMES = "row_outcomes"
FAILED_ROWS = "failed_rows"


def check_quality(
    lake: Lake,
    source: str = APP_EVENTS,
    since: date | None = None,
    max_failed_share: float = 0.01,
    on_failure: Literal["report", "fail", "quarantine"] = "report",
) -> DataFrame:
    """Validate app events against the ruleset, append the results to the history table and return them.

    Checks events ingested on or after ``since``, or all events if it is None. Depending on
    ``on_failure``, the job can also raise on a failed rule or copy failing rows to a quarantine table.
    """
    events = lake.raw(source).read().filter(ingested_between(since, None))
    results = materialize(rules.evaluate(events, app_event_rules(), max_failed_share))
    rules.publish_results(results, lake.quality(HISTORY), context=source)
    if on_failure == "fail":
        rules.raise_on_failure(results, source)
    elif on_failure == "quarantine":
        failed_rows = _outcomes_by_delivery(events).filter(
            col("row_outcome") == rules.FAILED
        )
        write_table(failed_rows, lake.quality(FAILED_ROWS), BY_INGEST_DATE)
    return results


def mark_rows(
    lake: Lake, source: str = APP_EVENTS, since: date | None = None
) -> DataFrame:
    """Write app events with their failed rules, overwriting ingest dates from ``since`` onward (all by default)."""
    events = lake.raw(source).read().filter(ingested_between(since, None))
    return write_table(
        _outcomes_by_delivery(events),
        lake.quality(ROW_OUTCOMES),
        BY_INGEST_DATE,
        layout=as_is,
    )


def daily_rule_failures(app_events: DataFrame) -> DataFrame:
    """Count failures per rule and ingest date, to help trace a spike back to a release."""
    return rules.failures_by_rule(_outcomes_by_delivery(app_events), "ingest_date")


def _outcomes_by_delivery(app_events: DataFrame) -> DataFrame:
    return rules.with_outcomes(app_events, app_event_rules()).withColumn(
        "ingest_date", ingest_date()
    )
