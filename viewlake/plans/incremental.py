"""Incremental batch jobs: each run processes only the files that landed since the previous run.

Progress is tracked in a streaming checkpoint. If a run stops before committing, the next run
reprocesses its input and its uncommitted output is ignored.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from viewlake.events.enrich import enrich, with_epoch_date
from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS
from viewlake.lake import Lake
from viewlake.operators.frames import empty_frame
from viewlake.plans import curate
from viewlake.quality import rules
from viewlake.quality.rulesets import HAS_COLUMNS
from viewlake.sources.streams import stream_table
from viewlake.storage import materialize
from viewlake.streaming.sinks import append_files, for_each_batch
from viewlake.tables.catalog import Partition, Table
from viewlake.tables.journal import Change
from viewlake.tables.rewrite import (
    LOAD_ID,
    PartitionRewriter,
    format_load_id,
    read_partitions,
)
from viewlake.tables.writer import BY_EVENT_DATE

INCREMENTAL_EVENTS = "incremental_events"
INCREMENTAL_ENRICHED_EVENTS = "incremental_enriched_events"
INCREMENTAL_USER_TITLE = "curated_incremental_user_title"


def process_new_files(
    lake: Lake, source: str = PLAYER_EVENTS, target: str = INCREMENTAL_EVENTS
) -> DataFrame:
    """Derive ``event_date`` for new player events and append them to a table partitioned by that column.

    The target is a regular table that can be compacted and purged. Returns ``rows_added`` and
    ``rows_after`` for each date that this run added rows to.
    """
    return _append_new_rows(
        lake, with_epoch_date(stream_table(lake.raw(source))), lake.processed(target)
    )


def enrich_new_files(
    lake: Lake, source: str = APP_EVENTS, target: str = INCREMENTAL_ENRICHED_EVENTS
) -> DataFrame:
    """Append new app events, enriched with timestamp, date, completion flag and normalized device type.

    Returns ``rows_added`` and ``rows_after`` for each date that this run added rows to.
    """
    return _append_new_rows(
        lake, enrich(stream_table(lake.raw(source))), lake.processed(target)
    )


def aggregate_new_files(
    lake: Lake, source: str = APP_EVENTS, target: str = INCREMENTAL_USER_TITLE
) -> DataFrame:
    """Merge new app events, including late arrivals, into the daily user-title activity table.

    Only the affected date partitions are rewritten. Returns the rows that this run changed.
    """
    events = stream_table(lake.raw(source))
    delivery_numbers = []
    table = curate.get_or_create_activity_table(
        lake, empty_frame(lake.spark, events.schema), target
    )

    def merge_batch(batch: DataFrame, change: Change) -> None:
        delivery_numbers.append(change.number + 1)
        curate.merge_activity(table, batch, delivery_numbers[-1], change)

    for_each_batch(lake, events, table, merge_batch).awaitTermination()
    changed = table.read().filter(col("last_delivery").isin(delivery_numbers))
    return materialize(
        changed.select(
            "event_date", *changed.drop("event_date", "last_delivery").columns
        )
    )


def checked_copy(
    spark: SparkSession,
    job_name: str,
    raw_database: str,
    raw_table: str,
    output_path: str,
    ruleset: Sequence[rules.Rule] = (HAS_COLUMNS,),
    max_failed_share: float = 0.01,
) -> DataFrame:
    """Copy a raw table's new rows unchanged to unpartitioned Parquet, and publish data quality results.

    Rule metrics are collected during the copy and never block it. The catalog is not modified: the
    checkpoint and results are stored under ``output_path``, in ``_progress`` and ``_quality``.
    """
    stream = stream_table(Table(spark, raw_database, raw_table))
    counters = rules.rule_counters(ruleset)
    query = append_files(
        stream.observe("quality", *counters), output_path, f"{output_path}/_progress"
    )
    query.awaitTermination()

    totals: Counter[str] = Counter()
    for progress in query.recentProgress:
        if "quality" in progress.observedMetrics:
            totals.update(progress.observedMetrics["quality"].asDict())
    if totals:
        metrics = spark.range(1, numPartitions=1).select(
            [lit(count).alias(name) for name, count in totals.items()]
        )
        results = rules.build_rule_results(
            metrics, stream.schema, ruleset, max_failed_share
        )
        rules.publish_results(results, f"{output_path}/_quality", job_name)
    return spark.read.schema(stream.schema).parquet(output_path)


def _append_new_rows(lake: Lake, stream: DataFrame, table: Table) -> DataFrame:
    schema = StructType([*stream.schema, LOAD_ID])
    table.create(schema, BY_EVENT_DATE)
    table.add_columns(schema)
    affected_partitions: list[Partition] = []
    load_ids: list[str] = []

    def append_batch(batch: DataFrame, change: Change) -> None:
        rewriter = PartitionRewriter(table)
        if not rewriter.has_applied(change):
            affected_partitions.extend(rewriter.append(batch, change))
            load_ids.append(format_load_id(change))

    for_each_batch(lake, stream, table, append_batch).awaitTermination()
    daily = read_partitions(table, affected_partitions).groupBy("event_date")
    stats = daily.agg(
        count_if(col("load_id").isin(load_ids)).alias("rows_added"),
        F.count("*").alias("rows_after"),
    )
    return materialize(stats) if affected_partitions else stats
