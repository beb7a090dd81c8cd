"""Test physical plan properties that small result sets cannot reveal: pruning, shuffles and skew handling."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    floor,
    lit,
    regexp_extract,
    sha2,
    spark_partition_id,
    sqrt,
    when,
)

from tests.builders import app, list_data_files, create_raw_df
from tests.compare import bag_of, get_physical_plan
from viewlake.analytics import journeys, sessions
from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS
from viewlake.functions.time import ingested_between
from viewlake.jobs import QUERIES
from viewlake.operators import joins, overlap
from viewlake.operators.joins import HOT_KEY_ROWS, skew_aware_join
from viewlake.plans.process import PROCESSED_EVENTS, enrich_events, raw_to_processed
from viewlake.quality import rules
from viewlake.quality.rulesets import app_event_rules
from viewlake.session import session_settings
from viewlake.sources.datasets import load
from viewlake.storage import materialize
from viewlake.tables.layout import by_count
from viewlake.tables.writer import write_table

# Lower the thresholds so that a few thousand rows behave like billions would under the defaults.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.minPartitionNum": "8",
}
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analytics", "events")
]


@pytest.fixture
def planned(spark, empty_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, str(empty_tables)))


def largest_task_share(df: DataFrame) -> float:
    rows_by_task = bag_of(
        df.withColumn("task", spark_partition_id()).transform(materialize), "task"
    )
    return max(rows_by_task.values()) / rows_by_task.total()


def test_top_titles_pushes_down_filter_prunes_columns_and_avoids_global_sort(planned):
    plan = planned("top_titles")
    assert (
        "EqualTo(event_type,PLAY_START)" in plan
        and "ReadSchema: struct<title_id:bigint,event_type:string>" in plan
    )
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_events_on_date_prunes_partitions(planned):
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ = 2026-01-27",
        planned("events_on_date"),
    )


def test_ingest_date_range_filter_is_pushed_down(spark, empty_tables, planned):
    events = load(spark, str(empty_tables), APP_EVENTS).filter(
        ingested_between(date(2026, 1, 27), None)
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ingest_day,27\)",
        get_physical_plan(events),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_events", 0),
        ("enforce_event_shape", 0),
        ("sample_users", 0),
        ("dedupe_events", 1),
        ("watch_progress", 1),
        ("approx_daily_viewers", 1),
        ("dq_shape_failures", 1),
    ],
)
def test_queries_scan_once_without_extra_shuffles(planned, name, shuffles):
    plan = planned(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_json_is_parsed_once_per_record(planned):
    assert planned("normalize_events").count("from_json") == 1


def test_all_rules_are_evaluated_in_one_scan(spark, empty_tables):
    events = load(spark, str(empty_tables), APP_EVENTS)
    assert (
        get_physical_plan(rules.evaluate(events, app_event_rules())).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_unbounded_broadcasts_and_row_wise_python_udfs(
    side_by_side, empty_tables, name
):
    @side_by_side
    def check(spark, name):
        with session_settings(spark, LARGE_SCALE_CONF):
            plan = get_physical_plan(QUERIES[name](spark, str(empty_tables)))
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        broadcast_inputs = re.findall(
            r"BroadcastExchange.*\n(?:.*Filter.*\n)?(.*)", plan
        )
        assert all("TakeOrderedAndProject" in node for node in broadcast_inputs)


def test_skew_aware_join_splits_hot_key_unlike_plain_join(spark):
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    summary = df.groupBy("key").agg(F.min("id").alias("first"))
    with session_settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(df.join(summary, "key")) > 1 / 3
        assert largest_task_share(skew_aware_join(df, summary, ["key"])) < 1 / 6


def test_assign_session_ids_distributes_hot_key_duplicates_across_tasks(spark):
    user_id = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("user_id")
    events = spark.range(3 * HOT_KEY_ROWS, numPartitions=32).select(
        user_id, lit(86_400).alias("event_ts")
    )
    with session_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        sessionized = sessions.assign_session_ids(events)
        assert largest_task_share(sessionized) < 1 / 4
        assert bag_of(sessionized.filter("user_id = 0")) == {
            (0, 86_400, 1, "0-86400"): 1.5 * HOT_KEY_ROWS
        }


def test_salted_join_preserves_rows_of_unsalted_hot_keys(spark):
    df = spark.range(10_000, numPartitions=8).select(floor(sqrt("id")).alias("key"))
    key_counts = df.groupBy("key").agg(count("*").alias("row_count"))
    with patch.multiple(joins, HOT_KEY_ROWS=20, _ROWS_PER_SALT=30):
        joined = joins.salted_join(df, key_counts, ["key"], key_counts)
    assert bag_of(joined) == {(key, 2 * key + 1): 2 * key + 1 for key in range(100)}


def test_pair_generation_for_unmasked_hub_is_distributed_across_tasks(spark):
    memberships = (
        spark.range(7 * 200)
        .select(floor(col("id") / 7), col("id") % 7)
        .toDF("set_id", "member")
    )
    with patch.object(
        overlap, "_block_overlaps", wraps=overlap._block_overlaps
    ) as block_overlaps_spy:
        overlap.top_k_similar_sets(memberships, k=1, hub_sets=5)
    pairs = overlap._block_overlaps(block_overlaps_spy.call_args.args[0], blocks=8)
    assert pairs.count() == 200 * 199 / 2 and largest_task_share(pairs) < 1 / 3


def test_search_funnel_uses_skew_join_for_hot_user(spark):
    searches = [
        app("2026-01-27T09:00", user_id=str(n), event_type="search")
        for n in range(5_000)
    ]
    plays = [app(user_id=str(n % 2 * n), title_id=str(n)) for n in range(20_000)]
    with session_settings(spark, LARGE_SCALE_CONF):
        funnel = journeys.search_funnel(
            materialize(
                create_raw_df(spark, APP_EVENTS, searches + plays).repartition(8)
            )
        )
        funnel.collect()
    assert "skew=true" in get_physical_plan(funnel)


def test_large_date_partition_is_written_by_multiple_tasks_and_small_by_one(
    spark, lake
):
    row_id = col("id")
    events = spark.range(400_000, numPartitions=8).select(
        (row_id % 100 == 0).cast("bigint").alias("day"),
        sha2(row_id.cast("string"), 256).alias("raw_payload"),
    )
    write_table(
        events.withColumn("event_ts", col("day") * 86_400),
        lake.raw(PLAYER_EVENTS),
        partition_by=(),
    )
    raw_to_processed(lake)
    table = lake.processed(PROCESSED_EVENTS)
    assert (
        len(list_data_files(table, "event_date=1970-01-01"))
        > len(list_data_files(table, "event_date=1970-01-02"))
        == 1
    )


def test_highly_compressed_single_file_input_is_written_by_multiple_tasks(spark, lake):
    duplicates = spark.range(2_000_000, numPartitions=1).select(
        lit(0).cast("bigint").alias("event_ts")
    )
    write_table(duplicates, lake.raw(PLAYER_EVENTS), partition_by=())
    rows_by_file = raw_to_processed(lake).groupBy("_metadata.file_name").count()
    assert rows_by_file.count() == min(spark.sparkContext.defaultParallelism, 20)


def test_rows_per_write_task_stay_bounded_for_large_input(spark):
    total_rows = 1_000_000 * spark.sparkContext.defaultParallelism
    df = spark.range(total_rows).select((col("id") % 3).alias("day"))
    rows_by_task = by_count(df, ["day"]).groupBy(spark_partition_id()).count()
    max_task_rows, output_rows = rows_by_task.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_task_rows <= 750_000 and output_rows == total_rows


def test_enrich_events_balances_equal_sized_dates_across_tasks_with_one_file_each(
    spark, lake
):
    num_days = 2 * spark.sparkContext.defaultParallelism
    event_date = date_add(lit(date(2026, 1, 1)), (col("id") % num_days).cast("int"))
    events = spark.range(100 * num_days).select(
        event_date.cast("string").alias("event_timestamp")
    )
    write_table(
        events.withColumn("event_type", lit("play")),
        lake.raw(APP_EVENTS),
        partition_by=(),
    )
    task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    written = enrich_events(lake).select("event_date", task_id.alias("task"))
    assert list(bag_of(written).values()) == [100] * num_days
    assert list(bag_of(written, "task").values()) == [200] * (num_days // 2)
