"""Operational tests for the batch jobs: idempotency, bookmarks, schema evolution and crash recovery."""

from datetime import date

import pytest
from pyspark.errors import ParseException, PySparkException, StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.builders import (
    app,
    list_data_files,
    append_raw_rows,
    epoch_seconds,
    create_df,
    utc_datetime,
    player,
    create_raw_df,
    record,
)
from tests.compare import to_multiset, bag_of, collect_rows
from tests.stops import SimulatedCrash, remove_last_commit, crash_at
from viewlake.events.enrich import enrich
from viewlake.events.model import APP_EVENTS, STREAM_RECORDS, PLAYER_EVENTS
from viewlake.plans import (
    curate,
    end_to_end,
    incremental,
    maintenance,
    process,
    schema_drift,
    sql_file,
)
from viewlake.quality import rules
from viewlake.sources.crawler import crawl_raw_table
from viewlake.streaming.ingest import NORMALIZED_RECORDS, ingested_dead_letters
from viewlake.streaming.landing import LANDED_RECORDS
from viewlake.tables import rewrite
from viewlake.tables.catalog import list_tables
from viewlake.tables.writer import write_table

DAY = date(2026, 1, 27)
DAY_BEFORE = date(2026, 1, 26)


@pytest.mark.parametrize(
    "job",
    [
        process.raw_to_processed,
        process.enrich_events,
        process.unify_raw_tables,
        process.partition_by_type,
        curate.daily_user_title,
        curate.daily_metrics,
    ],
)
def test_job_is_idempotent(lake, job):
    append_raw_rows(lake, APP_EVENTS, [app(), app("2026-01-26"), app(None)])
    append_raw_rows(
        lake, PLAYER_EVENTS, [player(), player(), player(None, event_type=None)]
    )
    first_run = bag_of(job(lake))
    assert first_run and bag_of(job(lake)) == first_run


def test_processed_table_gains_new_partitions_and_columns(spark, lake):
    raw_table = append_raw_rows(lake, PLAYER_EVENTS, [player()])
    process.raw_to_processed(lake)
    evolved_df = create_raw_df(spark, PLAYER_EVENTS, [player(None)]).withColumn(
        "app_version", lit("7.1")
    )
    write_table(evolved_df, raw_table, partition_by=(), mode="append")

    assert bag_of(
        process.raw_to_processed(lake), "event_date", "app_version"
    ) == to_multiset((DAY, None), (None, "7.1"))
    partitions = lake.processed(process.PROCESSED_EVENTS).partitions()
    assert partitions == [{"event_date": "2026-01-27"}, {"event_date": None}]


def test_jobs_run_on_crawled_json_table_with_ingest_partitions(spark, lake, tmp_path):
    raw_table = lake.raw("crawled")
    rows = [(7, str(epoch_seconds("2026-01-26T23:59")), 26), (8, "unset", 27)]
    create_df(
        spark, "user_id int, event_ts string, ingest_day int", rows
    ).write.partitionBy("ingest_day").json(raw_table.folder)
    crawl_raw_table(lake, raw_table.name)

    processed_df = process.raw_to_processed(lake, raw_table.name)
    assert bag_of(processed_df, "user_id", "ingest_day", "event_date") == to_multiset(
        (7, 26, DAY_BEFORE), (8, 27, None)
    )
    assert bag_of(incremental.process_new_files(lake, raw_table.name)) == to_multiset(
        (DAY_BEFORE, 1, 1), (None, 1, 1)
    )
    copied_df = incremental.checked_copy(
        spark, "nightly", lake.database, raw_table.name, str(tmp_path / "copy")
    )
    assert bag_of(copied_df, "user_id", "event_ts", "ingest_day") == to_multiset(*rows)


def test_aggregate_job_accepts_event_time_and_missing_device_column(spark, lake):
    schema = "user_id string, title_id string, event_type string, event_time string"
    write_table(
        create_df(spark, schema, [("u", "t", "complete", "2026-01-27T03:00+05:30")]),
        lake.raw(APP_EVENTS),
        (),
    )
    assert collect_rows(curate.daily_user_title(lake)) == [
        (DAY_BEFORE, "u", "t", 1, 1, utc_datetime("2026-01-26T21:30"), None)
    ]


def test_missing_time_column_raises_clear_error(spark):
    with pytest.raises(ValueError, match="No time column"):
        enrich(create_df(spark, "event_type string", []))


def test_last_device_is_alphabetical_and_latest_device_is_chronological(spark):
    events = [
        app("2026-01-27T01:00", device_type="web"),
        app("2026-01-27T02:00", device_type=" TV"),
    ]
    activity_df = curate.user_title_activity(
        create_raw_df(spark, APP_EVENTS, events), with_latest_device=True
    )
    assert collect_rows(
        activity_df, "last_device_type_norm", "latest_device_type_norm"
    ) == [("web", "tv")]


def test_incremental_merge_matches_full_rebuild(lake):
    early_events = [
        app(ts, landed="2026-01-26T12") for ts in ("2026-01-25", "2026-01-26", None)
    ]
    late_events = [
        app("2026-01-26T08:00", event_type="complete", device_type="Web"),
        app(),
        app(None),
        app(user_id=None),
    ]
    append_raw_rows(lake, APP_EVENTS, early_events + late_events)
    table = lake.curated(curate.MERGED_USER_TITLE)

    curate.merge_ingest_dates(lake, 1, DAY_BEFORE, DAY_BEFORE)
    unaffected_files = list_data_files(table, "event_date=2026-01-25")
    curate.merge_ingest_dates(lake, 2, DAY, DAY)
    merged_df = curate.merge_ingest_dates(lake, 1, DAY_BEFORE, DAY_BEFORE)

    assert bag_of(merged_df.drop("last_delivery")) == bag_of(
        curate.daily_user_title(lake)
    )
    assert bag_of(merged_df, "last_delivery") == {(1,): 1, (2,): 4}
    assert list_data_files(table, "event_date=2026-01-25") == unaffected_files


def test_incremental_run_processes_only_new_files(lake):
    append_raw_rows(lake, PLAYER_EVENTS, [player("2026-01-26"), player(None)])
    first_run = incremental.process_new_files(lake)
    append_raw_rows(lake, PLAYER_EVENTS, [player("2026-01-26"), player()])
    second_run = incremental.process_new_files(lake)
    remove_last_commit(lake.checkpoint(incremental.INCREMENTAL_EVENTS))
    replayed_run = incremental.process_new_files(lake)

    assert bag_of(first_run) == to_multiset((DAY_BEFORE, 1, 1), (None, 1, 1))
    assert bag_of(second_run) == to_multiset((DAY_BEFORE, 1, 2), (DAY, 1, 1))
    assert collect_rows(replayed_run) == []
    assert lake.processed(incremental.INCREMENTAL_EVENTS).read().count() == 4


def test_incremental_run_recovers_from_crash_before_commit_without_duplicates(lake):
    append_raw_rows(lake, PLAYER_EVENTS, [player()])
    incremental.process_new_files(lake)
    append_raw_rows(lake, PLAYER_EVENTS, [player(), player(None)])
    with crash_at(rewrite, "insert", after=True), pytest.raises(
        StreamingQueryException
    ):
        incremental.process_new_files(lake)

    assert bag_of(incremental.process_new_files(lake)) == to_multiset(
        (DAY, 1, 2), (None, 1, 1)
    )
    compaction_report = maintenance.compact(lake, incremental.INCREMENTAL_EVENTS)
    assert bag_of(compaction_report) == to_multiset((DAY, 2, 2, 1), (None, 1, 1, 1))


def test_copy_job_copies_new_input_once_regardless_of_quality_outcome(
    spark, lake, tmp_path
):
    ruleset = [rules.RowRule("timed", col("event_ts").isNotNull())]
    output_path = str(tmp_path / "copy")
    for rows in ([player(), player()], [player(None)], None):
        if rows:
            append_raw_rows(lake, PLAYER_EVENTS, rows)
        copied_df = incremental.checked_copy(
            spark, "nightly", lake.database, PLAYER_EVENTS, output_path, ruleset
        )
        assert bag_of(copied_df) == bag_of(lake.raw(PLAYER_EVENTS).read())

    quality_results = bag_of(
        spark.read.parquet(f"{output_path}/_quality"),
        "context",
        "passed",
        "failed",
        "outcome",
    )
    assert quality_results == to_multiset(
        ("nightly", 2, 0, "Passed"), ("nightly", 0, 1, "Failed")
    )
    assert list_tables(spark, lake.database) == [PLAYER_EVENTS]


def test_copy_job_succeeds_when_publishing_quality_results_fails(spark, lake, tmp_path):
    append_raw_rows(lake, PLAYER_EVENTS, [player()])
    with crash_at(rules, "write_parquet"):
        copied_df = incremental.checked_copy(
            spark, "nightly", lake.database, PLAYER_EVENTS, str(tmp_path / "copy")
        )
    assert copied_df.count() == 1


def test_end_to_end_pipeline_resumes_between_stages_without_data_loss(lake):
    start_event = {
        "user_id": 7,
        "event_type": "PLAY_START",
        "event_ts": epoch_seconds("2026-01-27T09:00"),
    }
    append_raw_rows(lake, STREAM_RECORDS, [record(start_event), record("ping")])
    with crash_at(end_to_end, "start_normalizing"), pytest.raises(SimulatedCrash):
        end_to_end.log_to_report(lake)
    append_raw_rows(
        lake,
        STREAM_RECORDS,
        [record(start_event, "2026-01-28T01:00"), record({}), record("")],
    )

    for _ in range(2):
        assert bag_of(end_to_end.log_to_report(lake)) == to_multiset(
            (DAY, "play", 2), (None, None, 1)
        )
    assert bag_of(
        ingested_dead_letters(lake, NORMALIZED_RECORDS), "data"
    ) == to_multiset(("ping",), ("",))
    landed_df = lake.raw(LANDED_RECORDS).read().filter(col("ingest_day") == 28)
    assert collect_rows(landed_df, "user_id", "ingest_hour") == [("7", 1)]


def test_schema_evolution_adds_columns_without_rewrite_or_data_loss(spark, lake):
    table = lake.processed(schema_drift.EVOLVING_EVENTS)
    first_batch = create_raw_df(
        spark, STREAM_RECORDS, [record({"speed": 1}), record("ping")]
    )
    second_batch = create_raw_df(
        spark,
        STREAM_RECORDS,
        [record({"speed": 1.5, "autoplay": True, "Speed": "other field"})],
    )

    assert "autoplay" not in schema_drift.append_evolving(lake, first_batch, 1).columns
    initial_files = list_data_files(table)
    schema_drift.append_evolving(lake, second_batch, 2)
    stored_df = schema_drift.append_evolving(lake, second_batch, 2)

    assert initial_files < list_data_files(table)
    assert (
        dict(stored_df.dtypes).items()
        >= {"speed": "bigint", "autoplay": "boolean"}.items()
    )
    original_values = [
        schema_drift.original_field_value(stored_df, name).cast("string")
        for name in ("speed", "Speed")
    ]
    assert bag_of(stored_df, "autoplay", *original_values) == to_multiset(
        (None, "1", None), (True, "1.5", "other field")
    )


def test_fixed_schema_load_preserves_schema_and_logs_unknown_fields(lake):
    records = [
        record({"user_id": 7, "event_ts": "5", "new": None}, sequence_number=2),
        record({"new": 1}),
    ]
    append_raw_rows(lake, STREAM_RECORDS, records)
    for _ in range(2):
        assert collect_rows(schema_drift.load_fixed_schema(lake)) == [
            (DAY, "new", 2, 2)
        ]
    stored_df = lake.processed(schema_drift.FIXED_EVENTS).read()
    assert stored_df.columns == [*schema_drift.FIXED_SCHEMA.names, "arrival_date"]
    assert bag_of(stored_df, "user_id", "event_ts") == to_multiset(
        ("7", 5), (None, None)
    )


def test_sql_file_runs_in_lake_database_and_overwrites_previous_result(
    spark, lake, tmp_path
):
    append_raw_rows(lake, PLAYER_EVENTS, [player(), player(), player(country="US")])
    sql_path = tmp_path / "report.sql"
    sql_path.write_text(
        "-- All events; none left out.\nSELECT count(*) FROM playback_events; -- done\n"
    )
    assert collect_rows(sql_file.run_sql_file(lake, str(sql_path), "report")) == [(3,)]

    sql_path.write_text(
        f'SELECT country FROM "{lake.database}"."playback_events" GROUP BY 1 ORDER BY count(*) LIMIT 1'
    )
    sql_file.run_sql_file(lake, str(sql_path), "report")
    assert collect_rows(lake.report("report").read()) == [("US",)]
    assert spark.catalog.currentDatabase() == "default"


def test_report_sql_cannot_drop_or_overwrite_source_table(lake):
    raw_table = append_raw_rows(lake, PLAYER_EVENTS, [player()])
    with pytest.raises(ParseException):
        sql_file.run_sql(lake, "DROP TABLE playback_events", "report")
    with pytest.raises(ValueError, match="no stored report"):
        sql_file.run_sql(lake, "SELECT 1 AS one", PLAYER_EVENTS)
    assert raw_table.read().count() == 1


def test_failed_report_preserves_previous_result(lake):
    append_raw_rows(lake, PLAYER_EVENTS, [player()])
    sql_file.run_sql(lake, "SELECT user_id FROM playback_events", "report")
    for failing_expr in (
        "user_id div playback_position_sec AS user_id",
        "1 / playback_position_sec AS other",
    ):
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            sql_file.run_sql(
                lake, f"SELECT {failing_expr} FROM playback_events", "report"
            )
    assert collect_rows(lake.report("report").read()) == [(7,)]


def test_event_types_unusable_as_partition_values_round_trip(lake):
    event_types = [
        "क" * 90,
        "क" * 91,
        "/" * 80,
        "/" * 81,
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    append_raw_rows(
        lake, PLAYER_EVENTS, [player(event_type=name) for name in event_types]
    )
    assert bag_of(process.partition_by_type(lake), "event_type") == to_multiset(
        *zip(event_types)
    )


def test_record_with_thousands_of_keys_loads_without_data_loss(spark, lake):
    wide_payload = {f"k{n}": n for n in range(2_001)}
    stored_df = schema_drift.append_evolving(
        lake, create_raw_df(spark, STREAM_RECORDS, [record(wide_payload)]), 1
    )
    (row,) = stored_df.drop("sequence_number", "delivery_no").toArrow().to_pylist()
    assert {
        name: int(value) for name, value in row.pop("rescued_fields")
    } | row == wide_payload


def test_incremental_aggregate_matches_full_rebuild_after_late_files_and_crash(lake):
    table = lake.curated(incremental.INCREMENTAL_USER_TITLE)
    append_raw_rows(lake, APP_EVENTS, [app("2026-01-26"), app(), app(None)])
    assert incremental.aggregate_new_files(lake).count() == 3
    unaffected_files = list_data_files(table, f"event_date={DAY_BEFORE}")
    append_raw_rows(lake, APP_EVENTS, [app(event_type="complete")])
    with crash_at(rewrite, "insert", after=True), pytest.raises(
        StreamingQueryException
    ):
        incremental.aggregate_new_files(lake)

    assert collect_rows(
        incremental.aggregate_new_files(lake), "event_date", "event_count"
    ) == [(DAY, 2)]
    files = list_data_files(table)
    assert (
        incremental.aggregate_new_files(lake).isEmpty()
        and unaffected_files < list_data_files(table) == files
    )
    rebuilt_df = curate.daily_user_title(lake)
    assert bag_of(table.read(), *rebuilt_df.columns) == bag_of(rebuilt_df)


def test_incremental_enrichment_processes_only_new_files(lake):
    for expected in ((DAY, 1, 1), (DAY, 1, 2)):
        append_raw_rows(lake, APP_EVENTS, [app()])
        assert collect_rows(incremental.enrich_new_files(lake)) == [expected]
