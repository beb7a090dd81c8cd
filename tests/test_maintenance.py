"""Tests for table maintenance jobs: affected files, idempotency and crash recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import array_join, col

from tests.builders import (
    list_data_files,
    append_raw_rows,
    epoch_seconds,
    player,
    create_raw_df,
)
from tests.compare import to_multiset, bag_of, collect_rows
from tests.stops import SimulatedCrash, crash_at
from viewlake.events.enrich import with_epoch_date
from viewlake.events.model import PLAYER_EVENTS
from viewlake.plans import maintenance
from viewlake.plans.process import PROCESSED_EVENTS, raw_to_processed
from viewlake.quality.verification import verify_processed
from viewlake.tables import rewrite
from viewlake.tables.catalog import DEFAULT_PARTITION, Table
from viewlake.tables.layout import as_is
from viewlake.tables.writer import BY_EVENT_DATE, write_parquet, write_table

DAY = date(2026, 1, 27)
DAY_BEFORE = date(2026, 1, 26)
NULL_DATE_PARTITION = f"event_date={DEFAULT_PARTITION}"


def processed(lake, rows) -> Table:
    append_raw_rows(lake, PLAYER_EVENTS, rows)
    raw_to_processed(lake)
    return lake.processed(PROCESSED_EVENTS)


def test_repair_registers_partitions_written_by_path(spark, lake):
    table = processed(lake, [player()])
    unregistered_df = with_epoch_date(
        create_raw_df(spark, PLAYER_EVENTS, [player(None), player(None)])
    )
    write_parquet(unregistered_df, table.location(), BY_EVENT_DATE, mode="append")
    files_before = list_data_files(table)
    assert table.read().count() == 1

    assert bag_of(maintenance.repair_partitions(lake)) == to_multiset(
        (f"event_date={DAY}", True, 1), (NULL_DATE_PARTITION, False, 2)
    )
    assert bag_of(maintenance.repair_partitions(lake)) == to_multiset(
        (f"event_date={DAY}", True, 1), (NULL_DATE_PARTITION, True, 2)
    )
    assert list_data_files(table) == files_before


def test_backfill_keeps_earliest_duplicate_and_rewrites_only_its_date_range(lake):
    duplicates = [
        player(landed="2026-02-01T00"),
        player(landed="2026-01-27T23"),
        player(landed="2026-01-28T05"),
    ]
    table = processed(lake, [*duplicates, player("2026-01-26"), player("2026-01-26")])
    out_of_range_files = list_data_files(table, f"event_date={DAY_BEFORE}")
    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        maintenance.backfill(lake, DAY, DAY)

    assert bag_of(maintenance.backfill(lake, DAY, DAY)) == to_multiset(
        (DAY, 1, 1), (DAY_BEFORE, 2, 2)
    )
    assert collect_rows(
        table.read().filter(col("event_date") == DAY), "ingest_day", "ingest_hour"
    ) == [(27, 23)]
    assert list_data_files(table, f"event_date={DAY_BEFORE}") == out_of_range_files


def test_backfill_drops_partition_without_raw_rows(spark, lake):
    table = processed(lake, [player()])
    write_table(
        with_epoch_date(create_raw_df(spark, PLAYER_EVENTS, [player("2026-01-26")])),
        table,
    )
    assert bag_of(maintenance.backfill(lake, DAY_BEFORE, DAY)) == to_multiset(
        (DAY, 1, 1), (DAY_BEFORE, 1, 0)
    )
    assert table.partitions() == [{"event_date": str(DAY)}]


def test_default_partition_repair_is_idempotent_after_crash_and_survives_backfill(lake):
    null_date_rows = [
        player(event_ts=epoch_seconds("2026-01-26T23:59:59") * 1000 + 999),
        player(None, raw_payload=f'{{"event_ts": "{epoch_seconds("2026-01-25")}"}}'),
        player(None),
        player(None),
    ]
    table = processed(lake, [player(), *null_date_rows])
    dated_files = list_data_files(table, f"event_date={DAY}")
    with crash_at(Table, "clear_partitions"), pytest.raises(SimulatedCrash):
        maintenance.repair_default_partition(lake)

    expected = to_multiset(
        (DAY_BEFORE, "milliseconds"),
        (date(2026, 1, 25), "payload"),
        (DAY, "ingest"),
        (DAY, "ingest"),
    )
    for _ in range(2):
        assert (
            bag_of(
                maintenance.repair_default_partition(lake), "event_date", "date_source"
            )
            == expected
        )
    assert dated_files < list_data_files(table) and not list_data_files(
        table, NULL_DATE_PARTITION
    )
    maintenance.backfill(lake, DAY_BEFORE, DAY)
    assert table.read().count() == 5


def fragmented_table(spark, lake) -> Table:
    """Return a table with two partitions of many small files and one single-file partition.

    The fragmented partitions hold 250 identical rows for one date and 40 rows with a null date.
    """
    table = lake.processed(PROCESSED_EVENTS)
    events_df = with_epoch_date(
        create_raw_df(spark, PLAYER_EVENTS, [player()] * 250 + [player(None)] * 40)
    )
    write_table(events_df.repartition(10), table, layout=as_is)
    write_table(
        with_epoch_date(create_raw_df(spark, PLAYER_EVENTS, [player("2026-01-26")])),
        table,
    )
    return table


def test_compaction_limits_rows_per_file_and_skips_compact_partitions(spark, lake):
    table = fragmented_table(spark, lake)
    rows_before = bag_of(table.read())
    compact_files = list_data_files(table, f"event_date={DAY_BEFORE}")
    report = {
        day: counts
        for day, *counts in collect_rows(
            maintenance.compact(lake, max_rows_per_file=100)
        )
    }

    assert report[None] == [40, 10, 1] and report[DAY_BEFORE] == [1, 1, 1]
    assert report[DAY][:2] == [250, 10] and 3 <= report[DAY][2] <= 6
    assert len(list_data_files(table)) == sum(
        file_count for _, _, file_count in report.values()
    )
    assert max(bag_of(table.read(), "_metadata.file_path").values()) <= 100
    assert (
        bag_of(table.read()) == rows_before
        and list_data_files(table, f"event_date={DAY_BEFORE}") == compact_files
    )


def test_compaction_recovers_all_rows_from_crash_after_deleting_small_files(
    spark, lake
):
    table = fragmented_table(spark, lake)
    rows_before = bag_of(table.read())
    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        maintenance.compact(lake)
    table.clear_partitions([{"event_date": str(DAY)}])

    assert bag_of(maintenance.compact(lake), "files_after") == {(1,): 3}
    assert bag_of(table.read()) == rows_before


def test_purge_removes_expired_partitions_from_storage_and_catalog(lake):
    retained_rows = [
        player("2026-01-02"),
        player("2031-01-01"),
        player(None, landed="2026-01-02T00"),
    ]
    table = processed(
        lake,
        [
            *retained_rows,
            player("2026-01-01T23:59:59"),
            player(None, landed="2026-01-01T23"),
        ],
    )
    retained_files = list_data_files(table, "event_date=2026-01-02")

    report = bag_of(maintenance.purge_expired(lake, date(2026, 2, 1)))
    assert report == to_multiset(
        (date(2026, 1, 1), 1, 0),
        (date(2026, 1, 2), 0, 1),
        (date(2031, 1, 1), 0, 1),
        (None, 1, 1),
    )
    assert (
        not list_data_files(table, "event_date=2026-01-01")
        and {"event_date": "2026-01-01"} not in table.partitions()
    )
    assert list_data_files(table, "event_date=2026-01-02") == retained_files
    assert bag_of(
        maintenance.purge_expired(lake, date(2026, 2, 1)), "rows_deleted"
    ) == {(0,): 3}


def test_maintenance_supports_two_partition_columns(spark, lake):
    expired_rows = [player("2025-01-01"), player(None, "2025-01-01T00")]
    events = [*expired_rows, player(event_type="A+/É"), player(None, event_type=None)]
    table = lake.processed("by_type")
    for _ in range(2):
        events_df = with_epoch_date(create_raw_df(spark, PLAYER_EVENTS, events))
        write_table(events_df, table, ["event_date", "event_type"], mode="append")

    report_df = maintenance.purge_expired(lake, DAY, table_name=table.name)
    assert bag_of(report_df) == to_multiset(
        (DAY, 0, 2), (date(2025, 1, 1), 2, 0), (None, 2, 2)
    )
    assert bag_of(maintenance.compact(lake, table.name)) == to_multiset(
        (DAY, "A+/É", 2, 2, 1), (None, None, 2, 2, 1)
    )
    assert bag_of(maintenance.repair_partitions(lake, table.name)) == to_multiset(
        (f"event_date={DAY}/event_type=A+%2FÉ", True, 2),
        (f"{NULL_DATE_PARTITION}/event_type={DEFAULT_PARTITION}", True, 2),
    )


def test_purge_accepts_external_tables_only_inside_the_lake(spark, lake, tmp_path):
    inside = lake.curated("inside")
    outside = Table(spark, lake.database, "elsewhere", str(tmp_path / "elsewhere"))
    for table in (inside, outside):
        write_table(
            with_epoch_date(create_raw_df(spark, PLAYER_EVENTS, [player()])), table
        )
    assert collect_rows(
        maintenance.purge_expired(lake, date(2030, 1, 1), table_name="inside")
    ) == [(DAY, 1, 0)]
    with pytest.raises(ValueError, match="external"):
        maintenance.purge_expired(lake, date(2030, 1, 1), table_name="elsewhere")
    assert list_data_files(outside) and not list_data_files(inside)


def test_verification_detects_changed_and_missing_rows(spark, lake):
    table = processed(
        lake, [player(), player("2026-01-26", country=None), player(None)]
    )
    swapped_row = player("2026-01-26", device_type=None, country="tv")
    write_table(
        with_epoch_date(create_raw_df(spark, PLAYER_EVENTS, [swapped_row])), table
    )
    table.clear_partitions([{"event_date": None}])
    assert bag_of(verify_processed(lake)) == to_multiset(
        (DAY, 1, 1, True), (DAY_BEFORE, 1, 1, False), (None, 1, 0, False)
    )


def test_reprocessing_after_repair_preserves_input_row_count(lake):
    table = processed(
        lake, [player(), player(None), player(None, landed="2026-01-20T10")]
    )
    counts_before = bag_of(table.read(), "event_date")
    maintenance.repair_default_partition(lake)
    assert (
        bag_of(raw_to_processed(lake), "event_date")
        == counts_before
        == {(DAY,): 1, (None,): 2}
    )


def test_verification_passes_after_repair_and_backfill(lake):
    processed(
        lake,
        [
            player(),
            player(landed="2026-01-28T01"),
            player(None),
            player(None, landed="2026-01-20T10"),
        ],
    )
    maintenance.repair_default_partition(lake)
    assert bag_of(verify_processed(lake)) == to_multiset(
        (DAY, 2, 2, True), (None, 2, 2, True)
    )
    maintenance.backfill(lake, DAY, DAY)
    assert bag_of(verify_processed(lake)) == to_multiset(
        (DAY, 2, 1, True), (None, 2, 2, True)
    )
    append_raw_rows(lake, PLAYER_EVENTS, [player(user_id=8)])
    assert (DAY, 3, 1, False) in bag_of(verify_processed(lake))


def test_reprocess_from_payload_recovers_from_crash_and_is_idempotent(lake):
    payloads = [
        '{"bitrate_kbps": "800", "errors": ["a", 1, {"x": 1, "x": 2}, "a"]}',
        '{"bitrate_kbps": 1.5}',
        None,
    ]
    null_date_row = player(None, raw_payload='{"errors": []}')
    table = processed(
        lake, [*[player(raw_payload=payload) for payload in payloads], null_date_row]
    )
    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        maintenance.reprocess_from_payload(lake)
    actual = bag_of(
        maintenance.reprocess_from_payload(lake),
        "event_date",
        "bitrate_kbps",
        array_join("errors", "+"),
    )
    assert actual == to_multiset(
        (DAY, 800, "a+a"), (DAY, None, None), (DAY, None, None), (None, None, "")
    )
    files_before = list_data_files(table)
    maintenance.reprocess_from_payload(lake)
    assert list_data_files(table) == files_before
