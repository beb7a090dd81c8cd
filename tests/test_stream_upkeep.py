"""Retention and compaction of streaming sink tables, and stream recovery afterwards."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    list_data_files,
    append_raw_rows,
    epoch_seconds,
    utc_datetime,
    local_path,
    record,
)
from tests.compare import to_multiset, bag_of
from tests.stops import SimulatedCrash, crash_at
from viewlake import storage
from viewlake.events.model import STREAM_RECORDS
from viewlake.plans.maintenance import purge_and_compact
from viewlake.plans.raw_upkeep import maintain_raw_zone
from viewlake.sources.streams import stream_table
from viewlake.streaming import ingest, landing
from viewlake.tables import rewrite

DAY = date(2026, 1, 27)
AS_OF = datetime(2026, 1, 27, 11, 30)


def hour_partition_path(day: int, hour: int) -> str:
    return f"ingest_year=2026/ingest_month=1/ingest_day={day}/ingest_hour={hour}"


def run_landing(lake, *lines: tuple[str, str]) -> None:
    append_raw_rows(
        lake,
        STREAM_RECORDS,
        [record(text, f"2026-01-{arrival_time}") for text, arrival_time in lines],
    )
    landing.land_log(lake).awaitTermination()


def simulate_partial_commit(lake, partition_path: str, *lines: tuple[str, str]) -> None:
    """Simulate a crash during the first batch's commit, leaving one hourly partition's file missing."""
    with crash_at(landing, "_append", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_landing(lake, *lines)
    table = lake.raw(landing.LANDED_RECORDS)
    (file,) = list_data_files(table, partition_path)
    (local_path(table.folder) / file).unlink()


def texts(df, column: str) -> list[str]:
    return sorted(text for (text,) in bag_of(df, column).elements())


def test_ingest_registers_partitions_and_resumes_after_purge_and_compaction(lake):
    def run_ingest(*batches: list[str | None]) -> None:
        for days in batches:
            append_raw_rows(
                lake,
                STREAM_RECORDS,
                [
                    record({"event_ts": day and epoch_seconds(day)}, "2026-01-26T10:00")
                    for day in days
                ],
            )
        ingest.start_ingest(
            lake, stream_table(lake.raw(STREAM_RECORDS))
        ).awaitTermination()

    def list_partition_dates() -> set[str | None]:
        return {partition["event_date"] for partition in table.partitions()}

    table = lake.table(ingest.TYPED_RECORDS)
    run_ingest(*[["2026-01-26", "2026-01-27", None]] * 4)
    assert (
        list_partition_dates() == {"2026-01-26", "2026-01-27", None}
        and len(list_data_files(table)) == 3
    )
    run_ingest(["2026-01-27"])

    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        purge_and_compact(lake, table.name, DAY)
    assert bag_of(purge_and_compact(lake, table.name, DAY)) == to_multiset(
        ("accepted", DAY, 5, 2, 1)
    )
    assert list_partition_dates() == {"2026-01-27"} and len(list_data_files(table)) == 1

    run_ingest(["2026-01-26", "2026-01-27"])
    assert bag_of(ingest.ingested_events(lake), "event_date") == {
        (date(2026, 1, 26),): 1,
        (DAY,): 6,
    }


def test_landing_writes_each_line_exactly_once_after_partial_commit(lake):
    simulate_partial_commit(
        lake, hour_partition_path(27, 11), ("a", "27T10:00"), ("b", "27T11:00")
    )
    run_landing(lake, ("c", "27T11:00"))
    assert texts(landing.landed_lines(lake), "line_text") == ["a", "b", "c"]
    assert bag_of(lake.raw(landing.LANDED_RECORDS).read(), "ingest_hour") == {
        (10,): 1,
        (11,): 2,
    }


def test_read_and_maintenance_between_crash_and_retry_create_no_duplicates(lake):
    # The line with a byte order mark is synthetic test data.
    lines = [
        ("\ufeffold", "26T09:00"),
        ("old", "26T09:00"),
        ("a", "27T10:00"),
        *[("a", "27T11:00")] * 2,
    ]
    simulate_partial_commit(lake, hour_partition_path(27, 11), *lines)
    assert landing.copy_landed_lines(lake).count() == 3
    maintain_raw_zone(lake, AS_OF, DAY)
    landing.land_log(lake).awaitTermination()
    for lines_df in (landing.landed_lines(lake), landing.copy_landed_lines(lake)):
        assert bag_of(lines_df, "ingest_hour") == {(9,): 2, (10,): 1, (11,): 2}


def test_batch_spanning_year_boundary_lands_without_file_listing(lake):
    append_raw_rows(
        lake,
        STREAM_RECORDS,
        [record("a", "2025-12-31T23:59"), record("b", "2026-01-01T00:00")],
    )
    with crash_at(storage, "matches"):
        landing.land_log(lake).awaitTermination()
    assert bag_of(
        lake.raw(landing.LANDED_RECORDS).read(), "ingest_year", "ingest_hour"
    ) == to_multiset((2025, 23), (2026, 0))


def test_raw_maintenance_does_not_disrupt_landing_or_existing_and_new_readers(lake):
    table = lake.raw(landing.LANDED_RECORDS)
    run_landing(
        lake,
        ("old", "26T23:59"),
        ("a", "27T10:00"),
        ("", "27T10:00"),
        ("open", "27T11:00"),
    )
    run_landing(lake, ("a", "27T10:59"), ("open", "27T11:10"))
    landing.copy_landed_lines(lake)
    current_hour_files = list_data_files(table, hour_partition_path(27, 11))

    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        maintain_raw_zone(lake, AS_OF, DAY)
    assert bag_of(maintain_raw_zone(lake, AS_OF, DAY)) == to_multiset(
        (utc_datetime("2026-01-27T10:00"), 0, 3, 1, 1)
    )
    table.recover_partitions()
    assert not list_data_files(table, hour_partition_path(26, 23)) and {
        part["ingest_day"] for part in table.partitions()
    } == {"27"}
    assert list_data_files(table, hour_partition_path(27, 11)) == current_hour_files

    run_landing(lake, ("late", "27T10:30"))
    retained_lines = ["", "a", "a", "late", "open", "open"]
    assert texts(landing.landed_lines(lake), "line_text") == retained_lines
    assert texts(landing.copy_landed_lines(lake), "data") == sorted(
        [*retained_lines, "old"]
    )
    assert (
        texts(landing.copy_landed_lines(lake, "new_reader"), "data") == retained_lines
    )


def test_raw_maintenance_waits_for_lagging_reader(lake):
    run_landing(lake, ("read", "26T09:00"))
    landing.copy_landed_lines(lake)
    for _ in range(2):
        run_landing(lake, ("unread", "26T10:00"), ("unread", "27T10:00"))

    def run_maintenance():
        return bag_of(
            maintain_raw_zone(lake, AS_OF, DAY),
            "lines_deleted",
            "lines_kept",
            "files_after",
        )

    assert run_maintenance() == to_multiset((1, 0, 0), (0, 2, 2), (0, 2, 2))
    assert landing.copy_landed_lines(lake).count() == 5
    assert run_maintenance() == to_multiset((2, 0, 0), (0, 2, 1))
