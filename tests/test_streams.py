"""Stream behavior with late data, multiple batches, restarts and batch replays."""

import random
import time
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    app,
    list_data_files,
    append_raw_rows,
    utc_datetime,
    player,
    record,
)
from tests.compare import (
    assert_matches_sql,
    to_multiset,
    bag_of,
    connect_duckdb,
    collect_rows,
)
from tests.stops import remove_last_commit
from viewlake import Lake
from viewlake.crosscheck import load_expected_sql
from viewlake.events.model import APP_EVENTS, STREAM_RECORDS, PLAYER_EVENTS, TITLES
from viewlake.jobs import STREAMS
from viewlake.sources.datasets import register
from viewlake.sources.streams import stream_table
from viewlake.streaming import (
    counts,
    dedupe,
    ingest,
    landing,
    resume,
    search_to_play,
    sessions,
)

# Source and target table for each stream.
_TABLES = {
    "ingest": (STREAM_RECORDS, ingest.TYPED_RECORDS),
    "land_raw": (STREAM_RECORDS, landing.LANDED_RECORDS),
    "quality_alerts": (STREAM_RECORDS, counts.LOG_QUALITY),
    "shard_throughput": (STREAM_RECORDS, counts.SHARD_THROUGHPUT),
    "dedupe": (APP_EVENTS, dedupe.UNIQUE_EVENTS),
    "search_to_play": (APP_EVENTS, search_to_play.SEARCH_MATCHES),
    "daily_volume": (PLAYER_EVENTS, counts.DAILY_VOLUME),
    "genre_plays": (PLAYER_EVENTS, counts.GENRE_PLAYS),
    "trending_titles": (PLAYER_EVENTS, counts.TITLE_TRENDS),
    "sessions": (PLAYER_EVENTS, sessions.SESSIONS),
    "resume_positions": (PLAYER_EVENTS, resume.RESUME_POSITIONS),
}
_READERS = {
    "ingest": ingest.ingested_events,
    "land_raw": landing.landed_lines,
    "resume_positions": resume.current_positions,
    "trending_titles": lambda lake: lake.streamed(counts.TITLE_TRENDS)
    .read()
    .filter("trend_rank <= 5"),
}


def append_and_run_stream(
    lake, start, source: str, rows: list[dict], **options
) -> None:
    """Append rows to the source table, then restart the stream and run it to completion."""
    start(
        lake, stream_table(append_raw_rows(lake, source, rows)), **options
    ).awaitTermination()


@pytest.mark.parametrize("name", _TABLES)
def test_results_are_unaffected_by_row_order_restarts_and_replays(
    side_by_side, odd_tables, name
):
    side_by_side(partial(check_in_three_shuffled_batches, odd_tables=odd_tables))


@pytest.mark.parametrize("name", ["search_to_play", "sessions", "resume_positions"])
def test_unmerged_updates_produce_same_results(side_by_side, odd_tables, name):
    side_by_side(
        partial(check_in_three_shuffled_batches, odd_tables=odd_tables, merge_share=100)
    )


def check_in_three_shuffled_batches(spark, name, odd_tables, **options):
    lake = Lake.scratch(spark)
    source, target = _TABLES[name]
    register(lake, str(odd_tables), TITLES)
    rows = pq.read_table(odd_tables / f"{source}.parquet").to_pylist()
    random.Random(name).shuffle(rows)

    append_and_run_stream(lake, STREAMS[name], source, rows[0::3], **options)
    append_and_run_stream(lake, STREAMS[name], source, rows[1::3], **options)
    remove_last_commit(lake.checkpoint(target))
    append_and_run_stream(lake, STREAMS[name], source, rows[2::3], **options)

    sql = load_expected_sql("streaming", f"stream_{name}")
    with connect_duckdb(odd_tables) as connection:
        columns = [row[0] for row in connection.execute(f"DESCRIBE {sql}").fetchall()]
    result_df = (
        _READERS[name](lake) if name in _READERS else lake.streamed(target).read()
    )
    assert_matches_sql(result_df.select(columns), sql, odd_tables)


def test_late_event_merges_sessions_across_date_partitions(lake):
    table = lake.streamed(sessions.STORED_SESSIONS)
    initial_events = [
        player("2026-01-20T12:00"),
        player("2026-01-26T23:40"),
        player("2026-01-27T00:30"),
    ]
    append_and_run_stream(lake, sessions.start_sessions, PLAYER_EVENTS, initial_events)
    assert table.read().count() == 3
    unaffected_files = list_data_files(table, "end_date=2026-01-20")

    append_and_run_stream(
        lake,
        sessions.start_sessions,
        PLAYER_EVENTS,
        [player("2026-01-27T00:05", event_type="SEEK")],
    )
    assert bag_of(
        table.read(), "session_start", "session_end", "events", "plays"
    ) == to_multiset(
        (utc_datetime("2026-01-20T12:00"), utc_datetime("2026-01-20T12:00"), 1, 1),
        (utc_datetime("2026-01-26T23:40"), utc_datetime("2026-01-27T00:30"), 3, 2),
    )
    assert list_data_files(
        table, "end_date=2026-01-20"
    ) == unaffected_files and not list_data_files(table, "end_date=2026-01-26")


def test_search_is_rematched_when_earlier_play_arrives_late(lake):
    def run_and_get_matches(*rows: dict) -> list[tuple]:
        append_and_run_stream(
            lake, search_to_play.start_search_to_play, APP_EVENTS, list(rows)
        )
        return collect_rows(
            lake.streamed(search_to_play.SEARCH_MATCHES).read(), "play_event_id"
        )

    search = app("2026-01-26T23:55", event_type="search")
    assert run_and_get_matches(
        search, app("2026-01-26T23:55"), app("2026-01-27T00:05:00.000001")
    ) == [(None,)]
    assert run_and_get_matches(app("2026-01-27T00:05", event_id="just in reach")) == [
        ("just in reach",)
    ]
    assert run_and_get_matches(
        search, *[app("2026-01-26T23:56", event_id=event_id) for event_id in "ba"]
    ) == [("a",)]


def test_position_updates_are_visible_immediately_but_merged_only_at_threshold(lake):
    table = lake.streamed(resume.STORED_POSITIONS)

    def run_and_get_positions(*rows: dict):
        append_and_run_stream(
            lake,
            resume.start_resume_positions,
            PLAYER_EVENTS,
            list(rows),
            merge_share=0.3,
        )
        return bag_of(resume.current_positions(lake), "playback_position_sec")

    assert run_and_get_positions(*[player(user_id=user) for user in range(10)]) == {
        (0,): 10
    }
    initial_files = list_data_files(table)
    older = player("2026-01-26", user_id=1, playback_position_sec=9)
    newer = player(playback_position_sec=5)
    assert (
        run_and_get_positions(older, newer) == {(0,): 9, (5,): 1}
        and list_data_files(table) > initial_files
    )
    assert (
        run_and_get_positions(player(user_id=10))
        == {(0,): 10, (5,): 1}
        == bag_of(table.read(), "playback_position_sec")
    )
    assert table.read().filter("load_id IS NOT NULL").isEmpty()


def test_buffer_size_limits_each_flush(lake):
    for hour in ("10", "11", "12"):
        append_raw_rows(
            lake, STREAM_RECORDS, [record("a\r\nb", f"2026-01-27T{hour}:59:59")]
        )
    query = landing.land_log(lake, buffer_bytes=1)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert bag_of(
        landing.landed_lines(lake), "ingest_hour", "line_text"
    ) == to_multiset(*[(h, "a  b") for h in (10, 11, 12)])


def test_non_object_records_go_to_dead_letter_partition(lake):
    append_and_run_stream(
        lake,
        ingest.start_ingest,
        STREAM_RECORDS,
        [record({"user_id": 7}), record("ping", sequence_number=5)],
    )
    assert collect_rows(
        ingest.ingested_dead_letters(lake), "sequence_number", "data"
    ) == [(5, "ping")]
    assert list_data_files(lake.streamed(ingest.TYPED_RECORDS), "verdict=dead_letter")


def test_running_stream_updates_table_after_each_batch(lake):
    source = append_raw_rows(lake, PLAYER_EVENTS, [player()])
    query = counts.start_daily_volume(
        lake, stream_table(source), interval="200 milliseconds"
    )

    def wait_and_get_volume(num_batches: int) -> list[tuple]:
        while (
            query.isActive
            and sum(progress.numInputRows > 0 for progress in query.recentProgress)
            < num_batches
        ):
            time.sleep(0.1)
        return collect_rows(
            lake.streamed(counts.DAILY_VOLUME).read(),
            "event_date",
            "total_events",
            "plays",
        )

    try:
        assert wait_and_get_volume(1) == [(date(2026, 1, 27), 1, 1)]
        append_raw_rows(lake, PLAYER_EVENTS, [player(event_type="PAUSE")])
        assert wait_and_get_volume(2) == [(date(2026, 1, 27), 2, 1)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "times",
    [[None, "", "soon"], ["0001-01-01", "0999-12-31", "1582-10-10", "9999-12-31"]],
    ids=["undated", "far off"],
)
def test_dedupe_removes_duplicates_when_all_dates_are_invalid_or_extreme(lake, times):
    events = [
        app(timestamp, event_id="same", user_id=user)
        for timestamp in times
        for user in (None, "")
    ]
    append_and_run_stream(lake, dedupe.start_dedupe, APP_EVENTS, [])
    append_and_run_stream(lake, dedupe.start_dedupe, APP_EVENTS, events * 2)
    remove_last_commit(lake.checkpoint(dedupe.UNIQUE_EVENTS))
    append_and_run_stream(lake, dedupe.start_dedupe, APP_EVENTS, events)
    deduped_rows = bag_of(
        lake.streamed(dedupe.UNIQUE_EVENTS).read(), "event_timestamp", "user_id"
    )
    assert deduped_rows == to_multiset(
        *[(event["event_timestamp"], event["user_id"]) for event in events]
    )


def test_dedupe_recovers_unregistered_partitions_after_first_batch_crash(lake):
    table = lake.streamed(dedupe.UNIQUE_EVENTS)
    append_and_run_stream(
        lake,
        dedupe.start_dedupe,
        APP_EVENTS,
        [app(event_id="a"), app(None, event_id="b")],
    )
    table.drop_partitions(table.partitions())
    remove_last_commit(lake.checkpoint(table.name))
    append_and_run_stream(lake, dedupe.start_dedupe, APP_EVENTS, [app(event_id="c")])
    assert bag_of(table.read(), "event_id") == to_multiset(("a",), ("b",), ("c",))


def test_recent_dedupe_keeps_state_across_restart_despite_client_clock_skew(lake):
    event = app(event_id="a")
    future_event = app("2031-01-01", event_id="b")
    append_and_run_stream(
        lake, dedupe.start_recent_dedupe, APP_EVENTS, [event, event, future_event]
    )
    append_and_run_stream(
        lake,
        dedupe.start_recent_dedupe,
        APP_EVENTS,
        [event | {"ingest_hour": 20}, app(None, event_id="c")],
    )
    table = lake.streamed(dedupe.RECENTLY_UNIQUE_EVENTS)
    assert bag_of(table.read(), "event_id") == to_multiset(("a",), ("b",), ("c",))


def test_recent_dedupe_expires_state_without_dropping_late_rows(lake):
    event = app(event_id="a")
    for batch in (
        [event],
        [event | {"ingest_day": 28, "ingest_hour": 9}],
        [event | {"ingest_day": 28}],
    ):
        append_and_run_stream(lake, dedupe.start_recent_dedupe, APP_EVENTS, batch)
    append_and_run_stream(
        lake,
        dedupe.start_recent_dedupe,
        APP_EVENTS,
        [app(landed="2025-01-01T00", event_id="behind")],
    )
    deduped_rows = bag_of(
        lake.streamed(dedupe.RECENTLY_UNIQUE_EVENTS).read(), "event_id", "ingest_date"
    )
    assert deduped_rows == to_multiset(
        ("a", date(2026, 1, 27)), ("a", date(2026, 1, 28)), ("behind", date(2025, 1, 1))
    )


def test_shard_throughput_counts_all_records_from_lagging_shard(lake):
    append_and_run_stream(
        lake,
        counts.start_shard_throughput,
        STREAM_RECORDS,
        [record("é", "2026-01-27T11:30")],
    )
    append_and_run_stream(
        lake,
        counts.start_shard_throughput,
        STREAM_RECORDS,
        [record("é", "2026-01-27T10:20", shard_id="shard-1")] * 5,
    )
    assert bag_of(
        lake.streamed(counts.SHARD_THROUGHPUT).read().drop("month")
    ) == to_multiset(
        (utc_datetime("2026-01-27T11:00"), "shard-0", 1, 2),
        (utc_datetime("2026-01-27T10:00"), "shard-1", 5, 10),
    )
