"""Test that a small micro-batch needs little I/O, regardless of the size of the date partition it updates."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from tests.builders import app, list_data_files, append_raw_rows, epoch_seconds, player
from tests.compare import bag_of, collect_rows
from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS, RAW_SCHEMAS
from viewlake.functions.time import format_iso_timestamp
from viewlake.jobs import STREAMS
from viewlake.sources.streams import stream_table
from viewlake.streaming import dedupe, resume, search_to_play, sessions
from viewlake.tables.writer import write_table

ROWS_PER_DAY = 432_000


def generate_full_day_events(spark: SparkSession, source: str) -> DataFrame:
    """Generate five events per second for one day, each from a distinct user. App events are searches."""
    row_id = col("id")
    event_ts = epoch_seconds("2026-01-27") + floor(col("id") / 5)
    if source == PLAYER_EVENTS:
        template, overrides = player(), {"user_id": row_id, "event_ts": event_ts}
    else:
        template, id_str = app(event_type="search"), row_id.cast("string")
        overrides = {
            "user_id": id_str,
            "event_id": id_str,
            "event_timestamp": format_iso_timestamp(timestamp_seconds(event_ts)),
        }
    values = {
        field: overrides.get(field.name, lit(template.get(field.name)))
        for field in RAW_SCHEMAS[source]
    }
    columns = [
        value.cast(field.dataType).alias(field.name) for field, value in values.items()
    ]
    return spark.range(ROWS_PER_DAY).select(columns)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Count the rows read from and written to files by all tasks run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    totals = {"read": 0, "written": 0}
    first_stage_id = sc.dagScheduler().nextStageId()
    yield totals
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        totals["read"] += stage.inputRecords()
        totals["written"] += stage.outputRecords()


_DUPLICATE_EVENT = app(
    "2026-01-27T00:00:01.000000+00:00",
    event_id="7",
    user_id="7",
    event_type="search",
    partition_key="user_7",
)
_NEW_EVENT = _DUPLICATE_EVENT | {
    "event_id": "new",
    "event_timestamp": "2026-01-27T23:59",
}

# Stream name -> (source, storage table, late rows, result table, SQL expression, expected value for user 7).
_CASES = {
    "dedupe": (
        APP_EVENTS,
        dedupe.UNIQUE_EVENTS,
        [_DUPLICATE_EVENT, _NEW_EVENT],
        dedupe.UNIQUE_EVENTS,
        "count(*)",
        2,
    ),
    "search_to_play": (
        APP_EVENTS,
        search_to_play.STORED_MATCHES,
        [app("2026-01-27T00:01", user_id="7", event_id="late")],
        search_to_play.SEARCH_MATCHES,
        "play_event_id",
        "late",
    ),
    "sessions": (
        PLAYER_EVENTS,
        sessions.STORED_SESSIONS,
        [player("2026-01-27T00:01")],
        sessions.SESSIONS,
        "events",
        2,
    ),
    "resume_positions": (
        PLAYER_EVENTS,
        resume.STORED_POSITIONS,
        [player(playback_position_sec=9)],
        resume.RESUME_POSITIONS,
        "playback_position_sec",
        9,
    ),
}


@pytest.mark.parametrize("name", _CASES)
def test_small_batch_avoids_full_scan_and_rewrite_of_large_partition(spark, lake, name):
    source, storage_table, late_rows, result_table, result_expr, expected = _CASES[name]
    write_table(
        generate_full_day_events(spark, source), lake.raw(source), partition_by=()
    )
    STREAMS[name](lake, stream_table(lake.raw(source))).awaitTermination()
    files_before = list_data_files(lake.table(storage_table))

    with rows_moved(spark) as metrics:
        STREAMS[name](
            lake, stream_table(append_raw_rows(lake, source, late_rows))
        ).awaitTermination()

    assert 0 < metrics["written"] < 20 and metrics["read"] < ROWS_PER_DAY / 10
    assert files_before < list_data_files(lake.table(storage_table))
    assert collect_rows(
        lake.table(result_table).read().filter("user_id = '7'").selectExpr(result_expr)
    ) == [(expected,)]


@pytest.mark.parametrize(
    ("name", "store"),
    [
        ("dedupe", dedupe.UNIQUE_EVENTS),
        ("recent_dedupe", dedupe.RECENTLY_UNIQUE_EVENTS),
    ],
)
def test_dedupe_skips_duplicate_lookup_for_new_dates(spark, lake, name, store):
    def count_batch_scans(day: str) -> float:
        rows = [app(f"{day}T10:00", f"{day}T10", user_id=day) for _ in range(100)]
        with rows_moved(spark) as metrics:
            STREAMS[name](
                lake, stream_table(append_raw_rows(lake, APP_EVENTS, rows))
            ).awaitTermination()
        return metrics["read"] / len(rows)

    # The source and staged copy are each scanned once. Once the table has partitions, the batch's timestamps are too.
    assert count_batch_scans("2026-01-20") == 2
    assert count_batch_scans("2026-01-27") == 3
    assert bag_of(lake.streamed(store).read(), "user_id") == {
        ("2026-01-20",): 100,
        ("2026-01-27",): 100,
    }
