"""Test data quality rules, the quality gate and dead-letter handling. The corrupt records are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.builders import app, append_raw_rows, player, create_raw_df, record
from tests.compare import to_multiset, bag_of, collect_rows
from tests.stops import SimulatedCrash, crash_at
from viewlake.events.model import (
    ACCEPTED,
    APP_EVENTS,
    DEAD_LETTER,
    STREAM_RECORDS,
    PLAYER_EVENTS,
)
from viewlake.events.shape import enforce_shape
from viewlake.operators.json_records import with_json_fields
from viewlake.quality import checks, dead_letters, gate, monitoring, rules
from viewlake.quality.rulesets import HAS_COLUMNS, has_column
from viewlake.tables.rewrite import PartitionRewriter

DAY = date(2026, 1, 27)
DAY_BEFORE = date(2026, 1, 26)


def test_rule_passes_at_exact_threshold_and_counts_null_as_failure(spark):
    events = create_raw_df(
        spark,
        APP_EVENTS,
        [app()] * 97 + [app(country=None)] + [app(device_type="car")] * 2,
    )
    ruleset = [
        rules.RowRule("german", col("country") == "DE"),
        rules.RowRule("on.tv", col("device_type") == "tv"),
        HAS_COLUMNS,
        has_column("bitrate"),
    ]
    assert collect_rows(rules.evaluate(events, ruleset, max_failed_share=0.01)) == [
        ("german", 99, 1, "Passed"),
        ("on.tv", 98, 2, "Failed"),
        ("has_columns", 1, 0, "Passed"),
        ("has_bitrate", 0, 1, "Failed"),
    ]


def test_results_are_appended_to_history_even_when_job_fails(lake):
    append_raw_rows(
        lake, APP_EVENTS, [app(), app(country="XX", landed="2026-01-26T23")]
    )
    checks.check_quality(lake, since=DAY, on_failure="fail")
    with pytest.raises(rules.QualityError, match="country_known"):
        checks.check_quality(lake, on_failure="fail")

    history = lake.quality(checks.HISTORY).read()
    assert sorted(bag_of(history, "evaluated_at").values()) == [7, 7]
    assert bag_of(history, "context") == {(APP_EVENTS,): 14}


def test_failure_to_publish_results_does_not_fail_check(lake):
    append_raw_rows(lake, APP_EVENTS, [app(), app(user_id=None)])
    with crash_at(rules, "write_table"):
        assert checks.check_quality(lake, on_failure="quarantine").count() == 7
    assert collect_rows(lake.quality(checks.FAILED_ROWS).read(), "failed_rules") == [
        ("key_matches,user_present",)
    ]


def test_quality_gate_can_quarantine_publish_and_retract_delivery(lake):
    passing_rows = [app("2026-01-26", "2026-01-26T10")] * 19 + [
        app(None, "2026-01-26T10")
    ]
    failing_rows = [app("2026-01-26"), app(title_id=None)]
    append_raw_rows(lake, APP_EVENTS, passing_rows + failing_rows)
    published = lake.processed(gate.PUBLISHED_EVENTS)
    quarantined = lake.processed(gate.QUARANTINED_EVENTS)

    expected_strict = to_multiset(
        (DAY_BEFORE, 20, 1, "published", 19, 1), (DAY, 2, 1, "held", 0, 2)
    )
    assert bag_of(gate.gated_publish(lake)) == expected_strict
    assert bag_of(quarantined.read(), "reason") == to_multiset(
        ("time_readable",), ("title_present",), ("delivery_held",)
    )

    assert collect_rows(gate.gated_publish(lake, since=DAY, max_bad_share=0.5)) == [
        (DAY, 2, 1, "published", 1, 1)
    ]
    assert bag_of(published.read(), "event_date") == {(DAY_BEFORE,): 20}
    assert bag_of(gate.gated_publish(lake)) == expected_strict


def test_replay_recovers_complete_events_exactly_once_after_crash(lake):
    event = {"user_id": 7, "event_ts": 5, "nested": {"errors": ["é"]}}
    payloads = [
        json.dumps(event),
        json.dumps([event, 1, event]),
        json.dumps(json.dumps(event)),
        "[1]",
        "{}",
    ]
    append_raw_rows(lake, STREAM_RECORDS, map(record, payloads))
    assert dead_letters.split_log(lake).count() == 4
    with crash_at(PartitionRewriter, "replace"), pytest.raises(SimulatedCrash):
        dead_letters.replay(lake)

    for _ in range(2):
        recovered = dead_letters.replay(lake)
        assert bag_of(recovered, "wrapping", "item_no") == to_multiset(
            ("array", 1), ("array", 3), ("string", 1)
        )
    stored = collect_rows(
        lake.quality(dead_letters.CLASSIFIED_RECORDS).read(), "verdict", "data"
    )
    assert [json.loads(data) for verdict, data in stored if verdict == ACCEPTED] == [
        event
    ] * 4
    assert {data for verdict, data in stored if verdict == DEAD_LETTER} == {"[1]", "{}"}


def test_audit_stores_null_date_rows_with_cause(lake):
    append_raw_rows(
        lake, PLAYER_EVENTS, [player(), player(None), player(event_ts=10**12)]
    )
    for _ in range(2):
        monitoring.audit_null_dates(lake)
    stored = lake.quality(monitoring.UNDATED_EVENTS).read()
    assert bag_of(stored, "event_ts", "cause") == to_multiset(
        (None, "missing"), (10**12, "out_of_range")
    )


def test_health_check_raises_when_recent_day_is_missing(spark):
    events = create_raw_df(spark, PLAYER_EVENTS, [player(), player("2026-01-26")])
    assert monitoring.require_health(events, DAY, recent_days=2).count() == 1
    with pytest.raises(rules.QualityError, match="1 of the last 3 days"):
        monitoring.require_health(events, DAY, recent_days=3)


def test_volume_anomalies_flags_empty_day_but_not_steady_volume(spark):
    timestamps = [f"2026-01-{day:02}T12" for day in (*range(1, 9), 10)]
    events = create_raw_df(
        spark, PLAYER_EVENTS, [player(ts, ts) for ts in timestamps for _ in range(3)]
    )
    stats_by_day = {
        day.day: stats
        for day, *stats in collect_rows(monitoring.volume_anomalies(events))
    }
    assert stats_by_day[7] == [3, None, None, False]
    assert stats_by_day[8] == [3, 3.0, 0.0, False]
    assert stats_by_day[9] == [0, 3.0, 0.0, True]


def test_enforce_shape_clears_no_fields_on_second_pass(spark):
    events = [
        app(event_type="search", position_seconds=5, duration_seconds=5),
        app(duration_seconds=601),
    ]
    cleaned = enforce_shape(create_raw_df(spark, APP_EVENTS, events))
    assert collect_rows(cleaned, "cleared_fields") == [(2,), (1,)]
    assert collect_rows(enforce_shape(cleaned), "cleared_fields") == [(0,), (0,)]


def test_replay_preserves_raw_json_of_array_elements(lake):
    elements = [
        '{"user_id":1}',
        '{"user_id":2,"a":1,"a":2}',
        '{"z": "],\\"{", "n": [1.10, %s]}' % ("1234567" * 6),
    ]
    append_raw_rows(
        lake,
        STREAM_RECORDS,
        [
            record(f" [{elements[0]}, [{{}}],\n{elements[1]} ,{elements[2]}] "),
            record("[]"),
        ],
    )
    dead_letters.split_log(lake)
    assert bag_of(dead_letters.replay(lake), "item_no", "data") == to_multiset(
        *zip((1, 3, 4), elements)
    )


def test_rerunning_split_log_after_replay_keeps_each_record_in_one_output(lake):
    array_records = [
        record([{"user_id": 7, "event_ts": 5}], f"2026-01-{day}T10:00")
        for day in (26, 27)
    ]
    append_raw_rows(lake, STREAM_RECORDS, array_records)
    dead_letters.split_log(lake)
    dead_letters.replay(lake)
    dead_letters.split_log(lake, since=DAY)
    stored = lake.quality(dead_letters.CLASSIFIED_RECORDS).read()
    assert bag_of(stored, "arrival_date", "verdict") == to_multiset(
        (DAY_BEFORE, ACCEPTED), (DAY, DEAD_LETTER)
    )


def test_rejects_json_injection_that_closes_parser_envelope(spark):
    payloads = [
        '{"user_id":7,"event_ts":5},null],"closed":true} junk',
        '{"a":1},true] junk',
        '{},null],"seal":1} junk',
    ]
    records = create_raw_df(spark, STREAM_RECORDS, map(record, payloads))
    assert bag_of(dead_letters.with_rejection_reason(records), "reason") == {
        ("not_object",): 3
    }
    assert (
        with_json_fields(records, "fields", col("data"))
        .filter("fields IS NOT NULL")
        .isEmpty()
    )
