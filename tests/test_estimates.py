"""Tests that compare approximate aggregations and samples with exact results."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, concat, explode, length, lit, sequence, when

from tests.builders import app, player, create_raw_df
from tests.compare import bag_of, collect_rows
from viewlake.analytics import estimates
from viewlake.events import sampling
from viewlake.events.model import APP_EVENTS, PLAYER_EVENTS

DAY = date(2026, 1, 27)


def replicate_for_users(
    spark, table_name: str, event: dict, first_user_id: int, last_user_id: int
):
    """Return one copy of the event for each user ID in the inclusive range."""
    event_df = create_raw_df(spark, table_name, [event])
    exploded_df = event_df.withColumn(
        "user_id", explode(sequence(lit(first_user_id), lit(last_user_id)))
    )
    return exploded_df.withColumn(
        "user_id", col("user_id").cast(event_df.schema["user_id"].dataType)
    )


def test_daily_viewers_is_approximate_at_high_cardinality_and_exact_at_low(spark):
    bulk_df = replicate_for_users(spark, APP_EVENTS, app(), 1, 50_000)
    edge_rows = [app(country=None, user_id=user) for user in ("", "a", "a", None)] + [
        app(None, user_id=None)
    ]
    result_df = estimates.daily_viewers(
        bulk_df.union(bulk_df).union(create_raw_df(spark, APP_EVENTS, edge_rows))
    )
    assert {row[:2]: row[2:] for row in collect_rows(result_df)} == {
        (DAY, "DE"): (100_000, pytest.approx(50_000, rel=0.03)),
        (DAY, None): (4, 2),
        (None, "DE"): (1, 0),
    }


def test_title_reach_deduplicates_viewers_across_days(spark, lake):
    user_ranges = {
        "2026-01-25": (1, 20_000),
        "2026-01-26": (10_001, 30_000),
        "2026-01-27": (20_001, 40_000),
    }
    for day, user_range in [
        *user_ranges.items(),
        ("2026-01-27", user_ranges["2026-01-27"]),
    ]:
        events_df = replicate_for_users(spark, PLAYER_EVENTS, player(day), *user_range)
        invalid_df = create_raw_df(
            spark, PLAYER_EVENTS, [player(None), player(day, user_id=None, title_id=2)]
        )
        sketches_df = estimates.store_audience_sketches(
            lake, events_df.union(invalid_df)
        )

    assert {
        week: metrics
        for _, week, *metrics in collect_rows(estimates.title_reach(sketches_df))
    } == {
        date(2026, 1, 19): [1, pytest.approx(20_000, rel=0.03)],
        date(2026, 1, 26): [2, pytest.approx(30_000, rel=0.03)],
        None: [3, pytest.approx(40_000, rel=0.03)],
    }
    assert max(collect_rows(sketches_df, length("audience"))) < (17_000,)


def test_stop_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(1)
    positions = {
        1: [int(rng.expovariate(0.002)) for _ in range(20_000)],
        2: [5],
        3: [0, 2**31 - 1, 7, 7],
    }
    events = [
        player(
            event_type=" play_stop", title_id=title_id, playback_position_sec=position
        )
        for title_id in positions
        for position in positions[title_id]
    ]
    events += [
        player(title_id=2),
        player(event_type="PLAY_STOP", title_id=2, playback_position_sec=-1),
    ]
    actual = collect_rows(
        estimates.stop_quantiles(create_raw_df(spark, PLAYER_EVENTS, events))
    )

    assert {row[:2] for row in actual} == {
        (title_id, len(values)) for title_id, values in positions.items()
    }
    for title_id, count, *quantiles in actual:
        ordered = sorted(positions[title_id])
        tolerance = 0.002 * count + 1
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect.bisect_left(ordered, value) + 1
            max_rank = bisect.bisect_right(ordered, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_searches_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    total = 400_000
    counts = {
        " Crime\tSeries": 20_000,
        "crime series": 20_000,
        "é": 2_000,
        "nearly": 1_599,
    }
    row_id = col("id")
    query_text = concat(lit("rare "), row_id)
    offset = 0
    for phrase, count in counts.items():
        query_text = when(
            (row_id * 7_919 % total).between(offset, offset + count - 1), phrase
        ).otherwise(query_text)
        offset += count
    searches_df = spark.range(total).select(
        lit("SEARCH").alias("event_type"), query_text.alias("search_query")
    )
    assert dict(collect_rows(estimates.frequent_searches(searches_df))) == {
        "crime series": pytest.approx(40_000, abs=total / 2_000),
        "é": pytest.approx(2_000, abs=total / 2_000),
    }


def test_sample_users_is_deterministic_per_user_and_keeps_all_their_events(spark):
    rows = [
        app(user_id=f"user_{user}")
        for user in range(2_000)
        for _ in range(user % 3 + 1)
    ] + [app(user_id=None)]
    event_counts = defaultdict(int, Counter((row["user_id"],) for row in rows))
    sample = bag_of(
        sampling.sample_users(create_raw_df(spark, APP_EVENTS, rows)), "user_id"
    )
    assert abs(len(sample) - 200) <= 1.2 * math.sqrt(2_000) and (None,) not in sample
    assert all(count == event_counts[user] for user, count in sample.items())

    subset = rows[1_000::-1]
    subset_sample = bag_of(
        sampling.sample_users(create_raw_df(spark, APP_EVENTS, subset)), "user_id"
    )
    assert set(subset_sample) == set(sample) & {(row["user_id"],) for row in subset}


def test_preview_returns_up_to_ten_input_rows(spark):
    events_df = create_raw_df(spark, APP_EVENTS, [app() for _ in range(25)])
    preview_rows = bag_of(sampling.preview(events_df))
    assert preview_rows.total() == 10 and preview_rows <= bag_of(events_df)
    assert sampling.preview(events_df.limit(3)).count() == 3
