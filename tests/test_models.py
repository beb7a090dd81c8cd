"""Tests for model quality on holdout dates and for data leakage on edge-case rows."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import app, create_raw_df, title
from tests.compare import (
    assert_matches_sql,
    to_multiset,
    bag_of,
    connect_duckdb,
    collect_rows,
)
from viewlake.crosscheck import prepend_views
from viewlake.events.model import APP_EVENTS, DEVICE_TYPES, EVENT_TYPES, TITLES
from viewlake.models import churn, completion, forecast, queries, recommend, segments
from viewlake.session import session_settings
from viewlake.storage import materialize

CUTOFF = queries.DEFAULT_CUTOFF


@pytest.fixture(scope="module")
def large_tables(data_root):
    return data_root / "sf0.1"


def fetch_sql_rows(data_dir, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(prepend_views(sql)).fetchall()


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_completion_model_meets_auc_threshold_and_is_calibrated(spark, large_tables):
    predictions_df = queries.predict_completion(spark, str(large_tables))
    labels_sql = f"""
        SELECT user_id, title_id, event_date, CAST(bool_or(kind = 'complete') AS INTEGER) AS completed
        FROM app_rows WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND event_date >= '{CUTOFF}'
        GROUP BY ALL HAVING bool_or(kind = 'play')
    """
    assert_matches_sql(
        predictions_df.drop("probability"), prepend_views(labels_sql), large_tables
    )
    completed, probability = np.array(
        collect_rows(predictions_df, "completed", "probability")
    ).T
    assert area_under_roc(completed, probability) >= 0.65
    assert probability.mean() == pytest.approx(completed.mean(), abs=0.05)


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, large_tables):
    predictions_df = queries.predict_churn(spark, str(large_tables))
    labels_sql = f"""
        SELECT user_id, CAST(max(event_date) < '{CUTOFF}' AS INTEGER) AS churned
        FROM app_rows WHERE user_id IS NOT NULL AND event_date - DATE '{CUTOFF}' BETWEEN -14 AND 6
        GROUP BY user_id HAVING min(event_date) < '{CUTOFF}'
    """
    assert_matches_sql(
        predictions_df.drop("probability"), prepend_views(labels_sql), large_tables
    )
    churned, probability = np.array(
        collect_rows(predictions_df, "churned", "probability")
    ).T
    assert area_under_roc(churned, probability) >= 0.68
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.1)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_tables):
    train_titles = defaultdict(set)
    holdout_titles = defaultdict(set)
    viewer_counts = defaultdict(int)
    plays_sql = f"""
        SELECT DISTINCT user_id, title_id, event_date < '{CUTOFF}' FROM app_rows
        WHERE kind = 'play' AND user_id IS NOT NULL AND title_id IS NOT NULL AND time IS NOT NULL
    """
    for user, title_id, is_train in fetch_sql_rows(large_tables, plays_sql):
        (train_titles if is_train else holdout_titles)[user].add(title_id)
        viewer_counts[title_id] += is_train
    popular_titles = sorted(
        (t for t in viewer_counts if viewer_counts[t]),
        key=lambda t: (-viewer_counts[t], t),
    )
    recommendations = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(queries.recommend_titles(spark, str(large_tables)))
    ):
        recommendations[user].append(entry)

    assert recommendations.keys() <= train_titles.keys()
    hits = baseline_hits = 0
    for user, played in train_titles.items():
        candidates = [title_id for title_id in popular_titles if title_id not in played]
        ranks, titles, scores = zip(*recommendations[user])
        assert (
            ranks == tuple(range(1, 11))
            and len(set(titles).intersection(candidates)) == 10
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout_titles[user].isdisjoint(titles)
        baseline_hits += not holdout_titles[user].isdisjoint(candidates[:10])
    assert hits > baseline_hits


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, large_tables
):
    predicates = [f"kind = '{kind}'" for kind in EVENT_TYPES] + [
        f"device_type_norm = '{d}'" for d in DEVICE_TYPES
    ]
    features_sql = ", ".join(
        f"count(*) FILTER ({predicate}) / count(*)" for predicate in predicates
    )
    sql = f"SELECT user_id, count(*), {features_sql} FROM app_rows WHERE user_id IS NOT NULL GROUP BY user_id"
    user_rows = sorted(fetch_sql_rows(large_tables, sql))
    actual = sorted(collect_rows(queries.segment_viewers(spark, str(large_tables))))
    assert [row[:2] for row in actual] == [row[:2] for row in user_rows]

    features = np.array([row[2:] for row in user_rows])
    labels = np.array([row[2] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, large_tables):
    sql = (
        "SELECT country, date_trunc('hour', time), count(*) FROM app_rows GROUP BY ALL"
    )
    counts = defaultdict(
        int,
        {
            (country, hour): count
            for country, hour, count in fetch_sql_rows(large_tables, sql)
        },
    )
    rows = collect_rows(queries.forecast_hourly_volume(spark, str(large_tables)))
    keys = [(country, hour.replace(tzinfo=None)) for country, hour, *_ in rows]
    actual, predicted = np.array([row[2:] for row in rows]).T
    baseline = np.array(
        [counts[country, hour - timedelta(days=7)] for country, hour in keys]
    )

    assert len(set(keys)) == len(keys) == 840 and list(actual) == [
        counts[key] for key in keys
    ]
    assert predicted.min() >= 0 and np.mean((predicted - actual) ** 2) < np.mean(
        (baseline - actual) ** 2
    )


def viewing_history() -> list[dict]:
    """Return a month of events for active and churning users, plus rows with invalid timestamps or null IDs."""
    events = [
        app(None),
        app("junk"),
        app("2026-01-20", user_id=None),
        app("2026-01-20", title_id=None),
    ]
    for user in range(12):
        for day in range(1, 26, 1 + user):
            ids = {"user_id": f"user_{user}", "title_id": f"title_{(user + day) % 15}"}
            events.append(
                app(f"2026-01-{day:02}T10:00", position_seconds=2**31 - 1, **ids)
            )
            events.append(
                app(
                    f"2026-01-{day:02}T11:00",
                    event_type="complete" if user % 3 else "stop",
                    **ids,
                )
            )
    return events


@pytest.mark.parametrize("model", ["completion", "churn", "recommend", "forecast"])
def test_events_after_cutoff_do_not_leak_into_predictions(spark, model):
    titles_df = create_raw_df(
        spark,
        TITLES,
        [title(1), title(2, total_duration_sec=0), title(3, total_duration_sec=None)],
    )
    predict = {
        "completion": lambda events_df: completion.predict_completion(
            events_df, titles_df, CUTOFF
        ).drop("completed"),
        "churn": lambda events_df: churn.predict_churn(events_df, CUTOFF).drop(
            "churned"
        ),
        "recommend": lambda events_df: recommend.recommend_titles(events_df, CUTOFF),
        "forecast": lambda events_df: forecast.forecast_hourly_volume(
            events_df, CUTOFF
        ).drop("actual_events"),
    }[model]

    def collect_predictions(rows: list[dict]) -> dict:
        return {
            row[:-1]: row[-1]
            for row in collect_rows(
                predict(materialize(create_raw_df(spark, APP_EVENTS, rows)))
            )
        }

    base_events = viewing_history() + [
        app(day, user_id="user_1") for day in ("2026-01-26", "2026-01-28")
    ]
    future_events = [
        app("2026-01-26T09:00", user_id=f"user_{user}", event_type="complete")
        for user in range(12)
    ]
    future_events.append(app("2026-01-26T08:00", user_id="user_1", device_type="web"))
    expected = collect_predictions(base_events)
    assert expected and collect_predictions(
        base_events + future_events
    ) == pytest.approx(expected)


def test_users_get_fewer_recommendations_only_when_few_unplayed_titles_remain(spark):
    plays = {"all": "abc", "one": "a", "two": "ab"}
    events = [
        app("2026-01-20", user_id=user, title_id=title_id)
        for user in plays
        for title_id in plays[user]
    ]
    recommendations_df = recommend.recommend_titles(
        create_raw_df(spark, APP_EVENTS, events), CUTOFF
    )
    assert bag_of(recommendations_df.drop("score")) == to_multiset(
        ("one", 1, "b"), ("one", 2, "c"), ("two", 1, "c")
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_scoring_scales_across_tasks_without_changing_recommendations(
    spark, monkeypatch, broadcast_limit
):
    plays = [
        app("2026-01-20", user_id=str(n // 5), title_id=str((n // 5 + n % 5) % 40))
        for n in range(3_000)
    ]
    events_df = create_raw_df(spark, APP_EVENTS, plays)
    expected = bag_of(recommend.recommend_titles(events_df, CUTOFF))
    monkeypatch.setattr(recommend, "_CANDIDATES_PER_TASK", 2_000)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        rows = collect_rows(
            recommend.recommend_titles(events_df, CUTOFF).withColumn(
                "task", spark_partition_id()
            )
        )
    assert (
        len(rows) == 600 * 10 and to_multiset(*[row[:-1] for row in rows]) == expected
    )
    assert max(to_multiset(*[row[-1:] for row in rows]).values()) < len(rows) / 20


def test_models_handle_single_user(spark):
    events_df = create_raw_df(spark, APP_EVENTS, [app("2026-01-25"), app("2026-01-26")])
    assert collect_rows(segments.segment_viewers(events_df)) == [("user_7", 2, 0)]
    assert collect_rows(churn.predict_churn(events_df, CUTOFF)) == [("user_7", 0, 0.5)]
    ((*viewing, probability),) = collect_rows(
        completion.predict_completion(
            events_df, create_raw_df(spark, TITLES, []), CUTOFF
        )
    )
    assert (
        viewing == ["user_7", "title_1", date(2026, 1, 26), 0] and 0 < probability < 0.5
    )
