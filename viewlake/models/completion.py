"""Completion prediction from the features available when a viewing starts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from viewlake.events.enrich import has_type, filter_valid_user_events
from viewlake.events.model import DEVICE_TYPES
from viewlake.functions.text import normalize_label
from viewlake.models.classifier import fit_binary_classifier
from viewlake.operators.columns import key_hash
from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot, materialize

_VIEWING_KEYS = ("user_id", "title_id", "event_date")

# Smoothing pseudocount added to both the completions and non-completions of each user or title.
_PRIOR_VIEWINGS = 3


def predict_completion(
    app_events: DataFrame, titles: DataFrame, cutoff: date
) -> DataFrame:
    """Train on viewings before ``cutoff`` and predict completion probability for those on or after it.

    A viewing is a (user, title, date) with a play event. Features come from its first play, the title's
    duration and content type, and the user's and title's completion rates on earlier days.
    """
    title_attrs = titles.select(
        col("content_id").alias("title_id"), "content_type", "total_duration_sec"
    )
    with Snapshot(
        _aggregate_viewings(app_events).withColumn(
            "as_of", least("event_date", lit(cutoff))
        )
    ) as viewings:
        with_odds = viewings
        for key in ("user_id", "title_id"):
            with_odds = skew_aware_join(
                with_odds, _historical_log_odds(viewings, key), [key, "as_of"]
            )
        enriched = materialize(with_odds.join(title_attrs, "title_id", "left"))
    is_train = col("event_date") < cutoff
    probability = fit_binary_classifier(
        enriched.filter(is_train), "completed", _features()
    )
    return enriched.filter(~is_train).select(
        *_VIEWING_KEYS, "completed", probability.alias("probability")
    )


def _aggregate_viewings(app_events: DataFrame) -> DataFrame:
    play = when(
        has_type("play"),
        struct(
            "time", "event_id", "device_type", "position_seconds", "duration_seconds"
        ),
    )
    return (
        filter_valid_user_events(
            app_events.filter(
                has_type("play", "complete") & col("title_id").isNotNull()
            )
        )
        .groupBy(key_hash(*_VIEWING_KEYS), *_VIEWING_KEYS)
        .agg(
            F.min(play).alias("first_play"),
            bool_or(has_type("complete")).cast("int").alias("completed"),
        )
        .filter(col("first_play").isNotNull())
        .select(
            *_VIEWING_KEYS,
            "completed",
            col("first_play").dropFields("time", "event_id").alias("first_play"),
        )
    )


def _historical_log_odds(viewings: DataFrame, key: str) -> DataFrame:
    """Return the smoothed log-odds of completion per key over the days before each ``as_of`` date.

    Viewings on or after the cutoff share the last ``as_of``, so their labels cannot leak into the features.
    """
    history_window = (
        Window.partitionBy(key)
        .orderBy("as_of")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_count(name: str) -> Column:
        return coalesce(F.sum(name).over(history_window), lit(0)) + _PRIOR_VIEWINGS

    return (
        viewings.groupBy(key, "as_of")
        .agg(
            F.sum("completed").alias("completed"),
            F.sum(1 - col("completed")).alias("abandoned"),
        )
        .select(
            key,
            "as_of",
            log(smoothed_count("completed") / smoothed_count("abandoned")).alias(
                f"{key}_odds"
            ),
        )
    )


def _features() -> list[Column]:
    def clipped_ratio(numerator: Column, denominator: Column) -> Column:
        return least(greatest(try_divide(numerator, denominator), lit(0.0)), lit(1.0))

    title_duration = col("total_duration_sec")
    play_duration = col("first_play.duration_seconds")
    return [
        col("user_id_odds"),
        col("title_id_odds"),
        clipped_ratio(title_duration, lit(3600)),
        clipped_ratio(col("first_play.position_seconds"), title_duration),
        clipped_ratio(play_duration, lit(600)),
        play_duration.isNull(),
        *[
            normalize_label(col("first_play.device_type")).eqNullSafe(device)
            for device in DEVICE_TYPES
        ],
        *[
            col("content_type").eqNullSafe(content_type)
            for content_type in ("movie", "show", "episode")
        ],
    ]
