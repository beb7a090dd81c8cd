"""Churn prediction: which recently active users will be inactive in the coming week."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from viewlake.events.enrich import has_type, filter_valid_user_events
from viewlake.models.classifier import fit_binary_classifier
from viewlake.storage import materialize

_LOOKBACK_DAYS = 14
_HORIZON_DAYS = 7


def predict_churn(
    app_events: DataFrame, cutoff: date, training_weeks: int = 3
) -> DataFrame:
    """Predict next-week churn probability for each user active in the two weeks before ``cutoff``.

    The model trains on snapshots from 1 to ``training_weeks`` weeks earlier, whose labels
    are all known by the cutoff. ``churned`` is the actual outcome, included for evaluation.
    """
    age = col("age")

    def sum_over_days(min_age: int, max_age: int, value: Column) -> Column:
        return F.sum(when(age.between(min_age, max_age), value).otherwise(0))

    snapshots = materialize(
        filter_valid_user_events(app_events)
        .groupBy("user_id", "event_date")
        .agg(
            count_if(has_type("play")).alias("plays"),
            count_if(has_type("complete")).alias("completes"),
        )
        .withColumn("weeks_back", explode(sequence(lit(0), lit(training_weeks))))
        .withColumn(
            "age",
            datediff(lit(cutoff), "event_date") - col("weeks_back") * _HORIZON_DAYS,
        )
        .filter(age.between(1 - _HORIZON_DAYS, _LOOKBACK_DAYS))
        .groupBy("user_id", "weeks_back")
        .agg(
            (F.min(age) > 0).cast("int").alias("churned"),
            F.min(when(age > 0, age)).alias("days_away"),
            sum_over_days(1, 7, lit(1)).alias("days_last_week"),
            sum_over_days(8, _LOOKBACK_DAYS, lit(1)).alias("days_week_before"),
            sum_over_days(1, _LOOKBACK_DAYS, col("plays")).alias("plays"),
            sum_over_days(1, _LOOKBACK_DAYS, col("completes")).alias("completes"),
        )
        .filter(col("days_away").isNotNull())
    )
    features = [
        col("days_away"),
        *[
            log1p(name)
            for name in (
                "days_away",
                "days_last_week",
                "days_week_before",
                "plays",
                "completes",
            )
        ],
    ]
    is_current = col("weeks_back") == 0
    probability = fit_binary_classifier(
        snapshots.filter(~is_current), "churned", features
    )
    return snapshots.filter(is_current).select(
        "user_id", "churned", probability.alias("probability")
    )
