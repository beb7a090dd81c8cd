"""Query entry points that run the models on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.events.model import APP_EVENTS, TITLES
from viewlake.models import churn, completion, forecast, recommend, segments
from viewlake.sources.datasets import load

DEFAULT_CUTOFF = date(2026, 1, 26)


def recommend_titles(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed titles for each user."""
    return recommend.recommend_titles(load(spark, data_dir, APP_EVENTS), cutoff)


def predict_completion(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the completion probability of each viewing."""
    return completion.predict_completion(
        load(spark, data_dir, APP_EVENTS), load(spark, data_dir, TITLES), cutoff
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict next-week churn probability for each recently active user."""
    return churn.predict_churn(load(spark, data_dir, APP_EVENTS), cutoff)


def segment_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments."""
    return segments.segment_viewers(load(spark, data_dir, APP_EVENTS))


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one week of forecast and actual hourly event counts per country."""
    return forecast.forecast_hourly_volume(load(spark, data_dir, APP_EVENTS), cutoff)
