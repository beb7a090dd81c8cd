"""Title analytics: popularity rankings, completion rates and co-viewing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lag,
    row_number,
    when,
)

from viewlake.events.enrich import has_type, with_epoch_date
from viewlake.events.model import PLAY_START
from viewlake.functions.time import is_valid_epoch
from viewlake.operators.overlap import top_k_similar_sets
from viewlake.operators.pagerank import pagerank
from viewlake.operators.sequences import with_next_row
from viewlake.storage import materialize

_TIME_BUCKET_SECONDS = 300


def filter_play_starts(
    player_events: DataFrame, start_type: str = PLAY_START
) -> DataFrame:
    """Filter to events of type ``start_type``, using an exact match to allow predicate pushdown."""
    return player_events.filter(col("event_type") == start_type)


def top_titles(
    player_events: DataFrame, k: int = 10, start_type: str = PLAY_START
) -> DataFrame:
    """Return the top ``k`` titles by play starts, breaking ties by ascending title ID."""
    view_counts = (
        filter_play_starts(player_events, start_type)
        .groupBy("title_id")
        .agg(count("*").alias("views"))
    )
    return view_counts.orderBy(desc("views"), asc_nulls_last("title_id")).limit(k)


def completion_rate(app_events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` titles by the ratio of completion events to all events."""
    rate = count_if(col("event_type") == "complete") / count("*")
    rates = app_events.groupBy("title_id").agg(rate.alias("completion_rate"))
    return rates.orderBy(desc("completion_rate"), asc_nulls_last("title_id")).limit(k)


def country_charts(player_events: DataFrame, k: int = 10) -> DataFrame:
    """Return the daily top ``k`` titles per country, with each title's rank on the previous day."""
    view_counts = (
        with_epoch_date(filter_play_starts(player_events))
        .dropna(subset=["event_date", "country", "title_id"])
        .groupBy("event_date", "country", "title_id")
        .agg(count("*").alias("views"))
    )
    rank_window = Window.partitionBy("event_date", "country").orderBy(
        desc("views"), "title_id"
    )
    history_window = Window.partitionBy("country", "title_id").orderBy("event_date")
    is_consecutive_day = (
        datediff("event_date", lag("event_date").over(history_window)) == 1
    )
    return (
        view_counts.withColumn("chart_rank", row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            when(is_consecutive_day, lag("chart_rank").over(history_window)),
        )
        .filter(col("chart_rank") <= k)
        .select(
            "event_date", "country", "chart_rank", "title_id", "views", "previous_rank"
        )
    )


def coviewing(
    app_events: DataFrame, k: int = 10, min_shared_users: int = 2
) -> DataFrame:
    """Return the ``k`` most similar titles for each title, ranked by audience overlap."""
    audiences = materialize(
        app_events.filter(has_type("play"))
        .select("title_id", "user_id")
        .dropna()
        .distinct()
    )
    neighbours = top_k_similar_sets(
        audiences.toDF("set_id", "member"), k, min_shared_users
    ).drop("size")
    return neighbours.toDF(
        "title_id", "neighbour_rank", "other_title_id", "shared_users", "similarity"
    )


def title_moves(player_events: DataFrame) -> DataFrame:
    """Count transitions from a ``source`` title to a different ``target`` in each user's consecutive play starts."""
    play_starts = (
        filter_play_starts(player_events)
        .filter(is_valid_epoch(col("event_ts")))
        .select("user_id", "event_ts", "title_id")
        .dropna()
        .distinct()
    )
    time_bucket = floor(col("event_ts") / _TIME_BUCKET_SECONDS)
    return (
        with_next_row(
            play_starts,
            ["user_id"],
            ["event_ts", "title_id"],
            time_bucket,
            carry=["title_id"],
        )
        .select(col("title_id").alias("source"), col("next.title_id").alias("target"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def title_rank(player_events: DataFrame) -> DataFrame:
    """Score titles by running PageRank on the title transition graph."""
    return pagerank(title_moves(player_events)).toDF("title_id", "score")
