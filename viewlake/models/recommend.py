"""Title recommendations using item-based collaborative filtering."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
)

from viewlake.events.enrich import has_type, filter_valid_user_events
from viewlake.operators.joins import skew_aware_join
from viewlake.operators.overlap import top_k_similar_sets
from viewlake.operators.ranking import top_per_group
from viewlake.operators.sequences import with_row_number
from viewlake.storage import materialize

# Smoothing term added to a title's audience size, so that a few users do not produce a strong signal.
_AUDIENCE_PRIOR = 10
_CANDIDATES_PER_TASK = 1_000_000


def recommend_titles(
    app_events: DataFrame, cutoff: date, k: int = 10, neighbours: int = 20
) -> DataFrame:
    """Recommend ``k`` unplayed titles to each user with a play event before ``cutoff``.

    Each played title contributes a vote to its nearest neighbours, weighted by the fraction of its
    audience that also played them. Users with too few candidates fall back to the most popular
    unplayed titles, which score below any neighbour-based candidate.

    The partition count is based on the maximum number of candidates rather than input size, because
    a small input fans out into many rows. A user gets at most ``neighbours`` votes per played title.
    """
    plays = filter_valid_user_events(app_events.filter(has_type("play"))).filter(
        col("event_date") < cutoff
    )
    interactions = materialize(plays.select("title_id", "user_id").dropna().distinct())
    similar_titles = top_k_similar_sets(
        interactions.toDF("set_id", "member"), neighbours, min_shared=2
    )
    weight = (col("shared") / (col("size") + _AUDIENCE_PRIOR)).alias("vote")
    neighbour_weights = materialize(
        similar_titles.select("set_id", col("other_id").alias("title_id"), weight)
    )

    # Each interaction yields its neighbours, its own row and one popular title, plus k more titles per user.
    max_candidates = interactions.count() * (neighbours + 2 + k)
    n_partitions = max(
        math.ceil(max_candidates / _CANDIDATES_PER_TASK),
        interactions.sparkSession.sparkContext.defaultParallelism,
    )
    by_user = interactions.repartition(n_partitions, "user_id")
    votes = skew_aware_join(
        by_user.toDF("set_id", "user_id"), neighbour_weights, ["set_id"]
    ).drop("set_id")

    audience_sizes = interactions.groupBy("title_id").count()
    popularity_ranks = materialize(
        with_row_number(audience_sizes, "place", [], ["title_id"], -col("count"))
    )
    # For a user who played n titles, the top k + n always include k unplayed titles, if that many exist.
    fallback_ranks = by_user.groupBy("user_id").agg(
        explode(sequence(lit(1), count("*") + k)).alias("place")
    )
    popular = skew_aware_join(fallback_ranks, popularity_ranks, ["place"]).select(
        "user_id", "title_id", "place"
    )

    candidates = (
        votes.unionByName(popular, allowMissingColumns=True)
        .unionByName(
            by_user.withColumn("is_played", lit(True)), allowMissingColumns=True
        )
        .repartition(n_partitions, "user_id")
        .groupBy("user_id", "title_id")
        .agg(
            F.sum("vote").alias("votes"),
            F.min("place").alias("place"),
            bool_or("is_played").alias("is_played"),
        )
        .filter(col("is_played").isNull())
        .withColumn("score", coalesce(F.round("votes", 9), 1 / col("place") - 1))
    )
    ranked = top_per_group(
        candidates, ["user_id"], [desc("score"), "title_id"], k, "rec_rank"
    )
    return ranked.select("user_id", "rec_rank", "title_id", "score")
