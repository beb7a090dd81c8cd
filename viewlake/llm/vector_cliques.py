"""All-pairs verification for clusters of near-duplicate vectors, using one cosine similarity per vector.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the full
angle of each other. Such vectors form a clique, whose edge count follows from its size. Hash buckets
only propose the centroids: a poor centroid shrinks the clique but never produces a false positive.
"""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    count,
    greatest,
    lit,
    min_by,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot

_ROUNDING_MARGIN = 1e-9


def find_cliques(
    vectors: DataFrame, node_buckets: DataFrame, threshold: float
) -> Snapshot:
    """Return ``node``, ``clique`` and ``clique_copies`` for the vectors close to their cluster's centroid.

    ``vectors`` has ``node``, a finite, non-zero ``embedding``, and ``copies``; ``node_buckets`` maps each
    ``node`` to every ``bucket`` it belongs to. A clique is identified by its smallest node, and
    any two of its members have a cosine similarity of at least ``threshold``.
    """
    cluster_keys = ["pivot", "dimensions"]
    clustered = vectors.join(_assign_pivots(node_buckets), "node").select(
        "node",
        "copies",
        "pivot",
        size("embedding").alias("dimensions"),
        _max_abs_scale("embedding").alias("vector"),
    )
    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("vector"))))
    cosine = try_divide(
        _dot("vector", "centre"),
        sqrt(_dot("vector", "vector") * _dot("centre", "centre")),
    )
    is_inlier = cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    with Snapshot(clustered) as members:
        with_centroid = skew_aware_join(
            members,
            members.groupBy(*cluster_keys).agg(centroid.alias("centre")),
            cluster_keys,
        )
        with Snapshot(
            with_centroid.filter(is_inlier).select("node", "copies", *cluster_keys)
        ) as inliers:
            cliques = inliers.groupBy(*cluster_keys).agg(
                F.min("node").alias("clique"), F.sum("copies").alias("clique_copies")
            )
            return Snapshot(
                skew_aware_join(inliers, cliques, cluster_keys).select(
                    "node", "clique", "clique_copies"
                )
            )


def _assign_pivots(node_buckets: DataFrame) -> DataFrame:
    """Assign a ``pivot`` to each node that shares a bucket: the node with the minimum hash across those buckets.

    Nearly all members of a tight cluster share a bucket with its minimum-hash node, so they get the same pivot.
    """
    bucket_pivot = when(count("*") > 1, min_by("node", xxhash64("node")))
    candidates = skew_aware_join(
        node_buckets,
        node_buckets.groupBy("bucket").agg(bucket_pivot.alias("head")).dropna(),
        ["bucket"],
    )
    return candidates.groupBy("node").agg(
        min_by("head", xxhash64("head")).alias("pivot")
    )


def _max_abs_scale(name: str) -> Column:
    """Divide a vector by its maximum absolute value to avoid overflow and underflow when squaring."""
    vector = col(name).cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    return zip_with(
        vector, array_repeat(max_abs, size(name)), lambda value, scale: value / scale
    )


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda left, right: left * right)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
