"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs
a logarithmic number of iterations even on long chains, and the edge list never grows. Neighbourhoods
are aggregated and joined back, so no task has to hold a high-degree node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, given a two-column undirected edge list.

    Returns ``node`` and ``component``. The smallest node of a component has no row of its own.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    current = Snapshot(oriented_edges.distinct())
    while not _is_star_forest(current.rows):
        previous = current
        current = Snapshot(_small_star(_large_star(current.rows)))
        previous.discard()
    return current.rows.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return skew_aware_join(edges, parents, ["low"], "left").select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        skew_aware_join(edges, parents, ["high"])
        .select(child.alias("high"), col("parent").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).count() == 0
