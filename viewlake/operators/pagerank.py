"""Weighted PageRank implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from viewlake.operators.joins import skew_aware_join, skew_join_condition
from viewlake.storage import Snapshot

_STEPS_PER_SNAPSHOT = 10


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` and its converged ``score``, given distinct ``source``, ``target`` and ``weight``.

    Scores sum to 1, and a dangling node (no outgoing edges) distributes its score over all nodes.
    Iteration stops when the L1 change in scores over one step is less than ``tolerance``.
    """
    with Snapshot(edges) as weighted_edges, Snapshot(
        _build_transitions(weighted_edges, damping)
    ) as graph:
        return _iterate_to_convergence(graph, tolerance)


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (``share``) and add a self-loop per node.

    Self-loops have zero weight. They keep nodes without incoming edges in each iteration's result,
    and store in ``passed_on`` the fraction of the node's score propagated along its outgoing edges.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = skew_aware_join(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    self_loops = (
        edges.select(posexplode(array("target", "source")).alias("is_source", "source"))
        .groupBy("source")
        .agg((damping * F.max("is_source")).alias("passed_on"))
        .withColumns({"target": col("source"), "share": lit(0.0)})
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _iterate_to_convergence(graph: DataFrame, tolerance: float) -> DataFrame:
    """Initialize all scores to 1 and iterate until convergence, truncating the lineage periodically."""
    score = col("score")
    is_loop = col("passed_on").isNotNull()
    join_condition = skew_join_condition({"source": "node"})
    node = col("target").alias("node")
    step_aggs = [
        (F.sum(col("share") * score) + 1).alias("score"),
        F.max(when(is_loop, score)).alias("before"),
        F.max("passed_on").alias("passed_on"),
    ]
    global_aggs = [
        F.sum(score),
        F.sum(score * col("passed_on")),
        F.sum(F.abs(score - col("before"))),
    ]

    initial = graph.filter(is_loop).select(
        node, lit(1.0).alias("score"), lit(0.0).alias("before"), "passed_on"
    )
    state = Snapshot(initial)
    total, propagated, l1_delta = state.rows.agg(*global_aggs).first()
    num_nodes = total
    while num_nodes and l1_delta >= tolerance * total:
        # Score not propagated along edges is redistributed uniformly. Rescaling so that this is 1 per
        # node preserves the fixed point and avoids a global aggregation in every iteration.
        scores = state.rows.select(
            "node", (score * (num_nodes / (total - propagated))).alias("score")
        )
        for _ in range(_STEPS_PER_SNAPSHOT):
            scores = (
                graph.join(scores.select("node", score), join_condition)
                .groupBy(node)
                .agg(*step_aggs)
            )
        previous, state = state, Snapshot(scores)
        previous.discard()
        total, propagated, l1_delta = state.rows.agg(*global_aggs).first()
    return state.rows.select("node", (score / lit(total)).alias("score"))
