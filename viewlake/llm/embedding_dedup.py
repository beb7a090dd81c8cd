"""Near-duplicate embedding detection with cross-polytope LSH (Andoni et al., 2015).

Each vector is rotated three times using random sign flips and a fast Hadamard transform, then hashed
to its nearest signed axis. In each hash table, several of these hashes form the bucket key. A vector
is indexed in its home bucket and also probes the most likely neighbouring buckets (multi-probe LSH),
which gives the same recall with far fewer tables. Every candidate pair is verified by cosine
similarity in double precision.

Identical vectors are hashed once, and nearly identical vectors in a bucket are verified together
(see ``vector_cliques``). The rest of a large bucket is compared in tiles, which emit only edge
counts and a spanning forest, so the pairs of a large group are never materialized.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    floor,
    forall,
    get,
    inline,
    lit,
    median,
    size,
    struct,
    when,
)

from viewlake.llm.support.arrays import mix64, lengths_to_offsets
from viewlake.llm.support.cells import assign_cells, map_cells
from viewlake.llm.vector_cliques import find_cliques
from viewlake.operators.components import connected_components
from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot, materialize

_TILE_VECTORS = 1_000
_MIN_DIMENSIONS = 64
_BUCKETS_PER_VECTOR = 500
_COMPONENTS_PER_BATCH = 16_384


@dataclass(frozen=True)
class CrossPolytope:
    """Cross-polytope LSH family. More ``polytopes`` give smaller buckets; more ``tables`` and ``probes`` raise recall."""

    tables: int
    polytopes: int
    probes: int = 8
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, dimensions: int, threshold: float, recall: float
    ) -> "CrossPolytope":
        """Choose enough polytopes to make unrelated collisions rare, and enough tables to reach the target recall.

        The per-table collision probability of a pair at the threshold has no closed form. It is
        estimated from random pairs, since the rotations give every pair a random orientation.
        """
        polytopes = max(
            2,
            math.ceil(
                math.log(
                    _BUCKETS_PER_VECTOR * max(num_vectors, 1),
                    2 * _padded_dimensions(dimensions),
                )
            ),
        )
        bases = np.linalg.qr(
            np.random.default_rng(0).normal(
                size=(2_000, _padded_dimensions(dimensions), 2)
            )
        ).Q
        left_codes, right_codes = (
            cls(1, polytopes).codes(bases @ [cosine, math.sqrt(1 - cosine**2)])
            for cosine in (1, threshold)
        )
        collision_prob = (
            (left_codes == right_codes[..., :1]).any(axis=-1).sum() + 1
        ) / (len(bases) + 2)
        return cls(math.ceil(math.log(1 - recall, 1 - collision_prob)), polytopes)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return 48-bit bucket codes indexed by (vector, table, probe). The first probe is the home bucket."""
        num_vectors, dimensions = vectors.shape
        rotated = self._rotate(vectors)
        top_axes = np.argsort(-np.abs(rotated), axis=-1)[..., : self.probes]
        top_values = np.take_along_axis(rotated, top_axes, axis=-1)
        vertices = (2 * top_axes + (top_values < 0)).astype(np.uint64)
        # The larger a vertex's gap to the nearest vertex, the less likely a neighbour is to hash to it.
        squared_gaps = np.square(np.abs(top_values[..., :1]) - np.abs(top_values))

        shape = (self.tables, num_vectors, -1)
        codes = np.full((self.tables, num_vectors, 1), dimensions, dtype=np.uint64)
        costs = np.zeros((self.tables, num_vectors, 1))
        for vertex, squared_gap in zip(vertices, squared_gaps):
            codes = (mix64(codes)[..., None] + vertex[..., None, :]).reshape(shape)
            costs = (costs[..., None] + squared_gap[..., None, :]).reshape(shape)
            best_probes = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            codes = np.take_along_axis(codes, best_probes, -1)
            costs = np.take_along_axis(costs, best_probes, -1)
        return (mix64(codes) >> 16).view(np.int64).transpose(1, 0, 2)

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Return pseudo-random rotations indexed by (polytope, table, vector, axis), scaled by a common factor."""
        padded_dims = _padded_dimensions(vectors.shape[1])
        rotated = np.zeros((padded_dims, 1, 1, len(vectors)), dtype=np.float32)
        rotated[: vectors.shape[1], 0, 0] = vectors.T
        shape = (3, padded_dims, self.polytopes, self.tables, 1)
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard_transform(rotated * signs)
        return np.ascontiguousarray(np.moveaxis(rotated, 0, -1))


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Return the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = values.copy()
    for level in range(len(values).bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999
) -> DataFrame:
    """Group near-duplicate vectors, returning only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    A candidate pair gets an edge if and only if its cosine similarity is at least ``threshold``.
    Regardless of dataset size, a pair exactly at the threshold is found with probability of about
    ``recall``, and more similar pairs with higher probability. ``n_links`` is the vector's degree,
    ``component_id`` is the smallest id in its connected component, and ``kept`` marks the vector with that id.

    Null, empty and all-zero vectors have no edges, nor do those with a null or non-finite element.
    Vectors of different lengths never match. A row with a null id has no edges and a null component,
    and is kept. Rows that share an id are treated as one vector, using their minimum valid embedding.
    """
    input_rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = input_rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    num_vectors, dimensions = valid_vectors.agg(
        F.count("*"), median(size("embedding"))
    ).first()
    family = CrossPolytope.tuned(num_vectors, int(dimensions or 1), threshold, recall)
    valid_vectors = valid_vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )

    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        return _hash_embeddings(embeddings, family)

    with (
        Snapshot(
            distinct_vectors.withColumn(
                "codes", arrow_udf(hash_vectors, "array<long>")("embedding")
            )
        ) as hashed,
        find_cliques(
            hashed,
            _buckets(hashed.select("node", "codes"), family, probes=1),
            threshold,
        ) as cliques,
    ):
        nodes = hashed.join(cliques, "node", "left").withColumn(
            "clique", coalesce("clique", "node")
        )
        with _find_cross_clique_edges(nodes, threshold, family) as edges:
            components = connected_components(
                edges.select("node", "root").union(cliques.select("node", "clique"))
            )
            edge_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
            labelled_nodes = (
                nodes.drop("codes")
                .join(edge_counts, "node", "left")
                .join(components, "node", "left")
            )
            members = skew_aware_join(
                valid_vectors, labelled_nodes, ["embedding"]
            ).drop("embedding")
            n_links = (
                coalesce("clique_copies", "copies", lit(1))
                - 1
                + coalesce("links", lit(0))
            )
            groups = skew_aware_join(
                input_rows.select("vec_id"), members, ["vec_id"], "left"
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                coalesce("component", "node", "vec_id").alias("component_id"),
            )
            return materialize(groups).withColumn(
                "kept", col("vec_id").eqNullSafe(col("component_id"))
            )


def _padded_dimensions(dimensions: int) -> int:
    return max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())


def _find_cross_clique_edges(
    nodes: DataFrame, threshold: float, family: CrossPolytope
) -> Snapshot:
    """Verify candidate pairs that span different cliques. Embeddings are fetched only for vectors in such a pair."""
    probes, home_buckets = (
        _buckets(nodes.select("node", "clique", "codes"), family, num_probes)
        for num_probes in (family.probes, 1)
    )
    with Snapshot(_assign_bucket_sides(probes, home_buckets)) as sides:
        cells = skew_aware_join(
            assign_cells(sides, lit(1), _TILE_VECTORS),
            nodes.drop("clique_copies"),
            ["node"],
        )
        return Snapshot(
            map_cells(
                cells,
                lambda *cell: _find_cell_matches(*cell, threshold, family),
                "node",
                "links",
                "root",
            )
        )


def _buckets(vectors: DataFrame, family: CrossPolytope, probes: int) -> DataFrame:
    """Explode ``codes`` into one ``bucket`` row for each of the first ``probes`` probes of every table."""
    code_indices = lit(
        [
            table * family.probes + probe
            for table in range(family.tables)
            for probe in range(probes)
        ]
    )
    bucket = get("codes", col("place")) * family.tables + floor(
        col("place") / family.probes
    )
    bucket_columns = {"bucket": bucket, "is_home": col("place") % family.probes == 0}
    return (
        vectors.withColumn("place", explode(code_indices))
        .withColumns(bucket_columns)
        .drop("codes", "place")
    )


def _assign_bucket_sides(probes: DataFrame, home_buckets: DataFrame) -> DataFrame:
    """Assign vectors to the left side of the buckets they probe and the right side of their home buckets.

    Each bucket is split in two. The odd sub-bucket holds the largest clique, whose members probe only the even one.
    """
    clique_sizes = home_buckets.groupBy("bucket", "clique").agg(
        F.count("*").alias("size"), F.max("node").alias("last")
    )
    bucket_stats = clique_sizes.groupBy("bucket").agg(
        F.max(struct("size", "clique"))["clique"].alias("largest"),
        (F.count("*") > 1).alias("is_mixed"),
        F.max("last").alias("last"),
    )
    in_largest_clique = col("clique") == col("largest")
    below_max_node = col("node") < col("last")

    def make_assignment(sub_bucket: Column, on_left: bool) -> Column:
        return struct(
            (2 * col("bucket") + sub_bucket).alias("bucket"),
            lit(on_left).alias("on_left"),
        )

    assignments = array(
        when(
            col("is_home"),
            make_assignment(in_largest_clique.cast("int"), on_left=False),
        ),
        when(below_max_node & col("is_mixed"), make_assignment(lit(0), on_left=True)),
        when(
            below_max_node & ~in_largest_clique, make_assignment(lit(1), on_left=True)
        ),
    )
    return skew_aware_join(probes, bucket_stats, ["bucket"]).select(
        "node", inline(array_compact(assignments))
    )


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first to avoid overflow and underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _hash_embeddings(embeddings: pa.Array, family: CrossPolytope) -> pa.Array:
    lengths = np.diff(embeddings.offsets)
    codes = np.empty((len(lengths), family.tables, family.probes), dtype=np.int64)
    for length in np.unique(lengths):
        row_idx = np.flatnonzero(lengths == length)
        for batch_idx in np.array_split(
            row_idx,
            min(len(row_idx), -(-len(row_idx) * length // _COMPONENTS_PER_BATCH)),
        ):
            codes[batch_idx] = family.codes(_l2_normalize(embeddings.take(batch_idx)))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(codes), family.tables * family.probes)),
        codes.ravel(),
    )


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with NaN where vector lengths differ."""
    left_lengths = np.diff(left.offsets)
    right_lengths = np.diff(right.offsets)
    lengths = {*left_lengths.tolist(), *right_lengths.tolist()}
    if len(lengths) == 1:
        return _l2_normalize(left) @ _l2_normalize(right).T
    similarities = np.full((len(left), len(right)), np.nan)
    for length in np.intersect1d(left_lengths, right_lengths):
        left_mask = left_lengths == length
        right_mask = right_lengths == length
        similarities[np.ix_(left_mask, right_mask)] = _cosine_similarities(
            left.filter(left_mask), right.filter(right_mask)
        )
    return similarities


def _find_cell_matches(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float, family: CrossPolytope
) -> np.ndarray:
    """Return each matched node in a cell with its local edge count and the smallest node of its local component.

    Each pair is counted once, in the first table where the smaller node probes the larger node's home bucket.
    """
    left_nodes = left["node"].to_numpy()
    right_nodes = right["node"].to_numpy()
    if left_nodes[0] >= right_nodes[-1]:
        return np.empty(0)
    is_similar = (
        _cosine_similarities(left["embedding"], right["embedding"]) >= threshold
    )
    is_cross_clique = left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
    left_idx, right_idx = np.nonzero(
        is_similar & is_cross_clique & (left_nodes[:, None] < right_nodes)
    )
    if not len(left_idx):
        return left_idx

    shape = (-1, family.tables, family.probes)
    left_codes, right_codes = (
        side["codes"].flatten().to_numpy().reshape(shape) for side in (left, right)
    )
    for table in range(left["bucket"][0].as_py() // 2 % family.tables):
        is_new = (left_codes[left_idx, table] != right_codes[right_idx, table, :1]).all(
            axis=1
        )
        left_idx = left_idx[is_new]
        right_idx = right_idx[is_new]
        if not len(left_idx):
            return left_idx

    nodes, endpoints = np.unique(
        np.stack([left_nodes[left_idx], right_nodes[right_idx]]), return_inverse=True
    )
    neighbour_copies = np.concatenate(
        [right["copies"].to_numpy()[right_idx], left["copies"].to_numpy()[left_idx]]
    )
    edge_counts = np.bincount(endpoints.ravel(), neighbour_copies).astype(np.int64)
    return np.stack(
        [nodes, edge_counts, nodes[_label_components(len(nodes), *endpoints)]], axis=1
    )


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the smallest node in its connected component."""
    labels = np.arange(count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
