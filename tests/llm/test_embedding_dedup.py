"""Tests for cross-polytope LSH deduplication against a brute-force all-pairs comparison."""

from collections import Counter
from functools import reduce
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.builders import create_df
from tests.compare import to_multiset, bag_of, collect_rows
from tests.llm.brute_force import expected_near_duplicate_vector_rows
from tests.llm.corpora import with_conflicting_columns
from viewlake.llm import embedding_dedup, queries
from viewlake.llm.embedding_dedup import (
    CrossPolytope,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from viewlake.llm.support.cells import map_cells

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vector_pairs(
    cosine: float, n_pairs: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of random unit vectors with exactly the given cosine similarity."""
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_pairs, dimensions, 2))
    ).Q
    return (
        basis[..., 0],
        cosine * basis[..., 0] + np.sqrt(1 - cosine**2) * basis[..., 1],
    )


def measure_recall(hash_family: CrossPolytope, cosine: float, dimensions: int) -> float:
    left_codes, right_codes = map(
        hash_family.codes, make_vector_pairs(cosine, 2_000, dimensions, 0)
    )
    return (left_codes == right_codes[..., :1]).any(axis=(1, 2)).mean()


def test_fast_transform_matches_hadamard_matrix():
    assert np.array_equal(
        hadamard_transform(np.eye(16)),
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4),
    )


@pytest.mark.parametrize(
    ("vectors", "dimensions"), [(10, 3), (10**4, 64), (10**9, 64), (10**4, 200)]
)
def test_recall_at_threshold_is_high_across_dataset_sizes(vectors, dimensions):
    assert (
        measure_recall(
            CrossPolytope.tuned(vectors, dimensions, 0.95, 0.999), 0.95, dimensions
        )
        > 0.99
    )


def test_multiprobe_improves_recall_with_few_false_positives():
    assert (
        measure_recall(CrossPolytope(10, 3, probes=1), 0.95, 64)
        < 0.95
        < 0.99
        < measure_recall(CrossPolytope(10, 3), 0.95, 64)
    )
    assert measure_recall(CrossPolytope(10, 3), 0.0, 64) < 0.002


def test_clusters_chains_and_near_threshold_pairs_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + 0.04 * rng.normal(size=(1_200, 64))
    angles = np.arange(12)[:, None] * 0.2
    x_axis, y_axis = make_vector_pairs(0, 1, 64, 2)
    chain = np.cos(angles) * x_axis + np.sin(angles) * y_axis
    vector_groups = [
        cluster,
        cluster[:1].repeat(300, 0),
        7 * cluster[:5],
        chain,
        *make_vector_pairs(0.9501, 10, 64, 3),
    ]
    vectors = rng.permutation(
        np.concatenate([*vector_groups, *make_vector_pairs(0.9499, 100, 64, 4)])
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, _VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    assert bag_of(result_df) == Counter(
        expected_near_duplicate_vector_rows(range(len(vectors)), vectors)
    )


def test_loose_cluster_has_exact_edges_inside_and_outside_clique(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=64) + np.linspace(0.02, 0.3, 150)[:, None] * rng.normal(
        size=(150, 64)
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, _VECTOR_SCHEMA, enumerate(vectors.tolist())), recall=1 - 1e-7
    )
    assert bag_of(result_df) == Counter(
        expected_near_duplicate_vector_rows(range(len(vectors)), vectors)
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    cluster_size, comparison_counts = 5_000, []
    center, neighbor = make_vector_pairs(0.97, 1, 64, 5)
    vectors = np.concatenate(
        [
            neighbor,
            center + 0.005 * np.random.default_rng(3).normal(size=(cluster_size, 64)),
        ]
    )

    def map_cells_spy(cells_df, *args):
        pair_count = (count_if("on_left") * count_if(~col("on_left"))).alias("pairs")
        comparison_counts.append(
            cells_df.groupBy("bucket", "cell")
            .agg(pair_count)
            .agg(F.sum("pairs"))
            .first()[0]
        )
        return map_cells(cells_df, *args)

    with patch.object(embedding_dedup, "map_cells", map_cells_spy):
        result_df = find_near_duplicate_vectors(
            create_df(spark, _VECTOR_SCHEMA, enumerate(vectors.tolist()))
        )
    assert bag_of(result_df, "n_links", "component_id") == {
        (cluster_size, 0): cluster_size + 1
    }
    assert cluster_size <= sum(comparison_counts) < 30 * cluster_size


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (23, [3.0, 4.0, 0.0]),
    ]
    vectors_df = create_df(
        spark,
        _VECTOR_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 4.0])],
    )
    assert bag_of(
        find_near_duplicate_vectors(with_conflicting_columns(vectors_df))
    ) == to_multiset(
        *[
            (vec_id, 0, vec_id, True)
            for vec_id in (*range(len(invalid_vectors)), 23, None)
        ],
        *[(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)],
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(create_df(spark, _VECTOR_SCHEMA, [])))
        == []
    )


def test_query_matches_brute_force(spark, tables):
    embeddings = pq.read_table(f"{tables}/embeddings.parquet").to_pydict()
    expected = expected_near_duplicate_vector_rows(
        embeddings["vec_id"], np.array(embeddings["embedding"])
    )
    assert bag_of(queries.near_duplicate_embeddings(spark, tables)) == Counter(expected)
