"""Tests for MinHash deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import to_multiset, bag_of, collect_rows
from tests.costs import shuffled
from tests.llm.brute_force import expected_near_duplicate_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.bayes import SequentialTest, prob_similarity_at_least
from viewlake.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from viewlake.session import session_settings
from viewlake.storage import materialize


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def assert_matches_brute_force(spark, texts: list[str | None], width: int) -> None:
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)),
        MinHashConfig(shingle_words=width),
    )
    assert bag_of(result_df) == Counter(
        expected_near_duplicate_rows(dict(enumerate(texts)), width)
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    assert prob_similarity_at_least(0.8, 24, 32) == pytest.approx(
        density[grid > 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(
    ("similarity", "fewest", "most"), [(0.8, 0.999, 1), (0.55, 0, 0.001)]
)
def test_pruning_keeps_similar_pairs_and_drops_others(similarity, fewest, most):
    hash_matches = np.random.default_rng(0).random((20_000, 252)) < similarity
    pair_ids = np.arange(len(hash_matches))
    retained_pairs, _ = SequentialTest.design(0.8, 1e-3, 252).survivors(
        hash_matches, np.ones_like(hash_matches), pair_ids, pair_ids
    )
    assert fewest <= len(retained_pairs) / len(pair_ids) <= most


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_numbered_text(prefix: str, start: int, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, start + n_words))

    at_threshold = [make_numbered_text("a", 0, 101), make_numbered_text("a", 0, 81)]
    below_threshold = [make_numbered_text("b", 0, 101), make_numbered_text("b", 0, 80)]
    chain = [
        make_numbered_text("c", 10 * step, 100)
        for step in random.Random(0).sample(range(30), 30)
    ]
    short_texts = ["One", "ONE ", "one\ttwo", "one two", "É", "é"]
    long_texts = [
        random_text(60_000, 1),
        apply_random_edits(random_text(60_000, 1), 100, 1),
    ]
    assert_matches_brute_force(
        spark,
        [
            *at_threshold,
            *below_threshold,
            *chain,
            *short_texts,
            *long_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
        2,
    )


@pytest.mark.parametrize("width", [2, 5])
def test_cluster_near_threshold_matches_brute_force(spark, width):
    base_text = random_text(30 * width, width)
    texts = [apply_random_edits(base_text, 1 + n % 7, n) for n in range(700)]
    assert_matches_brute_force(spark, texts + texts[:1] * 100, width)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a = random_text(80, 1)
    text_b = random_text(80, 2)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} more"),
        (None, text_a),
        (None, text_a),
        (8, text_b),
        (9, None),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    groups = bag_of(find_near_duplicate_groups(docs), "doc_id", "component_id", "kept")
    assert groups == to_multiset(
        *[(5, 5, True), (None, None, True)] * 2,
        (7, 5, False),
        (8, 8, True),
        (9, 9, True),
    )
    expected_rows = [
        (5, text_a),
        (None, text_a),
        (None, text_a),
        (8, text_b),
        (9, None),
    ]
    assert bag_of(drop_near_duplicates(docs)) == bag_of(
        with_conflicting_columns(create_docs_df(spark, expected_rows))
    )


def test_retained_rows_are_not_shuffled_when_ids_exceed_broadcast_threshold(spark):
    rows = [
        (n, f"text {n % 1_900}", random.Random(n).randbytes(15_000))
        for n in range(2_000)
    ]
    docs = materialize(create_df(spark, "doc_id long, text string, image binary", rows))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ), shuffled(spark) as shuffle_metrics:
        deduplicated_df = materialize(drop_near_duplicates(docs))
    assert 0 < shuffle_metrics.bytes_written < 2_000 * 15_000 / 3
    assert bag_of(deduplicated_df) == to_multiset(*rows[:1_900])


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, tables, given_texts):
    assert bag_of(queries.near_duplicate_documents(spark, tables)) == Counter(
        expected_near_duplicate_rows(given_texts, 2)
    )
