"""Tests for source mixing: targets against a reference implementation, and Pareto sampling properties."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import bag_of, collect_rows
from tests.llm.brute_force import expected_mix_targets, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.mixing import mix_sources, materialize_mix, assign_cyclic_weights

_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def assert_meets_targets(mix_df: DataFrame) -> None:
    rows = mix_df.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_mix_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1e-6
        )


def make_single_source_inputs(
    spark, word_counts: list[int]
) -> tuple[DataFrame, DataFrame]:
    docs = create_df(
        spark,
        _DOCUMENT_SCHEMA,
        [(doc_id, "w " * n_words, "web") for doc_id, n_words in enumerate(word_counts)],
    )
    return docs, create_df(spark, "source string, weight double", [("web", 1.0)])


def test_capped_empty_null_and_skewed_sources_meet_targets(spark):
    doc_counts = {
        "Z": 3,
        "a": 3_000,
        "b": 40,
        "é": 200,
        "😀": 150,
        "\uffff": 90,
        None: 300,
    }
    rows = [
        (n, "w " * (1 + n * n % 47), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, None, "wordless"),
        (2, "w " * 30_000, "a"),
    ]
    docs = with_conflicting_columns(create_df(spark, _DOCUMENT_SCHEMA, rows))
    mix_df = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert_meets_targets(mix_df)
    assert_columns_preserved(mix_df, "size", "copies", "target")
    assert bag_of(
        mix_sources(docs.repartition(3), assign_cyclic_weights(docs, (5, 2, 1)))
    ) == bag_of(mix_df)


def test_fixed_size_sample_matches_unequal_inclusion_probabilities(spark):
    # Target the expected fraction of words for an inclusion probability of 0.15 per word, capped at 1.
    docs, weights_df = make_single_source_inputs(spark, [1, 4, 20] * 2_000)
    target_fraction = (0.15 * 1 + 0.6 * 4 + 1 * 20) / 25
    mix_df = mix_sources(
        docs, weights_df, target_fraction, size_exponent=1, sample_unit="documents"
    )
    copies_by_size = dict(collect_rows(mix_df.groupBy("size").sum("copies")))
    assert copies_by_size == {
        1: pytest.approx(300, abs=45),
        4: pytest.approx(1_200, abs=45),
        20: 2_000,
    }
    assert sum(copies_by_size.values()) == 3_500


def test_upsampling_guarantees_full_copies_and_remainder_varies_by_seed(spark):
    docs, weights_df = make_single_source_inputs(spark, [5] * 100)
    first_df, second_df = (
        mix_sources(docs, weights_df, 2.4, seed=seed) for seed in (1, 2)
    )
    assert (
        bag_of(first_df, "copies")
        == bag_of(second_df, "copies")
        == {(2,): 60, (3,): 40}
    )
    assert bag_of(first_df) != bag_of(second_df)


def test_mix_replicates_rows_unchanged_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "web"),
        (2, "c d e f", "unlisted"),
        (3, None, "web"),
    ]
    docs = with_conflicting_columns(create_df(spark, _DOCUMENT_SCHEMA, rows))
    result_df = materialize_mix(docs, make_single_source_inputs(spark, [])[1])
    assert bag_of(result_df) == dict.fromkeys(
        bag_of(docs.filter(col("doc_id") == 1)), 4
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, _DOCUMENT_SCHEMA, [])
    assert collect_rows(mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))) == []


def test_query_meets_targets(spark, tables, given_texts):
    mix_df = queries.source_mix(spark, tables)
    assert dict(collect_rows(mix_df, "doc_id", "size")) == {
        doc_id: len(split_words(text)) for doc_id, text in given_texts.items()
    }
    assert_meets_targets(mix_df)
