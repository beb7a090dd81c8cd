"""Tests for sequence packing: best-fit bin selection and a lossless round trip of all words."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import bag_of, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.packing import (
    pack_best_fit,
    pack_documents,
    plan_sequences,
    estimate_training_costs,
)

# Sequence length 20 has the lowest cost per word.
_COSTS = {10: 12.0, 20: 21.0, 40: 50.0}


def naive_best_fit(sizes: list[int]) -> tuple[list[int], list[int]]:
    """Reference best-fit implementation that scans every open bin for each item."""
    assignments, capacities, loads = [], [], []
    for item_idx, size in enumerate(sizes):
        candidate_bins = [
            (capacities[i] - load, i)
            for i, load in enumerate(loads)
            if load + size <= capacities[i]
        ]
        if not candidate_bins:
            valid_lengths = [length for length in _COSTS if length >= size]
            capacities.append(
                min(
                    valid_lengths,
                    key=lambda length: _COSTS[length]
                    / min(length, sum(sizes[item_idx:])),
                )
            )
            loads.append(0)
        assignments.append(min(candidate_bins)[1] if candidate_bins else len(loads) - 1)
        loads[assignments[-1]] += size
    return assignments, [
        min(length for length in _COSTS if length >= load) for load in loads
    ]


def test_best_fit_opens_cheapest_bin_fills_tightest_and_downsizes():
    assert pack_best_fit([30, 12, 11, 9, 8], _COSTS) == (
        [0, 1, 2, 2, 1],
        [0, 0, 0, 11, 12],
        [40, 20, 20],
    )
    assert pack_best_fit([9, 15], _COSTS) == ([0, 1], [0, 0], [10, 20])


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_naive_implementation(seed):
    sizes = sorted(
        random.Random(seed).choices(range(1, 41), [1 / n for n in range(1, 41)], k=300),
        reverse=True,
    )
    bins, _, capacities = pack_best_fit(sizes, _COSTS)
    assert (bins, capacities) == naive_best_fit(sizes)


def test_mixed_lengths_cost_less_than_max_length_only():
    rng = random.Random(0)
    costs = estimate_training_costs([512, 2_048, 8_192])
    sizes = sorted(
        (min(8_192, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(3_000)),
        reverse=True,
    )
    mixed_cost, fixed_cost = (
        sum(map(costs.get, pack_best_fit(sizes, cost_map)[2]))
        for cost_map in (costs, {8_192: costs[8_192]})
    )
    assert mixed_cost < 0.98 * fixed_cost


def test_every_word_is_packed_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(size, size) for size in (39, 40, 41, 80, 20_001)],
        "a " * 40 + "a",
        "long" * 500,
    ]
    rows = [
        *enumerate(texts),
        (3, "same id"),
        (None, "no id"),
        (None, "none either"),
        *[(99, "a copy")] * 3,
    ]
    chunks = Counter()
    for sequence in pack_documents(
        with_conflicting_columns(create_docs_df(spark, rows)), _COSTS
    ).collect():
        words = split_words(sequence.text)
        assert len(words) == sequence.n_words == sum(sequence.lengths)
        assert sequence.capacity == min(
            length for length in _COSTS if length >= len(words)
        )
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            chunks[doc_id, start, *words[:length]] += 1
            words = words[length:]
    doc_words = [(doc_id, split_words(text)) for doc_id, text in rows]
    assert chunks == Counter(
        (key, i, *words[i : i + 40])
        for key, words in doc_words
        for i in range(0, len(words), 40)
    )


def test_duplicate_rows_are_spread_across_shards_regardless_of_partitioning(spark):
    rows = (
        [(0, "flood", 7)] * 1_000
        + [(n, "text", n % 37) for n in range(1, 2_000)]
        + [(-1, "", None), (-2, "", -5)]
    )
    docs = create_df(spark, "doc_id long, text string, n_tokens int", rows)
    plan, repartitioned_plan = (
        plan_sequences(df, _COSTS, col("n_tokens"), 300)
        for df in (docs, docs.repartition(5))
    )
    assert bag_of(plan) == bag_of(repartitioned_plan)
    duplicates_df = plan.filter("doc_id = 0")
    assert sorted(collect_rows(duplicates_df, "copy")) == list(zip(range(1_000)))
    assert max(bag_of(duplicates_df, col("sequence_id") % 10).values()) == 100


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(plan_sequences(documents(spark, [])))
        == collect_rows(pack_documents(documents(spark, [])))
        == []
    )


def test_query_packs_all_words_contiguously_with_little_padding(
    spark, tables, given_texts
):
    words_per_sequence = defaultdict(int)
    words_per_doc = Counter()
    for chunk in queries.sequence_plan(spark, tables).orderBy("offset").collect():
        assert (
            chunk.offset
            == words_per_sequence[chunk.sequence_id, chunk.capacity]
            <= chunk.capacity - chunk.length
        )
        words_per_sequence[chunk.sequence_id, chunk.capacity] += chunk.length
        words_per_doc[chunk.doc_id] += chunk.length
    assert words_per_doc == Counter(
        {doc_id: len(split_words(text)) for doc_id, text in given_texts.items()}
    )
    assert words_per_doc.total() > 0.98 * sum(
        capacity for _, capacity in words_per_sequence
    )
