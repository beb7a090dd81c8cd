"""Tests for the shared utilities in viewlake.llm.support."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tests.builders import create_df
from tests.compare import bag_of, collect_rows
from viewlake.llm.support.arrays import expand_run_values, repack_bits, sort_rows
from viewlake.llm.support.cells import assign_cells, map_cells
from viewlake.llm.support.frames import with_exclusive_prefix_sums
from viewlake.llm.support.packets import RecordLayout, assign_blocks
from viewlake.llm.support.texts import flatten, is_whitespace, word_bounds, word_hashes
from viewlake.llm.support.training import balanced_sample

_UINT64_VALUES = st.sampled_from([0, 1, 2**32, 2**63, 2**64 - 1]) | st.integers(
    0, 2**64 - 1
)
_HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(_UINT64_VALUES, _UINT64_VALUES, _UINT64_VALUES)))
def test_rows_sort_lexicographically(rows):
    order, bounds = sort_rows(np.array(rows, dtype=np.uint64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert expand_run_values(np.diff(bounds), order, bounds).tolist() == [
        rows.count(row) for row in rows
    ]


@_HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 64), min_size=1, max_size=8))
def test_bit_packing_round_trips_through_lanes_and_records(widths):
    columns = [
        np.random.default_rng(width).integers(2**width, size=9, dtype=np.uint64)
        for width in widths
    ]
    lane_widths = [32] * -(-sum(widths) // 32)
    assert np.array_equal(
        repack_bits(repack_bits(columns, widths, lane_widths), lane_widths, widths),
        columns,
    )
    layout = RecordLayout(widths)
    assert all(
        map(np.array_equal, layout.unpack(layout.pack(columns).ravel()), columns)
    )


@_HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("a\x00 \né", max_size=40).map(str.encode)))
def test_word_bounds_match_split_and_hashes_identify_words(texts):
    data, offsets = flatten(pa.array([b"left out", *texts], pa.binary())[1:])
    starts, ends = word_bounds(~is_whitespace(data), offsets)
    words = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert words == [word for text in texts for word in (text or b"").split()]
    hashes = list(zip(*word_hashes(data, starts, ends)))
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_prefix_sums_carry_across_range_partitions(spark):
    sums_df = with_exclusive_prefix_sums(
        spark.range(500), [desc("id")], place=lit(1), larger=col("id")
    )
    assert sorted(collect_rows(sums_df)) == [
        (n, 499 - n, sum(range(n + 1, 500))) for n in range(500)
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, "common") for n in range(5_000)] + [
        (n, "rare") for n in range(-20, 0)
    ] * 2
    labelled_df = create_df(
        spark, "doc_id long, label string", [*rows, (None, "rare"), (1, None)]
    )
    sample = bag_of(balanced_sample(labelled_df, 200, seed=1).rows)
    label_counts = Counter(label for _, label in sample.elements())
    assert (
        label_counts["rare"] == 20
        and 70 < label_counts["common"] < 130
        and len(label_counts) == 2
    )
    assert (
        bag_of(balanced_sample(labelled_df.repartition(7), 200, seed=1).rows) == sample
    )


def test_assign_blocks_caps_heavily_duplicated_rows_at_two_copies(spark):
    normal_rows = [(n, "copy") for n in range(200)] + [(0, "twice")] * 2
    hot_rows = [(0, "flood"), (None, "flood"), (None, None)]
    blocks_df, hot_rows_df = assign_blocks(
        create_df(spark, "doc_id long, text string", normal_rows + hot_rows * 1_000),
        20,
        1,
    )
    assert bag_of(blocks_df, "doc_id", "text") == Counter(normal_rows + hot_rows * 2)
    assert bag_of(hot_rows_df, "doc_id", "text") == Counter(hot_rows * 1_000)
    assert max(bag_of(blocks_df, "block").values()) < 30


def test_hot_bucket_is_split_into_small_cells_covering_each_pair_once(spark):
    hot_rows = [(1, on_left, node) for on_left in (True, False) for node in range(300)]
    members_df = create_df(
        spark,
        "bucket long, on_left boolean, node long",
        [*hot_rows, (2, True, 5), (2, False, 5), (3, True, 6)],
    )

    def summarize_cell(left, right):
        return np.array(
            [
                [
                    len(left),
                    len(right),
                    left["node"].sum().as_py() * right["node"].sum().as_py(),
                ]
            ]
        )

    cells = collect_rows(
        map_cells(
            assign_cells(members_df, lit(1), 30),
            summarize_cell,
            "left",
            "right",
            "checksum",
        )
    )
    assert len(cells) == 100 and max(max(left, right) for left, right, _ in cells) < 60
    assert sum(checksum for *_, checksum in cells) == sum(range(300)) ** 2
