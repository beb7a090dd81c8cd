"""Tests for the count-min prefilter and word-window deduplication, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.brute_force import find_repeated_spans, remove_spans, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.count_min import BlockSketch, CountMin, decode_varints, encode_varints
from viewlake.llm.substring_dedup import remove_repeated_windows


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int = 35, **options
) -> None:
    texts = [tuple(split_words(text)) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            sum(end - start for start, end in spans),
            tuple(spans),
            *remove_spans(words, spans),
        )
        for (doc_id, _), words, spans in zip(
            rows, texts, find_repeated_spans(texts, window)
        )
    ]
    deduped_df = remove_repeated_windows(
        with_conflicting_columns(create_docs_df(spark, rows)), window, **options
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            *split_words(row.text),
        )
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert_columns_preserved(deduped_df, "n_words")


def test_varints_round_trip():
    values = np.array([0, 127, 128, 16_383, 16_384, 2**21, 2**28 - 1, 0])
    assert decode_varints(encode_varints(values)[0]).tolist() == values.tolist()


def test_merged_sketches_have_no_false_negatives_and_few_false_positives(spark):
    items = np.random.default_rng(0).integers(
        3_000_000, size=(4, 200_000), dtype=np.uint64
    )
    count_min = CountMin.for_items(items.size, false_positive_rate=0.02)
    sketches = [BlockSketch(count_min, block) for block in items]
    packets = pa.concat_tables(
        sketch.packets(block_id) for block_id, sketch in enumerate(sketches)
    )
    merged_df = count_min.merge(spark.createDataFrame(packets))
    estimates = np.stack(
        [
            sketch.estimates(merged_df.filter(f"block = {n}").toArrow())
            for n, sketch in enumerate(sketches)
        ]
    )
    is_duplicate = np.bincount(items.ravel().view(np.int64))[items] > 1
    assert (estimates[is_duplicate] == 2).all() and 0 < (
        estimates[~is_duplicate] > 1
    ).mean() < 0.02


@pytest.mark.parametrize("false_positive_rate", [0.02, 0.99])
def test_dedup_is_exact_regardless_of_prefilter_false_positive_rate(
    spark, false_positive_rate
):
    words = random_text(50, 3).split()
    hot_text = random_text(60, 4)
    texts = [
        *[
            f"before {random_text(35, 1)}",
            random_text(35, 1).replace(" ", "\r\n\t") + " after",
            random_text(35, 1).upper(),
        ],
        *[f"{marker} {random_text(34, 2)} {marker}" for marker in "<>"],
        *[" ".join(part) for part in (words[:25], words[25:], words)],
        *["x " * 35, "y " * 36, "a b " * 20_000],
        *[f"{'w' * 30}{suffix} {random_text(34, 10)}" for suffix in "12"],
        *[
            f"{random_text(n % 9, n)} {hot_text} {random_text(n % 7, -n)}"
            for n in range(20, 200)
        ],
        f"{random_text(50, 5)} {random_text(100_000, 6)} {random_text(50, 5)}",
        *EDGE_CASE_TEXTS,
    ]
    duplicate_id_rows = [
        (None, random_text(50, 7)),
        (None, hot_text),
        (0, random_text(50, 8)),
        *[(-1, random_text(50, 9))] * 2,
    ]
    rows = [*enumerate(texts), *duplicate_id_rows]
    assert_matches_brute_force(
        spark, rows, false_positive_rate=false_positive_rate, block_bytes=30_000
    )


@pytest.mark.parametrize("window", [1, 2, 9])
def test_matches_brute_force_on_three_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randrange(60))) + f" {n}" for n in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), window, block_bytes=300)


def test_removes_heavily_duplicated_text_from_copies_and_overlapping_rows(spark):
    hot_rows = [
        (1, random_text(60, 1)),
        (None, f" \n{random_text(35, 2)} "),
        (1, random_text(34, 3)),
        (None, None),
        (2, ""),
    ]
    unique_rows = [
        (1, f"{random_text(40, 4)} {random_text(40, 1)}"),
        (None, random_text(50, 5)),
    ]
    assert_matches_brute_force(spark, hot_rows * 300 + unique_rows, block_bytes=30_000)


def test_preserves_remaining_whitespace_and_nulls(spark):
    deduped_df = remove_repeated_windows(
        documents(spark, [" a\tb  x y\nc\n", "x y", None, " \n"]), window=2
    )
    assert collect_rows(deduped_df.orderBy("doc_id"), "text") == [
        (" a\tb  c\n",),
        ("",),
        (None,),
        (" \n",),
    ]


def test_result_is_independent_of_duplicate_count(spark):
    rows = [(1, " \na b\t")] * 2 + [(2, " \nc d\t")] * 5
    deduped_df = remove_repeated_windows(create_docs_df(spark, rows), window=2).drop(
        "doc_id"
    )
    assert collect_rows(deduped_df) == [(" \n", 2, 2, [{"start": 0, "end": 2}])] * 7


def test_columns_of_other_types_pass_through(spark):
    exprs = [
        "timestamp_seconds(5)",
        "map('at', array(timestamp_seconds(6)))",
        "1.50",
        "NULL",
        "parse_json('[1]')",
    ]
    docs = documents(spark, ["a b"]).selectExpr(
        "*", *[f"{expr} AS extra_{n}" for n, expr in enumerate(exprs)]
    )
    string_cols = [col(name).cast("string") for name in docs.columns]
    assert collect_rows(remove_repeated_windows(docs), *string_cols) == collect_rows(
        docs, *string_cols
    )


def test_handles_empty_input_and_null_text(spark):
    assert collect_rows(remove_repeated_windows(documents(spark, []))) == []
    assert_matches_brute_force(spark, [(1, None)])


def test_query_matches_reference_sql(spark, data_root, tables):
    assert_matches_sql(
        queries.repeated_windows(spark, tables),
        queries.REPEATED_WINDOWS_SQL,
        data_root / "sf0.001",
    )
