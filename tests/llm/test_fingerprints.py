"""Tests for scaled hash sketches against exact shingle sets."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.compare import get_physical_plan, collect_rows
from tests.llm.brute_force import get_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import fingerprints
from viewlake.llm.fingerprints import (
    compare_texts,
    estimate_corpus_containment,
    fingerprint_documents,
    sketch,
)

_TEXT_PAIR_SCHEMA = "text string, other string"


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    texts = [random_text(100_000, 1), "a b " * 50, "two words", "A b c d e", None, " "]
    for text, full_sketch, scaled_sketch in collect_rows(
        documents(spark, texts), "text", sketch("text", 1), sketch("text", 8)
    ):
        assert len(full_sketch) == len(get_shingles(text, 5))
        assert scaled_sketch == [
            hash_value for hash_value in full_sketch if hash_value + 2**63 < 2**64 // 8
        ]


def test_unscaled_estimates_are_exact(spark):
    left = f"{random_text(200, 1)} {random_text(100, 2)}"
    right = f"{random_text(100, 2).upper()} {random_text(500, 3)}"
    sketches_df = create_df(spark, _TEXT_PAIR_SCHEMA, [(left, right)]).select(
        sketch("text", 1).alias("a"), sketch("other", 1).alias("b")
    )
    estimates = collect_rows(
        sketches_df,
        fingerprints.containment("a", "b"),
        fingerprints.estimate_jaccard("a", "b"),
    )
    assert estimates == [(96 / 296, 96 / (296 + 596 - 96))]


def test_containment_is_accurate_for_very_different_document_lengths(spark):
    long_text = (
        f"{random_text(50_000, 1)} {random_text(1_000, 2)} {random_text(50_000, 3)}"
    )
    short_texts = [
        random_text(1_000, 2),
        f"{random_text(1_000, 2)} {random_text(1_000, 4)}",
        random_text(1_000, 4),
    ]
    estimates = collect_rows(
        compare_texts(
            create_df(
                spark, _TEXT_PAIR_SCHEMA, [(text, long_text) for text in short_texts]
            ),
            "other",
        ),
        "near_other",
    )
    assert estimates == [(1.0,), (pytest.approx(0.5, abs=0.1),), (0.0,)]


def test_merged_sketches_match_full_text_sketch(spark):
    words = random_text(2_000, 1).split()
    chunks = [" ".join(words[:1_004]), " ".join(words[1_000:])]
    pair_df = create_df(spark, _TEXT_PAIR_SCHEMA, [chunks]).withColumn(
        "whole", lit(" ".join(words))
    )
    ((merged_sketch, full_sketch),) = collect_rows(
        pair_df, fingerprints.merge(sketch("text"), sketch("other")), sketch("whole")
    )
    assert merged_sketch == full_sketch
    query_df = fingerprint_documents(
        documents(spark, [" ".join(words), random_text(500, 2), None])
    )
    containment_df = estimate_corpus_containment(
        query_df, fingerprint_documents(documents(spark, chunks * 2))
    )
    assert dict(collect_rows(containment_df)) == {0: 1.0, 1: 0.0, 2: None}


def test_fingerprints_match_only_for_identical_texts_even_when_short(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, text) for text in EDGE_CASE_TEXTS]]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in collect_rows(fingerprints_df, "text", "fingerprint")
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert_columns_preserved(fingerprints_df, "sketch")
    comparison_df = compare_texts(
        create_df(
            spark, _TEXT_PAIR_SCHEMA, [(None, ""), ("a", "a"), ("a", "b"), ("", "b")]
        ),
        "other",
    )
    assert collect_rows(comparison_df, "near_other") == [(1.0,), (1.0,), (0.0,), (0.0,)]


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark, tables):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{tables}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(fingerprints_df)
    )
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []
