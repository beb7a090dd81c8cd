"""Tests for the distributed suffix sort and byte-level deduplication, checked against brute force."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from tests.builders import create_df
from tests.compare import bag_of, collect_rows
from tests.llm.brute_force import find_repeated_spans, remove_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.suffix_dedup import remove_repeated_bytes
from viewlake.llm.suffix_sort import SuffixSorter


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int = 200, **options
) -> None:
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            len(text),
            sum(end - start for start, end in spans),
            tuple(spans),
            bytes(remove_spans(text, spans)),
        )
        for (doc_id, _), text, spans in zip(
            rows, texts, find_repeated_spans(texts, min_length)
        )
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(create_docs_df(spark, rows)), min_length, **options
    )
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert_columns_preserved(deduped_df, "n_bytes")


@pytest.mark.parametrize("name", [5, 10, 27, 200])
def test_ranks_order_suffixes_by_fixed_length_prefix(side_by_side, name):
    @side_by_side
    def check(spark, depth):
        rng = random.Random(depth)
        base = bytes(rng.choices(b"\x00\x01\xff", k=700))
        variants = [
            base[rng.randrange(90) : pos] + b"\x02" + base[pos + 1 :]
            for pos in range(200, 700, 60)
        ]
        strings = {
            bytes([n]): data
            for n, data in enumerate(
                [base, *variants, b"\x00" * 3_000, b"ab" * 200, b"", b"a"]
            )
        }
        sorter = SuffixSorter(
            create_df(spark, "key binary, data binary", strings.items()),
            depth,
            block_bytes=900,
        )
        with sorter, sorter.ranks() as ranked_df:
            actual = [
                (rank, strings[key][start : start + depth])
                for key, start, rank in collect_rows(ranked_df)
            ]
        assert len(actual) == sum(
            max(len(data) - depth + 1, 0) for data in strings.values()
        )
        ranks, prefixes = zip(*sorted(set(actual)))
        assert list(prefixes) == sorted(set(prefixes)) and len(set(ranks)) == len(ranks)


def test_dedup_is_byte_exact_on_edge_cases(spark):
    at_threshold, below_threshold, split_text = (
        random_text(100, seed, "abcdef") for seed in (1, 2, 3)
    )
    hot_text = random_text(60, 4)
    texts = [
        *[f"{'#' * shift}{at_threshold[:200]}{shift}" for shift in (0, 1)],
        *[f"{marker}{below_threshold[:199]}{marker}" for marker in "<>"],
        *[split_text[:150], split_text[150:300], split_text[:300]],
        *["x" * 200, "y" * 201, "ab" * 40_000, "é" * 101, "xyz" * 67 + "xy"],
        *["\x00" * count for count in (100, 150, 199, 200)],
        *[
            f"{random_text(n % 9, n)}{hot_text}{random_text(n % 7, -n)}"
            for n in range(10, 200)
        ],
        f"{random_text(50, 5)} {random_text(30_000, 6)} {random_text(50, 5)}",
        *EDGE_CASE_TEXTS,
    ]
    duplicate_id_rows = [
        (None, random_text(50, 7)),
        (None, hot_text),
        (0, random_text(50, 8)),
        *[(-1, random_text(50, 9))] * 2,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows], block_bytes=20_000
    )


def test_removes_heavily_duplicated_text_from_copies_and_overlapping_rows(spark):
    hot_rows = [
        (1, random_text(60, 1)),
        (None, random_text(90, 2, "abc")[:200]),
        (1, random_text(90, 3, "abc")[:199]),
        (None, None),
    ]
    unique_rows = [
        (1, f"{random_text(40, 4)} {random_text(40, 1)}"),
        (None, random_text(50, 5)),
    ]
    assert_matches_brute_force(spark, hot_rows * 300 + unique_rows)


@pytest.mark.parametrize("name", [1, 3, 14, 22])
def test_matches_brute_force_on_two_letter_alphabet(side_by_side, name):
    @side_by_side
    def check(spark, min_length):
        rng = random.Random(min_length)
        texts = [
            "".join(rng.choices("ab", k=rng.randrange(120))) + chr(200 + n)
            for n in range(80)
        ]
        assert_matches_brute_force(spark, list(enumerate(texts)), min_length)


def test_handles_empty_and_duplicate_free_input(spark):
    assert collect_rows(remove_repeated_bytes(documents(spark, []))) == []
    assert_matches_brute_force(spark, [(1, None), (2, random_text(100, 1))])


def test_query_matches_brute_force(spark, tables, given_texts):
    texts = [text.encode() for text in given_texts.values()]
    expected = []
    for doc_id, text, spans in zip(given_texts, texts, find_repeated_spans(texts, 200)):
        kept_bytes = bytes(remove_spans(text, spans))
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert bag_of(queries.repeated_bytes(spark, tables)) == Counter(expected)
