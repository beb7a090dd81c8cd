"""Tests for token counts, checked against encoding each full text with the tokenizers library."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import local_path
from tests.compare import bag_of, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from viewlake.llm import queries
from viewlake.llm.support.texts import flatten
from viewlake.llm.token_counts import LengthTable, count_tokens, tokenizer_path

_COLUMNS = ("doc_id", "n_bytes", "n_tokens", "over_limit")
_SPECIAL_TOKENS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
_FRAGMENTS = [*" \t\n\x0b\u00a0\u3000'.1aZΣé\u0301\x00", "  ", "'s", *_SPECIAL_TOKENS]


def expected_token_counts(
    rows: list[tuple], tokenizer_name: str = queries.TOKENIZER
) -> Counter:
    tokenizer = Tokenizer.from_file(str(local_path(tokenizer_path(tokenizer_name))))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    return Counter(
        (doc_id, len((text or "").encode()), count, count > 2_048)
        for (doc_id, text), count in zip(rows, counts)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"table_entries": 0}, {"table_entries": 50, "cache_entries": 3}]
)
def test_counts_match_tokenizer_regardless_of_table_and_cache_size(spark, sizes):
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(_FRAGMENTS, k=30)) for _ in range(300)]
    key_boundary_text = " ".join(
        "x" * length + suffix for length in range(5, 20) for suffix in ("", "1", "\x00")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        key_boundary_text,
        "a " * 2_048,
        "a " * 2_049,
        "z" * 5_000,
        random_text(50_000, 1),
    ]
    rows = [*enumerate(texts), *[(None, "twice over")] * 2]
    counts_df = count_tokens(
        with_conflicting_columns(create_docs_df(spark, rows)),
        tokenizer_path(queries.TOKENIZER),
        **sizes,
    )
    assert bag_of(counts_df, *_COLUMNS) == expected_token_counts(rows)
    assert_columns_preserved(counts_df, "n_bytes")


def test_length_table_lookup_matches_only_stored_keys():
    words = sorted(set(random_text(3_000, 2).encode().split()) - {b"x" * 15}, key=len)[
        :2_000
    ]
    table = LengthTable.of([*words[::2], b"x" * 15], len)
    data, offsets = flatten(pa.array([*words, b"x" * 15, b"x" * 16]))
    expected = [-1 if i % 2 else len(word) for i, word in enumerate(words)]
    assert table.look_up(data, offsets[:-1], offsets[1:]).tolist() == [
        *expected,
        15,
        -1,
    ]


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, ["a b"]), tokenizer_path("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            count_tokens(documents(spark, []), tokenizer_path(queries.TOKENIZER))
        )
        == []
    )


def test_query_matches_tokenizer_without_shuffle(spark, tables, given_texts):
    counts_df = queries.token_counts(spark, tables)
    assert bag_of(counts_df) == expected_token_counts(list(given_texts.items()))
    assert "Exchange" not in get_physical_plan(counts_df)
