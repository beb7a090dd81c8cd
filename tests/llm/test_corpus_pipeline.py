"""End-to-end pipeline tests on the smallest dataset plus injected documents. The toxic text is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.builders import create_df
from tests.compare import bag_of, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from viewlake.llm.queries import load
from viewlake.storage import materialize


def neutral_text(n_words: int, seed: int) -> str:
    return random_text(n_words, seed, "jkqxyz")


_PASSAGE = neutral_text(60, 1)
_INJECTED_DOCS = {
    1_001: f"{neutral_text(40, 2)}. You stupid idiot. Pathetic worthless moron. Disgusting loser.",
    1_002: neutral_text(300, 3),
    1_003: neutral_text(300, 3),
    1_004: f"{neutral_text(300, 3)} jkq",
    1_005: f"{neutral_text(100, 4)}\n{_PASSAGE}",
    1_006: f"{_PASSAGE} {neutral_text(100, 5)}",
    1_007: _PASSAGE,
    1_008: f"  {neutral_text(100, 6)}\t\n",
}


@pytest.fixture(scope="module")
def results(spark, tables) -> list[DataFrame]:
    """Return the pipeline input followed by the output of each stage."""
    base_df = load(spark, tables)
    extra_rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in _INJECTED_DOCS.items()
    ]
    extra_rows += [
        (None, text, None, None, None) for text in EDGE_CASE_TEXTS
    ] + extra_rows[-1:]
    stage_dfs = [
        materialize(
            with_conflicting_columns(
                base_df.union(create_df(spark, base_df.schema.toDDL(), extra_rows))
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tables)))
    return stage_dfs


def collect_injected_docs(docs: DataFrame) -> list[tuple]:
    return sorted(collect_rows(docs.filter("doc_id > 1000"), "doc_id", "text"))


def test_stages_before_packing_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[1:-1])
    assert results[3].filter(col("n_chars") != length("text")).isEmpty()


def test_filters_drop_toxic_and_duplicate_documents_without_modifying_others(results):
    input_rows, non_toxic_rows, deduplicated_rows = map(bag_of, results[:3])
    assert (
        deduplicated_rows < non_toxic_rows < input_rows
        and non_toxic_rows.total() > 0.8 * input_rows.total()
    )
    assert [doc_id for doc_id, _ in collect_injected_docs(results[1])] == [
        *range(1_002, 1_009),
        1_008,
    ]
    assert [doc_id for doc_id, _ in collect_injected_docs(results[2])] == [
        1_002,
        *range(1_005, 1_009),
    ]


def test_removes_repeated_passage_and_preserves_clean_texts(results):
    expected = {
        1_002: _INJECTED_DOCS[1_002],
        1_005: f"{neutral_text(100, 4)}\n",
        1_006: neutral_text(100, 5),
        1_008: _INJECTED_DOCS[1_008],
    }
    assert collect_injected_docs(results[3]) == list(expected.items())
    assert results[3].filter("doc_id IS NULL").count() == len(EDGE_CASE_TEXTS)


def test_mixing_preserves_corpus_size_and_packing_keeps_all_words(results):
    cleaned_words, mixed_words, packed_words = (
        Counter(
            word for (text,) in collect_rows(df, "text") for word in split_words(text)
        )
        for df in results[3:]
    )
    copy_counts = bag_of(results[4])
    assert copy_counts.keys() < bag_of(results[3]).keys() and set(
        copy_counts.values()
    ) == {1, 2, 3}
    assert (
        mixed_words.total() == pytest.approx(cleaned_words.total(), rel=0.05)
        and packed_words == mixed_words
    )


def test_handles_empty_input(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        load(spark, tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
