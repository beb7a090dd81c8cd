"""Small test corpora. All texts, including the edge cases, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  MIXED\tcase\x0bwords\r\n",
    "no\u00a0break\u2003space\x1cor\x85line",
    "nul\x00byte \x00 \x00\x00",
    "Straße ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 😀 日本語",
    "12345 67.89 !!!",
]

# Names the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row size score count copies block shard node bucket cell key start data rank weight level target sketch "
    "text_hash n_words n_bytes component_id kept SCORE_ a.b"
).split()


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzäé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_columns_preserved(result_df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except for those overwritten by operator output."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if row[name] != f"own {name}"
    } == set(overwritten_columns)
