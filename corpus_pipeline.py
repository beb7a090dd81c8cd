"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns; ``sf_dir`` is the input table directory. Every stage accepts
nulls, duplicate rows and empty input, with the behavior documented by its operator.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from viewlake import build_session
from viewlake.llm import (
    minhash_dedup,
    mixing,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from viewlake.llm.support.frames import nest_input_columns
from viewlake.storage import Snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return minhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, and drop documents left with no words as a result."""
    cleaned_df = substring_dedup.remove_repeated_windows(
        nest_input_columns(docs, "doc_id", "text", without="text")
    )
    has_removals = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(has_removals, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        cleaned_df.filter(~has_removals | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Copies keep their ID."""
    return mixing.materialize_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its text and the documents it contains."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage for the next stage."""
    docs = queries.load(spark, sf_dir)
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
