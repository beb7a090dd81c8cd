"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` and their ``labels`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from viewlake.llm import (
    embedding_dedup,
    language,
    minhash_dedup,
    mixing,
    packing,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from viewlake.llm.support.texts import words
from viewlake.llm.token_counts import count_tokens, tokenizer_path
from viewlake.sources.datasets import dataset_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = load(spark, data_dir, "labels").filter(~_is_in_fold(1, of=3))
    return toxicity.train_toxicity_model(load(spark, data_dir), train_labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir)
    is_held_out = _is_in_fold(2, of=4)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeated 200-byte strings and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(
        load(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences."""
    scored = toxicity.score_toxicity(
        load(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing documents into training sequences of 512 to 8,192 words."""
    return packing.plan_sequences(load(spark, data_dir)).drop("text_hash")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens."""
    counts = count_tokens(load(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeated 35-word windows and a digest of the remaining words."""
    cleaned = substring_dedup.remove_repeated_windows(
        load(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(array_join(words(), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


# DuckDB SQL equivalent of repeated_windows, used as a reference in tests.
REPEATED_WINDOWS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first_word,
           unnest([array_to_string(words[n:n + 34], ' ') FOR n IN range(1, len(words) - 33)]) AS content
    FROM split
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 35)) AS place
    FROM windows
    WHERE content IN (SELECT content FROM windows GROUP BY content HAVING count(*) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of documents that share at least 80% of their word bigrams."""
    return minhash_dedup.find_near_duplicate_groups(
        load(spark, data_dir), minhash_dedup.MinHashConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a weighted mix the same size as the corpus."""
    docs = load(spark, data_dir)
    mix = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vectors connected by a cosine similarity of at least 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
