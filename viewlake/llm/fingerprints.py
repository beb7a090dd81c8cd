"""Document fingerprinting with FracMinHash sketches, using only built-in column functions.

A sketch is the sorted set of all shingle hashes in the lowest ``1 / scale`` of the hash range
(Irber et al., 2022). Unlike a fixed-size sketch, it grows with the text, and the same shingles are
sampled in every text. The sketch of a union is therefore the union of the sketches, and the fraction
of a short text's sketch found in a longer text's sketch estimates their containment.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from viewlake.llm.support.frames import nest_input_columns, restore_input_columns
from viewlake.llm.support.texts import text_or_empty, words
from viewlake.operators.joins import skew_aware_join

SCALE = 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the FracMinHash sketch of a text's lower-cased word shingles.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. The sketch is empty
    for null or blank text, and may be empty if the shingle count is below a small multiple of ``scale``.
    """
    max_hash = -(2**63) + 2**64 // scale - 1

    def hash_shingles(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, greatest(size(hashes) - shingle_words + 1, lit(1))
        )
        offsets = range(1, shingle_words)
        return transform(
            start_hashes,
            lambda first, i: xxhash64(first, *[get(hashes, i + k) for k in offsets]),
        )

    word_hashes = transform(words(lower(text)), lambda word: xxhash64(word))
    sampled_hashes = F.filter(
        _evaluate_once(word_hashes, hash_shingles), lambda value: value <= max_hash
    )
    return sort_array(array_distinct(sampled_hashes))


def fingerprint(text: Column | str, text_sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash.

    If the sketch is empty, fall back to ``=`` plus a hash of the full text, so unrelated short texts do not collide.
    """

    def to_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    fallback = concat(lit("="), to_hex(xxhash64(text_or_empty(text))))
    return when(
        size(text_sketch) > 0, array_join(transform(text_sketch, to_hex), "")
    ).otherwise(fallback)


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query's shingles found in the reference; null if the query sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and ``fingerprint`` columns. Both depend only on ``text``; null text is treated as empty."""
    sketched = nest_input_columns(
        docs, "text", sketch("text", scale, shingle_words).alias("sketch")
    )
    return restore_input_columns(
        sketched, sketch="sketch", fingerprint=fingerprint("text", "sketch")
    )


def compare_texts(
    docs: DataFrame,
    *other_columns: str,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Fingerprint ``text`` and ``other_columns``, and estimate the containment of ``text`` in each of those columns.

    Adds ``fingerprint`` and, for each other column, ``<column>_fingerprint`` and a ``near_<column>``
    score from 0 to 1. A text with an empty sketch scores 1 on an exact match and 0 otherwise.
    Null text is treated as empty.
    """
    texts = {name: text_or_empty(col("row")[name]) for name in ("text", *other_columns)}
    sketched = nest_input_columns(
        docs,
        *[sketch(name, scale, shingle_words).alias(f"{name}_sketch") for name in texts],
    )
    output_columns = {"fingerprint": fingerprint(texts["text"], "text_sketch")}
    for name in other_columns:
        exact_match = (texts["text"] == texts[name]).cast("double")
        output_columns[f"{name}_fingerprint"] = fingerprint(
            texts[name], f"{name}_sketch"
        )
        output_columns[f"near_{name}"] = coalesce(
            containment("text_sketch", f"{name}_sketch"), exact_match
        )
    return restore_input_columns(sketched, **output_columns)


def estimate_corpus_containment(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the fraction of each query's shingles found anywhere in a corpus. Both inputs need a ``sketch`` column.

    Returns ``doc_id`` and ``containment``, which is null for an empty sketch. Rows that share an id are
    aggregated together. The merged corpus sketch stays a distributed table of hashes and is never collected.
    """
    corpus_hashes = (
        corpus.select(explode("sketch").alias("hash"))
        .distinct()
        .withColumn("found", lit(1))
    )
    query_hashes = queries.select("doc_id", explode_outer("sketch").alias("hash"))
    match_ratio = try_divide(count("found"), count("hash"))
    return (
        skew_aware_join(query_hashes, corpus_hashes, ["hash"], "left")
        .groupBy("doc_id")
        .agg(match_ratio.alias("containment"))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]
