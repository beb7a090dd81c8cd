"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, which are mean-pooled into document
scores. Texts are split into segments that are processed in batches, so the cost per byte does not
grow with text length. Inference is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    create_map,
    get,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from viewlake.llm import gru
from viewlake.llm.support.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    concat_ranges,
)
from viewlake.llm.support.frames import nest_input_columns, restore_input_columns
from viewlake.llm.support.texts import flatten, map_texts, encode_utf8
from viewlake.llm.support.training import balanced_sample

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SEGMENT_BYTES = 64
_SEGMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. Without training examples, ``languages`` is empty and ``network`` is None."""

    languages: list[str]
    network: gru.ByteGru | None


def train_language_model(
    docs: DataFrame,
    max_documents: int = 8_192,
    excerpt_bytes: int = 512,
    hidden_size: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    The training set is capped at ``max_documents`` and balanced by language. Each document contributes
    up to ``excerpt_bytes`` from a random offset. Rows with no id, no language or no letters are ignored,
    and duplicate rows count once. Training is deterministic for the same rows and seed.
    """
    max_offset = greatest(octet_length("text") - excerpt_bytes, lit(0))
    start = pmod(xxhash64(lit(seed), "text"), max_offset + 1).cast("int") + 1
    with balanced_sample(
        docs.select("doc_id", col("lang").alias("label")), max_documents, seed
    ) as sample:
        examples = (
            docs.select("doc_id", col("lang").alias("label"), "text")
            .join(broadcast(sample), ["doc_id", "label"])
            .filter(col("text").rlike(_LETTER_PATTERN))
            .select(
                "label", substring(encode_utf8(), start, excerpt_bytes).alias("excerpt")
            )
            .distinct()
            .orderBy(xxhash64("excerpt"), "label")
            .limit(max_documents)
            .toArrow()
        )
    if not len(examples):
        return LanguageModel([], None)
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    text_idx, tokens = (
        np.hstack(parts) for parts in zip(*_iter_segment_batches(examples["excerpt"]))
    )
    return LanguageModel(
        languages.tolist(),
        gru.train(tokens, labels[text_idx], hidden_size, steps, seed),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``lang_scores``, a map from language to probability.

    If the text is null or has no letters, or the model had no training examples, the result is ``und``
    with score 0 and an empty map. Ties resolve to the first language in sort order.
    """
    if model.network:
        pooled = map_texts(
            lambda texts: _mean_pool_probabilities(texts, model.network),
            "array<double>",
        )
    else:
        pooled = lit(None).cast("array<double>")
    scored = nest_input_columns(
        docs,
        col("text").rlike(_LETTER_PATTERN).alias("has_letter"),
        pooled.alias("pooled"),
    )
    scores = when(col("has_letter"), col("pooled"))
    languages = lit(model.languages).cast("array<string>")
    max_score = array_max(scores)
    return restore_input_columns(
        scored,
        lang_pred=coalesce(
            get(languages, array_position(scores, max_score) - 1), lit(UNDETERMINED)
        ),
        score=coalesce(max_score, lit(0.0)),
        lang_scores=coalesce(map_from_arrays(languages, scores), create_map()),
    )


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: the ``start``, ``end`` and ``lang`` of each run of bytes with the same predicted language.

    Offsets are zero-based UTF-8 byte positions. The spans cover the whole text; null or empty text has no spans.
    """
    if not model.network:
        raise ValueError("The model has learned no language")

    def predict_spans(texts: pa.Array) -> pa.Array:
        offsets = flatten(texts)[1]
        labels = [np.zeros(0, dtype=np.int32)]
        for _, tokens in _iter_segment_batches(texts):
            predictions = (
                model.network.probabilities(tokens).argmax(axis=0).astype(np.int32)
            )
            labels.append(predictions.T[tokens.T != gru.PADDING])
        labels = np.concatenate(labels)
        bounds = np.union1d(np.flatnonzero(mark_run_starts(labels)), offsets)
        span_offsets = np.searchsorted(bounds, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        fields = [
            bounds[:-1] - text_starts,
            bounds[1:] - text_starts,
            pa.array(model.languages).take(labels[bounds[:-1]]),
        ]
        return pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        )

    return docs.withColumn(
        "lang_spans",
        map_texts(predict_spans, "array<struct<start: long, end: long, lang: string>>"),
    )


def _iter_segment_batches(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield segment batches in order, as each segment's text index and a token matrix with one column per segment."""
    data, offsets = flatten(texts)
    segment_counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
    text_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    segment_starts = (
        offsets[text_idx] + concat_ranges(0, segment_counts) * _SEGMENT_BYTES
    )
    for batch_start in range(0, len(text_idx), _SEGMENTS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
        positions = segment_starts[batch] + np.arange(_SEGMENT_BYTES)[:, None]
        tokens = data.take(positions, mode="clip").astype(np.int16)
        tokens[positions >= offsets[text_idx[batch] + 1]] = gru.PADDING
        yield text_idx[batch], tokens


def _mean_pool_probabilities(texts: pa.Array, network: gru.ByteGru) -> pa.Array:
    """Return each text's language probabilities, averaged over its bytes."""
    sums = np.zeros((len(texts), len(network.bias)))
    for text_idx, tokens in _iter_segment_batches(texts):
        np.add.at(
            sums,
            text_idx,
            (network.probabilities(tokens) * (tokens != gru.PADDING)).sum(axis=1).T,
        )
    means = sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(texts), sums.shape[1])), means.ravel()
    )
