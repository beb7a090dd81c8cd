"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is toxic. Each sentence gets a logistic
score from word-prefix features, and the document score is their noisy-OR, ``1 - prod(1 - p)``.
Training uses only document labels, but the learned sentence scores also identify the offending
sentences.

A document's prior odds are divided among its sentences, so length alone does not make it toxic. The
logit penalty is only the log of the sentence count, so one clear insult still flags a long text.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    least,
    lit,
    log,
    make_valid_utf8,
    when,
)

from viewlake.llm.minhash_dedup import find_near_duplicate_groups
from viewlake.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    run_bounds,
    sort_rows,
)
from viewlake.llm.support.frames import nest_input_columns, restore_input_columns
from viewlake.llm.support.texts import (
    sliding_uint64,
    keep_leading_bytes,
    flatten,
    iter_text_chunks,
    is_whitespace,
    map_texts,
    to_binary_array,
    encode_utf8,
    word_bounds,
)
from viewlake.llm.support.training import Adam, balanced_sample
from viewlake.operators.membership import bloom_semi_join
from viewlake.storage import Snapshot

THRESHOLD = 0.7

# Prefix features let inflected forms of a word share the weight learned for its stem.
_PREFIX_BYTES = range(3, 17)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_ENDS_SENTENCE = np.array([chr(byte) in ".!?" for byte in range(256)])
_MAX_OCCURRENCES_PER_DOCUMENT = 3
_MIN_EVIDENCE = 10.0
_EVIDENCE_PER_TOXIC_DOCUMENT = 0.2
_PRIOR_BIAS = -6.5
_PRIOR_WEIGHT = 4.0
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features``, their sentence-level logit ``weights``, and the document's prior log-odds (``bias``)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _Sentences(NamedTuple):
    """Sentences in a batch of texts. Text ``i`` spans sentences ``of_text[i]`` to ``of_text[i + 1]`` (exclusive)."""

    of_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    feature_owners: np.ndarray
    features: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))

    def having(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence index, vocabulary index) pairs for the features found in ``vocab``."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
        prefilter[vocab >> (64 - _PREFILTER_BITS)] = True
        candidates = np.flatnonzero(prefilter[self.features >> (64 - _PREFILTER_BITS)])
        vocab_idx = np.minimum(
            np.searchsorted(vocab, self.features[candidates]), len(vocab) - 1
        )
        pairs = (self.feature_owners[candidates] * len(vocab) + vocab_idx)[
            vocab[vocab_idx] == self.features[candidates]
        ]
        return np.divmod(np.unique(pairs), max(len(vocab), 1))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    shrinkage: float = 0.5,
    steps: int = 500,
    seed: int = 0,
) -> ToxicityModel:
    """Train a sentence-level model from ``labels``, which marks some ``doc_id`` values as ``toxic`` (1) or not (0).

    Exact and near duplicates with the same label count as one example. At most ``max_documents``
    full texts are sampled, half from each class if there are enough. Feature selection runs in
    Spark, and the model is fitted on all features strongly associated with the toxic class.

    Null labels and IDs are ignored, and duplicate rows count once. If either class has no examples,
    the model has no features and predicts nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    labelled_ids = valid_labels.select(
        col("doc_id").try_cast(docs.schema["doc_id"].dataType)
    ).dropna()
    texts = bloom_semi_join(docs.select("doc_id", "text"), labelled_ids)
    with Snapshot(
        _deduplicate_examples(texts, valid_labels)
    ) as deduped, balanced_sample(deduped, max_documents, seed) as ids:
        sampled = texts.join(broadcast(ids), "doc_id")
        examples = Snapshot(
            sampled.groupBy("doc_id", "label").agg(
                F.min(encode_utf8(_valid_text())).alias("text")
            )
        )
    with examples as train_df:
        features, confidence = _screen_features(train_df)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), -np.inf)
        patterns = _count_sentence_patterns(train_df, features)
    weights, bias = _fit_noisy_or(
        patterns, _PRIOR_WEIGHT * confidence, shrinkage, steps
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1], ``predicted`` (1 if ``score >= threshold``, else 0) and ``offending`` columns.

    ``offending`` lists the sentences that score at least 0.5, each with its ``score`` and its
    ``start`` and ``end`` UTF-8 byte offsets. A text predicted toxic always lists its top-scoring sentence.
    A null or empty text has no sentences and scores 0. Rows are scored independently.
    """
    scored = nest_input_columns(
        docs, _toxicity_prediction(model, threshold).alias("verdict")
    )
    score = col("verdict.score")
    return restore_input_columns(
        scored,
        score=score,
        predicted=(score >= threshold).cast("int"),
        offending="verdict.offending",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(nest_input_columns(docs, "text"), model, threshold)
    return scored.filter(col("predicted") == 0).select("row.*")


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` per near-duplicate group and ``label``. Texts without words form one group.

    Duplicates would otherwise dominate the sample and inflate the evidence for every word they contain.
    Both labels are kept because a toxic text may differ from its clean near duplicate by a single insult.
    """
    group = when(col("n_shingles") > 0, col("component_id"))
    members = labels.join(find_near_duplicate_groups(texts).distinct(), "doc_id")
    return (
        members.groupBy(group, "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
    )


def _toxicity_prediction(model: ToxicityModel, threshold: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        sentences = _split_sentences(texts)
        sentence_idx, feature_idx = sentences.having(model.features)
        text_idx = sentences.texts
        length_penalty = np.log(np.diff(sentences.of_text)[text_idx])
        logits = (
            model.bias
            - length_penalty
            + np.bincount(sentence_idx, model.weights[feature_idx], len(text_idx))
        )
        # Compute the noisy-OR in log space, where the sentence hazards, -log(1 - p), are additive.
        hazards = np.logaddexp(0, logits)
        scores = 1 - np.exp(-np.bincount(text_idx, hazards, len(texts)))

        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_idx, logits)
        flagged = np.flatnonzero(
            logits
            >= np.where(scores >= threshold, np.minimum(max_logits, 0), 0)[text_idx]
        )
        fields = [
            sentences.starts[flagged],
            sentences.ends[flagged],
            1 - np.exp(-hazards[flagged]),
        ]
        entries = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.of_text), entries
        )
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])

    result_type = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return map_texts(score_batch, result_type, _valid_text())


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts after newlines and after whitespace following ``.``, ``!`` or ``?``, and hash word prefixes."""
    data, offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= _ENDS_SENTENCE[data[:-1]] & is_whitespace(data[1:])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    sentence_offsets = np.searchsorted(bounds, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(sentence_offsets))

    lowered, lowered_bounds = flatten(
        pc.utf8_lower(to_binary_array(data, bounds).view(pa.string()))
    )
    starts, ends = word_bounds(_IS_WORD_BYTE[lowered], lowered_bounds)
    sentence_idx = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, lowered_bounds))
    )
    windows = sliding_uint64(lowered)
    sizes = ends - starts
    heads = keep_leading_bytes(windows[starts], sizes)
    tails = keep_leading_bytes(windows[starts + 8], sizes - 8)
    prefixes = []
    for length in _PREFIX_BYTES:
        # A prefix one byte longer than its word is zero-terminated, so it acts as a whole-word feature.
        eligible = np.flatnonzero(sizes + 1 >= length)
        sentence_idx = sentence_idx[eligible]
        heads = heads[eligible]
        tails = tails[eligible]
        sizes = sizes[eligible]
        prefixes.append(
            (
                sentence_idx,
                mix64(
                    keep_leading_bytes(heads, length)
                    + keep_leading_bytes(tails, length - 8) * GOLDEN_GAMMA
                ),
            )
        )
    return _Sentences(
        sentence_offsets,
        bounds[:-1] - text_starts,
        bounds[1:] - text_starts,
        *map(np.concatenate, zip(*prefixes)),
    )


def _screen_features(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features strongly associated with toxic documents, and a confidence in [0, 1] for each.

    Evidence is a log-likelihood ratio against the null hypothesis that a feature is equally common in both classes.
    Full confidence requires evidence from a sizeable fraction of the toxic documents, not just duplicates of one.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in iter_text_chunks(full_batch["text"])
        ):
            sentences = _split_sentences(batch["text"])
            text_idx = sentences.texts[sentences.feature_owners]
            order, bounds = sort_rows([sentences.features, text_idx])
            first_idx, term_counts = order[bounds[:-1]], np.minimum(
                np.diff(bounds), _MAX_OCCURRENCES_PER_DOCUMENT
            )
            features, toxic_counts = (
                sentences.features[first_idx],
                term_counts * batch["label"].to_numpy()[text_idx[first_idx]],
            )
            runs = run_bounds(mark_run_starts(features))
            sums = [
                np.diff(lengths_to_offsets(counts)[runs])
                for counts in (toxic_counts, term_counts)
            ]
            yield pa.record_batch(
                [features[runs[:-1]].view(np.int64), *sums],
                ["feature", "toxic", "total"],
            )

    n_toxic, n_clean = train_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, dtype=np.uint64), np.zeros(0)
    toxic, total = F.sum("toxic"), F.sum("total")
    clean = total - toxic
    prior = n_toxic / (n_toxic + n_clean)

    def llr_term(count: Column, expected_share: float) -> Column:
        return when(count > 0, count * log(count / total / expected_share)).otherwise(0)

    evidence = when(
        toxic * n_clean >= 2 * clean * n_toxic,
        llr_term(toxic, prior) + llr_term(clean, 1 - prior),
    )
    confidence = (toxic / (total + 2)) ** 2 * least(
        evidence / (_EVIDENCE_PER_TOXIC_DOCUMENT * n_toxic), lit(1)
    )
    selected = (
        train_df.mapInArrow(count_occurrences, "feature long, toxic long, total long")
        .groupBy("feature")
        .agg(evidence.alias("evidence"), confidence.alias("trust"))
        .filter(col("evidence") > min(_MIN_EVIDENCE, -n_toxic * np.log(prior) / 4))
        .toArrow()
    )
    features = selected["feature"].to_numpy().view(np.uint64)
    return np.sort(features), selected["trust"].to_numpy()[np.argsort(features)]


def _count_sentence_patterns(train_df: DataFrame, vocab: np.ndarray) -> pa.Table:
    """Count each document's sentences by pattern, which is the set of ``vocab`` features in a sentence."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in iter_text_chunks(full_batch["text"])
        ):
            sentences = _split_sentences(batch["text"])
            sentence_idx, feature_idx = sentences.having(vocab)
            bounds = np.searchsorted(sentence_idx, np.arange(len(sentences.starts) + 1))
            patterns = to_binary_array(feature_idx.astype(np.int32), 4 * bounds)
            if counts := Counter(zip(sentences.texts.tolist(), patterns.to_pylist())):
                text_idx, patterns = map(list, zip(*counts))
                columns = {
                    name: batch[name].take(text_idx) for name in ("doc_id", "label")
                }
                yield pa.record_batch(
                    {**columns, "features": patterns, "count": list(counts.values())}
                )

    train_df = train_df.select(col("doc_id").cast("long"), "label", "text")
    pattern_counts = train_df.mapInArrow(
        count_patterns, "doc_id long, label int, features binary, count long"
    ).toArrow()
    return pattern_counts.sort_by(
        [(name, "ascending") for name in ("doc_id", "label", "features")]
    )


def _fit_noisy_or(
    patterns: pa.Table, prior_weights: np.ndarray, shrinkage: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights by minimizing class-balanced, document-level cross-entropy.

    Weights shrink towards the ``prior_weights`` from feature selection rather than towards zero. A toxic document
    has many toxic words, so otherwise a few of them would explain all labels and the rest would get no weight.
    """
    is_bag_start = mark_run_starts(
        patterns["doc_id"].to_numpy(), patterns["label"].to_numpy()
    )
    bag_idx = np.cumsum(is_bag_start) - 1
    is_toxic = patterns["label"].to_numpy()[is_bag_start] == 1
    data, offsets = flatten(patterns["features"])
    feature_idx = data.view(np.int32).astype(np.intp)
    counts = patterns["count"].to_numpy()
    pattern_idx = np.repeat(np.arange(len(patterns)), np.diff(offsets) // 4)
    length_penalty = np.log(np.bincount(bag_idx, counts))[bag_idx]
    toxic_weight = max(1, np.count_nonzero(~is_toxic)) / np.count_nonzero(is_toxic)

    weights = prior_weights.copy()
    bias = np.array([_PRIOR_BIAS])
    optimizer = Adam([weights, bias])
    for step in range(steps):
        hazards = np.logaddexp(
            0,
            bias
            - length_penalty
            + np.bincount(pattern_idx, weights[feature_idx], len(patterns)),
        )
        bag_hazards = np.clip(np.bincount(bag_idx, counts * hazards), 1e-30, 100)
        d_bag_hazards = np.where(is_toxic, -toxic_weight / np.expm1(bag_hazards), 1.0)
        d_logits = d_bag_hazards[bag_idx] * counts * -np.expm1(-hazards)
        d_weights = np.bincount(
            feature_idx, d_logits[pattern_idx], len(weights)
        ) + shrinkage * (weights - prior_weights)
        optimizer.step(
            [d_weights, d_logits.sum() + bias - _PRIOR_BIAS],
            0.3 * min(1, 2 * (1 - step / steps)),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
