"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents whose signatures match on a whole band are candidates. Their signatures are then compared
batch by batch and pruned using posterior bounds (see ``bayes``), and the remaining pairs are verified
on their full shingle sets, so there are no false positives. For a pair exactly at the threshold, the
false negative rate is the probability that no band matches (3 in a million by default) plus at most
``miss_probability``.

Only connected components are needed, so large groups avoid an all-pairs comparison:

1. Documents with identical word sequences are deduplicated to one representative.
2. Each bucket member is compared with the bucket head, the member with the smallest id hash.
3. The other members of a bucket are compared pairwise only if they are still in different components.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from viewlake.llm.bayes import SequentialTest
from viewlake.llm.support.arrays import GOLDEN_GAMMA, mix64
from viewlake.llm.support.cells import assign_cells, map_cells
from viewlake.llm.support.frames import nest_input_columns
from viewlake.llm.support.texts import flatten, map_texts, encode_utf8
from viewlake.operators.components import connected_components
from viewlake.operators.joins import skew_aware_join
from viewlake.operators.membership import bloom_semi_join
from viewlake.storage import Snapshot, materialize

# A tile holds about _TILE_SHINGLES shingles, with each document counted as at least _MIN_SHINGLES.
_TILE_SHINGLES = 200_000
_MIN_SHINGLES = 400
_SHINGLES_PER_BATCH = 1_024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity criteria and LSH search parameters. A signature has ``bands * rows`` 16-bit values."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6
    miss_probability: float = 1e-6
    seed: int = 0


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Each document is represented by its distinct word shingles after ASCII lower-casing; a document
    with fewer than ``shingle_words`` words is a single shingle. Documents whose Jaccard similarity
    meets the threshold get an edge. ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks the document with that id.

    A text that is null or has no words matches nothing. A row with a null id has no edges and a null
    component, and is kept. Rows that share an id are treated as one document that can match on any of its texts.
    """
    docs = docs.select(
        col("doc_id").cast("long").alias("node"),
        "text",
        xxhash64("text").alias("text_hash"),
    )
    summary = map_texts(
        lambda texts: _compute_signatures(texts, config),
        "size long, digest binary, signature binary",
    )
    with Snapshot(
        docs.withColumn("summary", summary).select("node", "text_hash", "summary.*")
    ) as summaries:
        components = _find_components(
            summaries.filter((col("size") > 0) & col("node").isNotNull()), docs, config
        )
        labelled = _with_component(summaries.select("node", "size"), components)
        groups = materialize(labelled.toDF("doc_id", "n_shingles", "component_id"))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the document with the smallest id in each group, unchanged. If several rows share that id, keep one."""
    kept_ids = (
        find_near_duplicate_groups(docs, config)
        .filter("kept")
        .groupBy("doc_id")
        .count()
    )
    nested_docs = nest_input_columns(
        docs,
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    is_duplicate_id = col("doc_id").isNotNull() & (col("count") > 1)
    deduplicated = bloom_semi_join(
        nested_docs.drop("text_hash"),
        kept_ids.filter(~is_duplicate_id).select("doc_id"),
    ).select("row")
    if not kept_ids.filter(is_duplicate_id).isEmpty():
        duplicate_id_rows = skew_aware_join(
            nested_docs, kept_ids.filter(is_duplicate_id), ["doc_id"]
        )
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id")
            .agg(min_by("row", "text_hash"))
            .drop("doc_id")
        )
    return deduplicated.select("row.*")


def _find_components(
    summaries: DataFrame, docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Find connected components using the three steps in the module docstring.

    Texts are fetched once, and only for documents that share a bucket.
    """
    representatives = summaries.groupBy("digest").agg(F.min("node").alias("leader"))
    exact_edges = Snapshot(
        skew_aware_join(
            summaries.select("node", "digest"), representatives, ["digest"]
        ).drop("digest")
    )
    distinct_summaries = summaries.join(
        exact_edges.rows.select(col("leader").alias("node")).distinct(),
        "node",
        "left_semi",
    )

    with exact_edges, Snapshot(
        _find_candidate_buckets(distinct_summaries, config)
    ) as members:
        with Snapshot(
            _join_signatures_and_texts(members, summaries, docs)
        ) as candidates:

            def find_edges(sides: DataFrame) -> DataFrame:
                cells = assign_cells(
                    sides, greatest("size", lit(_MIN_SHINGLES)), _TILE_SHINGLES
                ).drop("size")
                return map_cells(
                    skew_aware_join(cells, candidates, ["node"]),
                    _CandidateVerifier(config),
                    "node",
                    "other",
                )

            components = connected_components(
                find_edges(_pair_with_bucket_heads(members)).union(exact_edges.rows)
            )
            non_head_members = _with_component(
                members.filter(col("node") != col("head")), components
            )
            with Snapshot(
                _pair_across_components(non_head_members)
            ) as cross_component_sides:
                return connected_components(
                    find_edges(cross_component_sides).union(components)
                )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return skew_aware_join(nodes, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_candidate_buckets(summaries: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the members of buckets that contain more than one document, each with its bucket's ``head``."""
    band_bytes = 2 * config.rows
    bands = summaries.withColumn(
        "band", explode(sequence(lit(0), lit(config.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "band", "node", "size")
    # Pick the head by id hash. If the smallest id were used, a few low-id false candidates could
    # become the heads and leave an entire group of higher ids unconnected.
    head = when(F.min("node") < F.max("node"), min_by("node", xxhash64("node")))
    return skew_aware_join(
        members, members.groupBy("bucket").agg(head.alias("head")).dropna(), ["bucket"]
    )


def _join_signatures_and_texts(
    members: DataFrame, summaries: DataFrame, docs: DataFrame
) -> DataFrame:
    candidate_summaries = summaries.join(
        members.select("node").distinct(), "node", "left_semi"
    )
    signatures = candidate_summaries.select("node", "text_hash", "signature").distinct()
    texts = docs.select("node", "text_hash", encode_utf8().alias("text"))
    return (
        skew_aware_join(texts, signatures, ["node", "text_hash"])
        .drop("text_hash")
        .distinct()
    )


def _pair_with_bucket_heads(members: DataFrame) -> DataFrame:
    """Assign sides so that each head is compared with every other document in the buckets it heads."""
    return members.select(
        col("head").alias("bucket"),
        (col("node") != col("head")).alias("on_left"),
        lit(False).alias("on_both_sides"),
        lit(0).alias("band"),
        "node",
        col("node").alias("component"),
        "size",
    ).distinct()


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Assign sides so that all members of a bucket are compared with those outside its largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    mixed_buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("components"))
        .filter(col("components") > 1)
    )
    outside_largest = col("component") != col("largest")
    sides = explode(when(outside_largest, lit([True, False])).otherwise(lit([True])))
    return skew_aware_join(members, mixed_buckets, ["bucket"]).select(
        "bucket",
        sides.alias("on_left"),
        outside_largest.alias("on_both_sides"),
        "band",
        "node",
        "component",
        "size",
    )


class _CandidateVerifier:
    """Verifies the candidate pairs in a cell and returns a spanning forest of the matches."""

    def __init__(self, config: MinHashConfig):
        self._minhash = config
        self._threshold = Fraction(str(config.threshold))
        self._test = SequentialTest.design(
            config.threshold, config.miss_probability, config.bands * config.rows
        )

    def __call__(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        left_idx, right_idx = self._promising_pairs(left, right)
        if not len(left_idx):
            return left_idx
        nodes, components, texts = (
            left[name].to_pylist() + right[name].to_pylist()
            for name in ("node", "component", "text")
        )
        shingle_ids = defaultdict(count().__next__)
        parents = {}
        edges = []

        @cache
        def get_shingle_set(row: int) -> frozenset[int]:
            return frozenset(
                map(
                    shingle_ids.__getitem__,
                    _build_shingles(texts[row].lower().split(), self._minhash),
                )
            )

        def find_root(component: int) -> int:
            while component in parents:
                component = parents[component]
            return component

        for left_row, right_row in zip(
            left_idx.tolist(), (right_idx + len(left)).tolist()
        ):
            left_root = find_root(components[left_row])
            right_root = find_root(components[right_row])
            if left_root != right_root and self._are_similar(
                get_shingle_set(left_row), get_shingle_set(right_row)
            ):
                parents[right_root] = left_root
                edges.append((nodes[left_row], nodes[right_row]))
        return np.array(edges)

    def _are_similar(self, left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return (
            overlap * self._threshold.denominator
            >= (len(left) + len(right) - overlap) * self._threshold.numerator
        )

    def _promising_pairs(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        left_components = left["component"].to_numpy()[:, None]
        right_components = right["component"].to_numpy()
        on_both_sides = left["on_both_sides"].to_numpy(zero_copy_only=False)[:, None]
        left_idx, right_idx = np.nonzero(
            np.where(
                on_both_sides,
                left_components < right_components,
                left_components != right_components,
            )
        )
        left_sigs, right_sigs = (
            flatten(side["signature"])[0].view(np.uint16).reshape(len(side), -1)
            for side in (left, right)
        )
        left_idx, right_idx = self._test.survivors(
            left_sigs, right_sigs, left_idx, right_idx
        )
        # Skip pairs that also match on an earlier band; they are handled in that band's bucket.
        for band in range(left["band"].to_numpy().min()):
            if not len(left_idx):
                break
            band_slice = slice(
                band * self._minhash.rows, (band + 1) * self._minhash.rows
            )
            band_differs = (
                left_sigs[left_idx, band_slice] != right_sigs[right_idx, band_slice]
            ).any(axis=1)
            left_idx = left_idx[band_differs]
            right_idx = right_idx[band_differs]
        return left_idx, right_idx


def _build_shingles(
    words: list[bytes], config: MinHashConfig
) -> set[tuple[bytes, ...]]:
    return set(
        zip(
            *[words[offset:] for offset in range(min(config.shingle_words, len(words)))]
        )
    )


def _compute_signatures(texts: pa.Array, config: MinHashConfig) -> pa.Array:
    """Return each text's distinct shingle count, word-sequence digest and MinHash signature."""
    rng = np.random.default_rng(config.seed)
    multipliers = (
        rng.integers(2**32, size=config.bands * config.rows, dtype=np.uint32) | 1
    )
    shingle_counts, digests, signatures = [], [], []
    for text in texts.to_pylist():
        words = text.lower().split()
        shingle_words = min(config.shingle_words, len(words))
        hashes = word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        for offset in range(1, shingle_words):
            hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
        hashes = np.sort(mix64(hashes))
        hashes32 = (hashes >> 32).astype(np.uint32)
        min_hashes = np.full(len(multipliers), 2**32 - 1, dtype=np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                (hashes32[start : start + _SHINGLES_PER_BATCH, None] * multipliers).min(
                    axis=0
                ),
                out=min_hashes,
            )
        shingle_counts.append(len(hashes) - np.count_nonzero(hashes[1:] == hashes[:-1]))
        digests.append(sha256(b" ".join(words)).digest())
        signatures.append((min_hashes ^ (min_hashes >> 16)).astype(np.uint16).tobytes())
    return pa.StructArray.from_arrays(
        [shingle_counts, digests, signatures], ["size", "digest", "signature"]
    )
