"""Brute-force, single-machine reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_spans(
    sequences: Sequence[Sequence[Hashable]], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows that occur more than once in the input."""

    def get_windows(items: Sequence) -> list:
        return [
            items[start : start + window_size]
            for start in range(len(items) - window_size + 1)
        ]

    window_counts = Counter(
        window for items in sequences for window in get_windows(items)
    )
    result = []
    for items in sequences:
        coverage_mask = bytearray(len(items))
        for start, window in enumerate(get_windows(items)):
            if window_counts[window] > 1:
                coverage_mask[start : start + window_size] = b"x" * window_size
        result.append([match.span() for match in re.finditer(b"x+", coverage_mask)])
    return result


def remove_spans(items: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    removed_positions = {position for span in spans for position in range(*span)}
    return [
        item for position, item in enumerate(items) if position not in removed_positions
    ]


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_rows(
    texts: dict[int, str | None], width: int
) -> list[tuple[int, int, int, bool]]:
    """Group near-duplicate texts by comparing all pairs of shingle sets at a Jaccard threshold of 0.8."""
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    labels = find_connected_components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def expected_near_duplicate_vector_rows(
    ids: Sequence[int], vectors: np.ndarray
) -> list[tuple[int, int, int, bool]]:
    """Group near-duplicate vectors by comparing all pairs at a cosine similarity threshold of 0.95."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = [
        np.flatnonzero(unit_vectors @ vector >= 0.95) for vector in unit_vectors
    ]
    labels = find_connected_components(
        ids, [(ids[i], ids[j]) for i, matches in enumerate(neighbors) for j in matches]
    )
    return [
        (vec_id, len(matches) - 1, labels[vec_id], labels[vec_id] == vec_id)
        for vec_id, matches in zip(ids, neighbors)
    ]


def expected_mix_targets(
    sizes: dict[str | None, int], weight_cycle: Sequence[int] = (5, 2, 1)
) -> dict[str | None, float]:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_words, uncapped = sum(sizes.values()) - sum(targets.values()), [
            s for s in sizes if s not in targets
        ]
        shares = {
            source: remaining_words
            * weights[source]
            / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        if not (
            capped := {
                source: 3.0 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped
