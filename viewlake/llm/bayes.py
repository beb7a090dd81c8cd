"""Sequential Bayesian pruning of candidate pairs (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).

Two MinHash values match with probability equal to the sets' Jaccard similarity. Under a uniform prior,
``m`` matches among ``n`` values give a Beta(m + 1, n - m + 1) posterior for the similarity. Signatures
are compared in batches, and a pair is pruned as soon as its posterior probability of reaching the
threshold is too low. Most unrelated pairs are pruned after the first batch.
"""

import math
from dataclasses import dataclass

import numpy as np


def prob_similarity_at_least(
    threshold: float, num_matches: int, num_compared: int
) -> float:
    """Return the posterior P(similarity >= ``threshold``), computing the Beta tail as a binomial sum."""
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


@dataclass(frozen=True)
class SequentialTest:
    """A pruning schedule: the end offset and minimum cumulative match count for each signature batch."""

    batches: list[tuple[int, int]]

    @classmethod
    def design(
        cls,
        threshold: float,
        false_negative_rate: float,
        num_hashes: int,
        batch_size: int = 32,
    ) -> "SequentialTest":
        """Build a test that splits the allowed false negative rate evenly across batches."""
        ends = [*range(batch_size, num_hashes, batch_size), num_hashes]
        min_prob = false_negative_rate / len(ends)

        def get_min_matches(end: int) -> int:
            return next(
                (
                    m
                    for m in range(end)
                    if prob_similarity_at_least(threshold, m, end) >= min_prob
                ),
                end,
            )

        return cls([(end, get_min_matches(end)) for end in ends])

    def survivors(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass every batch, as row indices into ``left`` and ``right``."""
        match_counts = np.zeros(len(left_indices), dtype=np.int64)
        start = 0
        for end, min_matches in self.batches:
            if not len(left_indices):
                break
            match_counts += (
                left[left_indices, start:end] == right[right_indices, start:end]
            ).sum(axis=1)
            mask, start = match_counts >= min_matches, end
            left_indices = left_indices[mask]
            right_indices = right_indices[mask]
            match_counts = match_counts[mask]
        return left_indices, right_indices
