"""Training utilities shared by the two classifiers: bounded, class-balanced sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from viewlake.storage import Snapshot


def balanced_sample(labelled: DataFrame, max_rows: int, seed: int) -> Snapshot:
    """Sample at most ``max_rows`` distinct (``doc_id``, ``label``) pairs, roughly balanced across labels.

    A label with fewer rows than its quota is included in full. Rows with a null id or label are dropped.
    The sample is deterministic and independent of partitioning.
    """
    rows = labelled.select("doc_id", "label").dropna()
    label_counts = (
        rows.groupBy("label").count().orderBy(desc("count"), "label").limit(max_rows)
    )
    quota = max_rows / max(label_counts.count(), 1)
    uniform = pmod(xxhash64(lit(seed), "doc_id"), lit(2**52)) / 2**52
    scored = rows.join(broadcast(label_counts), "label").withColumn(
        "place", uniform * col("count")
    )
    sampled = (
        scored.filter(col("place") < quota)
        .distinct()
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
    )
    return Snapshot(sampled.select("doc_id", "label"))


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._decays = betas
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        first_weight, second_weight = (
            (1 - beta) / (1 - beta**self._steps) for beta in self._decays
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += first_weight * (gradient - first_moment)
            second_moment += second_weight * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
