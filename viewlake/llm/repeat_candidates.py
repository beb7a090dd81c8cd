"""Filter out text that cannot contain a long repeated string, to avoid suffix-sorting it.

A window's minimizer is the substring with the smallest hash among a few long, fixed-length substrings
(Roberts et al., 2004). Equal windows have equal minimizers, so a window whose minimizer occurs only
once in the corpus is unique. The converse does not hold: the remaining windows are only candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from viewlake.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    concat_ranges,
)
from viewlake.llm.support.packets import (
    PACKET_SCHEMA,
    DuplicateKeyDetector,
    estimate_row_bytes,
    assign_blocks,
    cogroup_with_replies,
)
from viewlake.llm.support.texts import (
    sliding_uint64,
    keep_leading_bytes,
    flatten,
    window_fits,
    map_texts,
    word_bounds,
)
from viewlake.operators.joins import skew_aware_join

_SUBSTRINGS_PER_WINDOW = 32
_MINIMIZERS_PER_PASSAGE = 32
_MAX_WINDOWS_PER_PASSAGE = 16_384
_POSITIONS_PER_BATCH = 32_768
_SENTINEL_HASH = np.uint32(2**32 - 1)


def extract_candidate_passages(
    docs: DataFrame, length: int, block_bytes: int = 2 << 20
) -> DataFrame:
    """Extract passages from the binary ``text`` so that every repeated string of ``length`` bytes lies within one.

    Returns ``doc_id``, ``text_hash``, and the passage's ``start`` and ``data``. Adjacent passages
    overlap but never share a full window. Boundaries are content-defined, so a frequently repeated
    text yields mostly the same passages wherever it occurs. Among rows with the same id and text,
    only two produce passages.
    """
    (total_bytes,) = docs.agg(coalesce(F.sum(estimate_row_bytes()), lit(0))).first()
    blocks, _ = assign_blocks(docs, total_bytes, block_bytes)
    n_shards = DuplicateKeyDetector.shards_for(2 * total_bytes / _choices(length))

    def emit_minimizers(block: pa.Table) -> pa.Table:
        return (
            _Minimizers(block["text"], length)
            .census(n_shards)
            .packets(block["block"][0].as_py())
        )

    def extract_passages(block: pa.Table, replies: pa.Table) -> pa.Table:
        minimizers = _Minimizers(block["text"], length)
        starts, ends = minimizers.candidate_runs(
            minimizers.census(n_shards).repeated(replies)
        )
        row_indices = np.searchsorted(minimizers.offsets, starts, "right") - 1
        raw_bytes = minimizers.data.tobytes()
        passages = [
            raw_bytes[start : end + length - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        passage_columns = {
            "start": starts - minimizers.offsets[row_indices],
            "data": pa.array(passages, pa.binary()),
        }
        return pa.table(
            {name: block[name].take(row_indices) for name in ("doc_id", "text_hash")}
            | passage_columns
        )

    replies = DuplicateKeyDetector.reply(
        blocks.groupBy("block").applyInArrow(emit_minimizers, PACKET_SCHEMA)
    )
    return cogroup_with_replies(
        blocks,
        replies,
        extract_passages,
        "doc_id long, text_hash long, start long, data binary",
    )


def filter_passages_to_sort(passages: DataFrame, length: int) -> DataFrame:
    """Keep distinct passages with a ``count`` of 1, plus duplicated passages that could share a window with them.

    The rest are already known to repeat in full and cannot affect the result for any unresolved passage.
    """
    text = col("data").cast("string")
    minimizers = map_texts(
        lambda texts: _Minimizers(texts, length).by_text(), "array<long>", text
    )
    singletons = passages.filter(col("count") == 1)
    duplicates = passages.filter(col("count") > 1)
    singleton_minimizers = singletons.select(
        explode(minimizers).alias("minimizer")
    ).distinct()
    matches = skew_aware_join(
        duplicates.select("key", explode(minimizers).alias("minimizer")),
        singleton_minimizers,
        ["minimizer"],
    )
    return singletons.unionByName(
        duplicates.join(matches.select("key").distinct(), "key")
    )


class _Minimizers:
    """The minimum substring hash of each window in a batch of texts, and the substrings with those hashes."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, length: int):
        self.data, self.offsets = flatten(texts)
        self._choices = n_substrings = _choices(length)
        hashes = _hash_substrings(self.data, length - n_substrings + 1)
        self._hashes = (hashes >> 32).astype(np.uint32)

        self._is_window = window_fits(self.offsets, length)
        self._minima = (
            _sliding_extremum(np.minimum, self._hashes, n_substrings) * self._is_window
        )
        # Keep all ties; otherwise a text that repeats with a short period would appear to have a single minimizer.
        is_minimizer = (
            _sliding_extremum(np.maximum, self._minima, n_substrings, backward=True)
            == self._hashes
        )
        # Exclude substrings that cross a text boundary, as they would make duplicate detection depend on row order.
        self._places = np.flatnonzero(
            is_minimizer & window_fits(self.offsets, length - n_substrings + 1)
        )
        self._names = mix64(hashes[self._places])

    def census(self, n_shards: int) -> DuplicateKeyDetector:
        return DuplicateKeyDetector(
            self._names.view(np.uint32).reshape(-1, 2).T, n_shards
        )

    def by_text(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(self._places, self.offsets), self._names.view(np.int64)
        )

    def candidate_runs(self, is_repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return length-limited runs of windows whose minimizer occurs more than once."""
        repeated_positions = self._places[is_repeated]
        hashes = np.full_like(self._hashes, _SENTINEL_HASH)
        hashes[repeated_positions] = self._hashes[repeated_positions]
        is_candidate = self._is_window & (
            _sliding_extremum(np.minimum, hashes, self._choices) == self._minima
        )
        change_points = np.flatnonzero(mark_run_starts(self._minima))
        split_points = change_points[
            self._minima[change_points] % _MINIMIZERS_PER_PASSAGE == 0
        ]
        starts, ends = word_bounds(
            is_candidate, np.concatenate([split_points, self.offsets])
        )
        passages_per_run = -((starts - ends) // _MAX_WINDOWS_PER_PASSAGE)
        starts = (
            np.repeat(starts, passages_per_run)
            + concat_ranges(0, passages_per_run) * _MAX_WINDOWS_PER_PASSAGE
        )
        return starts, np.minimum(
            starts + _MAX_WINDOWS_PER_PASSAGE, np.repeat(ends, passages_per_run)
        )


def _choices(length: int) -> int:
    return min(_SUBSTRINGS_PER_WINDOW, (length + 1) // 2)


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow ranges from ``width`` to ``target_width`` items by pairwise merging."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, in batches that fit in the CPU cache."""
    uint64_windows = sliding_uint64(
        np.concatenate([data, np.zeros(length, dtype=np.uint8)])
    )
    result = np.empty(len(data), dtype=np.uint64)
    for start in range(0, len(data), _POSITIONS_PER_BATCH):
        batch = result[start : start + _POSITIONS_PER_BATCH]
        hashes = (
            keep_leading_bytes(
                uint64_windows[start : start + len(batch) + length], length
            )
            * GOLDEN_GAMMA
        )
        hashes ^= hashes >> 29
        steps = _doubling_steps(8, length)
        for step, multiplier in zip(
            steps, mix64(lengths_to_offsets(np.array(steps))[1:].astype(np.uint64)) | 1
        ):
            hashes = hashes[:-step] * multiplier + hashes[step:]
        np.multiply(hashes[: len(batch)], GOLDEN_GAMMA, out=batch)
    return result


def _sliding_extremum(
    ufunc: np.ufunc, values: np.ndarray, width: int, backward: bool = False
) -> np.ndarray:
    """Return the minimum or maximum of the ``width`` values starting (or ending, if ``backward``) at each position."""
    for step in _doubling_steps(1, width):
        merged = ufunc(values[:-step], values[step:])
        values = np.concatenate(
            [values[:step], merged] if backward else [merged, values[-step:]]
        )
    return values
