"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

To distinguish unique items from duplicates, each sketch row needs more counters than there are items.
A sketch small enough to broadcast would saturate and report every item as a duplicate, so the rows are
partitioned into slices instead. Each block builds a sparse sketch of its own items, the sketches are
summed per slice, and the merged counter values are sent back to the blocks that contributed to them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewlake.llm.support.arrays import (
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    expand_run_values,
    concat_ranges,
    sort_rows,
)
from viewlake.llm.support.packets import packets, decode_replies, reply

_SLICE_BITS = 22


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``depth`` rows of ``width`` counters that saturate at ``ceiling``."""

    width: int
    depth: int = 2
    ceiling: int = 2

    @classmethod
    def for_items(
        cls, num_items: float, false_positive_rate: float, depth: int = 2
    ) -> "CountMin":
        """Size a sketch so that about ``false_positive_rate`` of unique items are reported as duplicates."""
        return cls(
            max(
                1,
                math.ceil(
                    num_items / -math.log(1 - false_positive_rate ** (1 / depth))
                ),
            ),
            depth,
        )

    def merge(self, sketches_df: DataFrame) -> DataFrame:
        """Sum the sketch packets from all blocks and return to each block the totals for its counters."""

        def sum_counters(data: np.ndarray, item_counts: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(decode_varints(data))
            counter_indices = prefix_sums[1:] - np.repeat(
                prefix_sums[lengths_to_offsets(item_counts)[:-1]], item_counts
            )
            return np.minimum(np.bincount(counter_indices), self.ceiling).astype(
                np.uint8
            )[counter_indices]

        return reply(sketches_df, sum_counters)


class BlockSketch:
    """A sparse sketch of one block's 64-bit item hashes, stored as nonzero counters sorted by index."""

    def __init__(self, shape: CountMin, hashes: np.ndarray):
        rows = np.arange(shape.depth, dtype=np.uint64)[:, None]
        counter_indices = (
            mix64(hashes ^ mix64(rows + 1)) % shape.width + rows * shape.width
        ).ravel()
        self._depth = shape.depth
        self._order, self._bounds = sort_rows([counter_indices])
        self._counters = counter_indices[self._order[self._bounds[:-1]]].view(np.int64)
        self._counts = np.minimum(np.diff(self._bounds), shape.ceiling)

    def packets(self, block_id: int) -> pa.Table:
        """Serialize each counter index once per count as delta-encoded varints, about two bytes each."""
        slice_ids, slice_offsets = np.divmod(
            np.repeat(self._counters, self._counts), 1 << _SLICE_BITS
        )
        deltas = np.where(
            mark_run_starts(slice_ids), slice_offsets, np.diff(slice_offsets, prepend=0)
        )
        return packets(block_id, slice_ids, *encode_varints(deltas))

    def estimates(self, merged: pa.Table) -> np.ndarray:
        """Return each item's minimum merged counter, which is at least ``min(true count, ceiling)``."""
        sums = decode_replies(merged, np.uint8)[lengths_to_offsets(self._counts)[:-1]]
        return (
            expand_run_values(sums, self._order, self._bounds)
            .reshape(self._depth, -1)
            .min(axis=0)
        )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2**28 as 7-bit varints whose high bit marks the last byte; return bytes and offsets."""
    sizes = 1 + sum((values >> bits > 0).astype(np.int64) for bits in (7, 14, 21))
    offsets = lengths_to_offsets(sizes)
    data = (np.repeat(values, sizes) >> 7 * concat_ranges(0, sizes)).astype(
        np.uint8
    ) & 0x7F
    data[offsets[1:] - 1] |= 0x80
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data >= 0x80)
    parts = (data & 0x7F).astype(np.int64) << 7 * concat_ranges(
        0, np.diff(ends, prepend=-1)
    )
    return np.diff(np.cumsum(parts)[ends], prepend=0)
