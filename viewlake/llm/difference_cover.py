"""Per-task steps of the distributed DC3 suffix sort: partition a block's suffixes or rank a bucket's records."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewlake.llm.support.arrays import lengths_to_offsets, expand_run_values, sort_rows
from viewlake.llm.support.texts import sliding_uint64, flatten, window_fits


class Suffixes(NamedTuple):
    """The suffixes at a recursion level, compared by their first ``depth`` symbols. Shorter ones are excluded."""

    level: int
    depth: int

    @property
    def length(self) -> int:
        """The number of input bytes that ``depth`` symbols represent at this level."""
        return self.depth * 3**self.level

    @property
    def triples(self) -> "Suffixes":
        return Suffixes(self.level + 1, 1)

    @property
    def sample(self) -> "Suffixes":
        return Suffixes(self.level + 1, (self.depth - 2) // 3)


def _gather_sample_values(values: np.ndarray) -> np.ndarray:
    """Gather the values at sample positions (1 mod 3, then 2 mod 3) to form the next level's string."""
    return np.concatenate([values[1::3], values[2::3]])


class Block:
    """A block of concatenated strings. Suffix comparisons never cross a string boundary."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.data = flatten(row["data"])[0]
        self.offsets = flatten(row["offsets"])[0].view(np.int64)
        # The first eight bytes of each suffix, read as big-endian integers to preserve lexicographic order.
        self.heads = sliding_uint64(self.data, ">u8")[: len(self.data)].astype(
            np.uint64
        )

    def layout(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte position of each symbol at a level, and a mask of the suffixes long enough to compare."""
        positions = np.arange(len(self.data))
        is_valid = window_fits(self.offsets, suffixes.length)
        for _ in range(suffixes.level):
            positions = _gather_sample_values(positions)
            is_valid = _gather_sample_values(is_valid)
        return positions, is_valid

    def own_symbols(self, level: int) -> np.ndarray:
        """Return the symbols for level 0 or 1. Byte triples are small enough to use directly, without ranking."""
        return _gather_sample_values(self.heads) >> 40 if level else self.data


class Splitters:
    """Range-partitions suffixes into buckets by their leading bytes.

    A key equal to two splitters is a hot key that may account for any fraction of the input. It is
    assigned the bucket between them but never shuffled, since all suffixes in that bucket are known to tie.
    """

    def __init__(self, prefixes: np.ndarray, prefix_length: int):
        self._length = prefix_length
        self._keys = prefixes.astype(f"S{prefix_length}")
        heads = self._keys.astype("S8").view(">u8").astype(np.uint64)
        self._before_cell = lengths_to_offsets(
            np.bincount((heads >> 48).view(np.int64), minlength=1 << 16)
        )
        self._steps = int(np.diff(self._before_cell).max()).bit_length()
        self._heads = np.append(
            heads, np.full(1 << self._steps, 2**64 - 1, dtype=np.uint64)
        )
        self.all_tie = np.zeros(len(prefixes) + 1, dtype=bool)
        self.all_tie[1:-1] = self._keys[1:] == self._keys[:-1]

    def buckets(self, block: Block, positions: np.ndarray) -> np.ndarray:
        """Find each suffix's bucket ID by counting smaller splitters. The first eight bytes usually suffice."""
        heads = block.heads.take(positions)
        heads &= 2**64 - 256 ** max(0, 8 - self._length)
        # Binary search among splitters with the same first two bytes. Unlike ``searchsorted``, this is branchless.
        bucket_ids = self._before_cell.take((heads >> 48).view(np.int64))
        for step in (1 << bit for bit in reversed(range(self._steps))):
            bucket_ids += (self._heads[step - 1 :].take(bucket_ids) < heads) * np.int32(
                step
            )
        tied_indices = np.flatnonzero(self._heads.take(bucket_ids) == heads)
        if len(tied_indices):
            windows = np.lib.stride_tricks.sliding_window_view(block.data, self._length)
            keys = windows[positions[tied_indices]].view(self._keys.dtype).ravel()
            lower_bounds = np.searchsorted(self._keys, keys)
            bucket_ids[tied_indices] = lower_bounds + (
                np.searchsorted(self._keys, keys, "right") > lower_bounds + 1
            )
        return bucket_ids.astype(np.min_scalar_type(len(self._keys)))

    def sending_order(self, bucket_ids: np.ndarray) -> np.ndarray:
        order = np.argsort(bucket_ids, kind="stable")
        return order[~self.all_tie[bucket_ids[order]]] if self.all_tie.any() else order


@dataclass(frozen=True)
class TupleSort:
    """Sorts tuples of ``size`` symbols directly: sample triples, or the short suffixes of the last level."""

    size: int
    symbol_bits: int
    of_sample: bool = False

    @property
    def widths(self) -> list[int]:
        return [self.symbol_bits] * self.size

    def records(self, indices: np.ndarray, symbols: np.ndarray) -> list[np.ndarray]:
        if self.of_sample:
            num_mod1 = (len(symbols) + 1) // 3
            indices = np.where(
                indices < num_mod1, 3 * indices + 1, 3 * (indices - num_mod1) + 2
            )
        return [symbols[offset:].take(indices) for offset in range(self.size)]

    def order(self, records: list[np.ndarray], ties_only: bool) -> np.ndarray:
        order, bounds = sort_rows(records)
        return expand_run_values(
            np.diff(bounds) > 1 if ties_only else bounds[:-1].astype(np.uint32),
            order,
            bounds,
        )


@dataclass(frozen=True)
class Merge:
    """Merges all suffixes at a level using the sample ranks, which span ``covered`` of the ``depth`` symbols.

    Each record contains the position modulo 3, two leading symbols, the ranks of the first two sample
    suffixes at or after that position, and the trailing symbols that those ranks may not cover.
    """

    depth: int
    covered: int
    symbol_bits: int
    rank_bits: int

    @property
    def widths(self) -> list[int]:
        return [
            2,
            *[self.symbol_bits] * 2,
            *[self.rank_bits] * 2,
            *[self.symbol_bits] * (self.depth - self.covered),
        ]

    def records(
        self, indices: np.ndarray, symbols: np.ndarray, sample_ranks: np.ndarray
    ) -> list[np.ndarray]:
        num_mod1 = (len(symbols) + 1) // 3
        interleaved_ranks = np.empty_like(sample_ranks)
        interleaved_ranks[::2], interleaved_ranks[1::2] = (
            sample_ranks[:num_mod1],
            sample_ranks[num_mod1:],
        )
        triple_indices = indices // 3
        residues = indices - 3 * triple_indices
        next_sample_indices = 2 * triple_indices + (residues >> 1)
        ranks = [
            interleaved_ranks[offset:].take(next_sample_indices) for offset in range(2)
        ]
        first, second, *trailing = (
            symbols[offset:].take(indices)
            for offset in (0, 1, *range(self.covered, self.depth))
        )
        return [residues, first, second, *ranks, *trailing]

    def order(self, records: list[np.ndarray], ties_only: bool) -> np.ndarray:
        """Merge the three residue classes pairwise and return suffix ranks, or a tie mask if ``ties_only``.

        A suffix's rank is the number of smaller suffixes. Both of its merges count those in its own class,
        so counts from the other classes are doubled and the total is halved.
        """
        residues = records[0]
        leading = records[1:3]
        ranks = records[3:5]
        trailing = records[5:]
        results = np.zeros(len(residues), dtype=bool if ties_only else np.uint32)
        for shift, excluded_class in enumerate((0, 2, 1)):
            rows = np.flatnonzero(residues != excluded_class)
            rank = np.where(residues == 0, *ranks) if shift == 1 else ranks[shift // 2]
            order, bounds = sort_rows(
                [
                    column.take(rows)
                    for column in (*leading[:shift], rank, *trailing[shift:])
                ]
            )
            rows, sizes = rows.take(order), np.diff(bounds)
            if ties_only:
                results[rows[np.repeat(sizes > 1, sizes)]] = True
            else:
                num_smaller = np.repeat(bounds[:-1], sizes)
                is_class_a = residues.take(rows) == (excluded_class + 1) % 3
                num_smaller_class_a = lengths_to_offsets(is_class_a).take(num_smaller)
                num_smaller_other_class = np.where(
                    is_class_a, num_smaller - num_smaller_class_a, num_smaller_class_a
                )
                results[rows] += (num_smaller + num_smaller_other_class).astype(
                    np.uint32
                )
        return results if ties_only else results // 2
