"""NumPy helpers for hashing, runs of equal values and ragged arrays."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each run, followed by the end index of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into index ranges, each smaller than ``chunk_size`` excluding its last segment."""
    return pairwise(run_bounds(mark_run_starts(offsets[:-1] // chunk_size)).tolist())


def repack_bits(
    columns: Sequence[np.ndarray], widths: Sequence[int], new_widths: Sequence[int]
) -> list[np.ndarray]:
    """Concatenate each row's bit fields, most significant first, and split the result into fields of ``new_widths``."""

    def get_bit_offsets(field_widths: Sequence[int]) -> list[int]:
        return list(accumulate(field_widths[:0:-1], initial=0))[::-1]

    sources = list(
        zip(
            [column.astype(np.uint64, copy=False) for column in columns],
            get_bit_offsets(widths),
            widths,
        )
    )
    fields = []
    for new_offset, new_width in zip(get_bit_offsets(new_widths), new_widths):
        field = np.zeros(len(columns[0]), dtype=np.uint64)
        for column, offset, width in sources:
            if max(offset, new_offset) < min(offset + width, new_offset + new_width):
                field |= (
                    column << (offset - new_offset)
                    if offset >= new_offset
                    else column >> (new_offset - offset)
                )
        field &= (1 << new_width) - 1
        fields.append(field)
    return fields


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices for rows of unsigned columns, and the bounds of each run of equal rows.

    This is an LSD radix sort that packs each digit with a row index into 64 bits. NumPy sorts plain
    integers many times faster than ``lexsort`` compares columns.
    """
    num_rows = len(columns[0])
    if not num_rows:
        return np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    columns = [column - column.min() for column in columns]
    widths = [int(column.max()).bit_length() for column in columns]
    row_bits = num_rows.bit_length()
    digits = repack_bits(
        columns, widths, [64 - row_bits] * max(1, -(-sum(widths) // (64 - row_bits)))
    )
    row_indices, order = np.arange(num_rows, dtype=np.uint64), None
    for digit in reversed(digits):
        sort_keys = (digit if order is None else digit.take(order)) << row_bits
        sort_keys |= row_indices
        sort_keys.sort()
        permutation = (sort_keys & ((1 << row_bits) - 1)).view(np.int64)
        order = permutation if order is None else order.take(permutation)
    return order, run_bounds(
        mark_run_starts(
            sort_keys >> row_bits, *[digit.take(order) for digit in digits[1:]]
        )
    )


def expand_run_values(
    run_values: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Expand per-run values to per-row values in the original row order, given the output of ``sort_rows``."""
    values = np.empty(len(order), dtype=run_values.dtype)
    values[order] = np.repeat(run_values, np.diff(bounds))
    return values
