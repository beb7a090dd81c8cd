"""Distributed suffix sorting by the difference cover modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at positions 1 and 2 modulo 3 (the sample) and use their ranks as lexicographic names.
2. Recursively sort the suffixes of the string of names, which is two thirds as long.
3. Merge in the remaining suffixes. Any two suffixes both reach sample positions after a shift of at
   most two, so they can be compared with a few symbols and one rank.

Suffixes are ordered by exactly their first ``depth`` symbols, and ties get equal ranks. Each recursion
level divides the depth by three, so 200 bytes take four levels regardless of input size. Prefixes are
not hashed: adjacent suffixes in the final order tie only if their prefixes are byte-identical.

Strings are stored in blocks, and each sort is a sample sort across all blocks (see ``packets``). Names
preserve the order of the bytes they encode, so every level reuses the same splitters.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, nullcontext
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewlake.llm.difference_cover import Block, Merge, Splitters, Suffixes, TupleSort
from viewlake.llm.support.frames import with_exclusive_prefix_sums
from viewlake.llm.support.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    packets,
    decode_replies,
    reply,
    cogroup_with_replies,
)
from viewlake.llm.support.texts import flatten, word_bounds
from viewlake.operators.frames import empty_frame
from viewlake.storage import Snapshot

_MAX_BUCKETS = 1 << 20
_SAMPLES_PER_BUCKET = 64
_DIRECT_DEPTH = 7


class _SortMetadata(NamedTuple):
    """Metadata for decoding a sort's replies. A rank is a bucket id followed by ``local_bits`` of in-bucket rank."""

    suffixes: Suffixes
    bits: int
    local_bits: int
    ties_only: bool

    def read(self, block: Block, prefixes: Broadcast, replies: pa.Table) -> np.ndarray:
        """Return the rank, or the tie flag if ``ties_only``, for each symbol of the level's string."""
        splitters = _get_cached_splitters(prefixes, self.suffixes)
        positions, is_valid = block.layout(self.suffixes)
        buckets = splitters.buckets(block, positions[is_valid])
        dtype = bool if self.ties_only else np.min_scalar_type(2**self.bits - 1)
        decoded = np.full(len(buckets), self.ties_only, dtype=dtype)
        decoded[splitters.sending_order(buckets)] = decode_replies(
            replies, bool if self.ties_only else np.uint32
        )
        values = np.zeros(len(positions), dtype=dtype)
        values[is_valid] = (
            decoded
            if self.ties_only
            else decoded | (buckets.astype(dtype) << self.local_bits)
        )
        return values


class _SortResult(ExitStack):
    """A sort's replies, stored as one snapshot per pass. The snapshots are deleted on context exit."""

    def __init__(
        self,
        passes: Iterable[DataFrame],
        suffixes: Suffixes,
        num_buckets: int,
        ties_only: bool,
    ):
        super().__init__()
        self.replies = reduce(
            DataFrame.union,
            [self.enter_context(Snapshot(pass_df)) for pass_df in passes],
        )
        (max_items,) = (
            self.replies.groupBy("shard")
            .agg(F.sum("items").alias("items"))
            .agg(F.max("items"))
            .first()
        )
        local_bits = (max_items or 1).bit_length()
        self.outcome = _SortMetadata(
            suffixes, (num_buckets - 1).bit_length() + local_bits, local_bits, ties_only
        )


class SuffixSorter(ExitStack):
    """Sorts the suffixes of at least ``depth`` bytes in the binary ``data`` of strings with distinct binary ``key``s.

    A snapshot of the input is kept until the context exits. Blocks and buckets hold about
    ``block_bytes`` suffixes, and at most 2**20 splitters are broadcast. Each sort runs in sequential passes
    over ranges of buckets, and each pass shuffles at most about ``shuffle_ratio`` times the input size.
    Intermediate results are written to shared storage and deleted once consumed.
    """

    def __init__(
        self,
        strings: DataFrame,
        depth: int,
        block_bytes: int = 1 << 19,
        shuffle_ratio: float = 7,
    ):
        super().__init__()
        sizes = octet_length("data")
        self._bytes, self._strings = strings.agg(
            greatest(F.sum(sizes), lit(1)), count("*")
        ).first()
        num_blocks = math.ceil(self._bytes / block_bytes)
        self._all, self._wave_bytes = Suffixes(0, depth), shuffle_ratio * self._bytes
        self._blocks = self.enter_context(Snapshot(_pack_blocks(strings, num_blocks)))
        prefixes = _choose_splitters(
            self._blocks, self._all, min(num_blocks, _MAX_BUCKETS), self._bytes
        )
        self._prefixes = strings.sparkSession.sparkContext.broadcast(
            {"prefixes": prefixes}
        )
        self._buckets = len(prefixes) + 1

    def ranks(self) -> Snapshot:
        """Return each suffix's ``key``, ``start`` and non-contiguous ``rank``. Rank order gives the suffix array."""

        def build_rank_rows(
            block: Block, keys: pa.Array, positions: np.ndarray, ranks: np.ndarray
        ) -> pa.Table:
            key_indices = np.searchsorted(block.offsets, positions, "right") - 1
            starts = positions - block.offsets[key_indices]
            return pa.table(
                {
                    "key": keys.take(key_indices),
                    "start": starts,
                    "rank": ranks.astype(np.int64),
                }
            )

        return self._run(
            build_rank_rows, "key binary, start long, rank long", ties_only=False
        )

    def ties(self) -> Snapshot:
        """Return the maximal runs of suffixes that tie with another suffix, as ``key``, ``start`` and ``end``."""

        def build_tie_runs(
            block: Block, keys: pa.Array, positions: np.ndarray, is_tied: np.ndarray
        ) -> pa.Table:
            tie_mask = np.zeros(len(block.data), dtype=bool)
            tie_mask[positions] = is_tied
            starts, ends = word_bounds(tie_mask, block.offsets)
            key_indices = np.searchsorted(block.offsets, starts, "right") - 1
            base_offsets = block.offsets[key_indices]
            return pa.table(
                {
                    "key": keys.take(key_indices),
                    "start": starts - base_offsets,
                    "end": ends - base_offsets,
                }
            )

        return self._run(
            build_tie_runs, "key binary, start long, end long", ties_only=True
        )

    def _run(
        self, build_rows: Callable[..., pa.Table], schema: str, ties_only: bool
    ) -> Snapshot:
        """Sort all suffixes and convert each block's positions and results to rows with ``build_rows``."""
        with self._sort(self._all, None, ties_only) as result:
            metadata = result.outcome
            prefixes = self._prefixes

            def decode_block(row: pa.Table, replies: pa.Table) -> pa.Table:
                block = Block(row)
                positions, is_valid = block.layout(metadata.suffixes)
                values = metadata.read(block, prefixes, replies)
                return build_rows(
                    block, row["keys"][0].values, positions[is_valid], values[is_valid]
                )

            return Snapshot(
                cogroup_with_replies(self._blocks, result.replies, decode_block, schema)
            )

    def _sort(
        self, suffixes: Suffixes, names: _SortResult | None, ties_only: bool = False
    ) -> _SortResult:
        """Sort one recursion level's suffixes. Symbols come from ``names`` if given, otherwise from the block data."""
        level = suffixes.level
        symbols = [names] if names else []
        bits = names.outcome.bits if names else 8 * 3**level
        with names or nullcontext():
            if suffixes.depth <= _DIRECT_DEPTH:
                return self._exchange(
                    suffixes, TupleSort(suffixes.depth, bits), level, symbols, ties_only
                )
            triple_sort = TupleSort(3, bits, of_sample=True)
            triple_names = (
                self._exchange(suffixes.triples, triple_sort, level, symbols)
                if level
                else None
            )
            with self._sort(suffixes.sample, triple_names) as sample:
                merge = Merge(
                    suffixes.depth, 3 * suffixes.sample.depth, bits, sample.outcome.bits
                )
                return self._exchange(
                    suffixes, merge, level, [*symbols, sample], ties_only
                )

    def _exchange(
        self,
        suffixes: Suffixes,
        method: TupleSort | Merge,
        level: int,
        inputs: list[_SortResult],
        ties_only: bool = False,
    ) -> _SortResult:
        """Shuffle one record per suffix to its bucket, sort within each bucket, and store the replies.

        Records are built from the symbols of ``level`` and, for a merge, the ranks of its sample.
        """
        prefixes = self._prefixes
        input_metadata = [src.outcome for src in inputs]
        layout = RecordLayout(method.widths)

        def send(bucket_range: range, row: pa.Table, replies: pa.Table) -> pa.Table:
            block = Block(row)
            splitters = _get_cached_splitters(prefixes, suffixes)
            arrays = [block.own_symbols(level)] if level < 2 else []
            for input_id, metadata in enumerate(input_metadata):
                arrays.append(
                    metadata.read(
                        block, prefixes, replies.filter(pc.field("input") == input_id)
                    )
                )
            positions, is_valid = block.layout(suffixes)
            indices = np.flatnonzero(is_valid)
            buckets = splitters.buckets(block, positions.take(indices))
            order = splitters.sending_order(buckets)
            order = order[
                slice(
                    *np.searchsorted(
                        buckets.take(order), [bucket_range.start, bucket_range.stop]
                    )
                )
            ]
            return packets(
                block.number,
                buckets.take(order),
                layout.pack(method.records(indices.take(order), *arrays)),
            )

        def sort_pass(buckets: range) -> DataFrame:
            sent = cogroup_with_replies(
                blocks,
                input_df,
                lambda row, replies: send(buckets, row, replies),
                PACKET_SCHEMA,
            )
            return reply(
                sent, lambda data, _: method.order(layout.unpack(data), ties_only)
            )

        blocks = self._blocks.drop("keys")
        input_df = empty_frame(
            blocks.sparkSession, StructType.fromDDL(f"{PACKET_SCHEMA}, input int")
        )
        for input_id, src in enumerate(inputs):
            input_df = input_df.union(src.replies.withColumn("input", lit(input_id)))
        num_records = (self._bytes - self._strings * (suffixes.length - 1)) * (
            2 / 3
        ) ** suffixes.level
        num_passes = min(
            max(math.ceil(num_records * layout.size / self._wave_bytes), 1),
            self._buckets,
        )
        bounds = [self._buckets * i // num_passes for i in range(num_passes + 1)]
        return _SortResult(
            (sort_pass(range(*pair)) for pair in pairwise(bounds)),
            suffixes,
            self._buckets,
            ties_only,
        )


def _get_cached_splitters(prefixes: Broadcast, suffixes: Suffixes) -> Splitters:
    """Return the splitters for a key length, built once per worker and cached in its copy of the broadcast."""
    cache = prefixes.value
    if suffixes.length not in cache:
        cache[suffixes.length] = Splitters(cache["prefixes"], suffixes.length)
    return cache[suffixes.length]


def _pack_blocks(strings: DataFrame, num_blocks: int) -> DataFrame:
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        data, offsets = flatten(rows["data"])
        arrays = {"data": [data.tobytes()], "offsets": [offsets.tobytes()]}
        return pa.table(
            {"block": rows["block"][:1], "keys": [rows["key"].to_pylist()], **arrays}
        )

    assigned = strings.select(
        pmod(xxhash64("key"), lit(num_blocks)).alias("block"), "key", "data"
    )
    return assigned.groupBy("block").applyInArrow(
        pack, "block long, keys array<binary>, data binary, offsets binary"
    )


def _choose_splitters(
    blocks: DataFrame, suffixes: Suffixes, num_buckets: int, total_bytes: int
) -> np.ndarray:
    """Sort a sample of the suffixes' prefixes in Spark and return fewer than ``num_buckets`` evenly spaced ones."""
    stride = max(1, total_bytes // (num_buckets * _SAMPLES_PER_BUCKET))

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (Block(batch[row : row + 1]) for row in range(len(batch))):
                starts = np.flatnonzero(block.layout(suffixes)[1])
                sampled = np.random.default_rng(block.number).choice(
                    starts, len(starts) // stride, replace=False
                )
                prefixes = [
                    block.data[start : start + suffixes.length].tobytes()
                    for start in sampled
                ]
                yield pa.record_batch({"prefix": pa.array(prefixes, pa.binary())})

    with Snapshot(
        blocks.drop("keys").mapInArrow(sample_prefixes, "prefix binary")
    ) as sample:
        ranked = with_exclusive_prefix_sums(sample, ["prefix"], place=lit(1))
    splitters = (
        ranked.filter((col("place") + 1) % _SAMPLES_PER_BUCKET == 0)
        .orderBy("place")
        .limit(num_buckets - 1)
    )
    return np.array(
        splitters.toArrow()["prefix"].to_pylist(), dtype=f"S{suffixes.length}"
    )
