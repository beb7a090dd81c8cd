"""Batch many small items into a few Spark rows for shuffling.

A corpus has one item per word or byte, and a row per item would multiply its size several times.
Documents are therefore hash-partitioned into *blocks* of a few megabytes. A block sends each *shard* one
packet with all its items for that shard, and the shard replies with one value per item, in the same
order. Positions are never shuffled: the block concatenates its replies and recomputes its routing.

Block assignment and routing depend only on content, so a retried task produces the same packets.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewlake.llm.support.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    expand_run_values,
    run_bounds,
    sort_rows,
)
from viewlake.llm.support.texts import flatten, to_binary_array
from viewlake.operators.joins import skew_aware_join
from viewlake.storage import materialize

PACKET_SCHEMA = "block long, shard long, items long, data binary"

_BYTES_PER_ROW = 16


def estimate_row_bytes() -> Column:
    """Estimate a row's size in a block. A fixed overhead ensures that rows without text count too."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW


def assign_blocks(
    docs: DataFrame, total_bytes: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``text_hash`` and ``block``, and return the assigned rows and the excluded duplicates.

    Duplicate texts with different ids are distributed like any other documents. Rows with the same id and
    text would skew one block, so groups of more than two are excluded and replaced by two placeholder rows,
    enough for every part of their text to count as repeated. Placeholders are null in all other columns.
    """
    key_cols = ["doc_id", "text_hash"]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    hashed = docs.withColumn("text_hash", xxhash64("text"))
    hot_keys = materialize(
        hashed.groupBy(*key_cols)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 2)
    )
    excluded = skew_aware_join(hashed, hot_keys, key_cols).drop("_rows")
    placeholders = materialize(
        excluded.select("doc_id", "text", "text_hash").distinct()
    )
    regular_rows = (
        skew_aware_join(hashed, hot_keys, key_cols, "left")
        .filter(col("_rows").isNull())
        .drop("_rows")
    )
    combined = regular_rows.unionByName(
        placeholders.union(placeholders), allowMissingColumns=True
    )
    return (
        combined.withColumn("block", pmod(xxhash64(*key_cols), lit(num_blocks))),
        excluded,
    )


def packets(
    block_id: int,
    shards: np.ndarray,
    data: np.ndarray,
    item_offsets: np.ndarray | None = None,
) -> pa.Table:
    """Build a block's packets from items sorted by shard: rows of ``data``, or byte ranges from ``item_offsets``."""
    bounds = run_bounds(mark_run_starts(shards))
    byte_bounds = (
        bounds * data[:1].nbytes if item_offsets is None else item_offsets[bounds]
    )
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, block_id, dtype=np.int64),
            "shard": shards[bounds[:-1]].astype(np.int64),
            "items": np.diff(bounds),
            "data": to_binary_array(data, byte_bounds),
        }
    )


def reply(
    requests: DataFrame, handler: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one reply per packet. ``handler`` maps a shard's bytes and packet item counts to one value per item."""

    def process_shard(shard: pa.Table) -> pa.Table:
        item_counts = shard["items"].to_numpy()
        values = handler(flatten(shard["data"])[0], item_counts)
        return shard.set_column(
            3,
            "data",
            to_binary_array(values, lengths_to_offsets(item_counts) * values.itemsize),
        )

    return requests.groupBy("shard").applyInArrow(process_shard, PACKET_SCHEMA)


def cogroup_with_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup rows and replies by block, and apply ``func`` to each group."""
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(func, schema)
    )


def decode_replies(replies: pa.Table, dtype: type) -> np.ndarray:
    """Decode a block's reply values in the order the items were sent."""
    return flatten(replies.sort_by("shard")["data"])[0].view(dtype)


class RecordLayout:
    """Packs rows of unsigned fields, using the fewest bytes that fit each field's bit width."""

    def __init__(self, widths: Sequence[int]):
        *offsets, size = accumulate(
            (math.ceil(width / 8) for width in widths), initial=0
        )
        self._fields = list(zip(offsets, widths))
        self.size = max(size, 8)

    def pack(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        num_rows = len(columns[0])
        data = np.zeros((num_rows + 1) * self.size + 8, dtype=np.uint8)
        for (offset, width), column in zip(self._fields, columns):
            field = self._view(data, num_rows, offset, width)
            field |= column.astype(field.dtype, copy=False)
        return data[: num_rows * self.size].reshape(num_rows, self.size)

    def unpack(self, data: np.ndarray) -> list[np.ndarray]:
        num_rows = len(data) // self.size
        padded = np.append(data, np.zeros(8, dtype=np.uint8))
        return [
            self._view(padded, num_rows, offset, width) & (2**width - 1)
            for offset, width in self._fields
        ]

    def _view(
        self, data: np.ndarray, num_rows: int, offset: int, width: int
    ) -> np.ndarray:
        """Return a strided view of a field as the smallest integer type that fits. It may overlap the next field."""
        return np.ndarray(
            num_rows, np.min_scalar_type(2**width - 1), data, offset, (self.size,)
        )


class DuplicateKeyDetector:
    """Detects exactly which of a block's keys occur more than once across all blocks.

    A key is a hash split into 32-bit lanes. The first lane is only used to select the shard. Each block
    deduplicates its keys before the shuffle, so even a hot key covering a third of the corpus causes no skew.
    """

    KEYS_PER_SHARD = 1_000_000

    def __init__(self, lanes: Sequence[np.ndarray], num_shards: int):
        self._columns = [lanes[0] % num_shards, *lanes[1:]]
        self._order, self._bounds = sort_rows(self._columns)

    @classmethod
    def shards_for(cls, num_keys: float) -> int:
        return max(1, math.ceil(num_keys / cls.KEYS_PER_SHARD))

    def packets(self, block_id: int) -> pa.Table:
        shards, *lanes = (
            column[self._order[self._bounds[:-1]]] for column in self._columns
        )
        return packets(block_id, shards, np.stack(lanes, axis=1))

    @staticmethod
    def reply(requests: DataFrame) -> DataFrame:
        def mark_duplicates(data: np.ndarray, item_counts: np.ndarray) -> np.ndarray:
            order, bounds = sort_rows(
                data.view(np.uint32).reshape(item_counts.sum(), -1).T
            )
            return expand_run_values(np.diff(bounds) > 1, order, bounds)

        return reply(requests, mark_duplicates)

    def repeated(self, replies: pa.Table) -> np.ndarray:
        return expand_run_values(
            decode_replies(replies, bool) | (np.diff(self._bounds) > 1),
            self._order,
            self._bounds,
        )
