"""Pairwise comparison within hash buckets, without materializing the pairs.

Each bucket has a left and a right side. Both are split into tiles of bounded weight, and each
(left tile, right tile) pair forms a cell that is compared in one function call. This spreads a skewed
bucket, even one with a third of all rows, over many tasks without missing any pair.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewlake.llm.support.arrays import mark_run_starts, run_bounds
from viewlake.operators.joins import skew_aware_join

_ROWS_PER_BATCH = 10_000


def assign_cells(members: DataFrame, weight: Column, tile_weight: int) -> DataFrame:
    """Replicate each member row (with ``bucket``, ``on_left`` and ``node``) once per ``cell`` it belongs to.

    Buckets with no left-right pair of distinct nodes are dropped.
    """
    on_left = col("on_left")

    def count_tiles(side: Column) -> Column:
        return least(ceil(F.sum(when(side, weight)) / tile_weight), count_if(side))

    grids = (
        members.groupBy("bucket")
        .agg(
            count_tiles(on_left).alias("_left"),
            count_tiles(~on_left).alias("_right"),
            F.min("node") < F.max("node"),
        )
        .toDF("bucket", "_left", "_right", "_has_pairs")
        .filter(col("_has_pairs") & (col("_left") > 0) & (col("_right") > 0))
    )
    tile = pmod(xxhash64("node"), when(on_left, col("_left")).otherwise(col("_right")))
    other_tiles = sequence(
        lit(0), when(on_left, col("_right")).otherwise(col("_left")) - 1
    )
    other_tile = col("_other")
    grid_width = col("_right")
    cell = when(on_left, tile * grid_width + other_tile).otherwise(
        other_tile * grid_width + tile
    )
    replicated = skew_aware_join(members, grids, ["bucket"]).withColumn(
        "_other", explode(other_tiles)
    )
    return replicated.select(*members.columns, cell.alias("cell"))


def map_cells(
    cells: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray],
    *output_cols: str,
) -> DataFrame:
    """Apply ``compare`` to each cell's left and right rows. It must return rows with one integer per output column."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, num_rows = [], 0
        for cell in _rebatch_by_cell(batches):
            num_left = cell["on_left"].true_count
            if 0 < num_left < len(cell) and len(
                rows := compare(cell[:num_left], cell[num_left:])
            ):
                results.append(rows)
                num_rows += len(rows)
            if num_rows >= _ROWS_PER_BATCH:
                yield to_batch(results)
                results, num_rows = [], 0
        if results:
            yield to_batch(results)

    def to_batch(results: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.concatenate(results, dtype=np.int64).T), names=output_cols
        )

    sorted_cells = cells.repartition("bucket", "cell").sortWithinPartitions(
        "bucket", "cell", desc("on_left"), "node"
    )
    return sorted_cells.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches by cell. Most cells have two rows, too few to justify a separate Arrow stream."""
    parts, current_key = [], None
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        cells = batch["cell"].to_numpy()
        for start, end in pairwise(
            run_bounds(mark_run_starts(buckets, cells)).tolist()
        ):
            if parts and current_key != (buckets[start], cells[start]):
                yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
                parts = []
            current_key = buckets[start], cells[start]
            parts.append(batch[start:end])
    if parts:
        yield pa.concat_batches(parts)
