"""Exact top-k Jaccard similarity between sets, without generating a row per member and set pair.

Members are hash-partitioned into blocks. Each block multiplies its sparse incidence matrix by its
transpose and emits one count per overlapping pair of sets, so shuffle size depends on the number of
sets rather than the number of members. Hubs (members of very many sets, such as a shared guest
account) would make that product dense. The highest-degree hubs are excluded from it and counted
exactly with a bitmask. The pairs of the remaining hubs are distributed across several blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewlake.operators.joins import skew_aware_join
from viewlake.operators.ranking import top_per_group
from viewlake.storage import materialize

_MEMBERSHIPS_PER_BLOCK = 2_000_000
_PAIRS_PER_BATCH = 100_000
_MASKED_HUBS = 6


def top_k_similar_sets(
    memberships: DataFrame, k: int, min_shared: int = 1, hub_sets: int = 256
) -> DataFrame:
    """Rank each set's ``k`` nearest neighbours, given distinct non-null pairs of ``set_id`` and ``member``.

    Returns ``set_id``, its ``size``, ``rank``, ``other_id``, ``shared`` and ``similarity``; ties go to the
    smaller ``other_id``. Members of more than ``hub_sets`` sets are bitmasked or split into slices, which
    affects performance but not the result. The input is read several times and should be materialized.
    """
    degrees = materialize(
        memberships.groupBy("member").count().filter(col("count") > hub_sets)
    )
    hubs = [
        row.member
        for row in degrees.orderBy(desc("count"), "member").take(_MASKED_HUBS)
    ]
    hub_bit = coalesce(
        *[when(col("member") == hub, 1 << bit) for bit, hub in enumerate(hubs)], lit(0)
    )

    sets = memberships.groupBy("set_id").agg(
        count("*").alias("size"), bit_or(hub_bit).alias("mask")
    )
    sets = materialize(sets.filter(col("size") >= min_shared))
    replicated = _replicate_hub_memberships(
        memberships.filter(hub_bit == 0), degrees, hub_sets
    )
    parallelism = memberships.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(replicated.count() / _MEMBERSHIPS_PER_BLOCK), parallelism)
    overlaps = _block_overlaps(replicated.join(sets, "set_id", "left_semi"), blocks)
    reversed_pair = struct(
        col("other_id").alias("set_id"), col("set_id").alias("other_id")
    )
    pair_counts = (
        overlaps.groupBy("set_id", "other_id")
        .agg(F.sum("shared").alias("shared"))
        .select(inline(array(struct("set_id", "other_id"), reversed_pair)), "shared")
    )
    if len(hubs) >= min_shared:
        pair_counts = pair_counts.unionByName(
            _hub_candidate_pairs(sets, len(hubs), k, min_shared)
        )

    shared = col("shared")
    scored = (
        pair_counts.groupBy("set_id", "other_id")
        .agg(F.sum("shared").alias("shared"))
        .join(sets, "set_id")
        .join(sets.toDF("other_id", "other_size", "other_mask"), "other_id")
        .withColumn("shared", shared + _common_hub_count())
        .filter(shared >= min_shared)
        .withColumn("similarity", shared / (col("size") + col("other_size") - shared))
    )
    ranked = top_per_group(
        scored, ["set_id"], [desc("similarity"), "other_id"], k, "rank"
    )
    return ranked.select("set_id", "size", "rank", "other_id", "shared", "similarity")


def _common_hub_count() -> Column:
    return bit_count(col("mask").bitwiseAND(col("other_mask")))


def _hub_candidate_pairs(
    sets: DataFrame, num_hubs: int, k: int, min_shared: int
) -> DataFrame:
    """Generate candidate pairs that could reach the top ``k`` by sharing only bitmasked hubs.

    Among sets with the same mask, the smallest have the highest hub-only similarity, so only the
    ``k + 1`` smallest per mask can reach a top ``k`` without sharing any other member.
    """
    smallest = top_per_group(sets, ["mask"], ["size", "set_id"], k + 1, "place")
    return (
        sets.withColumn("other_mask", explode(sequence(lit(1), lit(2**num_hubs - 1))))
        .filter(_common_hub_count() >= min_shared)
        .join(
            smallest.select(
                col("set_id").alias("other_id"), col("mask").alias("other_mask")
            ),
            "other_mask",
        )
        .filter(col("set_id") != col("other_id"))
        .select("set_id", "other_id", lit(0).cast("bigint").alias("shared"))
    )


def _replicate_hub_memberships(
    memberships: DataFrame, degrees: DataFrame, hub_sets: int
) -> DataFrame:
    """Replicate hub memberships per ``slice``; ``leads`` flags the roughly ``hub_sets`` sets assigned to each."""
    slices = coalesce(ceil(col("count") / hub_sets), lit(1))
    return (
        skew_aware_join(memberships, degrees, ["member"], "left")
        .withColumn("slice", explode(sequence(lit(0), slices - 1)))
        .select(
            "set_id",
            "member",
            "slice",
            (pmod(xxhash64("set_id"), slices) == col("slice")).alias("leads"),
        )
    )


def _block_overlaps(memberships: DataFrame, blocks: int) -> DataFrame:
    """Count, per block, the members shared by each set flagged ``leads`` and each set with a larger id."""

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        block = pa.Table.from_batches(batch_list).sort_by(
            [("member", "ascending"), ("slice", "ascending")]
        )
        set_ids = block["set_id"].unique().sort()
        set_idx = pc.index_in(block["set_id"], set_ids).to_numpy()
        # From here on, treat each (member, slice) pair as a distinct member.
        keys = [
            block["member"].combine_chunks().dictionary_encode().indices.to_numpy(),
            block["slice"].to_numpy(),
        ]
        member_idx = np.cumsum(np.diff(keys, prepend=-1).any(axis=0)) - 1
        degrees = np.bincount(member_idx)
        offsets = np.cumsum(degrees) - degrees
        lead_rows = np.flatnonzero(block["leads"])
        end_offsets = np.cumsum(np.bincount(set_idx[lead_rows], minlength=len(set_ids)))
        members_by_set = np.split(
            member_idx[lead_rows[np.argsort(set_idx[lead_rows])]], end_offsets[:-1]
        )

        buffer, num_pairs = [], 0
        for current_idx, members in enumerate(members_by_set):
            # Concatenate the row ranges of this set's members to find all overlapping sets.
            lengths = degrees[members]
            rows = np.repeat(
                offsets[members] - (np.cumsum(lengths) - lengths), lengths
            ) + np.arange(lengths.sum())
            neighbours = set_idx[rows]
            other_idx, shared = np.unique(
                neighbours[neighbours > current_idx], return_counts=True
            )
            buffer.append(
                np.stack([np.full(len(other_idx), current_idx), other_idx, shared])
            )
            num_pairs += len(other_idx)
            if num_pairs >= _PAIRS_PER_BATCH or current_idx == len(set_ids) - 1:
                left, right, counts = np.concatenate(buffer, axis=1)
                yield pa.record_batch(
                    {
                        "set_id": set_ids.take(left),
                        "other_id": set_ids.take(right),
                        "shared": counts,
                    }
                )
                buffer, num_pairs = [], 0

    id_type = memberships.schema["set_id"].dataType
    schema = (
        StructType()
        .add("set_id", id_type)
        .add("other_id", id_type)
        .add("shared", "long")
    )
    return memberships.repartition(blocks, "member", "slice").mapInArrow(
        count_overlaps, schema
    )
