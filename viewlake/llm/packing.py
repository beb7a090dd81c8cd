"""Pack documents into training sequences of several allowed lengths.

Implements best-fit decreasing for variable-sized bins (Kang and Park, 2003). Chunks are processed
longest first, and each goes into the open sequence with the tightest fit, regardless of its length.
If none has room, a sequence is opened at the length with the lowest cost per word. Finally, each
sequence is downsized to the cheapest length that fits. Only documents over the maximum length are split.

Chunks are hash-partitioned into shards of bounded size, which are packed independently. Each shard
has the same size distribution, so sharding adds about one partially filled sequence per shard.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from viewlake.llm.support.arrays import concat_ranges
from viewlake.llm.support.texts import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from viewlake.operators.joins import skew_aware_join
from viewlake.storage import materialize

_PLACEMENT_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, text_hash long, copy long, start long, length long"
_COPIES_PER_ROW = 1_024


def estimate_training_costs(
    lengths: Sequence[int], overhead: int = 64, attention_parity: int = 65_536
) -> dict[int, float]:
    """Estimate each sequence length's cost as fixed overhead plus one unit per position plus quadratic attention."""
    return {
        length: overhead + length + length * length / attention_parity
        for length in lengths
    }


DEFAULT_COSTS = estimate_training_costs([512, 1_024, 2_048, 4_096, 8_192])


def plan_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    size: Column | None = None,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Return one row per document chunk, with its placement in a sequence.

    ``costs`` maps each allowed length to its cost. ``size`` is the document length, in words by default;
    pass a token count to plan in tokens. Each row places ``length`` units from ``start`` of the document
    identified by ``doc_id`` and ``text_hash`` at ``offset`` in ``sequence_id``, whose size is ``capacity``.

    Duplicate rows are all packed and numbered by ``copy``. Documents with a null or non-positive size
    produce no chunks. Other columns are ignored. The plan is independent of the input partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Permitted lengths must be positive, and there must be one")
    costs, max_length = dict(costs), max(costs)
    size = (word_count() if size is None else size.cast("long")).alias("size")
    doc_counts = materialize(
        docs.groupBy(*_document_key_columns(), size).count()
    ).filter(col("size") > 0)
    (n_chunks,) = doc_counts.agg(
        F.sum(col("count") * ceil(col("size") / max_length))
    ).first()
    n_shards = math.ceil((n_chunks or 1) / shard_pieces)

    # Spread copies across shards, and therefore across sequences. Heavily duplicated chunks are shuffled in batches.
    batch_size = least(ceil(col("count") / n_shards), lit(_COPIES_PER_ROW))
    base_shard = pmod(xxhash64("doc_id", "text_hash", "start"), lit(n_shards))
    sharded = (
        doc_counts.withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(max_length)))
        )
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1, batch_size)))
        .select(
            ((base_shard + floor(col("copy") / batch_size)) % n_shards).alias("shard"),
            "doc_id",
            "text_hash",
            "copy",
            "start",
            least(col("size") - col("start"), lit(max_length)).alias("length"),
            least(col("count") - col("copy"), batch_size).alias("copies"),
        )
    )

    def pack_shard(batches: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("copy", "text_hash", "doc_id", "start")
        ]
        batches = batches.sort_by([("length", "descending"), *tie_breakers])
        copies = batches["copies"].to_numpy()
        chunks = batches.take(np.repeat(np.arange(len(batches)), copies))
        bins, offsets, capacities = pack_best_fit(chunks["length"].to_pylist(), costs)
        return pa.table(
            {
                "sequence_id": np.array(bins) * n_shards + chunks["shard"].to_numpy(),
                "capacity": np.array(capacities)[bins],
                "offset": offsets,
                "copy": concat_ranges(batches["copy"].to_numpy(), copies),
                **{
                    name: chunks[name]
                    for name in ("doc_id", "text_hash", "start", "length")
                },
            }
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def pack_documents(
    docs: DataFrame, costs: Mapping[int, float] = DEFAULT_COSTS, separator: str = "\n\n"
) -> DataFrame:
    """Pack texts by word count and return one row per sequence.

    Each row has ``sequence_id``, ``capacity``, ``n_words``, the ``doc_ids``, ``starts`` and ``lengths`` of
    its chunks in order, and their ``text`` joined by ``separator``. Every word of every input row appears
    in exactly one sequence; documents with no words are dropped.
    """
    max_length = max(costs)
    words_with_whitespace = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    may_need_split = octet_length("text") > 2 * max_length
    texts = (
        docs.select(*_document_key_columns(), "text")
        .filter(col("text").rlike(WORD_PATTERN))
        .distinct()
    )
    split_texts = texts.withColumn(
        "units", when(may_need_split, words_with_whitespace).otherwise(array("text"))
    )

    def build_chunk(start: Column) -> Column:
        text = array_join(F.slice("units", start + 1, max_length), "")
        return struct(start.cast("long").alias("start"), text.alias("text"))

    starts = sequence(lit(0), F.size("units") - 1, lit(max_length))
    chunks = split_texts.select(
        "doc_id", "text_hash", inline(transform(starts, build_chunk))
    )
    placements = skew_aware_join(
        plan_sequences(docs, costs), chunks, ["doc_id", "text_hash", "start"]
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "text"))
    )
    return (
        placements.groupBy("sequence_id", "capacity")
        .agg(F.sum("length").alias("n_words"), sorted_chunks.alias("pieces"))
        .withColumns(
            {f"{name}s": col("pieces")[name] for name in ("doc_id", "start", "length")}
        )
        .withColumn("text", array_join("pieces.text", separator))
        .drop("pieces")
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order; return each item's bin and offset, and each bin's final capacity."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_size = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(length, remaining_size), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_size -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    return bins, offsets, capacities


def _document_key_columns() -> list[Column]:
    """Return a composite key that identifies a document even if its id is null or not unique."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
