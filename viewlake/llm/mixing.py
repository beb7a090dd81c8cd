"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining
0.4 is sampled without replacement: each document has an inclusion probability and is ranked by
random odds divided by its inclusion odds, then the lowest ranks in each source are selected up to a
fixed sample size. Bernoulli sampling would make the sample size random.

The ranks are never sorted. Each source's rank cutoff is found with a few histogram passes, so a
source of any size is distributed across all tasks and the texts do not need to be shuffled.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from viewlake.llm.support.frames import (
    nest_input_columns,
    restore_input_columns,
    with_exclusive_prefix_sums,
)
from viewlake.llm.support.texts import word_count
from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot, materialize

_RANK_BITS = 48
_HISTOGRAM_BITS = 12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = with_exclusive_prefix_sums(
        docs.select("source").distinct(), [asc_nulls_last("source")], place=lit(1)
    )
    weight = get(
        lit([float(value) for value in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    sample_unit: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a weighted source mix.

    Adds ``size`` (in words), the source's ``source_size`` and ``target``, ``copies``, and ``taken``
    (total words across the copies). ``weights`` has one ``weight`` per ``source``; unlisted sources get
    no copies. Targets split ``share`` of the total word count by weight and are capped at ``max_copies``
    times the source size, with the excess redistributed to the other sources.

    Inclusion probabilities are proportional to ``size ** size_exponent``, capped at 1. The sample size
    is fixed in ``sample_unit``. In words, each source is within half a document of its target. In
    documents, the size is the rounded sum of the probabilities and meets the target only in expectation.

    A null source is treated like any other. Documents with no words get no copies. Sampling depends only
    on seed, id and text, so it is deterministic and rows that match on these get the same copy count.
    """
    sized_docs = nest_input_columns(
        docs,
        "source",
        word_count().alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    size_weight = F.pow("size", lit(float(size_exponent)))
    inclusion_prob = least(lit(1.0), col("level") * size_weight)
    amount = {"words": col("size"), "documents": lit(1)}[sample_unit]
    rank = _pareto_rank(col("draw"), inclusion_prob)

    with Snapshot(sized_docs.drop("row")) as sizes:
        non_empty = sizes.filter(col("size") > 0)
        targets = _compute_source_targets(sizes, weights, share, max_copies)
        with Snapshot(
            _compute_sampling_params(
                non_empty, targets, size_weight, inclusion_prob * amount
            )
        ) as sampling_params:
            ranked = skew_aware_join(non_empty, sampling_params, ["source"])
            ranked = ranked.select(
                "source", "wanted", rank.alias("rank"), amount.alias("amount")
            )
            plan = materialize(
                skew_aware_join(
                    sampling_params, _find_rank_cutoffs(ranked), ["source"], "left"
                )
            )

    is_sampled = coalesce((col("level") > 0) & (rank <= col("last_rank")), lit(False))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("long")).otherwise(
        0
    )
    return restore_input_columns(
        skew_aware_join(sized_docs, plan, ["source"]),
        size="size",
        source_size="source_size",
        target="target",
        copies=copies,
        taken=copies * col("size"),
    )


def materialize_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the input rows unchanged, each repeated by its copy count from ``mix_sources``."""
    mix = mix_sources(
        nest_input_columns(docs, "doc_id", "text", "source"), weights, **options
    )
    return mix.select(
        explode(array_repeat("row", col("copies").cast("int"))).alias("row")
    ).select("row.*")


def _solve_scale_factor(
    total: Column, preceding_caps: Column, remaining_weight: Column
) -> Column:
    """Return an aggregate for the scale factor at which ``least(cap, scale * weight)`` sums to ``total``.

    Rows are ordered by the scale at which they reach their caps. Treating all rows before a given row
    as capped yields a lower bound on the scale, and one of these bounds is exact.
    """
    return coalesce(
        F.max(when(remaining_weight > 0, (total - preceding_caps) / remaining_weight)),
        lit(0.0),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each source's size, target, guaranteed copies (``certain``) and remaining target in words (``rest``)."""
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
        .filter(weight > 0)
    )
    sources = materialize(
        skew_aware_join(source_sizes, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    prefix_sums = with_exclusive_prefix_sums(
        sources.filter(weight > 0), [cap / weight, "source"], full=cap, weighed=weight
    )
    target_words = lit(share * (total_words or 0))
    remaining_weight = lit(total_weight or 0.0) - col("weighed")
    (scale_factor,) = prefix_sums.agg(
        _solve_scale_factor(target_words, col("full"), remaining_weight)
    ).first()

    target = least(cap, weight * scale_factor)
    guaranteed_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = greatest(target - guaranteed_copies * col("source_size"), lit(0.0))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        remainder.alias("rest"),
    )


def _compute_sampling_params(
    sizes: DataFrame, targets: DataFrame, size_weight: Column, expected_amount: Column
) -> DataFrame:
    """Add each source's scale factor (``level``) and sample size (``wanted``).

    The scale factor converts ``size_weight`` to probabilities that meet the remaining target in expectation.
    Window partitions have one row per distinct size, so they are bounded by the longest document's word count.
    """
    words = col("size") * col("count")
    largest_first = Window.partitionBy("source").orderBy(desc("size"))
    smallest_first = Window.partitionBy("source").orderBy("size")
    histogram = skew_aware_join(
        sizes.groupBy("source", "size").count(), targets, ["source"]
    ).withColumns(
        {
            "full": F.sum(words).over(largest_first) - words,
            "left": F.sum(words * size_weight).over(smallest_first),
        }
    )
    scale_factors = histogram.groupBy("source").agg(
        _solve_scale_factor(col("rest"), col("full"), col("left")).alias("level")
    )
    by_source = skew_aware_join(histogram, scale_factors, ["source"]).groupBy(
        "source", "level"
    )
    return skew_aware_join(
        targets,
        by_source.agg(F.sum(expected_amount * col("count")).alias("wanted")),
        ["source"],
        "left",
    )


def _pareto_rank(random_bits: Column, inclusion_prob: Column) -> Column:
    """Return an integer rank that increases with random odds divided by inclusion odds; 0 if the probability is 1."""
    uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    odds_numerator = uniform * (1 - inclusion_prob)
    odds_denominator = (1 - uniform) * inclusion_prob
    return floor(
        odds_numerator / (odds_numerator + odds_denominator) * (2**_RANK_BITS - 1)
    )


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's ``last_rank``, the cutoff whose cumulative amount is closest to ``wanted``.

    This is a radix select: each pass builds a histogram of the next bits of the rank, restricted to the
    bucket in which the previous pass reached the sample size.
    """
    target_amount = col("wanted")
    amount = col("amount")
    preceding_amount = col("before")
    bucket_window = Window.partitionBy("source").orderBy("cell")
    candidates = ranked
    for shift in range(_RANK_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        bucket = shiftright("rank", shift).alias("cell")
        histogram = candidates.groupBy("source", target_amount, bucket).agg(
            F.sum(amount).alias("amount")
        )
        eligible_buckets = histogram.withColumn(
            "before", F.sum(amount).over(bucket_window) - amount
        ).filter(preceding_amount <= target_amount)
        last_bucket = F.max(
            struct(
                "cell",
                (target_amount - preceding_amount).alias("wanted"),
                amount.alias("cell_amount"),
            )
        )
        cutoffs = materialize(
            eligible_buckets.groupBy("source")
            .agg(last_bucket.alias("last"))
            .select("source", "last.*")
        )
        candidates = skew_aware_join(
            ranked.select("source", "rank", amount, bucket), cutoffs, ["source", "cell"]
        )
    exclude_boundary = (2 * target_amount < col("cell_amount")).cast("long")
    return cutoffs.select("source", (col("cell") - exclude_boundary).alias("last_rank"))
