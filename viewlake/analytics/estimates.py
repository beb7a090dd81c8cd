"""Approximate aggregations using mergeable sketches, in one pass with bounded shuffle size per group."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from viewlake.analytics.journeys import searches
from viewlake.events.enrich import has_type, with_epoch_date, with_event_time
from viewlake.functions.time import week_start
from viewlake.lake import Lake
from viewlake.tables.writer import write_table

AUDIENCE_SKETCHES = "title_audience_sketches"

# 2^14 registers give a standard error below 1% in at most 16 KB; low-cardinality sketches are much smaller.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 1_000
_STOP_QUANTILES = {"p25_sec": 0.25, "p50_sec": 0.5, "p75_sec": 0.75, "p95_sec": 0.95}
_SEARCH_SKETCH_COUNT = 16


def _user_sketch() -> Column:
    # Hash the ID first: HLL sketches ignore empty strings, which are valid user IDs.
    return hll_sketch_agg(
        when(col("user_id").isNotNull(), xxhash64("user_id")), _HLL_PRECISION
    )


def daily_viewers(app_events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per day and country."""
    return (
        with_event_time(app_events)
        .groupBy("event_date", "country")
        .agg(
            count("*").alias("events"),
            hll_sketch_estimate(_user_sketch()).alias("approx_users"),
        )
    )


def store_audience_sketches(lake: Lake, player_events: DataFrame) -> DataFrame:
    """Write one HLL user sketch per title and day, overwriting those date partitions, and return the table."""
    sketches = (
        with_epoch_date(player_events)
        .dropna(subset=["user_id", "title_id", "event_date"])
        .groupBy("title_id", "event_date")
        .agg(_user_sketch().alias("audience"))
    )
    return write_table(sketches, lake.curated(AUDIENCE_SKETCHES))


def title_reach(audience_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and all-time reach per title. All-time rows have a null ``week_start``."""
    return (
        audience_sketches.withColumn(
            "week_start", explode(array(week_start(col("event_date")), lit(None)))
        )
        .groupBy("title_id", "week_start")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("approx_viewers"),
        )
    )


def stop_quantiles(player_events: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of the playback stop position for each title."""
    position = col("playback_position_sec")
    quantiles = percentile_approx(
        position, list(_STOP_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        player_events.filter(
            has_type("play_stop") & col("title_id").isNotNull() & (position >= 0)
        )
        .groupBy("title_id")
        .agg(
            count("*").alias("stops"),
            *[quantiles[i].alias(name) for i, name in enumerate(_STOP_QUANTILES)],
        )
    )


def frequent_searches(app_events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find queries that account for at least ``min_share`` of all searches, without shuffling rare queries.

    The count error is under 10% of that threshold. To avoid false negatives, queries down to 90%
    of the threshold are also reported. Queries are sharded across sketches that merge in parallel.
    """
    relaxed_min_share = 0.9 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_k_per_shard = (
        searches(app_events)
        .groupBy(pmod(xxhash64("query"), lit(_SEARCH_SKETCH_COUNT)))
        .agg(
            expr(f"approx_top_k(query, {k}, {max_items_tracked})").alias("top"),
            count("*").alias("searches"),
        )
    )
    return (
        top_k_per_shard.agg(
            flatten(collect_list("top")).alias("top"),
            F.sum("searches").alias("searches"),
        )
        .select(inline("top").alias("query", "approx_searches"), "searches")
        .filter(col("approx_searches") >= col("searches") * relaxed_min_share)
        .drop("searches")
    )
