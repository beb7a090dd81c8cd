"""Playback analytics: watch progress, watch time, concurrency and playback quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from viewlake.events.enrich import has_type
from viewlake.functions.json_values import json_array_strings
from viewlake.functions.text import INTEGER_PATTERN, normalize_label
from viewlake.functions.time import SECONDS_PER_DAY, epoch_to_date, is_valid_epoch
from viewlake.operators.json_records import with_json_object
from viewlake.operators.ranking import most_frequent

MAX_SPAN_SECONDS = 3_600


def watch_progress(player_events: DataFrame) -> DataFrame:
    """Compute watch progress per user and title as a fraction of the duration, capped at 1."""
    position = col("playback_position_sec")
    duration = col("total_duration_sec")
    progress = col("max_position_sec") / duration
    return (
        player_events.filter(col("user_id").isNotNull() & col("title_id").isNotNull())
        .groupBy("user_id", "title_id")
        .agg(
            F.max(when(position >= 0, position)).alias("max_position_sec"),
            F.max(when(duration > 0, duration)).alias("total_duration_sec"),
        )
        .withColumn("progress", when(progress > 1, 1.0).otherwise(progress))
    )


def audience_dropoff(player_events: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the number and share of a title's viewers who reach each 10% mark of its duration."""
    position = col("playback_position_sec")
    duration = col("length")
    title_durations = titles.select(
        "title_id", col("total_duration_sec").alias("length")
    ).filter(duration > 0)
    return (
        player_events.filter(col("user_id").isNotNull())
        .join(title_durations, "title_id")
        .filter(position.between(0, duration))
        .groupBy("title_id", "user_id")
        .agg(F.max(floor(position.cast("bigint") * 10 / duration)).alias("reached"))
        .groupBy("title_id")
        .agg(
            array(*[count_if(col("reached") >= decile) for decile in range(11)]).alias(
                "curve"
            )
        )
        .select("title_id", "curve", posexplode("curve").alias("tenth", "viewers"))
        .select(
            "title_id",
            "tenth",
            "viewers",
            (col("viewers") / col("curve")[0]).alias("viewer_share"),
        )
    )


def build_playback_spans(player_events: DataFrame) -> DataFrame:
    """Return playback spans per user, profile and title as ``[start, end)`` intervals in epoch seconds.

    Each second with events but no pause or stop starts a span that ends at the key's next event, if
    that occurs within an hour. The window is partitioned by key and day with a one-hour overlap into
    the next day, so even a hot key has at most 25 hours of distinct seconds per window partition.
    """
    playback_keys = ["user_id", "profile_id", "title_id"]
    start = col("start")
    event_day = floor(start / SECONDS_PER_DAY)
    lookback_day = floor((start - MAX_SPAN_SECONDS) / SECONDS_PER_DAY)
    state_per_second = (
        player_events.filter(
            has_type("play_start", "seek", "pause", "play_stop")
            & is_valid_epoch(col("event_ts"))
        )
        .filter(col("user_id").isNotNull() & col("title_id").isNotNull())
        .groupBy(*playback_keys, col("event_ts").alias("start"))
        .agg(bool_or(has_type("pause", "play_stop")).alias("halts"))
    )
    return (
        state_per_second.withColumn("day", explode(sequence(lookback_day, event_day)))
        .withColumn(
            "end",
            lead(start).over(Window.partitionBy(*playback_keys, "day").orderBy(start)),
        )
        .filter(
            (col("day") == event_day)
            & ~col("halts")
            & (col("end") - start <= MAX_SPAN_SECONDS)
        )
        .select(*playback_keys, "start", "end")
    )


def watch_time(player_events: DataFrame) -> DataFrame:
    """Sum watch time per title and day, attributing each span to its start date."""
    return (
        build_playback_spans(player_events)
        .groupBy(epoch_to_date(col("start")).alias("event_date"), "title_id")
        .agg(
            F.sum(col("end") - col("start")).alias("watch_seconds"),
            count("*").alias("spans"),
            count_distinct("user_id").alias("viewers"),
        )
    )


def peak_concurrency(player_events: DataFrame) -> DataFrame:
    """Find each day's peak number of concurrent streams and the second it is first reached.

    Spans are split at midnight and converted to +1 and -1 deltas, which are summed per second. The
    running total therefore sorts at most 86,401 rows per day, and each day is computed independently.
    """
    day_start = col("day") * SECONDS_PER_DAY
    span_days = sequence(
        floor(col("start") / SECONDS_PER_DAY), floor((col("end") - 1) / SECONDS_PER_DAY)
    )
    deltas = array(
        struct(greatest("start", day_start).alias("second"), lit(1).alias("step")),
        struct(
            least("end", day_start + SECONDS_PER_DAY).alias("second"),
            lit(-1).alias("step"),
        ),
    )
    return (
        build_playback_spans(player_events)
        .withColumn("day", explode(span_days))
        .select("day", inline(deltas))
        .groupBy("day", "second")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "streams", F.sum("step").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.max("streams").alias("peak_streams"),
            timestamp_seconds(
                min_by("second", struct(-col("streams"), "second"))
            ).alias("peak_at"),
        )
        .select(epoch_to_date(day_start).alias("event_date"), "peak_streams", "peak_at")
    )


def playback_quality(player_events: DataFrame) -> DataFrame:
    """Report bitrate and playback errors by country and device in a single pass over the payloads."""
    bitrate = col("payload.bitrate_kbps")
    errors = json_array_strings(col("payload.errors"))
    events_with_payload = player_events.filter(col("raw_payload").isNotNull())
    exploded_errors = (
        with_json_object(
            events_with_payload,
            "payload",
            col("raw_payload"),
            ["bitrate_kbps"],
            ["errors"],
        )
        .filter(col("payload").isNotNull())
        .select(
            "country",
            normalize_label(col("device_type")).alias("device_type_norm"),
            when(bitrate.rlike(INTEGER_PATTERN), bitrate.try_cast("double")).alias(
                "bitrate"
            ),
            posexplode_outer(errors).alias("error_no", "error"),
        )
    )
    # Exploding yields one row per error, so payload-level metrics use only the first to avoid double counting.
    is_first_row = coalesce("error_no", lit(0)) == 0
    return (
        exploded_errors.groupBy("country", "device_type_norm", "error")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_row).alias("payloads"),
            count_if(col("error_no") == 0).alias("error_events"),
            F.sum(when(is_first_row, col("bitrate"))).alias("bitrate_sum"),
            count(when(is_first_row, col("bitrate"))).alias("bitrates"),
        )
        .groupBy("country", "device_type_norm")
        .agg(
            F.sum("payloads").alias("payloads"),
            try_divide(F.sum("bitrate_sum"), F.sum("bitrates")).alias(
                "mean_bitrate_kbps"
            ),
            F.sum("error_events").alias("error_events"),
            most_frequent(col("error"), col("occurrences")).alias("top_error"),
        )
    )
