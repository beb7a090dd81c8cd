"""Track the playback resume position per profile and title."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.time import is_valid_epoch
from viewlake.lake import Lake
from viewlake.streaming.sinks import for_each_batch
from viewlake.tables.deltas import COMPACTION_THRESHOLD, DeltaTable
from viewlake.tables.journal import Change

RESUME_POSITIONS = "live_resume_positions"
STORED_POSITIONS = "live_resume_positions_store"

_KEYS = ("user_id", "profile_id", "title_id", "bucket")
_LATEST_POSITION_SQL = """
SELECT user_id, profile_id, title_id, state.*, bucket
FROM (
    SELECT user_id, profile_id, title_id, bucket, max(struct(event_ts, playback_position_sec)) AS state
    FROM {rows}
    GROUP BY ALL
)
"""


def start_resume_positions(
    lake: Lake,
    player_events: DataFrame,
    interval: str | None = None,
    buckets: int = 16,
    merge_share: float = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Upsert each profile's latest position per title; an older event never overwrites a newer one.

    Rows are hash-partitioned by user into ``buckets``, which must not change once the table has
    data. A batch only appends its own positions, without reading the stored ones.
    """
    bucket = pmod(xxhash64("user_id"), lit(buckets)).cast("int").alias("bucket")
    positions = (
        player_events.filter(col("user_id").isNotNull() & col("title_id").isNotNull())
        .filter(is_valid_epoch(col("event_ts")) & (col("playback_position_sec") >= 0))
        .select(
            "user_id",
            "profile_id",
            "title_id",
            "event_ts",
            "playback_position_sec",
            bucket,
        )
    )
    table = DeltaTable(
        lake.table(RESUME_POSITIONS),
        lake.streamed(STORED_POSITIONS),
        _KEYS,
        _LATEST_POSITION_SQL,
    )
    table.create(positions.schema, ["bucket"])

    def upsert_batch(batch_df: DataFrame, change: Change) -> None:
        table.update(
            batch_df.sparkSession.sql(_LATEST_POSITION_SQL, rows=batch_df),
            change,
            merge_share,
        )

    return for_each_batch(lake, positions, table.view, upsert_batch, interval)


def current_positions(lake: Lake) -> DataFrame:
    """Return the latest playback position per profile and title."""
    return lake.table(RESUME_POSITIONS).read().drop("bucket")
