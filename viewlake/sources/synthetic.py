"""Synthetic events for trying out and load-testing a lake before real clients write to it.

Values are derived from a hash of the seed, row ID and field name, so the output is deterministic
regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    md5,
    pmod,
    regexp_replace,
    struct,
    timestamp_seconds,
    to_json,
    when,
    xxhash64,
)

from viewlake.events import model
from viewlake.events.shape import OPTIONAL_FIELDS, OptionalField
from viewlake.functions.time import (
    SECONDS_PER_DAY,
    ingest_partition_columns,
    format_iso_timestamp,
    midnight_epoch,
)
from viewlake.sources.datasets import dataset_path
from viewlake.tables.writer import write_parquet

_PLAYER_TYPES = ("PLAY_START", "PAUSE", "SEEK", "PLAY_STOP")
_SEARCHES = (
    "crime series",
    "family films",
    "nature documentary",
    "new this week",
    "stand-up",
)
_GENRES = ("comedy", "documentary", "drama", "thriller")
_TITLE_SECONDS = 3_600
_SHARDS = 8


@dataclass(frozen=True)
class EventGenerator:
    """Generate events that arrive over the ``days`` days ending on ``last_day``, each up to 15 minutes late."""

    spark: SparkSession
    last_day: date
    days: int = 14
    users: int = 50
    titles: int = 20
    seed: int = 0

    def app_events(self, count: int) -> DataFrame:
        """Generate ``count`` app events, each with an ``arrival_ts`` and a sequential ``id``."""
        digest = md5(concat_ws(":", lit(self.seed), "id"))
        user_id = concat(lit("user_"), self._draw("user", 1, self.users))
        events_df = self._arrivals(0, count).withColumns(
            {
                "event_id": regexp_replace(
                    digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
                ),
                "event_type": self._pick("type", model.EVENT_TYPES),
                "event_timestamp": format_iso_timestamp(timestamp_seconds("event_ts")),
                "user_id": user_id,
                "title_id": concat(lit("title_"), self._draw("title", 1, self.titles)),
                "partition_key": user_id,
            }
        )
        optional_columns = {
            field.name: when(field.belongs(), self._value_of(field))
            for field in OPTIONAL_FIELDS
        }
        return events_df.withColumns(optional_columns).select(
            "id", "arrival_ts", *model.APP_EVENT_SCHEMA.names
        )

    def player_events(self, count: int, first_id: int = 0) -> DataFrame:
        """Generate ``count`` player events, each with an ``arrival_ts`` and a sequential ``id``."""
        events_df = self._arrivals(first_id, count).withColumns(
            {
                "user_id": self._draw("user", 1, self.users).cast("bigint"),
                "title_id": self._draw("title", 1, self.titles).cast("bigint"),
                "event_type": self._pick("type", _PLAYER_TYPES),
                "playback_position_sec": self._draw("position", 0, _TITLE_SECONDS),
                "total_duration_sec": lit(_TITLE_SECONDS),
                "raw_payload": lit(None).cast("string"),
            }
        )
        return events_df.select("id", "arrival_ts", *model.PLAYER_EVENT_SCHEMA.names)

    def title_list(self) -> DataFrame:
        return self.spark.range(1, self.titles + 1).select(
            col("id").alias("title_id"),
            concat(lit("title_"), "id").alias("content_id"),
            concat(lit("Title "), "id").alias("title_name"),
            lit("movie").alias("content_type"),
            self._pick("genre", _GENRES).alias("genre"),
            lit(_TITLE_SECONDS).alias("total_duration_sec"),
        )

    def _arrivals(self, first_id: int, count: int) -> DataFrame:
        end_epoch = midnight_epoch(self.last_day) + SECONDS_PER_DAY
        arrival_epoch = lit(end_epoch).cast("bigint") - self._draw(
            "arrival", 1, self.days * SECONDS_PER_DAY
        )
        return self.spark.range(first_id, first_id + count).withColumns(
            {
                "arrival_ts": timestamp_seconds(arrival_epoch),
                "event_ts": arrival_epoch
                - self._draw("delay", 0, model.MAX_LATENESS_SECONDS),
                "profile_id": concat(
                    lit("profile_"), self._draw("profile", 1, 2 * self.users)
                ),
                "device_type": self._pick("device", model.DEVICE_TYPES),
                "country": self._pick("country", model.COUNTRIES),
            }
        )

    def _value_of(self, field: OptionalField) -> Column:
        return (
            self._draw(field.name, *field.bounds)
            if field.bounds
            else self._pick(field.name, _SEARCHES)
        )

    def _draw(self, field: str, low: int, high: int) -> Column:
        return (
            pmod(xxhash64(lit(self.seed), lit(field), "id"), lit(high - low + 1)) + low
        ).cast("int")

    def _pick(self, field: str, choices: Sequence[str]) -> Column:
        return element_at(lit(list(choices)), self._draw(field, 1, len(choices)))


def write_sample_tables(
    spark: SparkSession,
    folder: str,
    last_day: date,
    days: int = 14,
    events: int = 10_000,
    users: int = 50,
) -> None:
    """Write synthetic app and player events (``events`` rows each), their log records and titles to a new folder."""
    generator = EventGenerator(spark, last_day, days, users)
    app_df = generator.app_events(events)
    player_df = generator.player_events(events, first_id=events)
    tables = {
        model.APP_EVENTS: app_df.withColumns(
            ingest_partition_columns(col("arrival_ts"))
        ),
        model.PLAYER_EVENTS: player_df.withColumns(
            ingest_partition_columns(col("arrival_ts"))
        ),
        model.STREAM_RECORDS: _as_log_records(app_df).union(_as_log_records(player_df)),
        model.TITLES: generator.title_list(),
    }
    for name, df in tables.items():
        write_parquet(
            df.select(model.RAW_SCHEMAS[name].names), dataset_path(folder, name)
        )


def _as_log_records(events: DataFrame) -> DataFrame:
    return events.select(
        col("id").alias("sequence_number"),
        concat(lit("shard-"), pmod(xxhash64("user_id"), lit(_SHARDS))).alias(
            "shard_id"
        ),
        col("user_id").cast("string").alias("partition_key"),
        "arrival_ts",
        to_json(struct(*events.drop("id", "arrival_ts").columns)).alias("data"),
    )
