"""Parse, format and bucket event timestamps in UTC."""

import operator
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    expr,
    floor,
    lit,
    make_date,
    nullif,
    pmod,
    struct,
    timestamp_seconds,
    to_csv,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# JSON and CSV writer options that produce the app timestamp format.
APP_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"[+-]\d\d(?::?\d\d)?"
_STRICT_ISO_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|{_OFFSET_PATTERN})\z"
)
# Captures the local time and the optional offset. An offset is only allowed after a time component.
_LENIENT_ISO_PATTERN = rf"^ *({_DATE_PATTERN}(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?|(?= *\z)))(?:Z|({_OFFSET_PATTERN}))? *\z"


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO-8601 string column as a timestamp, returning null for invalid values.

    A space may replace the T, a date alone means midnight, and a missing offset means UTC. A plain cast
    would use the session time zone and accept partial values such as a year or a time of day alone.
    """
    return expr(iso_timestamp_sql(column))


def iso_timestamp_sql(column: str) -> str:
    """Return the SQL expression behind ``parse_iso_timestamp``, for use in view definitions."""
    text = f"string({column})"
    # Fast path: detect the app timestamp format without a regex. The cast validates all but the last digit.
    is_app_format = (
        f"endswith({text}, '+00:00') AND octet_length({text}) = 32 AND {text} >= '0001' "
        f"AND instr({text}, 'T') = 11 AND instr({text}, '.') = 20 AND ascii(right({text}, 7)) BETWEEN 48 AND 57"
    )
    local_time = f"try_cast(replace(regexp_extract({text}, r'{_LENIENT_ISO_PATTERN}', 1), ',', '.') AS TIMESTAMP_NTZ)"
    return f"""try_cast(CASE
        WHEN {is_app_format} THEN concat(left({text}, 26), 'Z')
        WHEN {text} RLIKE r'{_STRICT_ISO_PATTERN}' THEN {text}
        ELSE concat(string({local_time}), 'UTC', regexp_extract({text}, r'{_LENIENT_ISO_PATTERN}', 2))
    END AS TIMESTAMP)"""


def iso_date_sql(column: str) -> str:
    """Return a SQL expression for the UTC date of ``parse_iso_timestamp(column)``."""
    return f"date_from_unix_date(int(floor(unix_seconds({iso_timestamp_sql(column)}) / {SECONDS_PER_DAY})))"


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the app format: UTC with six fractional digits and a numeric offset."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    return nullif(to_csv(struct(timestamp), APP_TIME_OPTIONS), lit(""))


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within years 1 to 9999. Supports predicate pushdown."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert numeric or string epoch seconds to a timestamp, returning null for invalid values."""
    seconds = seconds.try_cast("bigint")
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null for invalid values."""
    return utc_date(epoch_to_timestamp(seconds))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp; ``to_date`` would use the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def midnight_epoch(day: date) -> int:
    """Return the epoch seconds of midnight UTC on a date."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def ingest_date() -> Column:
    """Build a raw row's ingest date from its partition columns."""
    return make_date("ingest_year", "ingest_month", "ingest_day")


def ingested_between(start_date: date | None, end_date: date | None) -> Column:
    """Check whether a raw row's ingest date is within an inclusive range; None means unbounded.

    The ingest columns are compared individually so the filter can prune partitions and Parquet row groups.
    """

    def compare_ingest_date(
        bound: date, compare: Callable[[Column, int], Column]
    ) -> Column:
        year = col("ingest_year")
        month = col("ingest_month")
        within_year = compare(month, bound.month) | (
            (month == bound.month) & compare(col("ingest_day"), bound.day)
        )
        return compare(year, bound.year) | ((year == bound.year) & within_year)

    is_before_start = (
        compare_ingest_date(start_date, operator.lt) if start_date else lit(False)
    )
    is_after_end = (
        compare_ingest_date(end_date, operator.gt) if end_date else lit(False)
    )
    return ~is_before_start & ~is_after_end


def ingest_hour_start() -> Column:
    """Return the start of the hour in which a raw row was ingested."""
    epoch_hours = unix_date(ingest_date()).cast("bigint") * 24 + col("ingest_hour")
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def ingest_partition_columns(arrival_time: Column) -> dict[str, Column]:
    """Return the four raw-zone partition columns for an arrival time."""
    arrival_date = utc_date(arrival_time)
    return {
        "ingest_year": F.year(arrival_date),
        "ingest_month": F.month(arrival_date),
        "ingest_day": dayofmonth(arrival_date),
        "ingest_hour": pmod(time_bucket(arrival_time, SECONDS_PER_HOUR), lit(24)).cast(
            "int"
        ),
    }
