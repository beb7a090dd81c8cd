"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from datetime import date, timedelta

from pyspark.sql.functions import col, parse_json
from pyspark.sql.types import BooleanType, IntegerType

from tests.builders import create_df, utc_datetime
from tests.compare import collect_rows
from viewlake.functions import json_values, text, time

VALUE = "value"


def evaluate(spark, expression, cases: dict, data_type: str = "string") -> dict:
    """Evaluate the expression on each key of `cases` and return a mapping of input to result."""
    input_df = create_df(spark, f"{VALUE} {data_type}", [(value,) for value in cases])
    return dict(collect_rows(input_df, VALUE, expression))


def test_parse_iso_timestamp_converts_supported_formats_to_utc(spark):
    cases = {
        "2026-01-27T10:15:30.123456+00:00": utc_datetime("2026-01-27T10:15:30.123456"),
        "2026-01-27T10:15:30.123456789Z": utc_datetime("2026-01-27T10:15:30.123456"),
        "2026-01-27T10:15:30,5": utc_datetime("2026-01-27T10:15:30.500"),
        "2026-01-26T03:05:26+05:30": utc_datetime("2026-01-25T21:35:26"),
        "2026-01-26 03:05-0330": utc_datetime("2026-01-26T06:35"),
        "2026-01-26T03+01": utc_datetime("2026-01-26T02:00"),
        " 2026-01-27T10:15:30Z ": utc_datetime("2026-01-27T10:15:30"),
        "2026-03-08 02:30:00": utc_datetime("2026-03-08T02:30"),
        "2024-02-29": utc_datetime("2024-02-29"),
        "0001-01-01 ": utc_datetime("0001-01-01"),
    }
    assert evaluate(spark, time.parse_iso_timestamp(VALUE), cases) == cases


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark):
    cases = dict.fromkeys(
        [
            "2026-02-29",
            "2026-01-27T24:30:00Z",
            "2026-13-27T10:15:30.123456+00:00",
            "0000-01-27T10:15:30.123456+00:00",
            "2026-01-27T10:15:30+25:00",
            "2026-01-27T10:15:30.123   +00:00",
            "2026-01-27T10:15:30 Europe/Berlin",
            "2026-01-27T10:15:30Z\n",
            "\t2026-01-27",
            "2026-01-27Z",
            "2026-01-27T",
            "2026-1-7",
            "2026",
            "10:15:30",
            "1769482800",
            "now",
            "",
            None,
        ]
    )
    assert evaluate(spark, time.parse_iso_timestamp(VALUE), cases) == cases


def test_format_iso_timestamp_uses_utc_with_microsecond_precision(spark):
    cases = {
        utc_datetime("2026-01-27T10:15:30.5"): "2026-01-27T10:15:30.500000+00:00",
        None: None,
    }
    assert (
        evaluate(spark, time.format_iso_timestamp(col(VALUE)), cases, "timestamp")
        == cases
    )


def test_epoch_to_date_supports_years_1_to_9999_and_returns_null_otherwise(spark):
    cases = {
        "1769482800": date(2026, 1, 27),
        "0": date(1970, 1, 1),
        "-1": date(1969, 12, 31),
        str(time.MIN_EPOCH_SECONDS): date.min,
        str(time.MAX_EPOCH_SECONDS): date.max,
        str(time.MIN_EPOCH_SECONDS - 1): None,
        str(time.MAX_EPOCH_SECONDS + 1): None,
        "9" * 30: None,
        "x": None,
        None: None,
    }
    assert evaluate(spark, time.epoch_to_date(col(VALUE)), cases) == cases


def test_ingest_partition_columns_round_trip_to_hour_start(spark):
    input_df = create_df(
        spark,
        "at timestamp",
        [(utc_datetime("2025-12-31T23:59:59"),), (utc_datetime("1969-12-31T23:30"),)],
    )
    partitions_df = input_df.withColumns(time.ingest_partition_columns(col("at"))).drop(
        "at"
    )
    assert collect_rows(partitions_df, "*", time.ingest_hour_start()) == [
        (2025, 12, 31, 23, utc_datetime("2025-12-31T23:00")),
        (1969, 12, 31, 23, utc_datetime("1969-12-31T23:00")),
    ]


def test_ingested_between_matches_date_comparison(spark):
    days = [date(2024, 11, 1) + timedelta(days=offset) for offset in range(500)]
    df = create_df(
        spark,
        "ingest_year int, ingest_month int, ingest_day int",
        [day.timetuple()[:3] for day in days],
    )
    for start, end in [
        (date(2025, 12, 30), date(2026, 1, 2)),
        (None, date(2025, 3, 1)),
        (date(2025, 6, 15), None),
    ]:
        actual = collect_rows(
            df.filter(time.ingested_between(start, end)), time.ingest_date()
        )
        assert actual == [
            (day,) for day in days if (start or date.min) <= day <= (end or date.max)
        ]


def test_weeks_start_on_monday(spark):
    cases = {
        date(2026, 1, 4): date(2025, 12, 29),
        date(2026, 1, 5): date(2026, 1, 5),
        date.min: date.min,
    }
    assert evaluate(spark, time.week_start(col(VALUE)), cases, "date") == cases


def test_normalize_label_lowercases_and_trims_spaces_but_not_tabs(spark):
    cases = {" TV ": "tv", "\tWeb": "\tweb", "TÉLÉ": "télé", " ": "", None: None}
    assert evaluate(spark, text.normalize_label(col(VALUE)), cases) == cases


def test_numeric_parsing_is_strict(spark):
    integers = {
        "+7": 7,
        "-07": -7,
        "7.0": None,
        " 7": None,
        "7\n": None,
        "2147483648": None,
        "": None,
    }
    assert evaluate(spark, text.parse_integer(col(VALUE), "int"), integers) == integers
    decimals = {
        "-7.9": -7,
        "1e3": 1000,
        ".5": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "NaN": None,
        "1d": None,
    }
    decimals |= {
        "59.99999999999999999": 59,
        "2147483647.9999999": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "12.5E-1": 1,
    }
    decimals |= {
        "5.999999999999999999e+1": 59,
        "0e99999999999": 0,
        "1e99999999999": None,
        "7e-99999999999": 0,
        "3.": 3,
    }
    assert evaluate(spark, text.parse_truncated_int(col(VALUE)), decimals) == decimals


def test_only_numeric_ids_are_prefixed(spark):
    cases = {"007": "user_007", "user_7": "user_7", "-7": "-7", "": "", None: None}
    assert evaluate(spark, text.prefix_numeric_id(col(VALUE), "user_"), cases) == cases


def test_json_types_are_inferred_and_cast_without_coercion(spark):
    parsed = parse_json(VALUE)
    json_types = {
        "7": "bigint",
        str(2**63): "double",
        "1.0": "double",
        "1e3": "double",
        '"7"': "string",
        "null": None,
    }
    json_types |= {"true": "boolean", "{}": "struct", "[]": "array"}
    assert (
        evaluate(spark, json_values.infer_json_type(parsed), json_types) == json_types
    )
    integers = {"7": 7, '"7"': None, "7.5": None, "true": None, str(2**31): None}
    assert (
        evaluate(spark, json_values.cast_json_strict(parsed, IntegerType()), integers)
        == integers
    )
    booleans = {"false": False, '"false"': None, "0": None}
    assert (
        evaluate(spark, json_values.cast_json_strict(parsed, BooleanType()), booleans)
        == booleans
    )
