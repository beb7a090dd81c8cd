"""Test the readers and the crawler against files on disk. All input lines, including corrupt ones, are synthetic."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    length,
    lit,
    right,
    spark_partition_id,
    variant_get,
)

from tests.builders import create_df, utc_datetime, local_path
from tests.compare import to_multiset, bag_of, get_physical_plan, collect_rows
from tests.costs import work_done
from viewlake.events.model import APP_EVENTS, STREAM_RECORDS, PLAYER_EVENTS
from viewlake.events.shape import shape_failures
from viewlake.quality import delivery, rules
from viewlake.quality.rulesets import app_event_rules
from viewlake.session import session_settings
from viewlake.sources import csv_batches
from viewlake.sources.crawler import crawl
from viewlake.sources.datasets import load
from viewlake.sources.json_lines import read_json_events
from viewlake.sources.raw_zone import ingest_hour_counts, read_ingest_dates
from viewlake.sources.streams import kafka_to_log
from viewlake.sources.synthetic import EventGenerator, write_sample_tables
from viewlake.tables.catalog import Table

CSV_HEADER = "user_id,profile_id,content_id,event_type,event_ts,device_type,country,playback_position_sec,raw_payload"


def write_lines(path: Path, *lines: str | dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ),
        "utf-8",
    )


def test_json_reader_preserves_corrupt_lines_and_nulls_only_invalid_fields(
    spark, tmp_path
):
    corrupt_lines = [
        '{"user_id": "cut',
        '{"user_id": 1} {"user_id": 2}',
        '[{"user_id": 1}, 2]',
        "[null]",
        "null",
        '"{}"',
    ]
    write_lines(
        tmp_path / "events.json",
        {"user_id": 7, "position_seconds": "12", "unknown": 1},
        '[{"user_id": " a ", "position_seconds": 12}, {"User_ID": "b", "position_seconds": 2147483648}]',
        "[]",
        " \t",
        *corrupt_lines,
    )
    rows = bag_of(
        read_json_events(spark, str(tmp_path)),
        "user_id",
        "position_seconds",
        "corrupt_line",
    )
    expected_parsed = [("7", None, None), (" a ", 12, None), (None, None, None)]
    assert rows == to_multiset(
        *expected_parsed, *[(None, None, line) for line in corrupt_lines]
    )


def test_csv_load_casts_types_and_quarantines_lines_with_wrong_column_count(
    lake, tmp_path
):
    valid_line = 'u\\,,"t, ""1""", PLAY , +5 ,"",#DE,2147483648,{}'
    write_lines(
        tmp_path / "hour=1" / "a.csv",
        CSV_HEADER,
        valid_line,
        "",
        "too,few",
        '"open,quote',
        valid_line,
    )
    write_lines(
        tmp_path / "hour=2" / "b.csv",
        CSV_HEADER,
        valid_line + ",extra",
        "#,,,,5.0,,,-1,",
    )
    for _ in range(2):
        events = csv_batches.load_csv_events(lake, str(tmp_path))

    expected_row = ("u\\", None, 't, "1"', " PLAY ", 5, None, "#DE", None, "{}")
    assert bag_of(events) == to_multiset(
        expected_row, expected_row, ("#", *[None] * 6, -1, None)
    )
    assert events.count() == 3
    rejected = lake.quality(csv_batches.REJECTED_LINES).read()
    assert bag_of(rejected, right("file_path", lit(5)), "line_text") == to_multiset(
        ("a.csv", "too,few"), ("a.csv", '"open,quote'), ("b.csv", valid_line + ",extra")
    )


def test_single_csv_outlier_widens_column_type(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "a,b,c,d,e", *["1,1,1,1,"] * 50)
    write_lines(
        tmp_path / "b.csv", "a,b,c,d,e", "-2147483648,2147483648,1.5,NaN,", "x,x"
    )
    write_lines(tmp_path / "c.csv", "A,B,C,D,E")
    assert collect_rows(csv_batches.infer_column_types(spark, str(tmp_path))) == [
        (1, "a", "int", 51),
        (2, "b", "bigint", 51),
        (3, "c", "double", 51),
        (4, "d", "string", 51),
        (5, "e", "string", 0),
    ]


def test_csv_type_inference_handles_boundary_values(spark, tmp_path):
    values_by_type = {
        "int": [2**31 - 1, -(2**31), "+7", "-0", "0" * 30 + "1"],
        "bigint": [2**31, -(2**31) - 1, 2**63 - 1, -(2**63)],
        "double": [2**63, -(2**63) - 1, ".5", "9.", "-1e9"],
        "string": ["", ":", "9:", " 1", "1 ", "-", "e1", "Infinity", "٣"],
    }
    cases = [
        (str(value), data_type)
        for data_type, values in values_by_type.items()
        for value in values
    ]
    write_lines(tmp_path / "a.csv", "", ",".join(value for value, _ in cases))
    columns = csv_batches.infer_column_types(spark, str(tmp_path), width=len(cases))
    assert collect_rows(columns, "data_type") == [
        (data_type,) for _, data_type in cases
    ]


def test_csv_type_inference_evaluates_each_regex_and_cast_once(spark, tmp_path):
    plan = get_physical_plan(
        spark.read.text(str(tmp_path)).select(
            csv_batches._narrowest_type_index(col("value")).alias("width")
        )
    )
    assert (plan.count("RLIKE("), plan.count("try_cast(")) == (2, 1)


def test_csv_type_inference_scans_once_when_column_count_is_known(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "a,b", *["1,x"] * 1_000)
    with work_done(spark) as metrics:
        columns = collect_rows(
            csv_batches.infer_column_types(spark, str(tmp_path), width=2)
        )
    assert columns == [(1, "a", "int", 1_000), (2, "b", "string", 1_000)]
    assert 1_000 < metrics.rows_read < 1_100


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([], [(None, "string", 0), (None, "string", 0)]),
        ([["a,b"], []], [("a", "string", 0), ("b", "string", 0)]),
        ([["", "1,", "", ","]], [(None, "int", 1), (None, "string", 0)]),
        ([["", "1,1"], [""], ["a,b", "1,1"]], [("a", "int", 2), ("b", "int", 2)]),
        ([["z", "1,1"], ["z"], ["a,b"]], [("z", "int", 1), (None, "int", 1)]),
        (
            [["c,d", "1,1"], ['"a,""",' + "," * 30_000]],
            [('a,"', "int", 1), (None, "int", 1)],
        ),
        ([["a,1", "1,1", "a,1"]], [("a", "string", 2), ("1", "int", 2)]),
    ],
    ids=[
        "no files",
        "no records",
        "no header",
        "blank headers",
        "short header",
        "tied headers",
        "repeated header",
    ],
)
def test_irregular_csv_headers_name_columns_and_are_not_counted_as_records(
    spark, tmp_path, files, expected
):
    for i, lines in enumerate(files):
        write_lines(tmp_path / f"{i}.csv", *lines)
    assert (
        collect_rows(
            csv_batches.infer_column_types(spark, str(tmp_path), width=2).drop(
                "column_no"
            )
        )
        == expected
    )


def test_csv_type_inference_requires_header_or_column_count(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "", "1,1")
    with pytest.raises(ValueError, match="No CSV header"):
        csv_batches.infer_column_types(spark, str(tmp_path))


def test_very_wide_and_whitespace_only_csv_lines_are_quarantined(spark, lake, tmp_path):
    malformed_lines = ["," * 30_000, "   ", "\t"]
    long_field_line = 'u,,,,,,,,"' + 'a,""' * 30_000 + '"'
    write_lines(
        tmp_path / "a.csv", CSV_HEADER, *malformed_lines, long_field_line, CSV_HEADER
    )
    write_lines(tmp_path / "b.csv", "", "v,,,,,,,,")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        events = csv_batches.load_csv_events(lake, str(tmp_path))
        assert bag_of(events, "user_id", length("raw_payload")) == to_multiset(
            ("u", 90_000), ("user_id", 11), ("v", None)
        )
    assert bag_of(
        lake.quality(csv_batches.REJECTED_LINES).read(), "line_text"
    ) == to_multiset(*zip(malformed_lines))


def test_many_small_csv_files_are_listed_and_read_by_few_tasks(spark, lake, tmp_path):
    num_files = 30 * max(spark.sparkContext.defaultParallelism, 8)
    for i in range(num_files):
        write_lines(
            tmp_path / f"batch={i}" / "a.csv", CSV_HEADER, f"{i},,,,,,,,", "too,few"
        )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16m"}
    ), work_done(spark) as metrics:
        user_counts = bag_of(
            csv_batches.load_csv_events(lake, str(tmp_path)), "user_id"
        )

    assert user_counts == {(str(i),): 1 for i in range(num_files)}
    assert bag_of(lake.quality(csv_batches.REJECTED_LINES).read(), "line_text") == {
        ("too,few",): num_files
    }
    assert metrics.tasks < num_files / 4 and metrics.rows_read <= 2 * 3 * num_files


def test_large_csv_file_among_small_files_keeps_one_task_per_split(
    spark, lake, tmp_path
):
    line = "u,,,,,,,," + "x" * 1_014
    split_bytes = 512 * 1_024
    write_lines(tmp_path / "large.csv", CSV_HEADER, *[line] * 3_000)
    for i in range(100):
        write_lines(tmp_path / f"small-{i}.csv", CSV_HEADER, line)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        rows_by_task = bag_of(
            csv_batches.load_csv_events(lake, str(tmp_path)), spark_partition_id()
        )
    assert (
        rows_by_task.total() == 3_100
        and max(rows_by_task.values()) <= split_bytes / len(line) + 1
    )


def test_csv_load_skips_only_first_line_of_each_irregular_file_in_shared_task(
    spark, lake, tmp_path
):
    line = "u,,,,,,,,"
    num_copies = 2 * spark.sparkContext.defaultParallelism
    for i in range(num_copies):
        write_lines(tmp_path / f"empty-{i}.csv")
        write_lines(tmp_path / f"header-only-{i}.csv", CSV_HEADER)
        write_lines(tmp_path / f"blank-header-{i}.csv", "", line, "", ",,,,,,,,")
        write_lines(tmp_path / f"short-header-{i}.csv", "a,b", "a,b")
        write_lines(tmp_path / f"windows-{i}.csv", f"\ufeff{CSV_HEADER}\r", f"{line}\r")
        (tmp_path / f"repeats-{i}.csv.gz").write_bytes(
            gzip.compress(f"{line}\n{line}\n{line}".encode())
        )

    events = csv_batches.load_csv_events(lake, str(tmp_path))
    assert bag_of(events) == {
        ("u", *[None] * 8): 4 * num_copies,
        (None,) * 9: num_copies,
    }
    assert bag_of(lake.quality(csv_batches.REJECTED_LINES).read(), "line_text") == {
        ("a,b",): num_copies
    }


def test_crawl_handles_record_with_thousands_of_keys_without_data_loss(lake):
    table = lake.raw("crawled")
    write_lines(
        local_path(table.folder) / "day=1/a.json",
        {f"k{n}": n for n in range(2_001)},
        {"zone": 1},
        {"zone": 2},
    )
    for _ in range(2):
        assert bag_of(crawl(table), "data_type", "filled_records") == {
            ("bigint", 1): 2_001,
            ("bigint", 2): 1,
        }
    assert bag_of(table.read(), "zone") == to_multiset((None,), (1,), (2,))
    records = lake.table("crawled_records").read()
    assert bag_of(
        records, variant_get("record", "$.k999", "int"), "day"
    ) == to_multiset((999, 1), (None, 1), (None, 1))


def test_read_ingest_dates_reads_only_partitions_in_range(spark, tmp_path):
    dec_dir = tmp_path / "ingest_year=2025/ingest_month=12"
    jan_dir = tmp_path / "ingest_year=2026/ingest_month=01"
    write_lines(dec_dir / "ingest_day=29/ingest_hour=23/before.json", {"event_id": "x"})
    write_lines(
        dec_dir / "ingest_day=31/ingest_hour=07/a.json",
        {"event_id": "a"},
        {"event_id": "a"},
    )
    write_lines(jan_dir / "ingest_day=02/b.json", {"event_id": "b", "ingest_hour": 5})
    write_lines(
        jan_dir / "ingest_day=03/after.json", {"event_id": "y", "ingest_hour": 0}
    )

    events = read_ingest_dates(
        spark, str(tmp_path), date(2025, 12, 30), date(2026, 1, 2)
    )
    assert bag_of(ingest_hour_counts(events)) == to_multiset(
        (2025, 12, 31, 7, 2, 1), (2026, 1, 2, 5, 1, 1)
    )
    assert {Path(file).name for file in events.inputFiles()} == {"a.json", "b.json"}
    assert (
        read_ingest_dates(
            spark, str(tmp_path), date(2020, 1, 1), date(2020, 1, 2)
        ).count()
        == 0
    )


def test_later_crawls_add_columns_and_partitions_and_widen_types(spark, lake):
    table = Table(
        spark, f"{lake.database}_new", "crawled", lake.folder("raw", "crawled")
    )
    table_dir = local_path(table.folder)
    write_lines(
        table_dir / "day=1/a.json", {"speed": 1, "id": 7, "unset": None}, "ping"
    )
    assert bag_of(crawl(table)) == to_multiset(
        ("id", "bigint", 1), ("speed", "bigint", 1), ("unset", "string", 0)
    )

    write_lines(
        table_dir / "day=2/b.json",
        {"network": {"rtt": 1.5}, "errors": []},
        {"network": {"kind": "cell"}},
    )
    crawl(table)
    second_day = table.read().filter("day = 2")
    assert bag_of(second_day, "network.rtt", "network.kind") == to_multiset(
        (1.5, None), (None, "cell")
    )

    write_lines(table_dir / "day=3/c.json", {"speed": 1.25, "id": "7"})
    crawl(table)
    assert bag_of(
        table.read().filter("id IS NOT NULL"), "id", "speed", "day"
    ) == to_multiset(("7", 1.0, 1), ("7", 1.25, 3))


def test_kafka_messages_become_log_records_with_distinct_sequence_numbers(spark):
    arrived_at = utc_datetime("2026-01-27T10:00")
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = [
        (b"7", "é".encode(), "log", 0, 1, arrived_at),
        (None, None, "log", 1, 1, arrived_at),
    ]
    first, second = collect_rows(kafka_to_log(create_df(spark, schema, messages)))
    assert first[1:] == ("log-0", "7", arrived_at, "é") and second[1:] == (
        "log-1",
        "",
        arrived_at,
        "",
    )
    assert first[0] != second[0]


def test_sample_tables_pass_quality_checks(spark, tmp_path):
    write_sample_tables(spark, str(tmp_path), date(2026, 2, 1), events=500)
    app_events = load(spark, str(tmp_path), APP_EVENTS)
    records = load(spark, str(tmp_path), STREAM_RECORDS)
    assert bag_of(
        rules.evaluate(app_events, app_event_rules()), "passed", "failed"
    ) == {(500, 0): 7}
    assert (
        shape_failures(app_events).isEmpty()
        and delivery.reconcile(records, app_events).isEmpty()
    )
    assert set(bag_of(delivery.lag_by_shard(records), "late_records")) == {(0,)}
    assert load(spark, str(tmp_path), PLAYER_EVENTS).count() == 500


def test_generated_events_do_not_depend_on_partitioning(spark):
    def generate_events(parallelism: str):
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}
        ):
            return bag_of(EventGenerator(spark, date(2026, 2, 1)).app_events(100))

    assert generate_events("1") == generate_events("7")
