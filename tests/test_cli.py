"""Tests for the command-line interface."""

import inspect

import pytest

from tests.builders import app, append_raw_rows, player, record
from tests.compare import bag_of, collect_rows
from viewlake import Lake, jobs
from viewlake.cli import build_parser, main
from viewlake.events.model import APP_EVENTS, STREAM_RECORDS, PLAYER_EVENTS
from viewlake.streaming.ingest import ingested_events


def on(lake: Lake) -> list[str]:
    return ["--lake", lake.root, "--database", lake.database]


def test_help_lists_required_options_for_every_command(capsys):
    parser = build_parser()
    commands = {
        "run": jobs.BATCH_JOBS,
        "stream": jobs.STREAMS,
        "report": jobs.REPORTS,
        "query": jobs.QUERIES,
    }
    for command, functions in commands.items():
        for name, function in functions.items():
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name, "--help"])
            help_text = capsys.readouterr().out
            for parameter in inspect.signature(function).parameters.values():
                if parameter.default is parameter.empty and parameter.name != "spark":
                    assert f"--{parameter.name.replace('_', '-')} " in help_text


def test_batch_jobs_run_end_to_end_on_sample_tables(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    lake = Lake(spark, str(tmp_path / "lake"), "from_the_command_line")
    commands = [
        [
            "write_sample_tables",
            "--folder",
            raw_dir,
            "--last-day",
            "2026-02-01",
            "--days",
            "3",
            "--events",
            "200",
        ],
        ["raw_to_processed", *on(lake), "--raw-tables", raw_dir, "--target", "events"],
        ["daily_user_title", *on(lake), "--with-latest-device"],
        [
            "masked_events_view",
            *on(lake),
            "--view-name",
            "masked",
            "--countries",
            "DE",
            "UK",
            "--salt",
            "made-up",
        ],
    ]
    assert [main(["run", *command, "--show", "0"], spark) for command in commands] == [
        0
    ] * len(commands)
    assert lake.processed("events").read().count() == 200
    assert (
        "latest_device_type_norm"
        in lake.curated("curated_daily_user_title").read().columns
    )
    assert set(bag_of(lake.processed("masked").read(), "country")) == {("DE",), ("UK",)}


def test_report_reads_named_table_and_writes_output(spark, lake, tmp_path):
    append_raw_rows(lake, PLAYER_EVENTS, [player(), player()])
    options = [
        "--events",
        PLAYER_EVENTS,
        "--column",
        "country",
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["report", "distribution", *on(lake), *options], spark) == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [("DE", 2)]


def test_reads_arguments_from_file(spark, lake, tmp_path):
    append_raw_rows(lake, PLAYER_EVENTS, [player()])
    args_file = tmp_path / "copy.args"
    args_file.write_text(
        f"--job-name=nightly\n--raw-database={lake.database}\n--raw-table={PLAYER_EVENTS}\n"
    )
    assert (
        main(
            [
                "run",
                "checked_copy",
                f"@{args_file}",
                "--output-path",
                str(tmp_path / "copy"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 1


def test_stream_processes_available_records_and_exits(spark, lake):
    append_raw_rows(lake, STREAM_RECORDS, [record({"user_id": 7})])
    assert main(["stream", "ingest", *on(lake), "--batch-size", "1000"], spark) == 0
    assert collect_rows(ingested_events(lake), "user_id") == [("7",)]


def test_only_record_log_streams_accept_kafka_option(spark, lake):
    assert (
        build_parser()
        .parse_args(["stream", "ingest", *on(lake), "--kafka", "broker"])
        .kafka
        == "broker"
    )
    with pytest.raises(SystemExit, match="2"):
        main(["stream", "daily_volume", *on(lake), "--kafka", "broker"], spark)
    append_raw_rows(lake, PLAYER_EVENTS, [player()])
    assert main(["stream", "daily_volume", *on(lake)], spark) == 0


def test_query_prints_result(spark, odd_tables, capsys):
    assert (
        main(
            [
                "query",
                "health_check",
                "--data-dir",
                str(odd_tables),
                "--as-of",
                "2026-01-15",
            ],
            spark,
        )
        == 0
    )
    assert "2026-01-15" in capsys.readouterr().out


def test_failed_checks_and_missing_tables_exit_with_code_1(spark, lake, capsys):
    assert main(["run", "raw_to_processed", *on(lake)], spark) == 1
    assert f"has no table '{PLAYER_EVENTS}'" in capsys.readouterr().err
    append_raw_rows(lake, APP_EVENTS, [app(None)])
    assert main(["run", "dq_summary", *on(lake), "--on-failure", "fail"], spark) == 1
    assert "time_readable" in capsys.readouterr().err
