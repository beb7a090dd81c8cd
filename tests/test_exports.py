"""Tests for exported data as read by downstream systems."""

import csv
import hashlib
import itertools
import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    app,
    append_raw_rows,
    local_path,
    player,
    create_raw_df,
    title,
)
from tests.compare import to_multiset, bag_of, connect_duckdb, collect_rows
from viewlake.crosscheck import prepend_views
from viewlake.events.enrich import with_epoch_date
from viewlake.events.model import APP_EVENT_SCHEMA, APP_EVENTS, PLAYER_EVENTS, TITLES
from viewlake.exports import dashboards, masking, records, warehouse
from viewlake.plans.process import PROCESSED_EVENTS, raw_to_processed
from viewlake.sources.datasets import load
from viewlake.tables.writer import write_table

DAY = date(2026, 1, 27)
DAY_BEFORE = date(2026, 1, 26)


def sent_fields(event: dict) -> frozenset:
    return frozenset(
        (name, event[name])
        for name in APP_EVENT_SCHEMA.names
        if event.get(name) is not None
    )


def test_json_lines_export_writes_one_object_per_line_without_nulls_or_ingest_columns(
    spark, tmp_path
):
    event = app(
        "2026-01-27T15:30:00.000001+05:30", search_query='two\nlines, "é"', country=""
    )
    records.export_json_lines(
        create_raw_df(spark, APP_EVENTS, [event]), str(tmp_path / "out")
    )
    (line,) = [
        line
        for file in (tmp_path / "out").glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert json.loads(line) == dict(sent_fields(event)) | {
        "event_timestamp": "2026-01-27T10:00:00.000001+00:00"
    }


def test_keyed_records_are_numbered_and_sorted_and_round_trip(
    spark, odd_tables, tmp_path
):
    published_df = records.publish_keyed_records(
        load(spark, str(odd_tables), APP_EVENTS), str(tmp_path / "out")
    )
    rows = sorted(collect_rows(published_df))
    expected_sql = """
        SELECT coalesce(partition_key, user_id) AS record_key,
               row_number() OVER (PARTITION BY record_key ORDER BY time NULLS LAST, event_id), event_id
        FROM app_rows WHERE record_key IS NOT NULL
    """
    with connect_duckdb(odd_tables) as connection:
        assert [row[:3] for row in rows] == sorted(
            connection.execute(prepend_views(expected_sql)).fetchall()
        )

    files = sorted((tmp_path / "out/records").glob("part-*"))
    written_values = [
        value
        for file in files
        for value in pq.read_table(file)["record_value"].to_pylist()
    ]
    assert len(files) > 1 and written_values == [row[3] for row in rows]

    keyless = pq.read_table(tmp_path / "out/keyless").to_pylist()
    source_rows = pq.read_table(odd_tables / f"{APP_EVENTS}.parquet").to_pylist()
    parsed = [frozenset(json.loads(value).items()) for value in written_values]
    assert keyless and Counter([*parsed, *map(sent_fields, keyless)]) == Counter(
        map(sent_fields, source_rows)
    )


def test_duplicates_of_skewed_key_are_numbered_across_multiple_files(
    spark, lake, tmp_path
):
    duplicates_df = append_raw_rows(lake, APP_EVENTS, [app()] * 4_000).read()
    published_df = records.publish_keyed_records(duplicates_df, str(tmp_path / "out"))
    assert sorted(itertools.chain(*collect_rows(published_df, "key_position"))) == list(
        range(1, 4_001)
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out/records").glob("part-*")
        )
        < 1_000
    )


def test_csv_export_writes_standard_csv_and_overwrites_on_rerun(lake):
    name = ' A "title", with\nbreaks '
    append_raw_rows(lake, TITLES, [title(1, title_name=name)])
    for _ in range(2):
        append_raw_rows(lake, PLAYER_EVENTS, [player()])
        dashboards.export_title_metrics(lake)

    rows = []
    for file in local_path(lake.analytics(dashboards.TITLE_METRICS).folder).glob(
        "part-*"
    ):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    assert [(row["event_date"], row["title_name"], row["views"]) for row in rows] == [
        ("2026-01-27", name, "2")
    ]


def test_masked_view_reflects_new_rows_and_masks_identifiers(spark, lake):
    salt = "it's a \\ made-up salt"
    append_raw_rows(lake, APP_EVENTS, [app(country="US")])
    masking.create_masked_view(lake, "german_events", ["de"], salt)
    append_raw_rows(lake, APP_EVENTS, [app(country=" de", user_id="é")])

    view = spark.table(f"{lake.database}.german_events")
    assert collect_rows(view, "user_hash", "country") == [
        (hashlib.sha256(f"{salt}é".encode()).hexdigest(), "DE")
    ]
    assert not {
        "event_id",
        "user_id",
        "profile_id",
        "partition_key",
        "search_query",
    } & set(view.columns)


@pytest.fixture(params=["catalog", "jdbc"])
def any_warehouse(request, spark, lake, tmp_path) -> warehouse.Warehouse:
    if request.param == "catalog":
        return warehouse.CatalogWarehouse(
            spark, f"{lake.database}_warehouse", str(tmp_path)
        )
    # Derby runs embedded in the Spark session's JVM, so no database server is needed.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return warehouse.JdbcWarehouse(
        spark, f"jdbc:derby:memory:{lake.database};create=true", text_type="VARCHAR(99)"
    )


def test_incremental_warehouse_load_overwrites_only_loaded_dates(
    spark, lake, any_warehouse
):
    overrides = {"profile_id": "p", "raw_payload": "{}"}
    append_raw_rows(
        lake,
        PLAYER_EVENTS,
        [player(day, **overrides) for day in ("2026-01-26", "2026-01-27", None, None)],
    )
    raw_to_processed(lake)
    warehouse.load_tables(lake, any_warehouse, [PROCESSED_EVENTS])

    corrected_rows = [
        player(day, **overrides)
        for day in ("2026-01-26", "2026-01-27")
        for _ in range(3)
    ]
    write_table(
        with_epoch_date(create_raw_df(spark, PLAYER_EVENTS, corrected_rows)),
        lake.processed(PROCESSED_EVENTS),
    )
    summary_df = warehouse.load_tables(
        lake, any_warehouse, [PROCESSED_EVENTS], since=DAY
    )
    assert bag_of(summary_df, "event_date", "row_count") == to_multiset(
        (DAY_BEFORE, 1), (DAY, 3), (None, 2)
    )


@pytest.mark.parametrize("any_warehouse", ["jdbc"], indirect=True)
def test_failed_load_leaves_warehouse_unchanged(spark, lake, any_warehouse):
    append_raw_rows(lake, PLAYER_EVENTS, [player(profile_id="p", raw_payload="{}")])
    raw_to_processed(lake)
    warehouse.load_tables(lake, any_warehouse, [PROCESSED_EVENTS])
    append_raw_rows(
        lake, PLAYER_EVENTS, [player(profile_id="p", raw_payload="too long " * 20)]
    )
    raw_to_processed(lake)
    with pytest.raises(Py4JJavaError, match="truncation"):
        warehouse.load_tables(lake, any_warehouse, [PROCESSED_EVENTS])

    assert collect_rows(any_warehouse.rows_per_day(PROCESSED_EVENTS)) == [(DAY, 1)]
    tables_df = spark.read.jdbc(any_warehouse.url, "sys.systables").filter(
        "tabletype = 'T'"
    )
    assert collect_rows(tables_df, "tablename") == [(PROCESSED_EVENTS,)]
