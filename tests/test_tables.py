"""Catalog tables, the table writer and crash recovery for interrupted rewrites."""

import logging
from datetime import date
from functools import partial
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tests.builders import list_data_files, create_df, local_path
from tests.compare import to_multiset, bag_of, collect_rows
from tests.stops import SimulatedCrash, crash_at
from viewlake import Lake, storage
from viewlake.session import session_settings
from viewlake.tables import rewrite
from viewlake.tables.catalog import (
    DEFAULT_PARTITION,
    TableNotFound,
    inventory,
    list_tables,
)
from viewlake.tables.journal import Change, Journal
from viewlake.tables.layout import by_count
from viewlake.tables.rewrite import merge_into, read_partitions
from viewlake.tables.writer import write_parquet, write_table

MONDAY = date(2026, 1, 26)
TUESDAY = date(2026, 1, 27)


def counts(spark, *rows):
    return create_df(spark, "n bigint, event_date date", rows)


def add_up(rows):
    return rows.groupBy("event_date").agg(F.sum("n").alias("n"))


def test_write_overwrites_only_partitions_present_in_input(spark, lake):
    table = lake.processed("counts")
    write_table(counts(spark, (1, MONDAY), (2, TUESDAY), (3, None)), table)
    unaffected_files = list_data_files(table, f"event_date={MONDAY}")
    result_df = write_table(counts(spark, (20, TUESDAY), (30, None)), table)

    assert bag_of(result_df) == to_multiset((1, MONDAY), (20, TUESDAY), (30, None))
    assert list_data_files(table, f"event_date={MONDAY}") == unaffected_files
    (null_date_file,) = list_data_files(table, f"event_date={DEFAULT_PARTITION}")
    assert (
        pq.read_metadata(local_path(table.location()) / null_date_file)
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )


def test_new_columns_are_added_or_logged(spark, lake, caplog):
    evolving_table = lake.processed("grown")
    fixed_table = lake.processed("fixed")
    extra_column_df = counts(spark, (2, TUESDAY)).withColumn("extra", lit("x"))
    for table in (evolving_table, fixed_table):
        write_table(counts(spark, (1, MONDAY)), table)
    assert bag_of(
        write_table(extra_column_df, evolving_table), "n", "extra"
    ) == to_multiset((1, None), (2, "x"))
    with caplog.at_level(logging.WARNING):
        assert write_table(extra_column_df, fixed_table, new_columns="log").columns == [
            "n",
            "event_date",
        ]
    assert "left out: extra" in caplog.text


def test_skewed_duplicates_are_split_evenly_and_small_partitions_get_one_file(
    spark, lake
):
    row_id = col("id")
    day = (
        when(row_id % 100 == 0, lit(None))
        .when(row_id % 100 == 1, TUESDAY)
        .otherwise(MONDAY)
    )
    df = spark.range(1_200, numPartitions=12).select(
        lit("copy").alias("text"), day.alias("event_date")
    )
    result_df = write_table(
        df, lake.processed("copies"), layout=partial(by_count, rows_per_file=400)
    )
    file_row_counts = bag_of(result_df, "event_date", "_metadata.file_name")
    sizes = to_multiset(*[(day, size) for (day, _), size in file_row_counts.items()])
    assert sizes == {(None, 12): 1, (TUESDAY, 12): 1, (MONDAY, 392): 3}


def test_skewed_partition_is_split_despite_many_small_partitions(spark):
    df = spark.range(600_000, numPartitions=1).select(
        greatest("id", lit(450_000)).alias("label")
    )
    task_row_counts = (
        by_count(df, ["label"]).groupBy("label", spark_partition_id()).count()
    )
    assert task_row_counts.filter("label > 450000").count() == 149_999
    assert max(collect_rows(task_row_counts, "count")) < (450_000 / 2,)


def test_partitions_near_target_file_size_are_balanced_across_tasks(spark):
    df = spark.range(60 * 900, numPartitions=4).select((col("id") % 60).alias("day"))
    repartitioned_df = by_count(df, ["day"], rows_per_file=1_000).withColumn(
        "task", spark_partition_id()
    )
    assert max(bag_of(repartitioned_df, "task").values()) <= 1_500
    assert set(bag_of(repartitioned_df).values()) == {900}


@pytest.mark.parametrize("files", [53, 178, 250])
def test_large_input_splits_are_distributed_evenly_across_output_files(spark, files):
    df = spark.range(files * 320, numPartitions=files // 7).select(
        lit(MONDAY).alias("day")
    )
    task_row_counts = bag_of(
        by_count(df, ["day"], rows_per_file=320).select(spark_partition_id())
    )
    assert max(task_row_counts.values()) <= 400
    assert (
        len(task_row_counts) == files and sum(task_row_counts.values()) == files * 320
    )


def test_write_parquet_does_not_overwrite_by_default(spark, tmp_path):
    write_parquet(counts(spark, (1, MONDAY)), str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        write_parquet(counts(spark, (2, MONDAY)), str(tmp_path / "out"))


def test_special_character_and_null_partitions_can_be_listed_read_and_cleared(
    spark, lake
):
    labels = ["a/b", "x=y", "it's", "100%", "back\\slash", "É नई", None]
    table = lake.curated("labelled")
    write_table(
        create_df(spark, "n int, label string", list(enumerate(labels))),
        table,
        ["label"],
    )
    assert {partition["label"] for partition in table.partitions()} == set(labels)
    assert bag_of(read_partitions(table, table.partitions())) == to_multiset(
        *enumerate(labels)
    )

    table.clear_partitions([{"label": label} for label in labels[1:]])
    table.recover_partitions()
    assert collect_rows(table.read()) == [(0, "a/b")]


def test_missing_table_error_includes_database_and_table_name(spark, lake):
    with pytest.raises(TableNotFound, match=f"'{lake.database}' has no table 'absent'"):
        lake.raw("absent").read()


def test_inventory_ignores_other_databases_and_temporary_views(spark, lake):
    write_table(counts(spark, (1, MONDAY), (2, None)), lake.processed("counts"))
    write_table(counts(spark, (1, MONDAY)), Lake.scratch(spark).processed("counts"))
    spark.range(1).createOrReplaceTempView("passing_view")
    assert list_tables(spark, lake.database) == ["counts"]
    assert collect_rows(inventory(spark, lake.database)) == [("counts", 2, 2)]


def test_new_catalog_registers_existing_files_as_external_table(spark, tmp_path):
    root = str(tmp_path / "a lake")
    write_table(
        counts(spark, (1, MONDAY), (2, TUESDAY)),
        Lake.open(spark, root, "first_catalog").processed("counts"),
    )
    table = Lake.open(spark, root, "second_catalog").processed("counts")
    assert bag_of(write_table(counts(spark, (20, TUESDAY)), table)) == to_multiset(
        (1, MONDAY), (20, TUESDAY)
    )
    assert not table.is_managed()


def test_merge_applies_each_change_exactly_once(spark, lake):
    table = lake.curated("counts")
    table.create(counts(spark).schema, ["event_date"])
    merge_into(table, counts(spark, (1, MONDAY), (2, None)), add_up, Change("feed", 0))
    unaffected_files = list_data_files(table, f"event_date={MONDAY}")
    for change in (
        Change("feed", 1),
        Change("feed", 1),
        Change("feed", 0),
        Change("other feed", 0),
    ):
        merge_into(table, counts(spark, (10, None), (5, TUESDAY)), add_up, change)
    assert bag_of(table.read()) == to_multiset((1, MONDAY), (10, TUESDAY), (22, None))
    assert list_data_files(table, f"event_date={MONDAY}") == unaffected_files


def test_merge_crash_after_deleting_old_files_loses_no_data(spark, lake):
    table = lake.curated("counts")
    write_table(counts(spark, (1, MONDAY)), table)
    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        merge_into(table, counts(spark, (10, MONDAY)), add_up, Change("feed"))
    table.clear_partitions(table.partitions())

    merge_into(table, counts(spark, (10, MONDAY)), add_up, Change("feed"))
    assert collect_rows(table.read()) == [(11, MONDAY)]


@pytest.mark.parametrize("stored", [[], [(1, TUESDAY)]])
def test_merge_crash_after_write_does_not_double_count(spark, lake, stored):
    table = lake.curated("counts")
    write_table(counts(spark, *stored), table)
    with crash_at(rewrite, "insert", after=True), pytest.raises(SimulatedCrash):
        merge_into(table, counts(spark, (10, MONDAY)), add_up, Change("feed"))

    merge_into(table, counts(spark, (100, MONDAY)), add_up, Change("other feed"))
    merge_into(table, counts(spark, (10, MONDAY)), add_up, Change("feed"))
    assert bag_of(table.read()) == to_multiset((110, MONDAY), *stored)


def test_interrupted_merge_does_not_revert_later_write(spark, lake):
    table = lake.curated("counts")
    write_table(counts(spark, (1, MONDAY)), table)
    with crash_at(rewrite, "insert"), pytest.raises(SimulatedCrash):
        merge_into(table, counts(spark, (10, MONDAY)), add_up, Change("feed", 0))

    write_table(counts(spark, (500, MONDAY)), table)
    merge_into(table, counts(spark, (1, MONDAY)), add_up, Change("feed", 1))
    assert collect_rows(table.read()) == [(501, MONDAY)]


def test_append_does_not_commit_stale_task_output_from_killed_job(spark, lake):
    table = lake.curated("counts")
    write_table(counts(spark, (1, MONDAY)), table)
    stale_task_path = f"{table.folder}/_temporary/0/task_202601260000_0001_m_000000/event_date={MONDAY}"
    counts(spark, (666, MONDAY)).drop("event_date").write.parquet(stale_task_path)
    assert bag_of(
        write_table(counts(spark, (2, MONDAY)), table, mode="append")
    ) == to_multiset((1, MONDAY), (2, MONDAY))


def test_truncated_journal_file_falls_back_to_previous_state(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.save(None, Change("feed", 1))
    journal.save(None, Change("feed", 2))
    # Simulate a partial write.
    storage.write_text(spark, str(tmp_path / "journal-1.json"), '{"version": 3, "appl')
    assert Journal(spark, str(tmp_path)).has_applied(Change("feed", 2))
    assert not Journal(spark, str(tmp_path)).has_applied(Change("feed", 3))


def test_snapshots_are_stored_in_session_checkpoint_dir(spark):
    snapshot = storage.Snapshot(spark.range(3))
    assert snapshot.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert snapshot.rows.count() == 3
    snapshot.discard()
    assert not storage.exists(spark, snapshot.folder)


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_root(mock_spark)


def test_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "viewlake.passing": "yes"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("viewlake.passing", None) is None
