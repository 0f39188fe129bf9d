"""Tests for table write operations and the scratch directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hailstone import scratch
from hailstone.operators.batches import split_by_fetch_time
from hailstone.periods import Period, days_in_month, months_between
from hailstone.plans.permits.events import upsert_permits
from hailstone.schemas import BIGINT, DATE, STRING, struct
from hailstone.sources.compaction import compact, get_day_file_stats
from hailstone.sources.literal import create_literal_df
from hailstone.sources.table import KeyedTable, Table
from tests.builders import (
    list_data_files,
    make_df,
    hours_after_load,
    permit,
    stopping,
    write_tables,
)
from tests.compare import to_sorted_tuples

SCHEMA = struct(day=DATE, key=STRING, value=BIGINT)
MONDAY, TUESDAY, WEDNESDAY = days_in_month("2024-01")[:3]


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, ("day",))
    assert seeded_table.read().count() == 0
    seeded_table.append(rows((MONDAY, "a", 1), (TUESDAY, "b", 2), (None, "c", 3)))
    return seeded_table


def test_append_matches_columns_by_name_and_keeps_duplicates(table, rows):
    assert table.append(rows((MONDAY, "a", 1)).select("value", "key", "day")) == 1
    assert (
        to_sorted_tuples(table.read_days([MONDAY, WEDNESDAY])) == [(MONDAY, "a", 1)] * 2
    )


def test_read_prunes_partitions_outside_period(table):
    assert [
        Path(path).parent.name for path in table.read(Period(TUESDAY)).inputFiles()
    ] == ["day=2024-01-02"]


def test_replace_overwrites_only_specified_partitions(table, rows):
    table.replace(rows((WEDNESDAY, "d", 4)), [None, TUESDAY, WEDNESDAY])
    assert to_sorted_tuples(table.read()) == [(MONDAY, "a", 1), (WEDNESDAY, "d", 4)]


def test_partition_values_support_special_characters(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, ("day", "key"))
    table.append(rows((MONDAY, "a: b/c=ü", 1), (MONDAY, "x: y/z=ü", 2)))
    table.replace(rows((MONDAY, "a: b/c=ü", 3)), [MONDAY])
    assert to_sorted_tuples(table.read()) == [(MONDAY, "a: b/c=ü", 3)]


def test_only_large_partitions_are_split_into_multiple_files(spark, table):
    skewed_df = spark.range(0, 2_500_000, numPartitions=8).selectExpr(
        f"IF(id % 1000 = 0, DATE '{TUESDAY}', DATE '{MONDAY}') AS day",
        "'k' AS key",
        "id AS value",
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        assert table.overwrite(skewed_df) == 2_500_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(table.read_days([MONDAY]).inputFiles()) > 1
    assert len(table.read_days([TUESDAY]).inputFiles()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = to_sorted_tuples(table.read())
    bad_df = spark.range(8).selectExpr(
        "DATE '2024-01-01' day", "'k' key", "IF(id = 7, raise_error('lost'), id) value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(bad_df, [MONDAY, TUESDAY], clustered=True)
    assert to_sorted_tuples(table.read()) == rows_before


def test_recover_completes_interrupted_rewrite_after_partition_loss(table, rows):
    with stopping(Table, "_swap"):
        table.rewrite(
            table.read_days([MONDAY]).withColumn("value", expr("value + 10")),
            [MONDAY, TUESDAY],
        )
    table.within(MONDAY).overwrite(rows())
    assert (table.recover(), table.recover()) == (1, 0)
    assert to_sorted_tuples(table.read()) == [(None, "c", 3), (MONDAY, "a", 11)]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_compaction_rewrites_only_fragmented_partitions_and_cleans_up(
    table, rows, is_stopped
):
    for value in range(5):
        table.append(rows((MONDAY, "a", value), (None, "c", 3)))
    rows_before = to_sorted_tuples(table.read())
    tuesday_files = list_data_files(table.within(TUESDAY).path)
    target_size = max(stats.size for stats in get_day_file_stats(table)) // 2 + 1
    if is_stopped:
        with stopping(Table, "_swap"):
            compact(table, target_size)
    compact(table, target_size)
    assert {stats.day: stats.files for stats in get_day_file_stats(table)} in [
        {None: 1, MONDAY: n, TUESDAY: 1} for n in (1, 2)
    ]
    assert (
        to_sorted_tuples(table.read()),
        list_data_files(table.within(TUESDAY).path),
    ) == (rows_before, tuesday_files)
    assert all(
        path.name.startswith("day=")
        for path in Path(table.path).iterdir()
        if path.is_dir()
    )


def test_overwrite_rejects_directory_with_unrelated_files(table, rows):
    notes_path = Path(table.path, "notes.txt")
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        table.overwrite(rows())
    assert notes_path.read_text() == "keep me"


def test_upsert_keeps_highest_version_regardless_of_batch_order(spark, tmp_path, rows):
    old_df = rows(
        (MONDAY, "a", 1), (MONDAY, "a", 2), (MONDAY, None, None), (TUESDAY, "a", 1)
    )
    new_df = rows((MONDAY, "a", 3), (MONDAY, None, 0), (MONDAY, "b", 1))
    for name, batches in {
        "forward": [old_df, new_df, new_df],
        "backward": [new_df, old_df],
    }.items():
        table = KeyedTable(
            spark, str(tmp_path / name), SCHEMA, ["day", "key"], col("day")
        )
        for batch in batches:
            table.upsert(batch, ["value"])
        assert to_sorted_tuples(table.read()) == [
            (MONDAY, None, 0),
            (MONDAY, "a", 3),
            (MONDAY, "b", 1),
            (TUESDAY, "a", 1),
        ]


def test_unversioned_upsert_overwrites_matches_and_rewrites_only_affected_partitions(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day", "key"], col("day"))
    table.upsert(rows((MONDAY, "a", 5), (MONDAY, "b", 5), (TUESDAY, "a", 5)))
    unaffected_files = list_data_files(tmp_path / f"period={TUESDAY}")
    table.upsert(rows((MONDAY, "a", 1)))
    assert to_sorted_tuples(table.read()) == [
        (MONDAY, "a", 1),
        (MONDAY, "b", 5),
        (TUESDAY, "a", 5),
    ]
    assert unaffected_files < list_data_files(tmp_path)


@pytest.mark.parametrize(
    "hours", [range(9), [0] * 8 + [1], []], ids=["even", "tied", "none"]
)
def test_split_by_fetch_time_assigns_each_row_to_exactly_one_batch(spark, hours):
    permits_df = make_df(
        spark,
        "permits",
        [permit(n, fetched_at=hours_after_load(hour)) for n, hour in enumerate(hours)],
    )
    batches = [
        to_sorted_tuples(batch.select("event_id"))
        for batch in split_by_fetch_time(permits_df, 3)
    ]
    assert [event_id for batch in batches for (event_id,) in batch] == list(
        range(len(hours))
    )
    assert len(batches) >= min(len(set(hours)), 3)


def test_incremental_upsert_merges_later_downloads_into_existing_permits(
    spark, data_dir, warehouse_dir
):
    write_tables(data_dir, permits=[permit(1), permit(2)])
    upsert_permits(spark, data_dir, warehouse_dir)
    write_tables(
        data_dir,
        permits=[
            permit(1, event_name="Amended", fetched_at=hours_after_load(22)),
            permit(3),
        ],
    )
    current_df = upsert_permits(
        spark, data_dir, warehouse_dir, fetched_from=hours_after_load(22).date()
    )
    assert to_sorted_tuples(current_df.select("event_id", "event_name")) == [
        (1, "Amended"),
        (2, "Parade"),
    ]


def test_month_ranges_are_inclusive_and_empty_when_reversed():
    assert months_between("2024-11", "2025-02") == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert months_between("2025-02", "2024-11") == []
    assert days_in_month("2024-02")[-1] == date(2024, 2, 29)
    with pytest.raises(ValueError):
        months_between("2024-13", "2025-01")


def test_save_and_measure_writes_to_shared_folder(spark):
    saved_df, total = scratch.save_and_measure(spark.range(5), F.sum("id"))
    assert total == 10
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in path
        for path in saved_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(mock_spark, "step")
