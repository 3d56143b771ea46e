"""Tests for published tables, scratch storage and landing directories."""

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cistern.plans.vehicles.staging import (
    stage_vehicle_files,
    read_staged_and_corrupt_rows,
)
from cistern.plans.wells.staging import stage_wells
from cistern.queries import vehicles
from cistern.sources import files, workspace
from cistern.sources.jdbc import read_jdbc_mart
from cistern.sources.keyed import KeyedTable
from cistern.sources.landing import list_landed_files, numbered_lines, read_page_files
from cistern.sources.tables import read_table
from cistern.sources.warehouse import NotPublishedError
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.data import read_rows


@pytest.fixture
def failing(spark):
    raise_on_last_row = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(1)
    return spark.range(8).select(raise_on_last_row.alias("id"))


def test_failed_write_preserves_previous_version(spark, warehouse, failing):
    table = warehouse.staging("numbers")
    with pytest.raises(NotPublishedError):
        table.read()
    table.replace(spark.range(2), {"run": 1})
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing, {"run": 2})
    assert (collect_sorted_tuples(table.read()), table.current().notes) == (
        [(0,), (1,)],
        {"run": 1},
    )

    table.append(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (5,)]


def test_replacing_table_from_itself_keeps_old_snapshot_readable(spark, warehouse):
    table = warehouse.staging("numbers")
    first_version = table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(0,), (1,)], [(10,), (11,)])
    assert table.superseded() == [table.folder(first_version.number)]


def test_repeated_appends_are_compacted(spark, warehouse, failing):
    table = warehouse.staging("numbers")
    for i in range(200):
        if i == 63:
            with pytest.raises(PySparkException):
                table.append(failing)
        table.append(spark.range(i, i + 1, numPartitions=1), {"last": i})
    with mock.patch.object(files, "read_text", wraps=files.read_text) as read_text_spy:
        df = table.read()
    assert read_text_spy.call_count == 4 and len(table.superseded()) == 201 - 4
    assert sorted(row.id for row in df.collect()) == list(range(200))
    assert table.current().notes == {"last": 199}


def test_append_new_skips_existing_rows(spark, warehouse):
    table = warehouse.quarantine("odd")
    rows = [(None, float("nan")), (1, None), (1, 2.0)]
    for row_count in (1, 3, 3):
        table.append_new(spark.createDataFrame(rows[:row_count], "a long, b double"))
    assert_same_rows(table.read(), rows)


def test_report_is_published_atomically(spark, warehouse, failing):
    report = warehouse.report("pair")
    report.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        report.publish({"a": spark.range(2), "b": failing})
    assert [report.read(name).count() for name in report.names()] == [1, 1]


@pytest.mark.parametrize("large_bytes", [0, 1 << 30])
def test_upsert_gives_same_result_with_patches_and_rewrites(
    spark, warehouse, large_bytes
):
    target = KeyedTable(
        warehouse.mart("keys"), ["id"], max_patches=2, large_bytes=large_bytes
    )
    expected = {}
    for step in range(6):
        updates_df = spark.range(step, step + 3).withColumn("v", F.lit(step))
        load = target.upsert(updates_df)
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert collect_sorted_tuples(target.read()) == sorted(expected.items())
        assert tuple(load.counts().first()) == (
            (1, 2, len(expected)) if step else (3, 0, 3)
        )
        assert len(target.table.live_versions()) <= 3


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with pytest.raises(KeyError), workspace.scratch_table(spark.range(3)) as scratch_df:
        data_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists() and data_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise KeyError
    assert not data_file.parent.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)


@pytest.mark.parametrize(
    "extremes, bounds", [((5, 90), (5, 91)), ((None, None), (0, 1))]
)
def test_jdbc_read_is_partitioned_by_id_range(extremes, bounds):
    reader = mock.create_autospec(DataFrameReader, instance=True)
    reader.jdbc.return_value.first.return_value = extremes
    read_jdbc_mart(mock.Mock(read=reader), "jdbc:example", "wells", connections=4)
    assert reader.jdbc.call_args.args == ("jdbc:example", "wells", "id", *bounds, 4)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configured):
    lines_by_file = {
        "b.csv": [f"line {n}" * (n % 3) for n in range(900)],
        "a.csv": ["x", "y"],
    }
    for landed_at, (name, lines) in enumerate(lines_by_file.items()):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (landed_at, landed_at))
    expected = [
        (name, line_no, text)
        for name in lines_by_file
        for line_no, text in enumerate(lines_by_file[name], 1)
    ]

    configured({"spark.sql.files.maxPartitionBytes": "1000"})
    with numbered_lines(spark, str(tmp_path)) as lines:
        assert_same_rows(
            lines, [(line_id, *row) for line_id, row in enumerate(expected, 1)]
        )


def test_staging_csv_files_matches_staging_lines_table(
    spark, hostile_dir, warehouse, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    for line in sorted(
        read_rows(hostile_dir, "vehicle_csv_lines"), key=lambda row: row["line_no"]
    ):
        with open(
            landing_dir / line["file_name"], "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\r\n")
    stage_vehicle_files(str(landing_dir), warehouse)
    assert_same_rows(
        read_staged_and_corrupt_rows(warehouse),
        vehicles.stage_vehicles(spark, hostile_dir),
    )


def test_only_requested_files_are_opened(spark, tmp_path):
    (tmp_path / "new a+b.csv").write_text("x\n")
    # This file is deliberately corrupt, so opening it would fail.
    (tmp_path / "old.csv.gz").write_text("not gzip")
    with numbered_lines(spark, str(tmp_path), names=["new a+b.csv"]) as lines_df:
        assert collect_sorted_tuples(lines_df) == [(1, "new a+b.csv", 1, "x")]
    files_df = list_landed_files(spark, str(tmp_path), "*.csv")
    assert collect_sorted_tuples(
        files_df.filter("landed_at IS NOT NULL").select("file_name")
    ) == [("new a+b.csv",)]
