"""Tests for reading landing folders through a file listing. All file contents are synthetic."""

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cistern.plans.vehicles.deliveries import load_deliveries
from cistern.sources import landing, named_files
from cistern.sources.tables import table_path
from tests.support.compare import assert_same_rows
from tests.support.data import write_raw_files, utc


@pytest.fixture(params=["in tasks", "by Spark"])
def either_reader(request, monkeypatch):
    if request.param == "by Spark":
        monkeypatch.setattr(named_files, "can_open", lambda *_: False)


def test_small_files_are_read_into_one_partition_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    responses = [{"response_id": n, "body": f"[{n}]"} for n in range(100 * cores)]
    folder = write_raw_files(tmp_path, "indicator_pages", responses)
    df = landing.read_listed_files(spark, folder, "indicator_pages")
    assert df.rdd.getNumPartitions() == cores
    assert all(path.endswith("listing.parquet") for path in df.inputFiles())
    assert_same_rows(
        df.select("response_id", "body"), [tuple(r.values()) for r in responses]
    )


def test_returns_one_row_per_listed_file(spark, tmp_path, either_reader, monkeypatch):
    monkeypatch.setattr(named_files, "BYTES_PER_BATCH", 10)
    bodies = ["never landed", None, "", "\ufeffé\r\n", *("x" * n for n in range(1, 60))]
    responses = [{"response_id": n, "body": body} for n, body in enumerate(bodies)]
    folder = write_raw_files(tmp_path / "a b+c", "indicator_pages", responses)
    (tmp_path / "a b+c" / "body 0+%.txt").unlink()
    df = landing.read_listed_files(spark, folder, "indicator_pages")
    expected = list(enumerate([None, None, None, *bodies[3:]]))
    assert_same_rows(df.select("response_id", "body"), expected)


def test_listed_files_are_read_without_directory_scan(spark, tmp_path):
    rows = [
        {"file_id": n, "landed_at": utc(2024, 3, 4), "body": f"{n}\n"} for n in (10, 9)
    ]
    folder = write_raw_files(tmp_path, "vehicle_files", rows)
    fail_on_scan = mock.patch(
        "pyspark.sql.DataFrameReader.text", side_effect=AssertionError
    )
    with fail_on_scan, landing.numbered_lines(spark, folder, "*.csv") as lines:
        assert_same_rows(
            lines, [(1, "vehicles_9.csv", 1, "9"), (2, "vehicles_10.csv", 1, "10")]
        )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_line_numbering_is_consistent_across_file_sizes(
    spark, tmp_path, either_reader, is_broadcast, configured, monkeypatch
):
    large_file_lines = [f"line {n}" * (n % 3) for n in range(900)]
    files = {
        "ends_1.csv": (
            "\ufeffa\r\nb\rc\n\nd\u2028\x85\fe",
            ["a", "b", "c", "", "d\u2028\x85\fe"],
        ),
        "[large] {a+b}*%_2.csv": (
            "\ufeff" + "\r\n".join(large_file_lines),
            large_file_lines,
        ),
        "empty_3.csv": ("", []),
        "mark_4.csv": ("\ufeff", []),
        "_hidden_5.csv": ("x", []),
        "notes_6.txt": ("x", []),
    } | {f"short_{n}.csv": (f"{n}\r\r", [str(n), ""]) for n in range(7, 40)}
    for name, (text, _) in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "unlisted_0.csv").write_text("x")
    names = [*files, "absent_0.csv", "ends_1.csv", f"../{tmp_path.name}/unlisted_0.csv"]
    listing = pa.table(
        {"file_name": names, "landed_at": [utc(2024, 3, 4)] * len(names)}
    )
    pq.write_table(listing, table_path(tmp_path, landing.LISTING))
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name][1], 1)
    ]

    monkeypatch.setattr(landing, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(
        "cistern.operators.lookup.fits_broadcast", lambda *_: is_broadcast
    )
    configured({"spark.sql.files.maxPartitionBytes": "1000"})
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with landing.numbered_lines(spark, str(tmp_path), "*.csv") as lines:
        assert_same_rows(
            lines, [(line_id, *row) for line_id, row in enumerate(expected, 1)]
        )


def test_reads_only_selected_files(spark, tmp_path, either_reader):
    rows = [
        {"file_id": n, "landed_at": utc(2024, 3, 4), "body": f"{n}\n"} for n in (1, 2)
    ]
    folder = write_raw_files(tmp_path, "vehicle_files", rows)
    names_df = landing.list_landed_files(spark, folder).filter(
        "file_name = 'vehicles_2.csv'"
    )
    with landing.numbered_lines(spark, folder, "*.csv", names_df) as lines:
        assert_same_rows(lines, [(1, "vehicles_2.csv", 1, "2")])


def test_delivery_file_names_are_not_collected_to_driver(spark, tmp_path, warehouse):
    line = "V{},Make,Model,Battery,County,2020,100,2024-03-01T00:00:00Z"
    rows = [
        {"file_id": n, "landed_at": utc(2024, 3, 4), "body": line.format(n)}
        for n in range(30)
    ]
    folder = write_raw_files(tmp_path / "landing", "vehicle_files", rows)
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    row_counts = []

    def spy_collect(df):
        row_counts.append(len(collected := original_collect(df)))
        return collected

    with mock.patch.object(dataframe_cls, "collect", spy_collect):
        log = load_deliveries(folder, warehouse)
    assert max(row_counts) == 1
    assert_same_rows(log.select("files", "staged_rows", "inserted"), [(30, 30, 30)])


def test_unsupported_filesystem_falls_back_to_spark(spark):
    with mock.patch(
        "cistern.sources.files.as_uri", return_value="example://store/landing"
    ):
        assert not named_files.can_open(spark, "/landing")
