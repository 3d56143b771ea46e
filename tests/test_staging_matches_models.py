"""Compare parsing, pagination and staging with row-by-row reference models on all three datasets."""

from collections import Counter, defaultdict

import pytest

from cistern.queries import indicators, streams, vehicles
from tests.support import models
from tests.support.compare import assert_same_rows
from tests.support.data import read_rows


@pytest.fixture
def pages(data_dir):
    return read_rows(data_dir, "well_pages")


@pytest.fixture
def feeds(data_dir):
    return defaultdict(
        dict, {feed["feed"]: feed for feed in read_rows(data_dir, "well_feeds")}
    )


def get_lineage(feed):
    return feed.get("started_at"), feed.get("source"), feed.get("source_url")


def test_stream_stage_json_pages(spark, data_dir, pages, feeds):
    expected = [
        (page["page_id"], record.number, page["feed"], page["page_offset"])
        + (",".join(sorted(record.sanitized().attributes)), bool(record.geometry))
        + get_lineage(feeds[page["feed"]])
        for page in pages
        if page["format"] == "json"
        for record in models.parse_page_records(page) or []
    ]
    assert_same_rows(streams.stream_stage_json_pages(spark, data_dir), expected)


def test_stage_vehicles(spark, data_dir):
    expected = []
    for line in read_rows(data_dir, "vehicle_csv_lines"):
        status, fields = models.parse_vehicle_line(line["line_text"])
        if status != "skipped":
            values = fields.values() if fields else [None] * 8
            expected.append(
                (line["file_name"], line["line_no"], *values, status == "corrupt")
            )
    assert_same_rows(vehicles.stage_vehicles(spark, data_dir), expected)


def test_stream_vehicle_files(spark, data_dir):
    lines_by_file = defaultdict(list)
    for line in read_rows(data_dir, "vehicle_csv_lines"):
        lines_by_file[line["file_name"]].append(
            models.parse_vehicle_line(line["line_text"])
        )
    expected = []
    for name, lines in lines_by_file.items():
        counts = Counter(status for status, _ in lines)
        times = [
            fields["modified_at"]
            for _, fields in lines
            if fields and fields["modified_at"]
        ]
        expected.append(
            (name, len(lines), counts["skipped"], counts["corrupt"], counts["sound"])
            + (min(times, default=None), max(times, default=None))
        )
    assert_same_rows(streams.stream_vehicle_files(spark, data_dir), expected)


def test_stage_indicators(spark, data_dir):
    responses = read_rows(data_dir, "indicator_pages")
    expected = [
        row
        for response in responses
        for row in models.parse_indicator_response(response) or []
    ]
    assert_same_rows(indicators.stage_indicators(spark, data_dir), expected)
