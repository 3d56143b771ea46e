"""Expected results of the scheduled ETL run, computed without Spark."""

from cistern.queries import indicators_sql, overall_sql, vehicles_sql, well_mart_sql
from tests.support import models
from tests.support.compare import assert_matches_sql, collect_dicts, run_sql
from tests.support.data import read_rows, write_tables

RAW_TABLES = {
    "wells": "well_pages",
    "vehicles": "vehicle_csv_lines",
    "indicators": "indicator_pages",
}
MART_SQL = {
    "wells": well_mart_sql.LOAD_WELL_MART,
    "vehicles": vehicles_sql.LOAD_VEHICLE_MART,
    "indicators": indicators_sql.LOAD_INDICATOR_MART,
}


class ExpectedRun:
    """Expected ETL results for an input directory.

    Staging uses the Python reference implementations, and the marts are loaded with SQL.
    """

    def __init__(
        self, data_dir, tmp_path_factory, from_files=False, with_geojson=False
    ):
        raw_rows = {
            name: read_rows(data_dir, table) for name, table in RAW_TABLES.items()
        }
        if from_files:
            raw_rows["vehicles"] = models.split_files_into_lines(
                read_rows(data_dir, "vehicle_files")
            )
        changes = [
            fields | {"change_id": line["line_id"]}
            for line in raw_rows["vehicles"]
            if (fields := models.parse_vehicle_line(line["line_text"])[1])
        ]
        responses = sorted(
            raw_rows["indicators"], key=lambda response: response["response_id"]
        )
        observations = [
            row
            for page in responses
            for row in models.parse_indicator_response(page) or []
        ]
        staged_dir = write_tables(
            tmp_path_factory.mktemp("staged"),
            well_docs=models.expected_staged_documents(raw_rows["wells"], with_geojson),
            vehicle_changes=changes,
            indicator_values=[
                row | {"obs_id": n} for n, row in enumerate(observations)
            ],
            well_mart=read_rows(data_dir, "well_mart"),
            vehicle_mart=read_rows(data_dir, "vehicle_mart"),
        )
        quality_rows = collect_dicts(run_sql(overall_sql.QUALITY_RATE, staged_dir))
        quality_metrics = {row["dataset"]: row for row in quality_rows}
        marts = {
            name: collect_dicts(run_sql(sql, staged_dir))
            for name, sql in MART_SQL.items()
        }

        self.staging = [
            (name, "ok", len(raw_rows[name]), quality_metrics[name]["total"])
            for name in RAW_TABLES
        ]
        self.loading = [
            (name, "ok", quality_metrics[name]["total"], quality_metrics[name]["valid"])
            + (
                sum(row.get("outcome", "inserted") == "inserted" for row in rows),
                len(rows),
            )
            for name, rows in marts.items()
        ]
        self.marts_dir = write_tables(
            tmp_path_factory.mktemp("marts"),
            well_mart=marts["wells"],
            vehicle_mart=marts["vehicles"],
            indicator_values=marts["indicators"],
        )

    def assert_headlines(self, metrics_df):
        assert_matches_sql(metrics_df, overall_sql.HEADLINE_FIGURES, self.marts_dir)
