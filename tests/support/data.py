"""Write and read input tables without Spark."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cistern.sources.tables import SCHEMAS, schema_of, table_path


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def to_arrow(table_name, rows):
    """Convert dict rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(table_name)))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(to_arrow(table_name, rows), schema_of(table_name))


def write_tables(data_dir, **tables):
    """Write all input tables and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(to_arrow(name, tables.get(name, [])), table_path(data_dir, name))
    return str(data_dir)


def append_file(data_dir, table_name, rows):
    """Atomically add a Parquet part file to a table directory."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_raw_files(raw_dir, table_name, rows):
    """Write landing table rows as raw files plus a file listing, and return the directory."""
    Path(raw_dir).mkdir(exist_ok=True)
    table = to_arrow(table_name, rows)
    pattern = "vehicles_{}.csv" if table_name == "vehicle_files" else "body {}+%.txt"
    names = [pattern.format(key) for key in table.column(0)]
    for file_name, row in reversed(list(zip(names, rows))):
        Path(raw_dir, file_name).write_bytes((row["body"] or "").encode())
    listing = table.drop_columns("body").append_column(
        "file_name", pa.array(names, pa.string())
    )
    pq.write_table(listing, table_path(raw_dir, "listing"))
    return str(raw_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()
