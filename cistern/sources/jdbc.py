"""Read a mart from a SQL database over JDBC, for analysis or to bootstrap a warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_mart(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str = "id",
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on an integer column.

    ``table`` and ``id_column`` are interpolated into SQL unescaped, so they must be trusted.
    """
    properties = {"fetchsize": "10000", **(properties or {})}
    bounds_query = f"(SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest FROM {table}) ids"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    bounds = int(min_id or 0), int(max_id or 0) + 1
    return spark.read.jdbc(
        url, table, id_column, *bounds, connections, properties=properties
    )
