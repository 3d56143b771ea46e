"""Job entry points. Each takes a Spark session and an input directory and returns its result.

Jobs that write use their own warehouse in the shared scratch directory, so inputs are never
modified and each call starts from a clean state. To load into a persistent warehouse, call the
underlying function in :mod:`cistern.plans` or :mod:`cistern.streaming`.

The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""

from pyspark.sql import SparkSession

from cistern.sources.warehouse import Warehouse
from cistern.sources.workspace import new_scratch_path


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
