"""SparkSession setup for the CLI. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Legacy INT96 timestamps have no min/max statistics, which prevents predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A page body can be half a megabyte, and each column batch must fit in a single array.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A report compiles a few hundred small stages, many of which can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cistern").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
