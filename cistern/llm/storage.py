"""Materialize intermediate tables to shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cistern.sources import files
from cistern.sources.workspace import new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it.

    Downstream steps read from the table, so Spark is told to clean up the write's shuffle files
    when it finishes. They would otherwise accumulate until the next garbage collection.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that remains readable after the calling operator returns."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    cleanup = files.create_scratch_dir(spark, scratch_dir)
    try:
        yield lambda df: write_table(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        cleanup()
