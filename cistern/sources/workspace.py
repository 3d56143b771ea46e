"""Working storage that outlives an executor: the shared folder in ``spark.checkpoint.dir``."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cistern.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables.

    A local session falls back to a temporary directory. A cluster must configure a shared one,
    because a node-local directory is inaccessible to other nodes and is lost with its node.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cistern-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_table(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize the DataFrame as Parquet for the duration of a ``with`` block.

    Unlike a checkpoint, the table is compressed and supports column pruning, which suits large
    intermediate results.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    cleanup = files.create_scratch_dir(spark, scratch_dir)
    try:
        df.write.partitionBy(*partition_by).parquet(f"{scratch_dir}/rows")
        yield spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    finally:
        cleanup()
