"""Read files by name on the executors, for directories with very many small files.

Spark's file sources collect the status of every file in a directory on the driver and assign only
a few dozen files to each task. This module instead distributes the names as DataFrame rows with a
``file_name`` column. Files are opened with PyArrow, which supports fewer file systems than Spark.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from cistern.functions.text import matches
from cistern.sources import files

FILES_PER_TASK = 4096
BYTES_PER_BATCH = 4 << 20

# As in Spark, a leading dot or underscore marks a hidden file. Also prevents path traversal.
_VISIBLE_NAME_PATTERN = r"[^._/][^/]*+"
_FILE_STATUS_TYPE = pa.struct({"file_size": pa.int64(), "modified_ms": pa.int64()})


def can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory is accessible through PyArrow."""
    try:
        file_system, path = FileSystem.from_uri(files.as_uri(spark, folder))
        return file_system.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def repartition_file_names(rows: DataFrame) -> DataFrame:
    """Repartition file names across all cores, with at most about ``FILES_PER_TASK`` per task."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(rows.count() / FILES_PER_TASK)), "file_name"
    )


def with_file_status(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``file_size`` and ``file_modification_time``, which are null for missing files."""

    def get_status(file_system: FileSystem, path: str) -> tuple[tuple | None, int]:
        info = file_system.get_file_info(path)
        return (info.size, info.mtime_ns // 10**6) if info.is_file else None, 0

    return _map_files(rows, folder, get_status, "status", _FILE_STATUS_TYPE).select(
        *rows.columns,
        "status.file_size",
        F.timestamp_millis("status.modified_ms").alias("file_modification_time"),
    )


def with_file_content(
    rows: DataFrame,
    folder: str,
    convert: Callable[[bytes], object] = bytes,
    content_type: pa.DataType = pa.binary(),
) -> DataFrame:
    """Add each file's ``content`` with ``convert`` applied, or null for empty or missing files."""

    def read_content(file_system: FileSystem, path: str) -> tuple[object, int]:
        try:
            with file_system.open_input_file(path) as file:
                data = file.read()
        except OSError:
            if file_system.get_file_info(path).is_file:
                raise
            data = b""
        return convert(data) if data else None, len(data)

    return _map_files(rows, folder, read_content, "content", content_type)


def _map_files(
    rows: DataFrame,
    folder: str,
    read: Callable[[FileSystem, str], tuple[object, int]],
    name: str,
    result_type: pa.DataType,
) -> DataFrame:
    """Apply ``read`` to each file and add the result as column ``name``.

    ``read`` returns a value and its size in bytes. To limit memory use, buffered results are
    flushed once they reach ``BYTES_PER_BATCH``.
    """
    uri = files.as_uri(rows.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, file_name in enumerate(batch["_visible"].to_pylist(), 1):
                result, size = (
                    read(file_system, f"{root}/{file_name}") if file_name else (None, 0)
                )
                results.append(result)
                buffered_bytes += size
                if buffered_bytes >= BYTES_PER_BATCH or end == batch.num_rows:
                    batch_slice = batch[end - len(results) : end].drop_columns(
                        "_visible"
                    )
                    yield batch_slice.append_column(
                        name, pa.array(results, result_type)
                    )
                    results, buffered_bytes = [], 0

    visible_name = F.when(
        matches(F.col("file_name"), _VISIBLE_NAME_PATTERN), F.col("file_name")
    )
    schema = StructType([*rows.schema, StructField(name, from_arrow_type(result_type))])
    return rows.withColumn("_visible", visible_name).mapInArrow(read_batches, schema)
