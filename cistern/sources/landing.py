"""Read directories of downloaded files into the landing table schemas.

A downloader may write a manifest, ``listing.parquet``, to a directory. It has one row per file,
with ``file_name`` and every landing table column except ``body``. Spark ignores empty files, so
failed requests can only be detected from the manifest. It also avoids listing the directory: only
the files it names are opened, directly on the executors (see :mod:`cistern.sources.named_files`).
"""

import codecs
import fnmatch
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cistern.functions.text import matches
from cistern.operators.lookup import lookup_join, size_aware_join
from cistern.sources import files, named_files
from cistern.sources.tables import schema_of, create_metadata_df, table_path
from cistern.sources.workspace import checkpoint, scratch_table

LISTING = "listing"
SMALL_FILE_BYTES = 4 << 20

# A short sequence of file names, or a DataFrame of any size with a ``file_name`` column.
FileNames = Sequence[str] | DataFrame

_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_FILE_COLUMNS = ("serial", "file_modification_time", "file_name")
_SPLIT_COLUMNS = (*_FILE_COLUMNS, "file_block_start")


def has_listing(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a manifest."""
    return files.exists(spark, table_path(folder, LISTING))


def list_landed_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Return ``file_name`` and ``landed_at`` per file from the manifest or else the file system."""
    if has_listing(spark, folder):
        return spark.read.parquet(table_path(folder, LISTING)).select(
            "file_name", "landed_at"
        )
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    return files_df.select(
        _decoded_file_name(), F.col("modificationTime").alias("landed_at")
    )


def read_listed_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the manifest's files as the landing table ``name``. Empty files get a null ``body``."""
    manifest_df = spark.read.parquet(table_path(folder, LISTING))
    if named_files.can_open(spark, folder):
        files_df = named_files.with_file_content(
            named_files.repartition_file_names(manifest_df), folder
        )
        return files_df.withColumn("body", files_df["content"].cast("string")).select(
            schema_of(name).names
        )
    bodies_df = spark.read.load(folder, "binaryFile").select(
        _decoded_file_name(), F.col("content").cast("string").alias("body")
    )
    unmatched_df = manifest_df.join(bodies_df, "file_name", "left_anti")
    matched_df = size_aware_join(bodies_df, manifest_df, ["file_name"])
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        schema_of(name).names
    )


def _decoded_file_name() -> Column:
    """Decode Spark's URI-encoded file name, preserving literal plus signs."""
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("file_name")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``feed=<feed>/format=<format>/page_size=<n>/<offset>...`` files as ``well_pages``.

    File names can have any suffix after the offset, so a retried page can be stored alongside
    earlier attempts. ``page_id`` is a struct of modification time and path, which is unique and
    increases with each attempt.
    """
    schema = "value string, feed string, format string, page_size int"
    pages_df = spark.read.schema(schema).text(
        folder, wholetext=True, pathGlobFilter="[0-9]*"
    )
    landed_at = F.col("_metadata.file_modification_time")
    return pages_df.select(
        F.struct(landed_at, "_metadata.file_path").alias("page_id"),
        "feed",
        "format",
        F.regexp_extract("_metadata.file_name", "^[0-9]+", 0)
        .cast("bigint")
        .alias("page_offset"),
        "page_size",
        landed_at.alias("landed_at"),
        F.col("value").alias("body"),
    )


@contextmanager
def numbered_lines(
    spark: SparkSession, folder: str, pattern: str = "*", names: FileNames | None = None
) -> Iterator[DataFrame]:
    """Yield a DataFrame of text file lines with ``line_id``, ``file_name`` and ``line_no``.

    The result is only valid inside the ``with`` block. Lines end at LF, CRLF or CR, and a file's
    leading byte order mark is stripped. If ``names`` is given, only those files are opened.
    ``line_id`` is sequential across files, ordered by the numeric suffix of names like
    ``vehicles_12.csv`` and then by modification time. Large files are read in parallel splits;
    only the per-split line counts are sorted to compute each split's starting offset.
    """
    if isinstance(names, Sequence):
        names = create_metadata_df(
            spark, [{"file_name": name} for name in names], "file_name string"
        )
    if not has_listing(spark, folder):
        raw_df = _read_folder_lines(spark, folder, pattern, names)
    else:
        selected_df = (
            list_landed_files(spark, folder) if names is None else names
        ).select("file_name")
        if named_files.can_open(spark, folder):
            raw_df = _read_named_file_lines(selected_df, folder, pattern)
        else:
            raw_df = _read_folder_lines(spark, folder, pattern, names).join(
                selected_df, "file_name", "semi"
            )
    file_seq = F.regexp_extract("file_name", r"_(-?[0-9]+)\.[^_]*$", 1).try_cast(
        "bigint"
    )
    with scratch_table(
        raw_df.withColumn("serial", F.coalesce(file_seq, F.lit(0)))
    ) as lines_df:
        salted_df = lines_df.withColumn("stretch", F.shiftright("read_order", 14))
        yield lookup_join(
            salted_df,
            _compute_split_offsets(lines_df),
            _SPLIT_COLUMNS,
            spread_by="stretch",
        ).select(
            (F.col("read_order") + F.col("to_id")).alias("line_id"),
            "file_name",
            (F.col("read_order") + F.col("to_no")).cast("int").alias("line_no"),
            "line_text",
        )


def _read_folder_lines(
    spark: SparkSession, folder: str, pattern: str, names: DataFrame | None
) -> DataFrame:
    """Read lines from the files that Spark discovers in the directory."""
    text = spark.read.text(folder, pathGlobFilter=pattern)
    if names is not None:
        # File pruning requires a literal filter; with a join, Spark would still open every file.
        text = text.filter(
            _decoded_file_name().isin([row.file_name for row in names.collect()])
        )
    return _with_split_metadata(text)


def _read_named_file_lines(names: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Read lines from the named files, using Spark's text source for large or compressed ones."""
    selected_df = names.filter(matches(F.col("file_name"), fnmatch.translate(pattern)))
    files_df = checkpoint(
        named_files.with_file_status(
            named_files.repartition_file_names(selected_df).distinct(), folder
        )
    )
    size = F.col("file_size")
    is_small = (size <= SMALL_FILE_BYTES) & ~F.col("file_name").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )

    def split_lines(content: bytes) -> list[bytes]:
        return content.removeprefix(codecs.BOM_UTF8).splitlines()

    small_files_df = named_files.with_file_content(
        files_df.filter(is_small), folder, split_lines, pa.list_(pa.binary())
    )
    lines_df = small_files_df.select(
        "file_modification_time",
        "file_name",
        F.lit(0).cast("bigint").alias("file_block_start"),
        F.posexplode(F.col("content").cast("array<string>")).alias(
            "read_order", "line_text"
        ),
    )
    large_files = files_df.filter(~is_small & (size > 0)).select("file_name").collect()
    if not large_files:
        return lines_df
    # Spark treats every path as a glob pattern, so escape special characters.
    escaped_names = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.file_name) for row in large_files
    )
    text = names.sparkSession.read.text([f"{folder}/{name}" for name in escaped_names])
    return lines_df.unionByName(_with_split_metadata(text))


def _with_split_metadata(text: DataFrame) -> DataFrame:
    """Add file and split metadata to each line. ``read_order`` is consecutive within a split."""
    return text.select(
        "_metadata.file_modification_time",
        _decoded_file_name(),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert ``read_order`` to ``line_id`` and ``line_no``.

    Files are range-partitioned so that running totals are computed in parallel. Only one total
    per partition goes through the global window.
    """
    counts_df = lines_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("n"), F.max("read_order").alias("last")
    )
    partitioned_df = counts_df.repartitionByRange(*_FILE_COLUMNS)
    splits_df = checkpoint(partitioned_df.withColumn("part", F.spark_partition_id()))
    line_count = F.sum("n")
    max_read_order = F.col("last")
    partition_offset = F.sum(line_count).over(Window.orderBy("part")) - line_count
    offsets_df = splits_df.groupBy("part").agg(partition_offset.alias("start"))
    partition_running_total = line_count.over(
        Window.partitionBy("part").orderBy(*_SPLIT_COLUMNS)
    )
    file_running_total = line_count.over(
        Window.partitionBy("part", *_FILE_COLUMNS).orderBy("file_block_start")
    )
    return checkpoint(
        splits_df.join(F.broadcast(offsets_df), "part").select(
            *_SPLIT_COLUMNS,
            (F.col("start") + partition_running_total - max_read_order).alias("to_id"),
            (file_running_total - max_read_order).alias("to_no"),
        )
    )
