"""Output tables stored as versioned Parquet directories with atomic commits.

Every write goes to a new ``version=N`` directory and becomes visible only once its commit marker
exists, so a failed or interrupted job leaves readers on the previous version. Nothing is
overwritten or deleted. A table supports one writer at a time and any number of readers.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cistern.parallel import run_concurrently
from cistern.sources import files

VERSION_COLUMN = "version"
COMPACTION_FACTOR = 8
_COMMIT_MARKER = "_published.json"

# Metadata to store in the commit marker, or a function that computes it from the written rows.
CommitMetadata = Mapping | Callable[[DataFrame], Mapping] | None


class NotPublishedError(LookupError):
    """Raised when a table or report has no published version."""


@dataclass(frozen=True)
class Version:
    """A published write: either an append to the versions starting at ``base``, or a full snapshot.

    ``appends`` is the number of appends whose rows it contains. A compacted version supersedes
    all earlier versions starting at ``folded_from``.
    """

    number: int
    base: int
    schema: dict
    notes: dict
    appends: int = 1
    folded_from: int | None = None


class _VersionedDataset:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def history(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return filter(
            None, map(self._published, sorted(self._attempts(), reverse=True))
        )

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self.history(), None)

    def folder(self, version_number: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/{VERSION_COLUMN}={version_number}"

    def live_versions(self, as_of: Version | None = None) -> list[Version]:
        """Return the versions that make up the current or ``as_of`` snapshot, oldest first."""
        versions = []
        attempts = sorted(self._attempts(), reverse=True)
        max_number = as_of.number if as_of else max(attempts, default=0)
        for number in attempts:
            if number <= max_number and (version := self._published(number)):
                versions.append(version)
                max_number = (version.folded_from or number) - 1
                if max_number < version.base:
                    return versions[::-1]
        raise NotPublishedError(f"Nothing is published at {self.path}")

    def superseded(self) -> list[str]:
        """List the directories the current version no longer needs, for retention cleanup."""
        live_numbers = [version.number for version in self.live_versions()]
        unreferenced_numbers = sorted(set(self._attempts()).difference(live_numbers))
        return [
            self.folder(number)
            for number in unreferenced_numbers
            if number < live_numbers[-1]
        ]

    def _published(self, version_number: int) -> Version | None:
        marker_path = self._marker(version_number)
        if not files.exists(self.spark, marker_path):
            return None
        return Version(
            version_number, **json.loads(files.read_text(self.spark, marker_path))
        )

    def _marker(self, version_number: int) -> str:
        return f"{self.folder(version_number)}/{_COMMIT_MARKER}"

    def _required(self) -> Version:
        version = self.current()
        if version is None:
            raise NotPublishedError(f"Nothing is published at {self.path}")
        return version

    def _attempts(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(rf"{VERSION_COLUMN}=(\d+)", name))
        ]

    def _next_number(self) -> int:
        return max(self._attempts(), default=0) + 1

    def _publish(self, version: Version) -> Version:
        marker = {
            name: value for name, value in asdict(version).items() if name != "number"
        }
        files.create_text(self.spark, self._marker(version.number), json.dumps(marker))
        return version


class Table(_VersionedDataset):
    """A versioned table that supports replace and append writes.

    ``notes`` are stored in the commit marker, so progress metadata such as a batch ID or a
    high-water mark is committed atomically with the rows.
    """

    def replace(self, df: DataFrame, notes: CommitMetadata = None) -> Version:
        """Publish a version that replaces the table's contents."""
        return self._write(df, None, notes)

    def append(
        self, df: DataFrame, notes: CommitMetadata = None, fold: bool = True
    ) -> Version:
        """Publish a version that appends rows to the table.

        ``fold`` enables tiered compaction: every eighth append is merged with the previous seven,
        every eighth compacted version is merged likewise, and so on. A million appends thus leave
        at most 49 versions to read, and a row is rewritten at most once per tier.
        """
        versions = self.live_versions() if self.current() else []
        base = versions[-1].base if versions else None
        to_compact, append_count = [], 1
        while fold and [
            version.appends for version in versions[1 - COMPACTION_FACTOR :]
        ] == [append_count] * (COMPACTION_FACTOR - 1):
            versions, to_compact, append_count = (
                versions[: 1 - COMPACTION_FACTOR],
                versions[1 - COMPACTION_FACTOR :] + to_compact,
                append_count * COMPACTION_FACTOR,
            )
        if not to_compact:
            return self._write(df, base, notes)
        df = df.unionByName(
            self.read_versions(to_compact).drop(VERSION_COLUMN),
            allowMissingColumns=True,
        )
        return self._write(
            df,
            base,
            notes,
            append_count,
            to_compact[0].folded_from or to_compact[0].number,
        )

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str] | None = None
    ) -> Version:
        """Idempotently append only the rows that are not already in the table.

        Rows are matched on ``key_columns`` (all columns by default) using null-safe equality.
        """
        if self.current():
            key_columns = key_columns or df.columns
            join_conditions = [
                F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
                for name in key_columns
            ]
            df = df.alias("new").join(
                self.read().alias("old"), join_conditions, "left_anti"
            )
        return self.append(df)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_versions(self.live_versions()).drop(VERSION_COLUMN)

    def read_versions(self, versions: list[Version]) -> DataFrame:
        """Read the given versions, with each row's version number in the ``version`` column."""
        schema = StructType.fromJson(versions[-1].schema).add(VERSION_COLUMN, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self.folder(version.number) for version in versions))

    def _write(
        self,
        df: DataFrame,
        base: int | None,
        notes: CommitMetadata,
        append_count: int = 1,
        compacted_from: int | None = None,
    ) -> Version:
        if VERSION_COLUMN in df.columns:
            raise ValueError(f"The column name '{VERSION_COLUMN}' is reserved")
        version_number = self._next_number()
        df.write.parquet(self.folder(version_number))
        if callable(notes):
            notes = notes(
                self.spark.read.schema(df.schema).parquet(self.folder(version_number))
            )
        schema = df.schema.jsonValue()
        return self._publish(
            Version(
                version_number,
                base or version_number,
                schema,
                dict(notes or {}),
                append_count,
                compacted_from,
            )
        )


class Report(_VersionedDataset):
    """Named tables that are published atomically, so readers never see a mix of two runs."""

    def publish(self, tables: Mapping[str, DataFrame]) -> Version:
        """Write the tables concurrently and publish them only if every write succeeds."""
        version_number = self._next_number()
        version_dir = self.folder(version_number)
        writes = [
            partial(df.write.parquet, f"{version_dir}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        return self._publish(Version(version_number, version_number, schemas, {}))

    def names(self) -> list[str]:
        """Return the table names in the current version."""
        return list(self._required().schema)

    def read(self, name: str) -> DataFrame:
        """Read one table from the current version."""
        version = self._required()
        schema = StructType.fromJson(version.schema[name])
        return self.spark.read.schema(schema).parquet(
            f"{self.folder(version.number)}/{name}"
        )


@dataclass(frozen=True)
class Warehouse:
    """The directory layout of an output location."""

    spark: SparkSession
    root: str

    def staging(self, name: str) -> Table:
        """Return a staging table, which holds parsed but not yet cleaned data."""
        return Table(self.spark, f"{self.root}/staging/{name}")

    def mart(self, name: str) -> Table:
        """Return a mart table, which holds validated rows."""
        return Table(self.spark, f"{self.root}/marts/{name}")

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table, which holds rejected rows and the rejection reason."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def log(self, name: str) -> Table:
        """Return a log table, which holds run metrics and audit records."""
        return Table(self.spark, f"{self.root}/logs/{name}")

    def report(self, name: str) -> Report:
        """Return the set of tables that make up a report."""
        return Report(self.spark, f"{self.root}/reports/{name}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/checkpoints/{name}"
