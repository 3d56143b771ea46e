"""A merge-on-read table with one row per key, maintained by upserts."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.operators.dedup import dedup_last
from cistern.operators.lookup import fits_broadcast
from cistern.operators.merge import (
    INSERTED,
    KEPT,
    OUTCOME,
    UPDATED,
    MergeRule,
    get_changed_rows,
    upsert,
)
from cistern.sources import files
from cistern.sources.tables import create_empty_df
from cistern.sources.warehouse import VERSION_COLUMN, CommitMetadata, Table, Version
from cistern.sources.workspace import checkpoint, scratch_table

_MAX_ID_KEY = "highest_id"


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read upserts on top of a :class:`Table`.

    The first load writes a full base version. Later loads append only the changed rows as patches,
    which are merged with the base at read time. After ``max_patches`` patches, or once their total
    size exceeds both the base size and ``large_bytes``, the next load compacts the table to keep
    reads cheap. Before the first write, reads return ``initial``. If ``initial`` is not set, the
    first load defines the schema.
    """

    table: Table
    key: Sequence[str]
    initial: DataFrame | None = None
    max_patches: int = 30
    large_bytes: int = 256 << 20

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.read_with_history().drop(OUTCOME, VERSION_COLUMN)

    def snapshot(self, columns: Sequence[str]) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding ``columns`` of the committed table for repeated reads.

        Merging patches requires a shuffle, so a patched table is materialized once up front.
        """
        has_patches = len(self.table.live_versions()) > 1
        df = self.read().select(*columns)
        return scratch_table(df) if has_patches else nullcontext(df)

    def create_if_absent(self) -> "Load":
        """Commit the initial rows if the table does not exist, and return a no-op load."""
        if self.table.current() is None:
            self.table.replace(self.read_with_history().drop(VERSION_COLUMN))
        return Load(self, None)

    def upsert(
        self,
        source_df: DataFrame,
        rule: MergeRule = MergeRule(),
        notes: Mapping | None = None,
    ) -> "Load":
        """Upsert ``source_df``, which must have at most one row per key, and commit the result."""
        versions = self.table.live_versions() if self.table.current() else []
        sizes = [
            files.size_in_bytes(self.table.spark, self.table.folder(v.number))
            for v in versions
        ]
        if 0 < len(versions) <= self.max_patches and sum(sizes[1:]) <= max(
            sizes[0], self.large_bytes
        ):
            max_id = self.highest_id(rule.surrogate) if rule.surrogate else 0
            patch_df = self._patch(source_df, rule, sizes[0], max_id)
            return Load(
                self,
                self.table.append(
                    patch_df, _with_max_id(notes, rule, max_id), fold=False
                ),
            )
        is_new = not versions and self.initial is None
        target_df = (
            create_empty_df(self.table.spark, source_df.schema)
            if is_new
            else self.read()
        )
        merged_df = upsert(target_df, source_df, self.key, rule)
        return Load(self, self.table.replace(merged_df, _with_max_id(notes, rule, 0)))

    def highest_id(self, id_column: str) -> int:
        """Return the maximum surrogate key (at least 0) from commit metadata, or else by a scan."""
        current = self.table.current()
        if current and _MAX_ID_KEY in current.notes:
            return current.notes[_MAX_ID_KEY]
        return _max_surrogate_id(self.read(), id_column, 0)

    def _patch(
        self, source_df: DataFrame, rule: MergeRule, base_bytes: int, max_id: int
    ) -> DataFrame:
        """Return the changed rows, broadcasting small key sets to avoid shuffling a large table."""
        target_df = self.read()
        if base_bytes > self.large_bytes:
            source_df = checkpoint(source_df)
            keys_df = source_df.select(*self.key)
            if fits_broadcast(keys_df):
                matched_df = target_df.join(
                    F.broadcast(keys_df), list(self.key), "left_semi"
                )
                target_df = matched_df.select(target_df.columns)
        return get_changed_rows(target_df, source_df, self.key, rule, max_id)

    def read_with_history(self, as_of: Version | None = None) -> DataFrame:
        """Return one row per key, with the ``version`` and ``outcome`` of its last write."""
        if self.initial is not None and self.table.current() is None:
            return self.initial.withColumns(
                {OUTCOME: F.lit(KEPT), VERSION_COLUMN: F.lit(0)}
            )
        base, *patches = self.table.live_versions(as_of)
        base_df = self.table.read_versions([base])
        if not patches:
            return base_df
        changes_df = self.table.read_versions(patches)
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        if len(patches) > 1:
            changes_df = dedup_last(changes_df, self.key, [VERSION_COLUMN])
        return unchanged_df.unionByName(changes_df).select(base_df.columns)


def _max_surrogate_id(df: DataFrame, id_column: str, lower_bound: int) -> int:
    return max(df.agg(F.max(id_column)).first()[0] or 0, lower_bound)


def _with_max_id(notes: Mapping | None, rule: MergeRule, max_id: int) -> CommitMetadata:
    """Add the post-load maximum id to the commit metadata if the table has a surrogate key."""
    if not rule.surrogate:
        return notes
    return lambda written_df: {
        **(notes or {}),
        _MAX_ID_KEY: _max_surrogate_id(written_df, rule.surrogate, max_id),
    }


@dataclass(frozen=True)
class Load:
    """A completed load and the resulting table state. ``version`` is ``None`` for a no-op load."""

    target: KeyedTable
    version: Version | None

    def rows(self) -> DataFrame:
        """Return the table as of this load, with the load's merge ``outcome`` for each row."""
        df = self.target.read_with_history(self.version)
        return df.withColumn(OUTCOME, self._outcome()).drop(VERSION_COLUMN)

    def counts(self) -> DataFrame:
        """Return one row with the ``inserted``, ``updated`` and total (``mart_rows``) counts."""
        versions = self.target.table.live_versions(self.version)
        is_first_for_key = (F.col(VERSION_COLUMN) == versions[0].number) | (
            F.col(OUTCOME) == INSERTED
        )
        return self.target.table.read_versions(versions).agg(
            F.count_if(self._outcome() == INSERTED).alias("inserted"),
            F.count_if(self._outcome() == UPDATED).alias("updated"),
            F.count_if(is_first_for_key).alias("mart_rows"),
        )

    def _outcome(self) -> Column:
        if self.version is None:
            return F.lit(KEPT)
        return F.when(
            F.col(VERSION_COLUMN) == self.version.number, F.col(OUTCOME)
        ).otherwise(KEPT)
