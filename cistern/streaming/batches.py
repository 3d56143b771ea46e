"""Write micro-batches to warehouse tables exactly once.

Spark can replay the last batch after a restart. Every write records the query ID and batch ID in
its commit metadata, and is skipped if the table's latest commit already has them.
"""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cistern.operators.merge import MergeRule
from cistern.parallel import run_concurrently
from cistern.sources.keyed import KeyedTable
from cistern.sources.warehouse import Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with idempotent write operations."""

    rows: DataFrame
    notes: dict

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table unless this batch is already committed to it."""
        if not self._is_in(table):
            table.append(df, self.notes)

    def upsert(self, target: KeyedTable, df: DataFrame, rule: MergeRule) -> None:
        """Upsert rows into a keyed table, writing only the changed rows."""
        if not self._is_in(target.table):
            target.upsert(df, rule, self.notes)

    def write_all(self, *writes: Callable[[], None]) -> None:
        """Run several writes concurrently, caching the batch so it is computed only once."""
        self.rows.persist()
        try:
            run_concurrently(self.rows.sparkSession, *writes)
        finally:
            self.rows.unpersist()

    def _is_in(self, table: Table) -> bool:
        current_version = table.current()
        return (
            current_version is not None
            and self.notes.items() <= current_version.notes.items()
        )


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a checkpointed query that triggers at the ``every`` interval, or runs until caught up."""
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            MicroBatch(batch_df, {"query": query_id.result(), "batch": batch_id})
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint_dir)
    query_id.set_result(str(query.id))
    return query
