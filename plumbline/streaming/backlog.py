"""Staging for decoded messages awaiting a merge, with cursors to track partial consumption."""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.events.arrival import arrived_by
from plumbline.sources.frames import create_dataframe
from plumbline.sources.snapshots import SnapshotTable


class PendingMessageBuffer:
    """A buffer of write-once batches. Consuming advances cursors without rewriting any data.

    Each batch needs its own cursor because a later batch may contain messages that arrived earlier.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._table = SnapshotTable(spark, root)
        self._none = create_dataframe(spark, [], schema)

    def add(self, batch_df: DataFrame, number: int) -> None:
        self._table.add(batch_df, f"batch-{number}")

    def waiting(self) -> DataFrame:
        cursors = self._cursors()
        batches = sorted(
            (cursors[name], path) for name, path in self._table.parts().items()
        )
        pending_dfs = []
        for cursor, group in groupby(batches, key=lambda batch: batch[0]):
            df = self._table.read_files([path for _, path in group])
            pending_dfs.append(df.filter(~arrived_by(cursor)) if cursor else df)
        return reduce(DataFrame.union, pending_dfs) if pending_dfs else self._none

    def consume(self, end_position: Sequence[int] | None) -> None:
        """Mark messages as consumed up to and including an arrival position, or all if None."""
        if end_position is None:
            self._table.keep_parts([])
        else:
            updated_cursors = {
                name: max(cursor, list(end_position))
                for name, cursor in self._cursors().items()
            }
            self._table.keep_parts(updated_cursors, cursors=updated_cursors)

    def _cursors(self) -> dict[str, list[int]]:
        saved_cursors = self._table.notes().get("cursors", {})
        return {name: saved_cursors.get(name, []) for name in self._table.parts()}
