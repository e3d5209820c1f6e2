"""The current predictions table, which keeps the latest row per event ID by arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from plumbline import schemas
from plumbline.fields import MESSAGE_KEY
from plumbline.functions.times import utc_month
from plumbline.operators.joins import semi_join, anti_join
from plumbline.session import materialize
from plumbline.sources.frames import conform_to_schema, create_dataframe
from plumbline.sources.snapshots import SnapshotTable

# Each row stores its topic position (_arrival) alongside the 31 event columns. This resolves
# conflicts across batches, so the table is independent of batch boundaries, order and replays.
# _upsert is the sequence number of the upsert that wrote the row, used for incremental reads.
_STORED_SCHEMA = f"""
    {schemas.CURRENT_PREDICTIONS},
    _arrival struct<created_timestamp timestamp, msg_partition bigint, msg_offset bigint>,
    _upsert bigint
"""


class EventStore:
    """Event table partitioned by month, with each write sorted by event time.

    A missing table is treated as empty unless ``initial`` provides seed rows. The seed data is
    never modified and is copied into the table on the first write.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ):
        sort_columns = ("event_timestamp", "event_id")
        self._table = SnapshotTable(
            spark, root, utc_month("event_timestamp"), sort_columns
        )
        self._initial = (
            create_dataframe(spark, [], _STORED_SCHEMA) if initial is None else initial
        )

    def read(self) -> DataFrame:
        return self._stored().drop("_arrival", "_upsert")

    def upserts(self) -> int:
        """Return the number of upserts that have changed the table."""
        return self._table.notes().get("upserts", 0)

    def changed_since(self, upsert_no: int) -> DataFrame:
        """Return the current rows of events inserted or replaced after upsert ``upsert_no``."""
        return (
            self._stored()
            .filter(col("_upsert") > upsert_no)
            .drop("_arrival", "_upsert")
        )

    def create_if_missing(self) -> None:
        if not self._table.exists():
            self.compact()

    def compact(self) -> None:
        """Rewrite the whole table to compact the files left by many small upserts."""
        self._table.replace(self._stored(), **self._table.notes())

    def upsert(self, events: DataFrame) -> DataFrame:
        """Upsert a batch of flattened events with topic positions and return the outcome per ID.

        Only files containing replaced rows are rewritten, and a no-op batch writes nothing.
        IDs are matched exactly using null-safe equality, so all null IDs count as one key.
        """
        exists = self._table.exists()
        upsert_no = self.upserts() + 1
        target = self._table.read_with_file_names("_file") if exists else self._initial
        stored = _summarize_stored(
            conform_to_schema(target, f"{_STORED_SCHEMA}, _file string")
        )
        changes = _join_with_stored(
            materialize(_deduplicate_events(events, upsert_no)), stored
        )
        is_newer = isnull("old._arrival") | (col("new._arrival") > col("old._arrival"))
        updates = changes.filter(is_newer)
        if affected_files := {
            name for (name,) in updates.select("old._file").distinct().collect()
        }:
            files_to_rewrite = affected_files - {None}
            existing_rows = (
                self._table.read_files(files_to_rewrite) if exists else self._initial
            )
            unchanged = anti_join(
                conform_to_schema(existing_rows, _STORED_SCHEMA), updates, ["event_id"]
            )
            merged = unchanged.unionByName(updates.select("new.*"))
            self._table.replace_files(files_to_rewrite, merged, upserts=upsert_no)
        return _classify_changes(changes, stored)

    def _stored(self) -> DataFrame:
        return conform_to_schema(
            self._table.read() if self._table.exists() else self._initial,
            _STORED_SCHEMA,
        )


def _deduplicate_events(events: DataFrame, upsert_no: int) -> DataFrame:
    metadata = {
        "_arrival": struct("created_timestamp", *MESSAGE_KEY),
        "_upsert": lit(upsert_no),
    }
    return (
        conform_to_schema(events.withColumns(metadata), _STORED_SCHEMA)
        .groupBy("event_id")
        .agg(max_by(struct("*"), "_arrival").alias("new"), count("*").alias("messages"))
    )


def _summarize_stored(stored: DataFrame) -> DataFrame:
    summary = struct("event_timestamp", "ml_prediction_value", "_arrival", "_file")
    return stored.select("event_id", summary.alias("old"))


def _join_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Left-join incoming events to stored rows on event ID.

    Stored rows are first filtered to the incoming IDs so a small batch shuffles only matching rows.
    """
    matched = materialize(
        semi_join(stored, incoming, ["event_id"]).toDF("old_id", "old")
    )
    return incoming.join(
        matched, col("event_id").eqNullSafe(col("old_id")), "left"
    ).drop("old_id")


def _classify_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    unmatched = anti_join(stored, changes, ["event_id"])
    keep_existing = isnull("new") | (col("old._arrival") > col("new._arrival"))

    def resolve_column(name: str):
        return (
            when(keep_existing, col(f"old.{name}"))
            .otherwise(col(f"new.{name}"))
            .alias(name)
        )

    outcome = when(isnull("new"), "kept").when(isnull("old"), "inserted")
    return changes.unionByName(unmatched, allowMissingColumns=True).select(
        "event_id",
        outcome.otherwise("replaced").alias("outcome"),
        coalesce("messages", lit(0)).alias("messages"),
        resolve_column("event_timestamp"),
        resolve_column("ml_prediction_value"),
        col("old.event_timestamp").alias("previous_event_timestamp"),
        col("old.ml_prediction_value").alias("previous_prediction"),
    )
