"""Online feature store: a materialized table of the latest feature row per entity."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from plumbline.features.historical import get_features_as_of
from plumbline.features.view import FeatureView
from plumbline.functions.times import from_micros
from plumbline.operators.joins import lookup, semi_join
from plumbline.operators.latest import latest_per_key
from plumbline.session import materialize
from plumbline.sources.snapshots import SnapshotTable

MAX_PARTS = 16


class OnlineStore:
    """Merge-on-read store: runs append numbered parts, and reads keep each entity's latest row.

    A tombstone row (``_erases``) deletes its entity from all earlier parts. Parts are compacted
    once there are more than ``MAX_PARTS``, which bounds the number of rows per entity.
    """

    def __init__(self, spark: SparkSession, root: str, view: FeatureView):
        self.view = view
        self._table = SnapshotTable(spark, root)

    def read(self) -> DataFrame:
        """Return each entity's latest row; ``run_end`` is the end time of the run that wrote it."""
        rows = self._table.read()
        part = col("_part")
        deleted = col("_erases")
        if len(self._table.parts()) == 1:
            return rows.drop("_part", "_erases")
        min_part = F.max(when(deleted, part).otherwise(0)).over(
            Window.partitionBy(self.view.key)
        )
        valid = rows.withColumn("_valid", (part >= min_part) & ~deleted).filter(
            "_valid"
        )
        return self._newest(valid.drop("_part", "_erases", "_valid"))

    def notes(self) -> dict:
        """Return the metadata that runs committed with their rows."""
        return self._table.notes()

    def materialized_until(self) -> datetime | None:
        """Return the last run's end time, which is committed atomically with that run's rows."""
        end = self.notes().get("materialized_until")
        return datetime.fromisoformat(end) if end else None

    def materialize(
        self, source: DataFrame, *ends: datetime, rebuild: bool = False, **notes
    ) -> None:
        """Materialize incrementally up to an end time, by default the source's latest created time.

        A run loads rows created by its end time whose event time is after the previous run's end.
        The first run, or a ``rebuild``, looks back one TTL. Nothing is evicted, and an end time
        that was already reached is a no-op. Multiple end times backfill one run each in one pass.
        """
        view = self.view
        rows = view.bind(source)
        since = None if rebuild else self.materialized_until()
        ends = sorted(
            end
            for end in ends or _get_max_created_time(rows, view)
            if since is None or end > since
        )
        if not ends:
            if since is None:
                self._write(_with_null_run_end(rows), rebuild)
            return
        event_ts = col(view.event_time)
        is_new = (
            event_ts >= ends[0] - view.lifetime if since is None else event_ts > since
        )
        batch = (
            rows.filter(is_new & (event_ts <= ends[-1]))
            .withColumn(
                "run_end", coalesce(*(when(event_ts <= end, end) for end in ends))
            )
            .filter(col(view.created_time) <= col("run_end"))
        )
        self._write(
            self._newest(batch),
            rebuild,
            materialized_until=ends[-1].isoformat(),
            **notes,
        )

    def follow(self, source: DataFrame, changed: DataFrame, **notes) -> None:
        """Apply changed source rows to a populated store, syncing it to the source's last write.

        An entity is recomputed if a changed row belongs to it or was stored under it, or if it has
        a row that became effective since the last run. It is deleted if no unexpired row remains.
        """
        view, since = self.view, self.materialized_until()
        end = max([since, *_get_max_created_time(changed, view)])
        event_ts = col(view.event_time)
        newly_effective = source.filter((event_ts > since) & (event_ts <= end))
        stored = semi_join(
            self._table.read().filter(~col("_erases")), changed, [view.row_id]
        )
        keys = [rows.select(view.key) for rows in (changed, stored, newly_effective)]
        entities = materialize(reduce(DataFrame.union, keys).distinct())
        current = get_features_as_of(view, semi_join(source, entities, [view.key]), end)
        notes["materialized_until"] = end.isoformat()
        self._write(current.withColumn("run_end", lit(end)), erased=entities, **notes)

    def add(self, source: DataFrame) -> None:
        """Upsert rows regardless of age; an older row never overrides a newer one on read."""
        self._write(self._newest(_with_null_run_end(self.view.bind(source))))

    def compact(self) -> None:
        """Rewrite the store with one row per entity, if it has several parts."""
        if len(self._table.parts()) > 1:
            self._write(self.read(), rebuild=True, **self.notes())

    def lookup(
        self, entities: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``found`` and the stored fields (null for unknown keys) to each entity row."""
        key = self.view.key
        fields = self.view.declared(fields)
        stored = self.read().select(key, lit(True).alias("found"), *fields)
        joined = lookup(entities, stored, [key])
        return joined.select(
            *entities.columns, isnotnull("found").alias("found"), *fields
        )

    def _write(
        self,
        rows: DataFrame,
        rebuild: bool = False,
        erased: DataFrame | None = None,
        **notes,
    ) -> None:
        part = 0 if rebuild else len(self._table.parts())
        rows = rows.withColumn("_erases", lit(False))
        if erased is not None:
            erased = erased.withColumn("_erases", lit(True))
            rows = rows.unionByName(erased, allowMissingColumns=True)
        rows = rows.withColumn("_part", lit(part))
        if rebuild:
            self._table.replace(rows, **notes)
        else:
            self._table.add(rows, str(part), **notes)
        if part >= MAX_PARTS:
            self.compact()

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.view.key], self.view.recency)


def _get_max_created_time(rows: DataFrame, view: FeatureView) -> list[datetime]:
    """Return the maximum created time as a one-element list, or ``[]`` for an empty source."""
    max_micros = rows.agg(unix_micros(F.max(view.created_time))).first()[0]
    return [] if max_micros is None else [from_micros(max_micros)]


def _with_null_run_end(rows: DataFrame) -> DataFrame:
    return rows.withColumn("run_end", lit(None).cast("timestamp"))


def find_online_offline_skew(
    view: FeatureView, online: DataFrame, offline: DataFrame
) -> DataFrame:
    """Return entities whose online row is ``missing``, ``expired`` or ``stale`` versus offline."""

    def select_prefixed(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(
            view.key,
            col(view.row_id).alias(f"{prefix}_event_id"),
            col(view.event_time).alias(f"{prefix}_timestamp"),
        )

    skew = (
        when(isnull("online_timestamp"), "missing")
        .when(isnull("offline_timestamp"), "expired")
        .when(~col("online_event_id").eqNullSafe(col("offline_event_id")), "stale")
    )
    joined = select_prefixed(online, "online").join(
        select_prefixed(offline, "offline"), view.key, "full"
    )
    return joined.select(view.key, skew.alias("skew"), *joined.columns[1:]).dropna(
        subset="skew"
    )
