"""Model registry: an append-only log that maps versions to runs and aliases to versions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from plumbline import schemas
from plumbline.fields import LOG_KEY
from plumbline.functions.columns import all_of, alias_columns
from plumbline.functions.times import from_micros
from plumbline.operators.joins import as_of_join, lookup
from plumbline.operators.latest import latest_per_key
from plumbline.operators.scans import row_number, scan
from plumbline.session import materialize
from plumbline.sources.frames import conform_to_schema
from plumbline.sources.tables import read_or_empty

CANDIDATE, CHAMPION = "candidate", "champion"
URI_PREFIX = "models:/"
ENTRY_ORDER = ("logged_at", "entry_id")


def _select_entries(registry: DataFrame, entry_type: str, *columns: str) -> DataFrame:
    return registry.filter(col("entry_type") == entry_type).select(
        *columns, *ENTRY_ORDER
    )


def get_registered_runs(registry: DataFrame) -> DataFrame:
    """Return the ``run_id`` from the latest registration of each model version."""
    keys = ["model_name", "model_version"]
    entries = _select_entries(registry, "register", *keys, "run_id")
    return latest_per_key(entries, keys, ENTRY_ORDER).drop(*ENTRY_ORDER)


def get_current_aliases(registry: DataFrame) -> DataFrame:
    """Return the current ``model_version`` for each model and alias."""
    keys = ["model_name", "model_alias"]
    entries = _select_entries(registry, "alias", *keys, "model_version")
    return latest_per_key(entries, keys, ENTRY_ORDER).drop(*ENTRY_ORDER)


def pivot_alias_versions(registry: DataFrame, **aliases: str) -> DataFrame:
    """Pivot to one row per model, with a column per keyword holding its alias's current version."""

    def current_version(alias: str) -> Column:
        is_match = (col("entry_type") == "alias") & (col("model_alias") == alias)
        return F.max(when(is_match, struct(*ENTRY_ORDER, "model_version")))[
            "model_version"
        ]

    versions = {column: current_version(alias) for column, alias in aliases.items()}
    return registry.groupBy("model_name").agg(*alias_columns(versions))


def with_resolved_uri(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve ``model_uri`` (``models:/NAME@ALIAS`` or ``models:/NAME/VERSION``) in the registry.

    Adds ``uri_kind``, ``model_name``, ``model_alias``, ``model_version``, ``run_id`` and
    ``resolved``. Both URI formats are resolved in one join that handles skew from popular models.
    """
    uri = col("model_uri")
    alias_regex = rf"(?s)\A{URI_PREFIX}([^@]*)@(.*)\z"
    version_regex = rf"\A{URI_PREFIX}([^@/]*)/([^@/]*)\z"

    def extract(regex: str, group: int) -> Column:
        return when(uri.rlike(regex), regexp_extract(uri, regex, group))

    versions = get_registered_runs(registry).withColumn("resolved", lit(True))
    aliases = get_current_aliases(registry).join(
        versions, ["model_name", "model_version"], "left"
    )

    def key_by_uri(
        entries: DataFrame, separator: str, suffix_col: str, regex: str
    ) -> DataFrame:
        """Key entries by URI, dropping any whose URI does not parse back to its model name."""
        entry_uri = concat(lit(URI_PREFIX), "model_name", lit(separator), suffix_col)
        target = struct("model_version", "run_id", "resolved").alias("target")
        entries = entries.withColumn("model_uri", entry_uri)
        return entries.filter(extract(regex, 1) == col("model_name")).select(
            uri, target
        )

    targets = key_by_uri(aliases, "@", "model_alias", alias_regex).union(
        key_by_uri(versions, "/", "model_version", version_regex)
    )
    uri_kind = when(uri.rlike(alias_regex), "alias").when(
        uri.rlike(version_regex), "version"
    )
    return lookup(df, targets, ["model_uri"]).select(
        *df.columns,
        uri_kind.otherwise("other").alias("uri_kind"),
        coalesce(extract(alias_regex, 1), extract(version_regex, 1)).alias(
            "model_name"
        ),
        extract(alias_regex, 2).alias("model_alias"),
        coalesce(extract(version_regex, 2), "target.model_version").alias(
            "model_version"
        ),
        "target.run_id",
        isnotnull("target.resolved").alias("resolved"),
    )


def audit_served_versions(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each log row's served version with the version its alias pointed to at the time."""
    keys = ["model_name", "model_alias"]
    with_model_info = log.filter(
        all_of(col(name) != "" for name in (*keys, "model_version"))
    )
    served = with_model_info.select(
        *LOG_KEY, "logged_at", *keys, col("model_version").alias("served_version")
    )
    alias_updates = _select_entries(registry, "alias", *keys, "model_version")
    expected = col("match.model_version")
    return (
        as_of_join(
            materialize(served.distinct()),
            alias_updates,
            keys,
            "logged_at",
            ENTRY_ORDER,
        )
        .groupBy(
            *keys,
            "served_version",
            expected.alias("expected_version"),
            (~expected.eqNullSafe(col("served_version"))).alias("mismatch"),
        )
        .agg(
            count("*").alias("log_rows"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


class Registry:
    """A registry log stored as a Parquet directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.root, schemas.REGISTRY_LOG)

    def start_from(self, entries: DataFrame) -> None:
        """Initialize the log with a copy of existing entries."""
        conform_to_schema(entries, schemas.REGISTRY_LOG).write.parquet(self.root)

    def register(
        self, models: DataFrame, run_id: str, alias: str = CANDIDATE
    ) -> DataFrame:
        """Register the run as the next version of each model and point the alias to it.

        Returns ``model_name`` and the new ``model_version``.
        """
        max_versions = (
            _select_entries(self.read(), "register", "model_name", "model_version")
            .groupBy("model_name")
            .agg(F.max(col("model_version").try_cast("bigint")).alias("greatest"))
        )
        next_version = (
            (coalesce("greatest", lit(0)) + 1).cast("string").alias("model_version")
        )
        joined = models.select("model_name").join(max_versions, "model_name", "left")
        versions = materialize(joined.select("model_name", next_version))
        registrations = versions.withColumns(
            {"entry_type": lit("register"), "run_id": lit(run_id)}
        )
        self._append(
            registrations.unionByName(
                _build_alias_updates(versions, alias), allowMissingColumns=True
            )
        )
        return versions

    def move_alias(self, versions: DataFrame, alias: str) -> None:
        """Point the alias of each ``model_name`` to its ``model_version``."""
        self._append(_build_alias_updates(versions, alias))

    def _append(self, entries: DataFrame) -> None:
        """Append entries, assigning IDs and timestamps so they sort last even under clock skew."""
        if entries.isEmpty():
            return
        high_water_marks = self.read().agg(
            F.max("entry_id"), F.max(unix_micros("logged_at"))
        )
        last_id, last_time = high_water_marks.first()
        entries = entries.withColumn("is_alias", col("entry_type") == "alias")
        numbered = scan(
            entries, [], ["model_name", "is_alias"], entry_id=row_number()
        ).withColumns(
            {
                "entry_id": col("entry_id") + (last_id or 0),
                "logged_at": lit(max(datetime.now(UTC), from_micros(last_time or 0))),
            }
        )
        conform_to_schema(numbered, schemas.REGISTRY_LOG).write.mode("append").parquet(
            self.root
        )


def _build_alias_updates(versions: DataFrame, alias: str) -> DataFrame:
    update_cols = {"entry_type": lit("alias"), "model_alias": lit(alias)}
    return versions.select("model_name", "model_version", *alias_columns(update_cols))
