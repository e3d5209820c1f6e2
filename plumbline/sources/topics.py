"""Keyed message topics, backed by Kafka or by a Parquet directory that emulates it."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
)

from plumbline import schemas
from plumbline.fields import ORIGIN, ORIGIN_TIME
from plumbline.functions.columns import typed_literal
from plumbline.session import materialize
from plumbline.sources import files
from plumbline.sources.logs import AppendLog
from plumbline.sources.tables import repartition_small_input, stream_table
from plumbline.sources.versions import current_version, new_version

START_POSITIONS = ("earliest", "latest")
_KAFKA_SCHEME = "kafka://"

_PUBLISHED_SCHEMA = f"""
    {schemas.TOPIC_MESSAGES}, msg_key binary,
    producer string, source_id bigint, source_part bigint, {ORIGIN_TIME} timestamp
"""
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``schemas.TOPIC_MESSAGES`` schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("broker_time"),
        col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Encode message keys and values as UTF-8 bytes for the Kafka connector."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Resent messages keep their keys.

    Requires Spark's Kafka connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        records = to_kafka(messages.dropDuplicates(list(ORIGIN)))
        records.write.format("kafka").options(topic=self.name, **options).save()

    def stream(self, start_position: str, state_dir: str) -> DataFrame:
        """Stream the topic. The connector stores the starting offsets in the query checkpoint."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        reader = self.spark.readStream.format("kafka").options(**options)
        return from_kafka(
            reader.options(subscribe=self.name, startingOffsets=start_position).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that assigns increasing offsets and arrival times, like a broker.

    Publishing is idempotent: messages are deduplicated by ``ORIGIN``.
    """

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _log(self) -> AppendLog:
        return AppendLog(self.spark, self.root, _PUBLISHED_SCHEMA, ORIGIN, ORIGIN_TIME)

    def publish(self, messages: DataFrame) -> None:
        """Publish new messages, range-partitioned to preserve producer order and avoid key skew."""
        binary_columns = {
            name: col(name).cast("binary") for name in ("msg_key", "msg_value")
        }
        new_messages = self._log.unseen(
            materialize(messages.withColumns(binary_columns))
        )
        sort_keys, (sequence_number, arrival_micros) = [
            ORIGIN_TIME,
            *ORIGIN,
        ], self._next_delivery()
        sorted_messages = (
            new_messages.repartitionByRange(*sort_keys)
            .dropDuplicates(sort_keys)
            .sortWithinPartitions(sort_keys)
        )
        broker_columns = {
            "msg_partition": spark_partition_id(),
            "msg_offset": monotonically_increasing_id() % 2**_ROW_BITS
            + (sequence_number << _ROW_BITS),
            "broker_time": timestamp_micros(lit(arrival_micros)),
        }
        self._log.write(sorted_messages.withColumns(broker_columns))

    def _next_delivery(self) -> tuple[int, int]:
        """Reserve the next sequence number and arrival time.

        Both are persisted before use so that a restart cannot reuse them.
        """
        deliveries_dir = f"{self.root}/_deliveries"
        previous = current_version(self.spark, deliveries_dir)
        sequence_number, arrival_micros = (
            (previous.manifest["number"], previous.manifest["arrival"])
            if previous
            else (0, 0)
        )
        sequence_number = sequence_number + 1
        arrival_micros = max(arrival_micros + 1, time.time_ns() // 1000)
        with new_version(self.spark, deliveries_dir) as version:
            version.manifest.update(number=sequence_number, arrival=arrival_micros)
        return sequence_number, arrival_micros

    def read(self) -> DataFrame:
        """Read all published messages, decoding keys and values as strings."""
        string_columns = {
            name: col(name).cast("string") for name in ("msg_key", "msg_value")
        }
        return self._log.read().withColumns(string_columns)

    def stream(self, start_position: str, state_dir: str) -> DataFrame:
        """Stream the topic. ``latest`` skips offsets that existed at the consumer's first run."""
        if start_position not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {start_position!r}"
            )
        messages = stream_table(
            self.spark, self.root, schemas.TOPIC_MESSAGES, **self.options
        )
        backlog = self.spark.read.schema(schemas.TOPIC_MESSAGES).parquet(self.root)
        offsets_path = f"{state_dir}/skipped_offsets.json"
        if not files.exists(self.spark, offsets_path):
            max_offsets = backlog.groupBy("msg_partition").max("msg_offset")
            skipped_offsets = (
                dict(max_offsets.collect()) if start_position == "latest" else {}
            )
            files.create_text_file(
                self.spark, offsets_path, json.dumps(skipped_offsets)
            )
        if skipped_offsets := json.loads(files.read_text(self.spark, offsets_path)):
            last_skipped = typed_literal(skipped_offsets, "map<string, bigint>")[
                col("msg_partition").cast("string")
            ]
            messages = messages.filter(
                last_skipped.isNull() | (col("msg_offset") > last_skipped)
            )
        return repartition_small_input(messages, files_of=backlog)


type Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port,host:port/name``, or a folder topic otherwise."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, not {address!r}")
    return KafkaTopic(spark, servers, name, options or {})
